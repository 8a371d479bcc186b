"""SimHash fingerprinting and near-duplicate edge generation within small buckets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripledger.llm.kernels.text import group_sums, sizes_to_offsets, split_words, xxh64

SEED = 42


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash, setting the bits that are set in more than half of its shingle hashes."""
    words, offsets = split_words(pc.ascii_lower(texts))
    n_words = np.diff(offsets)
    n_shingles = np.minimum(n_words, np.maximum(n_words - shingle_words + 1, 1))
    shingle_offsets = sizes_to_offsets(n_shingles)

    starts = np.arange(shingle_offsets[-1]) + np.repeat(
        offsets[:-1] - shingle_offsets[:-1], n_shingles
    )
    sizes = np.repeat(np.minimum(n_words, shingle_words), n_shingles)
    token_offsets = sizes_to_offsets(sizes)
    tokens = words.take(
        np.arange(token_offsets[-1]) + np.repeat(starts - token_offsets[:-1], sizes)
    )
    hashes = xxh64(
        pc.binary_join(pa.ListArray.from_arrays(token_offsets, tokens), " "), SEED
    )

    result = np.zeros(len(texts), np.uint64)
    for byte in range(8):
        byte_values = (hashes >> (8 * byte)).astype(np.uint8)
        for bit in range(8):
            is_set = (
                2 * group_sums((byte_values >> bit) & 1, shingle_offsets) > n_shingles
            )
            result |= is_set.astype(np.uint64) << (8 * byte + bit)
    return pa.array(result.view(np.int64))


def split_bits(bits: int, n_segments: int) -> list[int]:
    """Split the set bits of a 64-bit integer into consecutive, nearly equal segments and return their masks."""
    positions = [position for position in range(64) if bits >> position & 1]
    return [
        sum(1 << int(position) for position in segment)
        for segment in np.array_split(positions, n_segments)
    ]


def filter_within_budgets(
    diff_bits: np.ndarray,
    starts: np.ndarray,
    chains: np.ndarray,
    budgets: Sequence[int],
) -> np.ndarray:
    """Return the indices of pairs whose Hamming distance is within budget for every mask in their start's chain."""
    candidates = np.arange(len(diff_bits))
    for depth, budget in enumerate(budgets):
        candidates = candidates[
            np.bitwise_count(diff_bits[candidates] & chains[starts[candidates], depth])
            <= budget
        ]
    return candidates


def bucket_links(
    batches: Iterator[pa.RecordBatch],
    chains: np.ndarray,
    budgets: Sequence[int],
    max_distance: int,
) -> Iterator[pa.RecordBatch]:
    """Yield edges from ``a`` to ``b`` that connect the near-duplicate ``members`` of each bucket.

    A bucket's ``start`` selects its mask chain. Members already in the same connected component are not
    compared again, and each member has at most one outgoing edge.
    """
    for batch in batches:
        members = batch["members"].flatten().to_numpy().view(np.uint64)
        sizes = pc.list_value_length(batch["members"]).to_numpy()
        ends = np.repeat(np.cumsum(sizes), sizes)
        starts = np.repeat(batch["start"].to_numpy(), sizes)
        roots = left = np.arange(len(members))
        for step in range(1, sizes.max(initial=0)):
            left = left[left + step < ends[left]]
            unconnected = left[roots[left] != roots[left + step]]
            diff_bits = members[unconnected] ^ members[unconnected + step]
            candidates = filter_within_budgets(
                diff_bits, starts[unconnected], chains, budgets
            )
            matched = unconnected[
                candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
            ]
            roots = _union_components(roots, matched, matched + step)
        non_roots = np.flatnonzero(roots != np.arange(len(members)))
        yield pa.record_batch(
            {
                "a": members[non_roots].view(np.int64),
                "b": members[roots[non_roots]].view(np.int64),
            }
        )


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (roots[a] != roots[b]).any():
        roots = roots.copy()
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
