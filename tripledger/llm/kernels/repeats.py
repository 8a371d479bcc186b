"""Kernels for one prefix-doubling level of duplicate span detection, run per document block, hash bucket or relay.

The stages exchange *messages*: rows of ``block``, ``bucket`` and ``payload``. A block's request to a bucket
holds the sorted, distinct hashes of its candidate windows in that bucket, and the response holds one flag
per hash. A message with a negative bucket carries the block's own state: a bitmap of candidate window starts.

A relay is an intermediate aggregator that acts as a bucket to its blocks and as a block to its buckets. It
receives *keys*: window hashes whose first 64 bits still hold the bucket ID in their upper half.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripledger.llm.kernels.text import (
    combine_hashes,
    from_blobs,
    group_sums,
    sizes_to_offsets,
    split_words,
    to_blobs,
    xxh64,
)

_SEGMENT_WORDS = 2**14
_MAX_DIGESTED_WORDS = 128
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


class WindowLevel(NamedTuple):
    """A window length in words, and whether its matches are final or only prune candidates."""

    length: int
    final: bool

    @property
    def name_type(self) -> np.dtype:
        """The dtype of a window hash within a bucket: 96 bits of SHA-256 if final, otherwise a fast 32-bit hash."""
        return np.dtype(("<u4", (3 if self.final else 1,)))

    @property
    def key_type(self) -> np.dtype:
        """The dtype of a window hash combined with its bucket ID."""
        return np.dtype(("<u8", (2 if self.final else 1,)))


class RoutingConfig(NamedTuple):
    """The bucket count and the number of blocks and buckets per relay. A width of None disables relays."""

    n_buckets: int
    relay_width: int | None


class DocumentBlock:
    """The words of a block's documents, sorted deterministically so that task retries see the same order."""

    def __init__(self, docs: pa.Table):
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.words, self.offsets = split_words(
            self.docs["text"].combine_chunks().cast(pa.string())
        )

    def questions(
        self, starts: np.ndarray, level: WindowLevel, n_buckets: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct window keys in request order, and the index of the key for each start."""
        is_covered = _covered_word_mask(starts, level.length, len(self.words))
        filtered_starts = np.cumsum(is_covered, dtype=np.int32)[starts] - 1
        window_args = self.words.filter(is_covered), filtered_starts, level.length
        keys = (
            list(_window_digests(*window_args).T.copy())
            if level.final
            else [_window_hashes(*window_args)]
        )
        # Replace the upper half of the first hash with the bucket ID derived from it, so keys sort by bucket.
        upper_bits = keys[0].view("<u4")[1::2]
        upper_bits %= n_buckets
        unique_indices, inverse = _deduplicate_keys(keys)
        return np.column_stack([key[unique_indices] for key in keys]), inverse

    def repeated(
        self, responses: pa.Table, level: WindowLevel, n_buckets: int
    ) -> np.ndarray:
        """Return a mask of the words at which a duplicate window of this level starts."""
        is_duplicate = np.zeros(len(self.words), bool)
        if responses.num_rows:
            payloads = responses.sort_by("bucket")["payload"]
            starts = np.flatnonzero(np.unpackbits(from_blobs(payloads[:1], "u1")[0]))
            is_duplicate[starts] = _duplicate_window_mask(
                payloads[1:], self.questions(starts, level, n_buckets)[1]
            )
        return is_duplicate


def build_lookup_requests(
    docs: pa.Table,
    responses: pa.Table | None,
    previous_level: WindowLevel | None,
    level: WindowLevel,
    routing: RoutingConfig,
) -> pa.Table:
    """Build a block's messages for windows whose halves are both duplicates. Empty if there are no such windows."""
    block = DocumentBlock(docs)
    block_id = docs["block"][0].as_py()
    is_candidate = _valid_start_mask(block.offsets, level.length)
    if previous_level is not None:
        is_duplicate_half = block.repeated(responses, previous_level, routing.n_buckets)
        is_candidate &= is_duplicate_half & np.roll(
            is_duplicate_half, previous_level.length - level.length
        )
    keys, _ = block.questions(np.flatnonzero(is_candidate), level, routing.n_buckets)
    requests = (
        _route_to_relays(block_id, keys, routing)
        if routing.relay_width
        else _route_to_buckets(block_id, keys)
    )
    state_message = pa.table(
        {
            "block": [block_id],
            "bucket": [-1 - block_id],
            "payload": [np.packbits(is_candidate).tobytes()],
        }
    )
    return pa.concat_tables([state_message, requests]) if len(keys) else requests


def forward_relay_requests(requests: pa.Table, level: WindowLevel) -> pa.Table:
    """Deduplicate a relay's keys across its blocks and route them to buckets. State messages are not forwarded."""
    relay_id = requests["bucket"][0].as_py()
    return (
        requests.slice(0, 0)
        if relay_id < 0
        else _route_to_buckets(relay_id, _merge_request_keys(requests, level)[0])
    )


def build_relay_responses(
    requests: pa.Table, responses: pa.Table, level: WindowLevel
) -> pa.Table:
    """Build a relay's responses to its blocks from its buckets' responses. State messages pass through unchanged."""
    if requests["bucket"][0].as_py() < 0:
        return requests
    _, inverse, offsets = _merge_request_keys(requests, level)
    return _build_responses(
        requests,
        _duplicate_window_mask(responses.sort_by("bucket")["payload"], inverse),
        offsets,
    )


def build_bucket_responses(requests: pa.Table, level: WindowLevel) -> pa.Table:
    """Flag each hash in a bucket that another block also requested. State messages pass through unchanged."""
    if requests["bucket"][0].as_py() < 0:
        return requests
    hashes, offsets = from_blobs(requests["payload"], level.name_type)
    keys = (
        [np.ascontiguousarray(hashes[:, 1:]).view("<u8")[:, 0], hashes[:, 0]]
        if level.final
        else [hashes[:, 0]]
    )
    inverse = _deduplicate_keys(keys)[1]
    return _build_responses(requests, np.bincount(inverse)[inverse] > 1, offsets)


def cut(
    docs: pa.Table, responses: pa.Table, level: WindowLevel, n_buckets: int
) -> pa.Table:
    """Remove every word covered by a duplicate window from a block's documents."""
    block = DocumentBlock(docs)
    offsets = block.offsets
    starts = np.flatnonzero(block.repeated(responses, level, n_buckets))
    keep_mask = ~_covered_word_mask(starts, level.length, len(block.words))
    kept_offsets = sizes_to_offsets(group_sums(keep_mask, offsets))

    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    is_span_start = (np.diff(starts, prepend=0) > level.length) | (
        np.diff(doc_indices, prepend=-1) > 0
    )
    relative_starts = starts - offsets[doc_indices]
    spans = pa.StructArray.from_arrays(
        [
            relative_starts[is_span_start],
            relative_starts[np.roll(is_span_start, -1)] + level.length,
        ],
        ["start", "end"],
    )
    result = {
        "doc_id": block.docs["doc_id"],
        "n_words": np.diff(offsets),
        "n_removed": np.diff(offsets) - np.diff(kept_offsets),
        "kept_text": pc.binary_join(
            pa.ListArray.from_arrays(kept_offsets, block.words.filter(keep_mask)), " "
        ),
        "removed_spans": pa.ListArray.from_arrays(
            np.searchsorted(starts[is_span_start], offsets), spans
        ),
    }
    return pa.table(result)


def _route_to_buckets(sender: int, keys: np.ndarray) -> pa.Table:
    key_parts = keys.view("<u4")
    return _build_messages(sender, key_parts[:, 1], np.delete(key_parts, 1, axis=1))


def _route_to_relays(
    block_id: int, keys: np.ndarray, routing: RoutingConfig
) -> pa.Table:
    """Route a block's keys to its relays. Relay IDs follow bucket order, so the keys stay in request order."""
    first_relay = block_id // routing.relay_width * routing.n_buckets
    return _build_messages(
        block_id,
        first_relay + (keys[:, 0] >> 32).astype(np.int64) // routing.relay_width,
        keys,
    )


def _build_messages(
    sender: int, receivers: np.ndarray, entries: np.ndarray
) -> pa.Table:
    """Build one message for each run of entries with the same receiver."""
    unique_receivers, sizes = np.unique(receivers, return_counts=True)
    payloads = to_blobs(entries, sizes_to_offsets(sizes))
    return pa.table(
        {
            "block": np.full(len(unique_receivers), sender),
            "bucket": unique_receivers.astype(np.int64),
            "payload": payloads,
        }
    )


def _build_responses(
    requests: pa.Table, flags: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return requests.drop_columns("payload").append_column(
        "payload", to_blobs(flags, offsets)
    )


def _merge_request_keys(
    requests: pa.Table, level: WindowLevel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a relay's distinct keys in request order, each entry's index into them, and the payload offsets."""
    keys, offsets = from_blobs(requests["payload"], level.key_type)
    unique_indices, inverse = _deduplicate_keys(list(keys.T))
    return keys[unique_indices], inverse, offsets


def _duplicate_window_mask(
    responses: pa.ChunkedArray, inverse: np.ndarray
) -> np.ndarray:
    """Return a mask of the entries whose window is flagged in the responses or duplicated locally."""
    return (from_blobs(responses, "?")[0] | (np.bincount(inverse) > 1))[inverse]


def _valid_start_mask(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the words at which a window of ``length`` words can start without leaving its document."""
    n_words = np.diff(offsets)
    n_starts = np.maximum(n_words - length + 1, 0)
    return np.repeat(
        np.tile([True, False], len(n_words)),
        np.column_stack([n_starts, n_words - n_starts]).ravel(),
    )


def _covered_word_mask(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Return a mask of the words covered by at least one window."""
    start_flags = np.zeros(n_words + length, np.int8)
    start_flags[starts] = 1
    return (
        np.cumsum(start_flags - np.roll(start_flags, length), dtype=np.int32)[:n_words]
        > 0
    )


def _window_hashes(words: pa.Array, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute a fast hash of each window, processing words in segments that fit in the CPU cache.

    Collisions can be crafted, but they only leave more candidates for the next level.
    """
    hashes = np.empty(len(starts), "<u8")
    segment_size = max(_SEGMENT_WORDS, length)
    segment_starts = np.arange(
        0, len(words) + segment_size, segment_size, dtype=starts.dtype
    )
    for segment_start, (low, high) in zip(
        segment_starts.tolist(),
        pairwise(np.searchsorted(starts, segment_starts)),
        strict=False,
    ):
        word_hashes = _word_hashes(
            words[segment_start : segment_start + segment_size + length]
        )
        hashes[low:high] = _hash_windows_by_doubling(word_hashes, length)[
            starts[low:high] - segment_start
        ]
    return hashes


def _window_digests(words: pa.Array, starts: np.ndarray, length: int) -> np.ndarray:
    """Return each window's truncated SHA-256 as two uint64 values. Long windows hash the digests of their halves."""
    if length > _MAX_DIGESTED_WORDS:
        half = (length + 1) // 2
        half_starts, inverse = np.unique(
            np.column_stack([starts, starts + length - half]), return_inverse=True
        )
        byte_starts = 32 * np.arange(len(starts))
        return _hash_byte_ranges(
            _window_digests(words, half_starts, half)[inverse].tobytes(),
            byte_starts,
            byte_starts + 32,
        )
    byte_offsets = sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)
    (joined_text,) = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words), " "
    )
    return _hash_byte_ranges(
        joined_text.as_buffer().to_pybytes(),
        byte_offsets[starts],
        byte_offsets[starts + length] - 1,
    )


def _hash_byte_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    spans = zip(memoryview(starts), memoryview(ends), strict=True)
    digests = np.fromiter(
        (sha256(data[start:end]).digest() for start, end in spans), "S16", len(starts)
    )
    return digests.view("<u8").reshape(-1, 2)


def _word_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word. Words of up to 16 bytes are read as two uint64 values, which is much faster than a call per word."""
    _, offsets, data = words.buffers()
    byte_offsets = np.frombuffer(offsets, np.int32)[
        words.offset : words.offset + len(words) + 1
    ]
    sizes = np.diff(byte_offsets)
    starts = byte_offsets[:-1] - byte_offsets[0]
    raw = data[byte_offsets[0] : byte_offsets[-1]].to_pybytes() + bytes(16)
    sliding_uint64 = np.ndarray(len(raw) - 7, "<u8", raw, strides=1)
    hashes = sizes.astype(np.uint64)
    for chunk_offset in (0, 8):
        hashes = combine_hashes(
            hashes,
            sliding_uint64[starts + chunk_offset]
            & _LOW_BYTE_MASKS.take(sizes - chunk_offset, mode="clip"),
        )
    hashes[sizes > 16] = xxh64(words.filter(sizes > 16), 0)
    return hashes


def _hash_windows_by_doubling(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of ``length`` words at each position by recursively combining the hashes of its halves."""
    if length == 1:
        return word_hashes
    half = (length + 1) // 2
    half_hashes = _hash_windows_by_doubling(word_hashes, half)
    return combine_hashes(half_hashes, np.roll(half_hashes, half - length))


def _deduplicate_keys(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per distinct composite key, in key order, and each row's zero-based dense rank."""
    order = np.argsort(keys[0])
    changes = [np.diff(key[order]) != 0 for key in keys]
    # The first key almost always determines the order, and sorting by it alone is several times faster.
    if any(
        (secondary_changes & ~changes[0]).any() for secondary_changes in changes[1:]
    ):
        order = np.lexsort(keys[::-1])
        changes = [np.diff(key[order]) != 0 for key in keys]
    is_first = np.r_[True, np.logical_or.reduce(changes)][: len(order)]
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return order[is_first], ranks
