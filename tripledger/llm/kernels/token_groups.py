"""Align two tokenizations of the same bytes into groups by pointer jumping, and count the linked token ID pairs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripledger.llm.kernels.text import (
    LARGE_SLICE_BYTES,
    SMALL_SLICE_BYTES,
    from_blobs,
    group_sums,
    sizes_to_offsets,
    sanitize_utf8,
    iter_slices,
    to_blobs,
)
from tripledger.llm.kernels.two_tokenizers import TokenizerPair

# A pair is packed as (a_id << ID_BITS) + b_id. The row index within a slice fits in the rest of a 63-bit key.
ID_BITS = 21
_ROW_BITS = 63 - 2 * ID_BITS
TOKEN_COLUMNS = ("a_ids", "a_closes", "b_ids", "b_closes")
# If a group has more links than this, IDs are deduplicated within each group before pairing.
_MAX_LISTED_LINKS = 4096
_MAX_PENDING_PAIRS = 2**21


class TokenizedSide(NamedTuple):
    """One tokenizer's output for a batch of texts: token IDs, an end-of-group mask (``closes``) and text offsets."""

    ids: np.ndarray
    closes: np.ndarray
    offsets: np.ndarray

    def group_sizes(self) -> np.ndarray:
        return np.diff(np.flatnonzero(self.closes), prepend=-1)


class LinkCounts(NamedTuple):
    """Link counts per distinct (``pair``, ``row``), sorted by pair and then by row."""

    pair: np.ndarray
    row: np.ndarray
    n_links: np.ndarray


def find_group_terminals(
    a_lengths: np.ndarray, b_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the last A token in each A and B token's group. Both sides must cover the same bytes.

    Each token points to the rightmost overlapping token on the other side, which ends no earlier than it does.
    Two tokens that end at the same byte would form a cycle, so the A token points to itself instead. Pointer
    jumping then doubles the distance covered on each iteration until the pointers converge.
    """
    a_nodes, b_nodes = np.split(
        np.arange(len(a_lengths) + len(b_lengths), dtype=np.int32), [len(a_lengths)]
    )
    a_last_byte, b_last_byte = (
        np.cumsum(lengths, dtype=np.int32) - 1 for lengths in (a_lengths, b_lengths)
    )
    successor = np.concatenate(
        [b_nodes.repeat(b_lengths)[a_last_byte], a_nodes.repeat(a_lengths)[b_last_byte]]
    )
    successor[: len(a_nodes)] = np.where(
        successor[successor[a_nodes]] == a_nodes, a_nodes, successor[a_nodes]
    )
    while not np.array_equal(next_successor := successor.take(successor), successor):
        successor = next_successor
    return successor[: len(a_nodes)], successor[len(a_nodes) :]


def align_batches(
    batches: Iterable[pa.RecordBatch], tokenizers: TokenizerPair, as_text: bool
) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column with its token alignment columns."""
    id_type = (
        "<u2"
        if max(len(tokenizers.a_bytes), len(tokenizers.b_bytes)) <= 2**16
        else "<u4"
    )
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], LARGE_SLICE_BYTES)
    ):
        texts = pc.binary_join_element_wise(
            "", sanitize_utf8(rows["text"]).cast(pa.string()), " "
        )
        a_ids, b_ids = tokenizers.encode(texts)
        for row_slice in iter_slices(texts, SMALL_SLICE_BYTES):
            a, b = _group_tokens(
                texts[row_slice], a_ids[row_slice], b_ids[row_slice], tokenizers
            )
            n_groups = group_sums(a.closes, a.offsets)
            columns = {
                "doc_id": rows["doc_id"][row_slice],
                "n_a": np.diff(a.offsets),
                "n_b": np.diff(b.offsets),
                "n_groups": n_groups,
                "n_links": group_sums(
                    a.group_sizes() * b.group_sizes(), sizes_to_offsets(n_groups)
                ),
            }
            blobs = (
                to_blobs(values, side.offsets)
                for side in (a, b)
                for values in (side.ids.astype(id_type), side.closes)
            )
            columns |= dict(zip(TOKEN_COLUMNS, blobs, strict=True))
            yield pa.record_batch(
                columns | ({"groups": _format_alignment(a, b)} if as_text else {})
            )


def count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts (``n_docs``) of the alignments that link each ``pair``. A pair may appear more than once."""
    pending, n_pending = [], 0
    for rows in _slice_batches(batches):
        pairs, counts = _run_length_encode(_count_links(rows).pair)
        pending.append(pa.table({"pair": pairs, "n_docs": counts}))
        n_pending += len(pairs)
        if n_pending > _MAX_PENDING_PAIRS:
            yield from _merge_partial_counts(pending)
            pending, n_pending = [], 0
    if pending:
        yield from _merge_partial_counts(pending)


def score_links(
    batches: Iterable[pa.RecordBatch], known_pairs: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Replace ``TOKEN_COLUMNS`` with sums over the links found in ``known_pairs`` and a list of the unmatched links."""
    # Append a sentinel entry that all unmatched pairs map to.
    pairs, n_docs, is_best = (
        np.append(known_pairs[name].to_numpy(), 0)
        for name in ("pair", "n_docs", "is_best")
    )
    for rows in _slice_batches(batches):
        links = _count_links(rows)
        distinct_pairs, n_rows = _run_length_encode(links.pair)
        lookup_idx = np.searchsorted(pairs[:-1], distinct_pairs)
        lookup_idx = np.where(
            pairs[lookup_idx] == distinct_pairs, lookup_idx, len(known_pairs)
        ).repeat(n_rows)
        scored = rows.drop_columns(TOKEN_COLUMNS)
        for name, values in (("n_best", is_best), ("count_sum", n_docs)):
            sums = np.zeros(len(rows), np.int64)
            np.add.at(sums, links.row, values[lookup_idx] * links.n_links)
            scored = scored.append_column(name, pa.array(sums))

        unmatched_idx = np.flatnonzero(lookup_idx == len(known_pairs))
        unmatched_idx = unmatched_idx[
            np.argsort(links.row[unmatched_idx], kind="stable")
        ]
        unmatched = pa.StructArray.from_arrays(
            [links.pair[unmatched_idx], links.n_links[unmatched_idx]],
            ["pair", "n_links"],
        )
        offsets = np.searchsorted(
            links.row[unmatched_idx], np.arange(len(rows) + 1)
        ).astype(np.int32)
        yield scored.append_column(
            "others", pa.ListArray.from_arrays(offsets, unmatched)
        )


def _group_tokens(
    texts: pa.Array, a_ids: pa.ListArray, b_ids: pa.ListArray, tokenizers: TokenizerPair
) -> list[TokenizedSide]:
    """Group both sides' tokens. Texts that are a single space or do not round-trip on both sides get no tokens."""
    sides = (a_ids, tokenizers.a_bytes), (b_ids, tokenizers.b_bytes)
    is_valid = pc.binary_length(texts).to_numpy() > 1
    for id_lists, token_bytes in sides:
        offsets = sizes_to_offsets(id_lists.value_lengths().to_numpy())
        decoded = _concat_groups(token_bytes.take(id_lists.flatten()), offsets)
        is_valid &= pc.equal(decoded, texts.cast(pa.binary())).to_numpy(
            zero_copy_only=False
        )

    valid_ids = [
        id_lists.filter(is_valid).flatten().to_numpy() for id_lists, _ in sides
    ]
    labels = find_group_terminals(
        *(
            pc.binary_length(side[1]).to_numpy()[ids]
            for side, ids in zip(sides, valid_ids, strict=True)
        )
    )
    return [
        TokenizedSide(
            ids,
            np.diff(label, append=-1) != 0,
            sizes_to_offsets(id_lists.value_lengths().to_numpy() * is_valid),
        )
        for ids, label, (id_lists, _) in zip(valid_ids, labels, sides, strict=True)
    ]


def _format_alignment(a: TokenizedSide, b: TokenizedSide) -> pa.Array:
    """Format each text's groups as ``a1,a2|b1;a3|b2,b3``."""
    separators = pa.array([",", "|", ";", ""])
    is_a = np.tile([True, False], a.closes.sum()).repeat(
        np.column_stack([a.group_sizes(), b.group_sizes()]).ravel()
    )
    codes = np.empty(len(is_a), np.int32)
    offsets = a.offsets + b.offsets
    codes[is_a], codes[~is_a] = 4 * a.ids + a.closes, 4 * b.ids + 2 * b.closes
    codes[offsets[offsets > 0] - 1] |= 3
    encoded = pa.array(codes).dictionary_encode()
    ids, separator_idx = np.divmod(encoded.dictionary.to_numpy(), 4)
    formatted_ids = pc.binary_join_element_wise(
        pa.array(ids).cast(pa.string()), separators.take(separator_idx), ""
    )
    return _concat_groups(formatted_ids.take(encoded.indices), offsets)


def _concat_groups(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each group of strings without copying the data buffer."""
    _, offsets_buffer, data = parts.buffers()
    return pa.Array.from_buffers(
        parts.type,
        len(offsets) - 1,
        [None, pa.py_buffer(np.frombuffer(offsets_buffer, np.int32)[offsets]), data],
    )


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["a_closes"], SMALL_SLICE_BYTES)
    )


def _decode_side(rows: pa.RecordBatch, side: str) -> TokenizedSide:
    (closes, offsets), (raw, _) = from_blobs(rows[f"{side}_closes"], bool), from_blobs(
        rows[f"{side}_ids"], np.uint8
    )
    return TokenizedSide(
        raw.view(f"<u{len(raw) // len(closes)}" if len(closes) else "<u2").astype(
            np.int64
        ),
        closes,
        offsets,
    )


def _count_links(rows: pa.RecordBatch) -> LinkCounts:
    a = _decode_side(rows, "a")
    b = _decode_side(rows, "b")
    a_ids = a.ids
    a_sizes = a.group_sizes()
    b_ids = b.ids
    b_sizes = b.group_sizes()
    has_large_group = np.any(a_sizes * b_sizes > _MAX_LISTED_LINKS)
    if has_large_group:
        (a_ids, a_sizes, a_counts), (b_ids, b_sizes, b_counts) = (
            _count_distinct_per_group(a_ids, a_sizes),
            _count_distinct_per_group(b_ids, b_sizes),
        )

    row_idx = (
        np.arange(len(rows)).repeat(group_sums(a.closes, a.offsets)).repeat(a_sizes)
    )
    fanout = b_sizes.repeat(a_sizes)
    link_offsets = sizes_to_offsets(fanout)
    b_idx = (sizes_to_offsets(b_sizes)[:-1].repeat(a_sizes) - link_offsets[:-1]).repeat(
        fanout
    ) + np.arange(link_offsets[-1])
    keys = (a_ids << ID_BITS + _ROW_BITS | row_idx).repeat(fanout) | (
        b_ids << _ROW_BITS
    )[b_idx]
    if has_large_group:
        order = np.argsort(keys)
        keys, run_lengths = _run_length_encode(keys[order])
        n_links = group_sums(
            (a_counts.repeat(fanout) * b_counts[b_idx])[order],
            sizes_to_offsets(run_lengths),
        )
    else:
        keys, n_links = _run_length_encode(np.sort(keys))
    return LinkCounts(keys >> _ROW_BITS, keys & (1 << _ROW_BITS) - 1, n_links)


def _count_distinct_per_group(
    ids: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's distinct IDs, the distinct count per group, and each ID's frequency in its group."""
    keys, counts = _run_length_encode(
        np.sort(np.arange(len(sizes)).repeat(sizes) << ID_BITS | ids)
    )
    return keys & (1 << ID_BITS) - 1, np.bincount(keys >> ID_BITS), counts


def _run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def _merge_partial_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
    sums = (
        pa.concat_tables(tables)
        .group_by("pair", use_threads=False)
        .aggregate([("n_docs", "sum")])
    )
    return sums.rename_columns({"n_docs_sum": "n_docs"}).to_batches(2**16)
