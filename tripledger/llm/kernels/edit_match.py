"""Word-level approximate matching of benchmark items: exact piece lookup followed by bit-parallel verification."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from tripledger.llm.kernels.text import (
    combine_hashes,
    lowercase_code_points,
    group_sums,
    sizes_to_offsets,
)

# Longer pieces are keyed on a prefix of this many words, which matches whenever the whole piece does.
_MAX_KEY_WORDS = 8
_FILTER_BITS = 22
# An n-gram of _TEMPLATE_WORDS words is template text if it occurs more than _MAX_OWN_PLACES times across the items.
_TEMPLATE_WORDS, _MAX_OWN_PLACES = 4, 16
# Template words are ignored when splitting an item, provided each piece still gets this many other words.
_MIN_NON_TEMPLATE_WORDS = 2
# Candidates are processed in chunks of about this many item words.
_CHUNK_WORDS = 2**20
# Scripts written without spaces (Thai, Lao, kana and Han), in which each character counts as a word.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x0EFF),
    (0x3040, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each lowercased alphanumeric run, and each text's offset into the hashes."""
    code_points, offsets = lowercase_code_points(texts)
    is_alnum = np.strings.isalnum(code_points.view("<U1"))
    is_joinable = is_alnum.copy()
    for first, last in _UNSPACED_SCRIPT_RANGES:
        is_joinable[(code_points >= first) & (code_points <= last)] = False
    is_start = is_alnum & ~(is_joinable & np.roll(is_joinable, 1))

    chars = code_points[is_alnum]
    starts = np.flatnonzero(is_start[is_alnum])
    char_positions = np.arange(len(chars)) - np.repeat(
        starts, np.diff(starts, append=len(chars))
    )
    hashes = np.add.reduceat(
        combine_hashes(char_positions.view(np.uint64), chars), starts
    )
    return hashes, np.searchsorted(np.flatnonzero(is_start), offsets)


def index_items(
    items: pa.Table, max_error_rate: float, filter_bits: int = _FILTER_BITS
) -> dict:
    """Index each item as k + 1 pieces, where k is its edit budget, so that any match contains one piece exactly.

    Non-template words are divided evenly among the pieces, since a piece of template text would match thousands of items.
    """
    words, offsets = hash_words(items["text"].combine_chunks())
    sizes = np.diff(offsets)
    max_edits = np.minimum(
        np.floor(np.round(sizes * max_error_rate, 9)).astype(np.int64), sizes - 1
    )
    item_indices, ranks = _expand_counts(max_edits + 1)

    is_eligible = ~_template_word_mask(words)
    is_eligible |= np.repeat(
        group_sums(is_eligible, offsets) < _MIN_NON_TEMPLATE_WORDS * (max_edits + 1),
        sizes,
    )
    n_eligible = group_sums(is_eligible, offsets)
    starts = np.flatnonzero(is_eligible)[
        sizes_to_offsets(n_eligible)[item_indices]
        + ranks * n_eligible[item_indices] // (max_edits[item_indices] + 1)
    ]
    ends = np.minimum(np.append(starts[1:], len(words)), offsets[item_indices + 1])
    piece_offsets = starts - offsets[item_indices]
    lengths = np.minimum(ends - starts, _MAX_KEY_WORDS)

    key_lengths = set(lengths.tolist())
    keys = np.zeros(len(item_indices), np.uint64)
    for length, hashes in _window_hashes(words, key_lengths):
        keys[lengths == length] = hashes[starts[lengths == length]]
    key_filter = np.zeros(2**filter_bits, bool)
    key_filter[keys & (len(key_filter) - 1)] = True
    order = np.argsort(keys)
    piece_data = {
        "keys": keys[order],
        "owners": item_indices[order],
        "places": piece_offsets[order],
        "lengths": lengths[order],
    }
    item_data = {
        "ids": items["item_id"].to_pylist(),
        "words": words,
        "offsets": offsets,
        "budgets": max_edits,
    }
    return (
        piece_data | item_data | {"key_lengths": key_lengths, "may_be_key": key_filter}
    )


def find_items(texts: pa.Array, index: dict) -> Iterator[tuple[int, object, int, int]]:
    """Yield (row index, item id, minimum edit distance, earliest end at that distance) for each item found in a text."""
    words, offsets = hash_words(texts)
    for (row, item), candidates in groupby(
        sorted(set(_find_candidates(words, offsets, index))), itemgetter(0, 1)
    ):
        text, max_edits = words[offsets[row] : offsets[row + 1]], int(
            index["budgets"][item]
        )
        pattern = index["words"][
            index["offsets"][item] : index["offsets"][item + 1]
        ].tolist()
        regions = _merge_ranges(
            (max(start - max_edits, 0), start + len(pattern) + max_edits)
            for _, _, start in candidates
        )
        distance, end = min(
            myers_search(pattern, text[low:high].tolist(), low) for low, high in regions
        )
        if distance <= max_edits:
            yield row, index["ids"][item], distance, end


def to_match_batches(
    documents: pa.RecordBatch, matches: list[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the ``find_items`` results, if any, as one batch with each row index replaced by its document columns."""
    if matches:
        rows, *match_columns = map(list, zip(*matches, strict=True))
        yield pa.record_batch(
            [*documents.take(rows).columns, *match_columns], schema=schema
        )


def piece_keys(
    batches: Iterable[pa.RecordBatch], max_error_rate: float
) -> Iterator[pa.RecordBatch]:
    """Yield batches with the ``key`` and ``length`` of each piece and the ``serial`` of its item."""
    for batch in batches:
        index = index_items(
            pa.Table.from_batches([batch]), max_error_rate, filter_bits=0
        )
        pieces = {"key": index["keys"].view(np.int64), "length": index["lengths"]}
        yield pa.record_batch(
            {"serial": batch["serial"].take(index["owners"]), **pieces}
        )


def find_candidate_keys(
    texts: pa.Array, key_lengths: set[int], bitmap: np.ndarray
) -> pa.Array:
    """Return each text's distinct window hashes that pass ``bitmap``, a uint64 bitset indexed by a hash's low bits."""
    words, offsets = hash_words(texts)
    hits = [np.zeros((0, 2), np.int64)]
    for _, hashes in _window_hashes(words, key_lengths):
        positions = np.flatnonzero(
            bitmap[hashes >> 6 & len(bitmap) - 1] >> (hashes & 63) & 1
        )
        rows = np.searchsorted(offsets, positions, "right") - 1
        hits.append(np.column_stack([rows, hashes[positions].view(np.int64)]))
    rows, keys = np.unique(np.concatenate(hits), axis=0).T
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(texts) + 1)), keys
    )


def myers_search(pattern: Sequence, text: Sequence, origin: int = 0) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, and the earliest end of such a match.

    Each column of the distance matrix is stored as two bit vectors with one bit per row, marking its positive
    and negative vertical deltas (Myers, "A fast bit-vector algorithm for approximate string matching", 1999).
    """
    symbol_masks: dict = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, origin
    for end, symbol in enumerate(text, origin + 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
        best = min(best, (distance, end))
    return best


def _template_word_mask(words: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to an n-gram occurring frequently across the items."""
    ((_, hashes),) = _window_hashes(words, {_TEMPLATE_WORDS})
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    is_template_start = counts[inverse] > _MAX_OWN_PLACES
    return np.logical_or.reduce(
        [np.roll(is_template_start, shift) for shift in range(_TEMPLATE_WORDS)]
    )


def _find_candidates(
    words: np.ndarray, offsets: np.ndarray, index: dict
) -> Iterator[tuple[int, int, int]]:
    """Yield (row index, item index, implied start in the text) for each piece hit that passes a positional word filter.

    In a match with k errors, at most k of the item's words are more than k positions from where the piece hit implies.
    """
    sizes = np.diff(index["offsets"])
    word_index = None
    for _, hashes in _window_hashes(words, index["key_lengths"]):
        positions = np.flatnonzero(
            index["may_be_key"][hashes & (len(index["may_be_key"]) - 1)]
        )
        first, stop = (
            np.searchsorted(index["keys"], hashes[positions], side)
            for side in ("left", "right")
        )
        for hit, rank in _expand_counts_in_chunks(stop - first):
            word_index = (
                np.sort(_pack_hash_and_position(words, np.arange(len(words))))
                if word_index is None
                else word_index
            )
            items = index["owners"][first[hit] + rank]
            starts = positions[hit] - index["places"][first[hit] + rank]
            max_edits, n_missing = index["budgets"][items], np.zeros(
                len(items), np.int64
            )
            for candidate, word_pos in _expand_counts_in_chunks(sizes[items]):
                item_words, expected_pos = (
                    index["words"][index["offsets"][items[candidate]] + word_pos],
                    starts[candidate] + word_pos,
                )
                low, high = (
                    _pack_hash_and_position(
                        item_words, np.maximum(expected_pos + shift, 0)
                    )
                    for shift in (-max_edits[candidate], max_edits[candidate] + 1)
                )
                nearest = word_index.take(np.searchsorted(word_index, low), mode="clip")
                n_missing += np.bincount(
                    candidate[(nearest < low) | (nearest >= high)], minlength=len(items)
                )
            rows = np.searchsorted(offsets, positions[hit], "right") - 1
            yield from map(
                tuple,
                np.column_stack([rows, items, starts - offsets[rows]])[
                    n_missing <= max_edits
                ].tolist(),
            )


def _pack_hash_and_position(words: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return 64-bit keys that sort by the low 32 bits of each word hash, then by position."""
    return words << 32 | positions.astype(np.uint64)


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and the zero-based rank of each repetition."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - sizes_to_offsets(counts)[indices]


def _expand_counts_in_chunks(
    counts: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the output of ``_expand_counts`` in chunks of bounded size."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(counts) // _CHUNK_WORDS)) + 1
    for start, end in pairwise([0, *boundaries, len(counts)]):
        indices, ranks = _expand_counts(counts[start:end])
        if len(indices):
            yield start + indices, ranks


def _window_hashes(
    words: np.ndarray, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    hashes = np.zeros_like(words)
    for shift, length in pairwise(range(max(lengths, default=0) + 1)):
        hashes = combine_hashes(hashes, np.roll(words, -shift))
        if length in lengths:
            yield length, hashes


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for low, high in ranges:
        if merged and low <= merged[-1][1]:
            merged[-1][1] = high
        else:
            merged.append([low, high])
    return merged
