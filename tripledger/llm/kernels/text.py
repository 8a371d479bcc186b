"""Helpers for text batches stored as flat arrays. ``offsets`` holds each text's start index, then the final end index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Kernels that process each distinct word once use large slices of a batch. Kernels that compute several
# values per character use small slices so that their arrays fit in the CPU cache.
LARGE_SLICE_BYTES = 4 * 2**20
SMALL_SLICE_BYTES = 2**18

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


class Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts. Each code is an index into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Split rows into evenly sized slices, each holding one text plus at most about ``slice_bytes`` more bytes."""
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    n_slices = max(1, round(byte_offsets[-1] / slice_bytes))
    boundaries = (
        np.flatnonzero(
            np.diff(byte_offsets[:-1] * n_slices // max(byte_offsets[-1], 1))
        )
        + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in texts.cast(pa.large_binary()).to_pylist()
            ],
            texts.type,
        )
    return texts


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the non-empty words and their offsets."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(parts.values), 0)
    offsets = parts.offsets.to_numpy()
    empty_indices = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
    return parts.values.filter(is_word), offsets - np.searchsorted(
        empty_indices, offsets
    )


def dictionary_encode_tokens(values: pa.Array, offsets: np.ndarray) -> Tokens:
    """Dictionary-encode values as ``Tokens`` so that expensive work runs once per distinct value."""
    encoded = values.dictionary_encode()
    return Tokens(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def lowercase_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the lowercased texts, each padded with a space on both sides."""
    padded = [f" {text} " for text in pc.utf8_lower(sanitize_utf8(texts)).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets(
        np.fromiter(map(len, padded), np.int64, len(padded))
    )


def xxh64(values: pa.Array, seed: int) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's bytes."""
    raw = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, raw, repeat(seed)), np.uint64, len(raw)
    )


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine each ordered pair of unsigned integers into a well-mixed 64-bit hash."""
    mixed = left * _GOLDEN
    mixed += right
    mixed ^= mixed >> 30
    mixed *= _MIX_A
    mixed ^= mixed >> 27
    mixed *= _MIX_B
    return mixed ^ (mixed >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to offsets."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each group, returning zero for empty groups."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each group of values, or of matrix rows, as one binary value."""
    width = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * width),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of ``to_blobs`` back into values and offsets."""
    sizes = pc.binary_length(blobs).to_numpy() // np.dtype(dtype).itemsize
    return np.frombuffer(
        b"".join(blobs.to_numpy(zero_copy_only=False)), dtype
    ), sizes_to_offsets(sizes)
