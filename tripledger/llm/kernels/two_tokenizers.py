"""Encode the same texts with a byte-level tokenizer (A) and a SentencePiece tokenizer (B).

Tokenization is by far the slowest step of alignment. Most tokenizers never merge a word with the whitespace,
period or comma that follows it, so texts are split into *segments* at those boundaries and each distinct
segment is encoded once. Tokenizer pairs for which this would change any ID fall back to encoding whole texts.
"""

from __future__ import annotations

from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripledger.llm.kernels.text import (
    dictionary_encode_tokens,
    from_blobs,
    sizes_to_offsets,
    to_blobs,
)

_SEGMENTS_PER_CALL = 256
_MAX_CACHE_BYTES = 48 * 2**20
_PROBE_TEXT = "  One word,  then\tANOTHER's 12.5...\n\nÉté, à \u00a0 слово.\r\n \u2003 中文 x.,y \n"


def _build_suffix_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables keyed by a text's last two bytes: definitely ends in a letter, and in non-whitespace."""
    is_letter = np.zeros((256, 256), bool)
    is_non_space = np.ones((256, 256), bool)
    for character in map(chr, range(0x3001)):
        suffix = (slice(None), *character.encode())[-2:]
        is_letter[suffix] |= character.isalpha() and ord(character) < 0x500
        is_non_space[suffix] &= not character.isspace() and character != "▁"
    return is_letter, is_non_space


_ENDS_IN_LETTER, _ENDS_VISIBLY = _build_suffix_tables()


class TokenizerPair(NamedTuple):
    """Two tokenizers and their lookup tables from token ID to bytes."""

    a: Tokenizer
    b: SentencePieceProcessor
    # B with its dummy prefix (leading space) disabled; None if the pair must encode whole texts.
    bare_b: SentencePieceProcessor | None
    a_bytes: pa.Array
    b_bytes: pa.Array
    # Size-limited cache of previously encoded segments and their token IDs.
    remembered: list[pa.Table]

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the token IDs from A and from B. Each text must start with a space."""
        return self._whole(texts) if self.bare_b is None else self._by_segment(texts)

    def can_go_by_segment(self) -> bool:
        """Check that no token spans a segment boundary and that segment and whole-text IDs match on the probe texts."""
        tokens = pa.concat_arrays([self.a_bytes, self.b_bytes])
        tokens = tokens.filter(pc.greater(pc.binary_length(tokens), 0))
        added_tokens = (
            token.content for token in self.a.get_added_tokens_decoder().values()
        )
        probes = pa.array(
            [_PROBE_TEXT, *(f" a {token} b{token}." for token in added_tokens)]
        )
        return len(_split_segments(tokens)[0]) == len(tokens) and self._by_segment(
            probes
        ) == self._whole(probes)

    def _whole(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        self.a.encode_special_tokens = True
        strings = texts.to_pylist()
        a_ids = [self.a.encode(text, add_special_tokens=False).ids for text in strings]
        return _to_id_list_array(a_ids), _to_id_list_array(
            [self.b.encode(text[1:]) for text in strings]
        )

    def _by_segment(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        distinct_segments, codes, offsets = dictionary_encode_tokens(
            *_split_segments(texts)
        )
        cache_hits = [
            table.filter(pc.is_in(table["segment"], distinct_segments))
            for table in self.remembered
        ]
        cached_segments = pa.chunked_array(
            [chunk for table in cache_hits for chunk in table["segment"].chunks],
            pa.binary(),
        )
        new_entries = self._encode_segments(
            distinct_segments.filter(
                pc.invert(pc.is_in(distinct_segments, cached_segments))
            )
        )
        if (
            sum(table.nbytes for table in (*self.remembered, new_entries))
            <= _MAX_CACHE_BYTES
        ):
            self.remembered[:] = [pa.concat_tables([*self.remembered, new_entries])]

        table = pa.concat_tables([*cache_hits, new_entries]).combine_chunks()
        row_idx = pc.index_in(distinct_segments, table["segment"]).to_numpy()[codes]
        ids_by_side = (table[side].combine_chunks().take(row_idx) for side in "ab")
        return tuple(
            pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)
            for ids in ids_by_side
        )

    def _encode_segments(self, segments: pa.Array) -> pa.Table:
        self.a.encode_special_tokens = True
        strings = segments.cast(pa.string()).to_pylist()
        ids = []
        sizes = [np.zeros(0, np.int64)]
        for start in range(0, len(strings), _SEGMENTS_PER_CALL):
            batch = strings[start : start + _SEGMENTS_PER_CALL]
            encoding = self.a.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            sizes.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        a_ids = pa.ListArray.from_arrays(
            sizes_to_offsets(np.concatenate(sizes)).astype(np.int32),
            np.array(ids, np.int32),
        )
        b_ids = _to_id_list_array(
            self.bare_b.encode(strings, num_threads=1) if strings else []
        )
        return pa.table({"segment": segments, "a": a_ids, "b": b_ids})


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-empty texts into segments, returning the segments and per-text offsets."""
    data, text_offsets = from_blobs(texts.cast(pa.binary()), np.uint8)
    is_space = (data == ord(" ")) | (data == ord("\n"))
    delimiter_idx = np.flatnonzero(is_space | (data == ord(".")) | (data == ord(",")))
    suffix = (
        data[np.maximum(delimiter_idx - 2, 0)],
        data[np.maximum(delimiter_idx - 1, 0)],
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[delimiter_idx] = np.where(
        is_space[delimiter_idx], _ENDS_VISIBLY[suffix], _ENDS_IN_LETTER[suffix]
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_blobs(data, boundaries), np.searchsorted(boundaries, text_offsets)


def _to_id_list_array(id_lists: list[list[int]]) -> pa.ListArray:
    offsets = sizes_to_offsets(np.fromiter(map(len, id_lists), np.int64, len(id_lists)))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.fromiter(chain.from_iterable(id_lists), np.int32)
    )
