"""Encoding of texts to token ids with a pretrained tokenizer.

Some byte-level tokenizers drop whitespace, ignore case, and split words at periods and commas. For
those, each distinct word is encoded only once, and the bytes of *plain* words (only common Latin and
Cyrillic letters) are passed directly to the tokenizer's model. All other tokenizers encode whole texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tripledger.llm.kernels.text import (
    dictionary_encode_tokens,
    sizes_to_offsets,
    sanitize_utf8,
    split_words,
    to_blobs,
)

_WORDS_PER_CALL = 256
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 32
# Latin and Cyrillic letters whose lowercase form is a single character.
_PLAIN_LETTERS = "".join(
    char
    for char in map(chr, (*range(0x180), *range(0x400, 0x460)))
    if char.isalpha() and len(char.lower()) == 1
)
_PROBE_TEXT = (
    f"  One word,\tthen  ANOTHER's 12.\r\n\x0b\x0cÉté... {_PLAIN_LETTERS}.,\n, End."
)


class Encoder(NamedTuple):
    """Encodes each text as its token ids followed by ``end_id``, packed into one binary value of ``id_type`` integers."""

    tokenizer: Tokenizer
    end_id: int
    id_type: str
    # Size-limited cache of token ids, keyed by word.
    remembered: dict[str, bytes]

    def whole(self, texts: pa.Array) -> pa.Array:
        """Encode each text with a single tokenizer call."""
        ids_per_text = (
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in sanitize_utf8(texts).to_pylist()
        )
        return pa.array(
            [
                np.array([*ids, self.end_id], self.id_type).tobytes()
                for ids in ids_per_text
            ],
            pa.binary(),
        )

    def by_word(self, texts: pa.Array) -> pa.Array:
        """Encode each text by concatenating the token ids of its words."""
        words, codes, offsets = dictionary_encode_tokens(
            *split_words(sanitize_utf8(texts).cast(pa.string()))
        )
        suffixes = pc.utf8_ltrim(words, _PLAIN_LETTERS)
        is_plain = pc.equal(pc.ascii_ltrim(suffixes, ".,"), "")
        prefix_ids = self._recalled(
            pc.if_else(is_plain, pc.utf8_lower(pc.ascii_rtrim(words, ".,")), words)
        )
        word_ids = pc.binary_join_element_wise(
            prefix_ids, self._recalled(pc.if_else(is_plain, suffixes, "")), b""
        )

        ids_with_end = pa.concat_arrays(
            [word_ids, pa.array([np.array(self.end_id, self.id_type).tobytes()])]
        )
        _, offsets_buffer, data = ids_with_end.take(
            np.insert(codes, offsets[1:], len(words))
        ).buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int32)[
            offsets + np.arange(len(offsets))
        ]
        return pa.Array.from_buffers(
            pa.binary(), len(texts), [None, pa.py_buffer(text_offsets), data]
        )

    def can_go_by_word(self) -> bool:
        """Return whether ``by_word`` matches ``whole`` on probe texts that cover all of its assumptions."""
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        probes = pa.array(
            [_PROBE_TEXT, *(f"a {token} b{token}." for token in added_tokens)]
        )
        return self.by_word(probes).equals(self.whole(probes))

    def _recalled(self, word_parts: pa.Array) -> pa.Array:
        """Return the token ids of each word part, encoding only cache misses."""
        dict_encoded = word_parts.dictionary_encode()
        words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self.remembered.get, words), object, len(words))
        is_miss = np.equal(ids, None)
        is_plain = (
            pc.binary_length(
                pc.utf8_ltrim(dict_encoded.dictionary, _PLAIN_LETTERS)
            ).to_numpy()
            == 0
        )
        plain_tokenizer = Tokenizer(self.tokenizer.model)
        plain_tokenizer.pre_tokenizer = ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        for mask, tokenizer in (
            (is_miss & is_plain, plain_tokenizer),
            (is_miss & ~is_plain, self.tokenizer),
        ):
            ids[mask] = self._encode_words(words[mask], tokenizer).to_numpy(
                zero_copy_only=False
            )

        is_short = (
            pc.binary_length(dict_encoded.dictionary).to_numpy()
            <= _MAX_CACHED_WORD_LENGTH
        )
        to_cache = np.flatnonzero(is_miss & is_short)[
            : _MAX_CACHED_WORDS - len(self.remembered)
        ]
        self.remembered.update(zip(words[to_cache], ids[to_cache], strict=True))
        return pa.array(ids, pa.binary()).take(dict_encoded.indices)

    def _encode_words(self, words: np.ndarray, tokenizer: Tokenizer) -> pa.Array:
        ids = [np.zeros(0, self.id_type)]
        sizes = [np.zeros(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].tolist()
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, self.id_type))
            sizes.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return to_blobs(np.concatenate(ids), sizes_to_offsets(np.concatenate(sizes)))
