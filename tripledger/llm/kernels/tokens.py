"""Tokenize text into words or bytes with context, and aggregate token counts and weights for language models."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripledger.llm.kernels.text import (
    LARGE_SLICE_BYTES,
    Tokens,
    dictionary_encode_tokens,
    from_blobs,
    group_sums,
    sizes_to_offsets,
    iter_slices,
    split_words,
)

Tokenize = Callable[[pa.Array], Tokens]

# End-of-text markers: words are never empty, and 0xFF never occurs in UTF-8. END_BYTE also pads the initial contexts.
END_WORD = ""
END_BYTE = 0xFF


def words_and_end(texts: pa.Array) -> Tokens:
    """Tokenize each text into ASCII-lowercased words, followed by ``END_WORD``."""
    vocab, codes, offsets = dictionary_encode_tokens(
        *split_words(pc.ascii_lower(texts))
    )
    vocab_with_end = pa.concat_arrays([vocab, pa.array([END_WORD], vocab.type)])
    return Tokens(
        vocab_with_end,
        np.insert(codes, offsets[1:], len(vocab)),
        offsets + np.arange(len(offsets)),
    )


def bytes_in_context(texts: pa.Array, depth: int) -> Tokens:
    """Tokenize each text into ASCII-lowercased bytes, followed by ``END_BYTE``.

    Each token is a packed integer: the lowest byte is the current byte, and the next ``depth`` bytes
    are the preceding context, most recent first.
    """
    data, offsets = from_blobs(pc.ascii_lower(texts).cast(pa.large_binary()), "u1")
    data = np.insert(data, offsets[1:], END_BYTE)
    offsets = offsets + np.arange(len(offsets))
    tokens = np.zeros((len(data), 8), np.uint8)
    for lag in range(depth + 1):
        tokens[:, lag] = data
        data = np.roll(data, 1)
        data[offsets[:-1]] = END_BYTE
    return dictionary_encode_tokens(pa.array(tokens.view("<i8").ravel()), offsets)


def count_tokens(
    batches: Iterator[pa.RecordBatch], tokenize: Tokenize
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per ``token``: ``n_train`` excludes ``held_out`` rows, and ``n_all`` covers all rows."""
    for rows in _slice_batches(batches):
        vocab, codes, offsets = tokenize(rows["text"])
        is_held_out = np.repeat(
            rows["held_out"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        n_all = np.bincount(codes, minlength=len(vocab))
        n_train = n_all - np.bincount(codes[is_held_out], minlength=len(vocab))
        yield pa.record_batch({"token": vocab, "n_train": n_train, "n_all": n_all})


def sum_token_weights(
    batches: Iterator[pa.RecordBatch], tokenize: Tokenize, frequent_weights: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with the summed weights of its frequent tokens and a ``rare`` list of the remaining tokens."""
    frequent_tokens = frequent_weights["token"].combine_chunks()
    weights = {
        name: np.append(frequent_weights[name].to_numpy(), 0)
        for name in frequent_weights.column_names[1:]
    }
    for rows in _slice_batches(batches):
        vocab, codes, offsets = tokenize(rows["text"])
        vocab_idx = (
            pc.index_in(frequent_tokens, value_set=vocab)
            .fill_null(len(vocab))
            .to_numpy()
        )
        weight_idx = np.full(len(vocab) + 1, len(frequent_tokens))
        weight_idx[vocab_idx] = np.arange(len(frequent_tokens))
        is_rare = (weight_idx == len(frequent_tokens))[codes]
        result = rows.drop_columns("text")
        for name, values in weights.items():
            result = result.append_column(
                name, pa.array(group_sums(values[weight_idx][codes], offsets))
            )
        rare_tokens = pa.ListArray.from_arrays(
            sizes_to_offsets(group_sums(is_rare, offsets)), vocab.take(codes[is_rare])
        )
        yield result.append_column("rare", rare_tokens)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], LARGE_SLICE_BYTES)
    )
