"""Tokenization helpers for the operators that produce training data."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tripledger.llm.kernels.encoding import Encoder
from tripledger.llm.kernels.text import LARGE_SLICE_BYTES, iter_slices

Batches = Iterator[pa.RecordBatch]


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` file with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def load_encoder(tokenizer_path: str, end_id: int) -> Encoder:
    """Load an encoder that appends ``end_id`` to every text. Ids are uint16 if they all fit, otherwise uint32."""
    tokenizer = load_tokenizer(tokenizer_path)
    id_dtype = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
    return Encoder(tokenizer, end_id, id_dtype, remembered={})


def make_tokenize_step(
    spark: SparkSession, encoder: Encoder
) -> Callable[[Batches], Batches]:
    """Return a ``mapInArrow`` function that drops ``text`` and appends its token ids as the ``ids`` column."""
    encode = Encoder.by_word if encoder.can_go_by_word() else Encoder.whole
    # Workers reuse their copy of a broadcast across tasks, which preserves the encoder's word cache.
    broadcast_encoder = spark.sparkContext.broadcast(tuple(encoder))

    def tokenize(batches: Batches) -> Batches:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], LARGE_SLICE_BYTES)
        ):
            yield chunk.drop_columns("text").append_column(
                "ids", encode(Encoder(*broadcast_encoder.value), chunk["text"])
            )

    return tokenize
