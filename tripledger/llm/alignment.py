"""Align two tokenizations of a corpus, as needed to distill a model into one with a different vocabulary.

A *group* ends wherever a token of A and a token of B end at the same byte offset. Every token of A is *linked*
to every token of B in its group. The number of documents linking each pair of IDs shows which token of
B is the best substitute for a token of A, and how well that mapping fits each document.

Texts are tokenized and grouped map-side. Only pair counts are shuffled.
"""

from __future__ import annotations

from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripledger.llm.corpus import select_texts
from tripledger.llm.kernels.token_groups import (
    ID_BITS,
    TOKEN_COLUMNS,
    align_batches,
    count_documents,
    score_links,
)
from tripledger.llm.kernels.two_tokenizers import TokenizerPair
from tripledger.llm.tokenizing import load_tokenizer
from tripledger.sources.scratch import materialize

# Each broadcast pair takes 17 bytes.
MAX_BROADCAST_PAIRS = 2**21

_METRICS_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long"
_ALIGNMENT_SCHEMA = ", ".join(
    [_METRICS_SCHEMA, *(f"{name} binary" for name in TOKEN_COLUMNS)]
)
_SCORE_SCHEMA = (
    "n_best long, count_sum long, others array<struct<pair: long, n_links: long>>"
)
# A byte-level vocabulary maps these bytes to the same code point, and all other bytes to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Serialized protobuf ``normalizer_spec { add_dummy_prefix: false }``. Appending it to a model overrides that setting.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"


def load_tokenizers(byte_level_path: str, sentencepiece_path: str) -> TokenizerPair:
    """Load A from a byte-level ``tokenizers`` file and B from a SentencePiece model. Only the driver reads the files."""
    a = load_tokenizer(byte_level_path)
    b = SentencePieceProcessor(model_file=sentencepiece_path)
    b_no_prefix = SentencePieceProcessor(
        model_proto=b.serialized_model_proto() + _NO_LEADING_SPACE
    )
    tokenizers = TokenizerPair(
        a,
        b,
        b_no_prefix,
        _byte_level_vocab_bytes(a),
        _sentencepiece_vocab_bytes(b),
        remembered=[],
    )
    if max(len(tokenizers.a_bytes), len(tokenizers.b_bytes)) > 2**ID_BITS:
        raise ValueError(f"a vocabulary may have at most {2**ID_BITS} ids")
    return (
        tokenizers
        if tokenizers.can_go_by_segment()
        else tokenizers._replace(bare_b=None)
    )


def align_documents(
    docs: DataFrame, tokenizers: TokenizerPair, as_text: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, its counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, and its tokens.

    Both tokenizers encode the text with a leading space, treating special tokens as plain text. ``a_ids`` and
    ``b_ids`` are little-endian, two bytes per ID if both vocabularies fit and four otherwise. ``a_closes`` and
    ``b_closes`` hold one byte per token, 1 for the last in its group. ``as_text`` adds ``groups``: ``a1,a2|b1;a3|b2``.

    A text that is null, empty or does not round-trip through both tokenizers has no tokens. Duplicate rows
    and rows that share an ID are aligned separately. A long text needs about 150 times its size in memory.
    Other columns are ignored, and empty input returns no rows.
    """
    # Workers reuse a broadcast value across tasks, which also preserves its segment cache.
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast(tuple(tokenizers))
    texts_df = select_texts(docs).select("doc_id", "text")
    schema = _ALIGNMENT_SCHEMA + (", groups string" if as_text else "")
    return texts_df.mapInArrow(
        lambda batches: align_batches(
            batches, TokenizerPair(*tokenizers_bc.value), as_text
        ),
        schema,
    )


def count_pairs(alignments: DataFrame) -> DataFrame:
    """Return a materialized table of linked ``a_id`` and ``b_id`` pairs with ``n_docs``, the number of rows linking them.

    ``is_best`` flags the pair with the highest count for each ``a_id``, including ties.
    """
    partial_counts = alignments.select(*TOKEN_COLUMNS).mapInArrow(
        count_documents, "pair long, n_docs long"
    )
    pair_counts = partial_counts.groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
    id_cols = F.shiftright("pair", ID_BITS).alias("a_id"), (
        F.col("pair") % 2**ID_BITS
    ).alias("b_id")
    # Window partitions are bounded: each ID of A has at most one row per ID of B.
    is_best = F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a_id"))
    return materialize(
        pair_counts.select(*id_cols, "n_docs").withColumn("is_best", is_best)
    )


def score_alignments(
    alignments: DataFrame, pairs: DataFrame, max_broadcast: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace the token columns with ``n_best``, the number of ``is_best`` links, and ``count_sum``, all links' total ``n_docs``.

    Up to ``max_broadcast`` of the most frequent pairs are broadcast. The remaining pairs, none of which can be a
    hot key, are joined. A link whose pair is not in ``pairs`` contributes nothing.
    """
    keyed_pairs = pairs.select(
        (F.shiftleft("a_id", ID_BITS) + F.col("b_id")).alias("pair"),
        "n_docs",
        "is_best",
    )
    min_broadcast_count = _broadcast_count_threshold(pairs, max_broadcast)
    is_frequent = F.col("n_docs") >= min_broadcast_count
    pairs_bc = pairs.sparkSession.sparkContext.broadcast(
        keyed_pairs.where(is_frequent).toArrow().sort_by("pair")
    )
    base_df = alignments.drop(*TOKEN_COLUMNS)
    scored_df = alignments.mapInArrow(
        lambda batches: score_links(batches, pairs_bc.value),
        f"{base_df.schema.toDDL()}, {_SCORE_SCHEMA}",
    )
    if min_broadcast_count == 1:
        return scored_df.drop("others")

    scored_df = materialize(
        scored_df.withColumn("row", F.monotonically_increasing_id())
    )
    score_terms = {
        "n_best": F.col("is_best").cast("long"),
        "count_sum": F.col("n_docs"),
    }
    rare_sums = (
        scored_df.select("row", F.inline("others"))
        .join(keyed_pairs.where(~is_frequent), "pair")
        .groupBy("row")
        .agg(
            *(
                F.sum(term * F.col("n_links")).alias(f"rare_{name}")
                for name, term in score_terms.items()
            )
        )
    )
    totals = (
        (F.col(name) + F.zeroifnull(f"rare_{name}")).alias(name) for name in score_terms
    )
    return (
        scored_df.drop("others")
        .join(rare_sums, "row", "left")
        .select(*base_df.columns, *totals)
    )


def _broadcast_count_threshold(pairs: DataFrame, max_pairs: int) -> int:
    """Return the smallest power of two such that at most ``max_pairs`` pairs have ``n_docs`` at or above it."""
    histogram = dict(pairs.groupBy(F.length(F.bin("n_docs")) - 1).count().collect())
    return next(
        2**min_power
        for min_power in count()
        if sum(n for power, n in histogram.items() if power >= min_power) <= max_pairs
    )


def _byte_level_vocab_bytes(tokenizer: Tokenizer) -> pa.Array:
    non_printable_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    byte_decoder = {
        256 + offset: byte for offset, byte in enumerate(non_printable_bytes)
    }
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    bytes_by_id = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in vocab.items()
    }
    bytes_by_id |= {
        token_id: token.content.encode()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        pa.binary(),
    )


def _sentencepiece_vocab_bytes(processor: SentencePieceProcessor) -> pa.Array:
    def token_to_bytes(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    return pa.array(map(token_to_bytes, range(processor.get_piece_size())), pa.binary())
