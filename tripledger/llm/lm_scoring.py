"""Score documents with language models trained on the corpus itself."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.frames import union_all
from tripledger.llm.context_tree import MAX_DEPTH, compute_code_lengths
from tripledger.llm.corpus import DOCUMENT_KEY, select_texts
from tripledger.llm.kernels.tokens import END_WORD, bytes_in_context, words_and_end
from tripledger.llm.token_weights import MAX_BROADCAST_BYTES, TokenizedCorpus
from tripledger.sources.scratch import materialize

DEPTH = 3


def score_documents(
    docs: DataFrame,
    held_out: Column,
    depth: int = DEPTH,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Score all texts with models trained on the rows where ``held_out`` is false or null.

    Both models lowercase ASCII letters and append an end-of-text marker. Long texts are scored in full,
    in a single task. Returns one row per document with:

    - ``doc_id`` and ``held_out``;
    - from context-tree weighting over ``depth`` bytes of context: ``score``, the log10 probability of the
      text, and ``bits_per_byte``, its code length divided by its byte count including the end marker;
    - from a baseline word unigram model with add-one smoothing: ``base_score`` (log10), ``n_tokens``,
      ``n_known`` (tokens seen in training), and the corpus-wide ``train_tokens``.

    A null or empty text is scored on its end marker alone. Duplicate rows each count in training but are output
    once. With no training rows, each byte costs 8 bits. ``max_broadcast_bytes`` only affects the query plan.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must lie between 0 and {MAX_DEPTH}")
    texts = select_texts(docs, held_out.eqNullSafe(True).alias("held_out"))

    word_corpus = TokenizedCorpus(texts, words_and_end, "string")
    word_weights, train_tokens = _unigram_weights(word_corpus.counts())
    byte_corpus = TokenizedCorpus(texts, partial(bytes_in_context, depth=depth), "long")
    byte_weights = materialize(
        compute_code_lengths(byte_corpus.counts(), depth)
    ).withColumn("n_bytes", F.lit(1).cast("long"))

    partial_sums = union_all(
        corpus.partial_sums(weights, max_broadcast_bytes)
        for corpus, weights in (
            (word_corpus, word_weights),
            (byte_corpus, byte_weights),
        )
    )
    n_rows = F.sum("n_ends")
    return (
        partial_sums.groupBy(*DOCUMENT_KEY, "held_out")
        .agg(
            (F.sum("n_tokens") / n_rows).cast("long").alias("n_tokens"),
            (F.sum("n_known") / n_rows).cast("long").alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (F.sum("base_score") / n_rows).alias("base_score"),
            (-math.log10(2) * F.sum("bits") / n_rows).alias("score"),
            (F.sum("bits") / F.sum("n_bytes")).alias("bits_per_byte"),
        )
        .drop("text_hash")
    )


def _unigram_weights(counts: DataFrame) -> tuple[DataFrame, int]:
    """Return each word's contribution to the document metrics, and the total number of training tokens."""
    is_known = F.col("n_train") > 0
    n_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("n_train"), F.lit(0)), F.count_if(is_known)
    ).first()
    weights = counts.select(
        "token",
        "n_all",
        F.lit(1).cast("long").alias("n_tokens"),
        is_known.cast("long").alias("n_known"),
        (F.col("token") == END_WORD).cast("long").alias("n_ends"),
        F.log10((F.col("n_train") + 1) / (n_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
    )
    return weights, n_tokens
