"""Corpus-wide token counts and per-document sums of token weights.

The token table grows with the corpus and stays distributed. Its most frequent entries, up to a
fixed byte limit, are broadcast and summed map-side. This covers nearly all occurrences, including
every hot key. The remaining occurrences are handled by a join, so no token is dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.corpus import DOCUMENT_KEY
from tripledger.llm.kernels.tokens import Tokenize, count_tokens, sum_token_weights
from tripledger.sources.scratch import materialize

MAX_BROADCAST_BYTES = 16 * 2**20


@dataclass(frozen=True)
class TokenizedCorpus:
    """A DataFrame of ``DOCUMENT_KEY``, ``held_out`` and ``text``, with its tokenize function and token SQL type."""

    texts: DataFrame
    tokenize: Tokenize
    token_type: str

    def counts(self) -> DataFrame:
        """Return materialized counts per ``token``: ``n_train`` excludes held-out rows and ``n_all`` includes them."""
        tokenize = self.tokenize
        partial_counts = self.texts.select("held_out", "text").mapInArrow(
            lambda batches: count_tokens(batches, tokenize),
            f"token {self.token_type}, n_train long, n_all long",
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("n_train", "n_all"))
        return materialize(partial_counts.groupBy("token").agg(*sum_exprs))

    def partial_sums(
        self, weights: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Return partial sums of token weights, which give each document's totals when aggregated by document.

        ``weights`` must cover every token in the corpus, with ``token``, ``n_all`` and one column per weight.
        """
        weight_values = weights.drop("token", "n_all")
        tokenize = self.tokenize
        weight_lookup = weights.select("token", *weight_values.columns)
        broadcast_weights = self.texts.sparkSession.sparkContext.broadcast(
            _collect_frequent_tokens(weights, max_broadcast_bytes).select(
                weight_lookup.columns
            )
        )
        weight_schema = ", ".join(
            f"{name} {dtype}" for name, dtype in weight_values.dtypes
        )
        frequent_sums = materialize(
            self.texts.select(*DOCUMENT_KEY, "held_out", "text").mapInArrow(
                lambda batches: sum_token_weights(
                    batches, tokenize, broadcast_weights.value
                ),
                f"doc_id long, text_hash long, held_out boolean, {weight_schema}, rare array<{self.token_type}>",
            )
        )
        broadcast_weights.destroy()
        rare_weights = frequent_sums.select(
            *DOCUMENT_KEY, "held_out", F.explode("rare").alias("token")
        ).join(weight_lookup, "token")
        return frequent_sums.drop("rare").unionByName(rare_weights.drop("token"))


def _collect_frequent_tokens(weights: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the most frequent tokens, using the lowest power-of-two ``n_all`` cutoff that fits in ``max_bytes``."""
    frequency_bucket = F.floor(F.log2("n_all"))
    row_bytes = F.octet_length(F.col("token").cast("string")) + 8 * (
        len(weights.columns) - 2
    )
    min_bucket, total_bytes = 64, 0
    for bucket, n_bytes in sorted(
        weights.groupBy(frequency_bucket).agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        total_bytes += n_bytes
        if total_bytes > max_bytes:
            break
        min_bucket = bucket
    return weights.where(frequency_bucket >= min_bucket).toArrow()
