"""Hash partitioning of texts into balanced groups that each fit in one task, deterministic across task retries."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.corpus import DOCUMENT_KEY, semi_join_documents, anti_join_documents
from tripledger.settings import shuffle_partitions
from tripledger.sources.scratch import materialize

# Duplicates of a row stay in one group unless they exceed this fraction of the group size.
_MAX_SHARE = 0.25


def compute_num_groups(texts: DataFrame, group_bytes: int) -> int:
    """Return the number of balanced groups needed for each to hold about ``group_bytes``."""
    return _num_groups_for_bytes(
        texts.agg(F.sum(_estimate_row_bytes())).first()[0], group_bytes
    )


def assign_hash_groups(
    texts: DataFrame, group_bytes: int, min_groups: int = 1
) -> tuple[DataFrame, int]:
    """Assign each ``select_texts`` row to a ``group`` of about ``group_bytes``. Return the rows and the group count.

    Rows are hashed on id and text, so copies of a text are distributed like any other rows. A row that
    is itself duplicated often enough to skew a group is salted with a sequence number to spread its duplicates.
    """
    doc_stats = texts.groupBy(*DOCUMENT_KEY).agg(
        F.count("*").alias("n_rows"), F.sum(_estimate_row_bytes()).alias("n_bytes")
    )
    is_skewed = (F.col("n_rows") > 1) & (F.col("n_bytes") > _MAX_SHARE * group_bytes)
    n_bytes, n_skewed = doc_stats.agg(F.sum("n_bytes"), F.count_if(is_skewed)).first()
    n_groups = max(_num_groups_for_bytes(n_bytes, group_bytes), min_groups)
    rows = texts
    hash_cols = DOCUMENT_KEY
    if n_skewed:
        skewed_keys = materialize(doc_stats.where(is_skewed))
        salted_rows = _number_duplicates(
            semi_join_documents(texts, skewed_keys), group_bytes
        )
        rows = anti_join_documents(texts, skewed_keys).unionByName(
            salted_rows, allowMissingColumns=True
        )
        hash_cols = (*DOCUMENT_KEY, "repeat")
    return (
        rows.select(
            F.pmod(F.xxhash64(*hash_cols), n_groups).alias("group"),
            *DOCUMENT_KEY,
            "text",
        ),
        n_groups,
    )


def _number_duplicates(texts: DataFrame, range_bytes: int) -> DataFrame:
    """Add a ``repeat`` sequence number that distinguishes identical rows.

    Duplicates are collapsed to a count map-side, then regenerated in parallel in ranges of ``range_bytes``.
    """
    rows_per_range = F.ceil(range_bytes / _estimate_row_bytes())
    counts = texts.groupBy(*DOCUMENT_KEY, "text").agg((F.count("*") - 1).alias("last"))
    ranges = counts.withColumn(
        "first", F.explode(F.sequence(F.lit(0), "last", rows_per_range))
    )
    repeat_numbers = F.sequence(
        "first", F.least(F.col("first") + rows_per_range - 1, "last")
    )
    repartitioned = ranges.repartition(
        shuffle_partitions(texts.sparkSession), *DOCUMENT_KEY, "first"
    )
    return repartitioned.select(
        *DOCUMENT_KEY, "text", F.explode(repeat_numbers).alias("repeat")
    )


def _num_groups_for_bytes(n_bytes: int | None, group_bytes: int) -> int:
    return max(1, math.ceil((n_bytes or 0) / group_bytes))


def _estimate_row_bytes() -> Column:
    """Return the text size plus a fixed per-row overhead, so that groups of empty texts are also bounded."""
    return F.octet_length("text").cast("long") + 64
