"""Utilities for handling data skew, where one key accounts for a large share of all rows.

Hot keys are detected on a sample. Detection only affects the query plan: every row is processed either way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.scaling.sizes import has_tiny_sources
from tripledger.settings import max_group_rows, shuffle_partitions

# Expected number of sampled rows for a key with exactly ``max_group_rows`` rows.
_SAMPLE_ROWS_AT_THRESHOLD = 1000
# A key is only worth splitting once it is larger than this many average shuffle partitions.
_TOLERATED_PARTITIONS = 2
_SALTS = 65_536


def find_large_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys estimated to have more than ``max_group_rows`` rows."""
    sample_df, threshold = _sample_with_threshold(df)
    return sample_df.groupBy(key).count().where(F.col("count") > threshold).select(key)


def hot_keys(
    df: DataFrame,
    key: str,
    derive_key: Callable[[DataFrame], DataFrame] | None = None,
    *,
    with_null: bool = False,
) -> list:
    """Return the large keys that would also skew a shuffle. There are always fewer than shuffle partitions.

    If the key comes from a join, pass the pre-join DataFrame and let ``derive_key`` join only the sample.
    The result can include None only if ``with_null`` is set.
    """
    if has_tiny_sources(df):
        return []
    sample_df, threshold = _sample_with_threshold(df)
    n_rows = F.count("*" if with_null else key).alias("n_rows")
    counts_df = (
        (derive_key(sample_df) if derive_key else sample_df).groupBy(key).agg(n_rows)
    )
    avg_partition_rows = counts_df.agg(F.sum("n_rows")).scalar() / shuffle_partitions(
        df.sparkSession
    )
    is_hot = F.col("n_rows") > F.greatest(
        F.lit(threshold), _TOLERATED_PARTITIONS * avg_partition_rows
    )
    return [row[key] for row in counts_df.where(is_hot).collect()]


def has_hot_keys(
    df: DataFrame, key: str, derive_key: Callable[[DataFrame], DataFrame] | None = None
) -> bool:
    """Return whether ``hot_keys`` finds any keys."""
    return bool(hot_keys(df, key, derive_key))


def aggregate_for_skew_join(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for joining to a table with hot keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
    The join would reuse a plain aggregate's output partitioning, which prevents that. Wrapping the
    key in a no-op expression forces the join to shuffle it again.
    """
    grouped_df = (
        df.groupBy(*key).agg(*aggregates) if aggregates else df.select(*key).distinct()
    )
    return grouped_df.withColumns(
        {column: F.greatest(column, column) for column in key}
    )


def dedup_partition_key(df: DataFrame, key: str) -> Column:
    """Return the partition key for deduplication. Null keys fall back to ``seq`` to avoid skew."""
    return F.coalesce(key, F.col("seq").cast(df.schema[key].dataType))


def flag_first_occurrences(
    df: DataFrame, key: str, eligible: Column, *, hot_keys: bool
) -> DataFrame:
    """Add ``is_first``, which is true for the eligible row with the lowest ``seq`` of each key.

    The result is partitioned by a new column, ``claim``, which equals the key wherever ``is_first``
    is true, so a join on it needs no further shuffle. Without ``hot_keys``, input already partitioned
    by ``dedup_partition_key`` is not shuffled at all. With ``hot_keys``, the key is salted first and only
    the first eligible row per salt is partitioned by key, so no task processes all rows of a hot key.
    """
    seq, is_candidate = F.col("seq"), F.col("in_race")

    def is_first_within(*partition_cols: Column | str) -> Column:
        return is_candidate & (
            seq
            == F.min(F.when(is_candidate, seq)).over(
                Window.partitionBy(*partition_cols)
            )
        )

    df, partition_key = df.withColumn("in_race", eligible), dedup_partition_key(df, key)
    if hot_keys:
        df = df.withColumn(
            "in_race", is_first_within(key, F.pmod(F.xxhash64(seq), _SALTS))
        )
        partition_key = F.when(is_candidate, partition_key).otherwise(
            seq.cast(df.schema[key].dataType)
        )
    return (
        df.withColumn("claim", partition_key)
        .withColumn("is_first", is_first_within("claim"))
        .drop("in_race")
    )


def _sample_with_threshold(df: DataFrame) -> tuple[DataFrame, float]:
    """Return a sample of ``df`` and the ``max_group_rows`` threshold scaled by the sampling fraction."""
    threshold = max_group_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / threshold)
    return df.sample(fraction, seed=1), threshold * fraction
