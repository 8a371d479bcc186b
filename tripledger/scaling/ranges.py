"""Predicate pushdown that skips data a small batch does not reference.

Parquet stores min/max statistics for every row group and page, and the warehouse writes its tables
sorted by key. A filter on a batch's keys, or on a few ranges that cover them, can be pushed down to those
statistics and to Bloom filters, whereas a join on the keys cannot.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.scaling.sizes import has_tiny_sources, source_bytes

MAX_LISTED_KEYS = 4096
# Spark takes seconds to compile a filter with many more IN lists than this.
MAX_IN_LISTS = 128
MAX_RANGES = 16
# IN lists up to this length are pushed down value by value. For longer lists, Parquet uses only the min and max.
_IN_FILTER_THRESHOLD_CONF = "spark.sql.parquet.pushdown.inFilterThreshold"
# A table must be this many times larger than a batch for scan pruning to be worth the overhead.
_PRUNING_SIZE_RATIO = 20


def should_prune_scan(table: DataFrame, batch_df: DataFrame) -> bool:
    """Return whether the table is large enough, relative to the batch, to justify pruning its scan."""
    return not has_tiny_sources(table) and source_bytes(
        table
    ) > _PRUNING_SIZE_RATIO * source_bytes(batch_df)


def filter_by_key_ranges(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``table`` to a superset of the integer ``key`` values in ``keys_df``, which must be broadcastable.

    Up to a few thousand keys are pushed down as IN lists. Larger sets are covered by ranges split at the widest gaps.
    """
    keys = np.unique(keys_df.select(key).dropna().toArrow()[key].to_numpy())
    chunk_size = int(table.sparkSession.conf.get(_IN_FILTER_THRESHOLD_CONF)) or 1
    if len(keys) <= min(MAX_LISTED_KEYS, MAX_IN_LISTS * chunk_size):
        in_lists = (
            ", ".join(f"{value}L" for value in keys[start : start + chunk_size])
            for start in range(0, len(keys), chunk_size)
        )
        return table.where(
            _build_or_predicate([f"{key} IN ({in_list})" for in_list in in_lists])
        )
    widest_gap_indices = np.argsort(np.diff(keys.view(np.uint64)), kind="stable")[::-1][
        : MAX_RANGES - 1
    ]
    key_ranges = np.split(keys, np.sort(widest_gap_indices) + 1)
    return table.where(
        _build_or_predicate(
            [
                f"{key} BETWEEN {key_range[0]}L AND {key_range[-1]}L"
                for key_range in key_ranges
            ]
        )
    )


def range_partition_id(rows: DataFrame, order: str, n_partitions: int) -> Column:
    """Return a partition id that splits ``rows`` into roughly equal, contiguous ranges of the ``order`` column.

    The id is null where ``order`` is null.
    """
    quantiles = [i / n_partitions for i in range(1, n_partitions)]
    boundaries = (
        quantiles
        and rows.agg(
            F.percentile_approx(order, quantiles, 100 * n_partitions).cast(
                "array<string>"
            )
        ).first()[0]
    )
    boundary_conditions = (
        F.col(order) > F.lit(boundary).cast(rows.schema[order].dataType)
        for boundary in boundaries or ()
    )
    return sum((condition.cast("int") for condition in boundary_conditions), F.lit(0))


def _build_or_predicate(conditions: Sequence[str]) -> str:
    """Combine conditions with OR as a balanced tree, because Spark and Parquet both traverse it recursively."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    mid = len(conditions) // 2
    return f"({_build_or_predicate(conditions[:mid])} OR {_build_or_predicate(conditions[mid:])})"
