"""DataFrame size estimates for choosing between equivalent execution plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.settings import max_broadcast_rows, tiny_table_bytes
from tripledger.sources.scratch import materialize


def source_bytes(rows: DataFrame) -> int:
    """Return the total size of the source tables of ``rows``. Spark has already listed the files, so no job runs."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    return sum(source.stats().sizeInBytes() for source in sources.values())


def has_tiny_sources(rows: DataFrame) -> bool:
    """Return whether all source tables of ``rows`` together fit in a single task.

    At this size, counting rows or sampling for hot keys would take longer than running the worst plan.
    """
    return source_bytes(rows) < tiny_table_bytes(rows.sparkSession)


def is_broadcastable(batch_df: DataFrame) -> bool:
    """Return whether a batch is small enough to broadcast one key per row. Runs a count unless its sources are tiny."""
    return has_tiny_sources(batch_df) or batch_df.count() <= max_broadcast_rows(
        batch_df.sparkSession
    )


def find_large_groups(batch_df: DataFrame, column: str) -> set:
    """Return the values of a low-cardinality column whose rows fail ``is_broadcastable``, using a single count."""
    if has_tiny_sources(batch_df):
        return set()
    large_groups_df = (
        batch_df.groupBy(column)
        .count()
        .where(F.col("count") > max_broadcast_rows(batch_df.sparkSession))
    )
    return {row[column] for row in large_groups_df.collect()}


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has few enough rows; otherwise return it unchanged."""
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def for_reuse(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame used by several steps, unless its sources are so small that recomputing is faster."""
    return rows if has_tiny_sources(rows) else materialize(rows)


def repartition_small_batch(batch_df: DataFrame) -> DataFrame:
    """Repartition a small feed batch before expensive work, since a single row group would use only one core."""
    return batch_df if has_tiny_sources(batch_df) else batch_df.repartition("seq")
