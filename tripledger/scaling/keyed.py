"""Lookups, updates and upserts by key. Keys must be unique within a table and within a change set.

A single-column key is never null. A composite key identifies a group, such as a provider and
a year, and is compared with null-safe equality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.logic import all_of
from tripledger.scaling.ranges import should_prune_scan, filter_by_key_ranges
from tripledger.scaling.sizes import is_broadcastable


def join_on_key(
    df: DataFrame, other_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on ``key`` and keep one copy of the key columns."""
    if len(key) == 1:
        return df.join(other_df, list(key), how)
    aliases = {column: f"other_{column}" for column in key}
    join_condition = all_of(
        F.equal_null(column, alias) for column, alias in aliases.items()
    )
    return df.join(other_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def prune_to_batch_keys(
    table: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prune ``table`` to the keys in ``batch_df`` and broadcast it, so that joining the two avoids a shuffle.

    The table is returned unchanged unless it is much larger than the batch and the batch is broadcastable.
    """
    if not should_prune_scan(table, batch_df) or not is_broadcastable(batch_df):
        return table
    if [data_type for _, data_type in batch_df.select(*key).dtypes] == ["bigint"]:
        table = filter_by_key_ranges(table, batch_df, *key)
    # Filter on the hash because, unlike the key itself, it is a single value and never null.
    key_hash = F.xxhash64(*key)
    return F.broadcast(
        table.where(key_hash.isin(F.broadcast(batch_df.select(key_hash))))
    )


def update_by_key(
    df: DataFrame, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply the column values in ``updates_df`` to the rows with a matching key. Null is a valid new value."""
    aliases = {
        column: f"new_{column}" for column in updates_df.columns if column not in key
    }
    aliased_updates_df = updates_df.withColumnsRenamed(aliases).withColumn(
        "matched", F.lit(True)
    )
    updated_cols = {
        old: F.when(F.col("matched"), F.col(new)).otherwise(F.col(old))
        for old, new in aliases.items()
    }
    return (
        join_on_key(df, aliased_updates_df, key, "left")
        .withColumns(updated_cols)
        .select(*df.columns)
    )


def get_updated_rows(
    df: DataFrame, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply updates like ``update_by_key``, but return only the rows with a matching key."""
    unchanged_cols_df = df.drop(
        *(column for column in updates_df.columns if column not in key)
    )
    return join_on_key(unchanged_cols_df, updates_df, key, "inner").select(*df.columns)


def upsert_by_key(df: DataFrame, new_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``new_df`` into ``df``, replacing rows with a matching key and inserting the rest."""
    return anti_join_by_key(df, new_df, key).unionByName(new_df)


def anti_join_by_key(
    df: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``other_df``."""
    return join_on_key(df, other_df.select(*key), key, "left_anti").select(*df.columns)
