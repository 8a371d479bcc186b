"""Lookup joins that handle skew from hot or null join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.logic import is_true
from tripledger.scaling.keyed import prune_to_batch_keys
from tripledger.scaling.sizes import has_tiny_sources
from tripledger.scaling.skew import hot_keys
from tripledger.settings import shuffle_partitions


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *,
    spread_by: str,
    how: str = "inner",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join to a lookup table with at most a few rows per key, such as bookings to providers.

    The lookup is broadcast if it is tiny or can be pruned to the keys of a small batch. Otherwise rows with
    hot or null keys are salted by the ``spread_by`` column, and only the hot keys' lookup rows are replicated.
    If ``df`` is expensive to compute, pass the source table of its join key as ``origin`` to inspect that instead.
    """
    if has_tiny_sources(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    origin = df if origin is None else origin
    pruned_df = prune_to_batch_keys(lookup_df, origin, [key])
    if pruned_df is not lookup_df:
        return df.join(pruned_df, key, how)

    n_salts = shuffle_partitions(df.sparkSession)
    is_hot = F.col(key).isin(hot_keys(origin, key))
    salt = F.when(F.isnull(key) | is_hot, F.pmod(F.hash(spread_by), n_salts)).otherwise(
        0
    )
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    )
    return (
        df.withColumn("salt", salt)
        .join(lookup_df.withColumn("salt", exploded_salts), [key, "salt"], how)
        .drop("salt")
    )


def hybrid_skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    hot: list | None = None,
) -> DataFrame:
    """Inner, left, semi or anti join to a table with one row per key, without shuffling hot keys.

    Rows with hot keys are broadcast-joined to their lookup rows. Unlike salting, this also works for exact
    duplicate rows. If there are any hot keys, both sides are read twice. Pass ``hot`` if the hot keys of ``df``
    are already known.
    """
    hot = hot_keys(df, key, with_null=True) if hot is None else hot
    if not hot:
        return df.join(lookup_df, key, how)
    is_non_null_hot = F.col(key).isin([value for value in hot if value is not None])
    is_hot = is_non_null_hot | F.isnull(key) if None in hot else is_non_null_hot
    hot_joined_df = df.where(is_hot).join(
        F.broadcast(lookup_df.where(is_non_null_hot)), key, how
    )
    return (
        df.where(~is_true(is_hot)).join(lookup_df, key, how).unionByName(hot_joined_df)
    )
