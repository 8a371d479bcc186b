"""Revenue totals that are maintained incrementally instead of being recomputed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.logic import add_known
from tripledger.functions.money import AMOUNT_TYPE
from tripledger.scaling.keyed import join_on_key, prune_to_batch_keys


def revenue_totals(bookings: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate priced bookings into ``n_bookings`` and ``revenue``, which is null for groups with no prices."""
    return bookings.groupBy(*group_cols).agg(
        F.count("price").alias("n_bookings"), F.sum("price").alias("revenue")
    )


def merge_totals(
    stored: DataFrame, increment: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return merged totals for only the groups in ``increment``, with ``action`` set to 'inserted' or 'updated'."""
    existing_totals = stored.withColumnsRenamed(
        {"n_bookings": "stored_bookings", "revenue": "stored_revenue"}
    )
    return join_on_key(
        increment, prune_to_batch_keys(existing_totals, increment, key), key, "left"
    ).select(
        *key,
        add_known(F.col("n_bookings"), F.col("stored_bookings")).alias("n_bookings"),
        add_known(F.col("revenue"), F.col("stored_revenue"))
        .cast(AMOUNT_TYPE)
        .alias("revenue"),
        F.when(F.isnull("stored_bookings"), "inserted")
        .otherwise("updated")
        .alias("action"),
    )
