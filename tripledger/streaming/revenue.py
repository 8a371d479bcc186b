"""Aggregate live revenue by provider and booking date from the raw booking stream.

A booking can be redelivered years later, so processed IDs are stored in a separate deduplication table.
It is committed atomically with the totals, and each batch prunes its scan to the batch's own key ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripledger.database import Changes, Database
from tripledger.operators.totals import merge_totals, revenue_totals
from tripledger.operators.validation import valid_rows
from tripledger.scaling.keyed import prune_to_batch_keys, anti_join_by_key
from tripledger.schema import BOOKINGS
from tripledger.sources.scratch import materialize
from tripledger.sources.warehouse import Warehouse
from tripledger.streaming.runner import start_job

DAILY_REVENUE = "daily_revenue"
COUNTED_BOOKINGS = "counted_bookings"
_DAILY_REVENUE_KEY = ("booked_on", "provider_id")


def stream_daily_revenue(
    warehouse: Warehouse, stream: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update daily revenue totals from booking rows that arrive in ``seq`` order."""
    return start_job(
        warehouse,
        "daily_revenue",
        valid_rows(stream, BOOKINGS, "seq"),
        _aggregate_new_bookings,
        interval,
    )


def _aggregate_new_bookings(db: Database, valid: DataFrame) -> Changes:
    """Add the first row of each new booking ID to the totals for its booking date, however late it arrives."""
    first_values = (
        F.min_by(column, "seq").alias(column)
        for column in ("booked_at", "provider_id", "price")
    )
    processed_ids = prune_to_batch_keys(
        db.or_empty(COUNTED_BOOKINGS, "booking_id bigint"), valid, ["booking_id"]
    )
    new_bookings = materialize(
        anti_join_by_key(
            valid.groupBy("booking_id").agg(*first_values),
            processed_ids,
            ["booking_id"],
        )
    )

    batch_totals = revenue_totals(
        new_bookings, F.col("booked_at").cast("date").alias("booked_on"), "provider_id"
    )
    merged_totals = merge_totals(
        db.or_empty(DAILY_REVENUE, batch_totals.schema),
        batch_totals,
        _DAILY_REVENUE_KEY,
    )
    return (
        Changes()
        .append(
            COUNTED_BOOKINGS,
            new_bookings.select("booking_id").sortWithinPartitions("booking_id"),
        )
        .upsert(
            DAILY_REVENUE, materialize(merged_totals.drop("action")), _DAILY_REVENUE_KEY
        )
    )
