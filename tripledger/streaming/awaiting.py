"""Match the booking and detail streams to flag bookings that receive no detail row in time.

A stream-stream join would pair every duplicate of a booking ID with each of its detail rows, requires
a time-zone-aware event time, and cannot flush the final windows. Instead, pending rows are stored in a
state table, and matches are counted with running totals rather than enumerated.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripledger.database import Changes, Database
from tripledger.frames import literal_columns, stack_rows, union_all
from tripledger.functions.logic import is_true
from tripledger.scaling.ordered import OrderedGroups
from tripledger.sources.warehouse import Warehouse
from tripledger.streaming.runner import start_job

DETAIL_VERDICTS = "detail_verdicts"
# State table: booking rows with an open match window, and detail rows that could still match a booking.
AWAITING_DETAILS = "awaiting_details"
MATCH_WINDOW = timedelta(hours=48)
_EVENT_SCHEMA = (
    "seq bigint, received_at timestamp_ntz, booking_id bigint, is_detail boolean"
)
# Tie-break order for events with the same timestamp. It makes both window bounds inclusive.
_START, _DETAIL, _END = -1, 0, 1


def stream_bookings_awaiting_details(
    warehouse: Warehouse,
    bookings: DataFrame,
    details: DataFrame,
    interval: str | None = None,
    wait: timedelta = MATCH_WINDOW,
) -> StreamingQuery:
    """Append each booking row's match result once its window closes.

    Each stream must arrive in ``received_at`` order; either may run ahead of the other.
    """
    events = union_all(
        stream.where(F.isnotnull("booking_id")).select(
            "seq", "received_at", "booking_id", *literal_columns(is_detail=is_detail)
        )
        for stream, is_detail in ((bookings, False), (details, True))
    )
    return start_job(
        warehouse,
        "awaiting_details",
        events,
        partial(_close_expired_windows, wait=wait),
        interval,
    )


def close_waits(db: Database, wait: timedelta = MATCH_WINDOW) -> Changes:
    """Flush the state at the end of the input, emitting a match result for every pending booking row."""
    events = db.or_empty(AWAITING_DETAILS, _EVENT_SCHEMA)
    match_results = match_details(
        events.where("NOT is_detail"), events.where("is_detail"), wait
    )
    return (
        Changes()
        .append(DETAIL_VERDICTS, match_results)
        .replace(AWAITING_DETAILS, events.limit(0))
    )


def match_details(
    bookings: DataFrame, details: DataFrame, wait: timedelta = MATCH_WINDOW
) -> DataFrame:
    """Count, for each booking row, the detail rows with the same ID received within ``wait`` after it.

    Window start and end markers are merged with the ID's detail rows in time order. The match count is the
    number of details after the start minus the number after the end; the first match is the next detail
    after the start.
    """
    received_at = F.col("received_at")
    event_type = F.col("side")
    window_bounds = stack_rows(
        ["moment", "side"],
        (received_at, F.lit(_START)),
        (received_at + F.lit(wait), F.lit(_END)),
    )
    timeline = bookings.select("booking_id", "seq", window_bounds).unionByName(
        details.select(
            "booking_id",
            "seq",
            received_at.alias("moment"),
            *literal_columns(side=_DETAIL),
        )
    )
    with_counts = OrderedGroups.of(
        timeline, "booking_id", ["moment", "side", "seq"]
    ).later(
        n_after=(F.sum, (event_type == _DETAIL).cast("int")),
        next_detail_at=(F.min, F.when(event_type == _DETAIL, F.col("moment"))),
    )
    n_details = F.sum(
        F.when(event_type == _START, F.col("n_after")).otherwise(-F.col("n_after"))
    )
    return (
        with_counts.rows.where(event_type != _DETAIL)
        .groupBy("seq", "booking_id")
        .agg(
            n_details.alias("n_details"),
            F.when(n_details > 0, F.min("next_detail_at")).alias("first_detail_at"),
            (n_details == 0).alias("overdue"),
        )
    )


def _close_expired_windows(db: Database, batch: DataFrame, wait: timedelta) -> Changes:
    """Emit match results for windows whose end the detail stream has passed, and evict expired state.

    A detail row is evicted once all windows that started before it have closed and the booking stream
    has also advanced past it.
    """
    events = db.or_empty(AWAITING_DETAILS, _EVENT_SCHEMA).unionByName(batch)
    received_at = F.col("received_at")
    is_detail = F.col("is_detail")
    # Collect each stream's high-water mark as a string to avoid time zone conversion on the way to Python.
    high_water_marks = events.agg(
        *(
            F.max(F.when(condition, received_at)).cast("string")
            for condition in (is_detail, ~is_detail)
        )
    ).first()
    last_detail_at, last_booking_at = (
        F.lit(timestamp).cast("timestamp_ntz") for timestamp in high_water_marks
    )

    is_expired = received_at + F.lit(wait) < last_detail_at
    is_evictable = is_true(is_expired & (~is_detail | (received_at < last_booking_at)))
    match_results = match_details(
        events.where(is_expired & ~is_detail), events.where(is_detail), wait
    )
    return (
        Changes()
        .append(DETAIL_VERDICTS, match_results)
        .replace(AWAITING_DETAILS, events.where(~is_evictable))
    )
