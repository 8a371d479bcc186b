"""Streaming versions of the batch loads. Each produces the same tables regardless of micro-batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripledger.database import Changes, Database
from tripledger.plans.amendments import update_booking_providers, update_clients
from tripledger.plans.credits import after_settling, ingest_bookings_unpaid
from tripledger.plans.loads import ingest_bookings, replay_log
from tripledger.plans.moves import (
    defer_side_effects,
    settle_all,
    with_pending_reassignments,
)
from tripledger.sources.warehouse import Warehouse
from tripledger.streaming.logs import INSERT_LOG
from tripledger.streaming.runner import make_settlement_trigger, start_job
from tripledger.streaming.trip_state import TripState


def stream_bookings(
    warehouse: Warehouse,
    stream: DataFrame,
    interval: str | None = None,
    *,
    settle_every: int = 1,
) -> StreamingQuery:
    """Append bookings and credit wallets as booking rows arrive in ``seq`` order.

    Wallets are updated only every ``settle_every`` batches. The other batches are append-only and leave their
    cashback pending, as described in ``plans.credits``.
    """
    should_settle = make_settlement_trigger(warehouse, "bookings", settle_every)

    def load_batch(db: Database, batch_df: DataFrame) -> Changes:
        return (
            after_settling(ingest_bookings)(db, batch_df)
            if should_settle()
            else ingest_bookings_unpaid(db, batch_df)
        )

    return start_job(warehouse, "bookings", stream, load_batch, interval)


def stream_details(
    warehouse: Warehouse,
    stream: DataFrame,
    interval: str | None = None,
    *,
    settle_every: int = 1,
) -> StreamingQuery:
    """Append detail rows and consolidate providers as the rows arrive in ``seq`` order.

    Rows are evaluated against Spark's state store rather than the stored bookings; see ``trip_state``. With
    ``settle_every`` above 1, stored providers lag by up to ``settle_every - 1`` batches, so run ``settle_moves``
    before any other job that depends on them.
    """
    return TripState(warehouse, "details", settle_every).start(stream, interval)


def stream_insert_log(
    warehouse: Warehouse,
    stream: DataFrame,
    interval: str | None = None,
    *,
    settle_every: int = 1,
) -> StreamingQuery:
    """Update all eight tables from ``INSERT_LOG`` rows that arrive in ``seq`` order.

    Stored wallets and bookings are updated only every ``settle_every`` batches. The other batches are append-only
    and evaluate their rows as if the pending provider reassignments had been applied.
    """
    should_settle = make_settlement_trigger(warehouse, "insert_log", settle_every)

    def load_batch(db: Database, batch_df: DataFrame) -> Changes:
        feeds = INSERT_LOG.split(batch_df)
        if should_settle():
            return after_settling(replay_log, settle_all)(db, feeds)
        return defer_side_effects(
            replay_log(with_pending_reassignments(db), feeds),
            warehouse.manifest().version,
        )

    return start_job(warehouse, "insert_log", stream, load_batch, interval)


def stream_client_updates(
    warehouse: Warehouse, stream: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Apply wallet and tier updates, which may be out of order or duplicated."""
    return start_job(warehouse, "client_updates", stream, update_clients, interval)


def stream_provider_updates(
    warehouse: Warehouse, stream: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Apply booking provider updates, which may be out of order or duplicated."""
    return start_job(
        warehouse, "provider_updates", stream, update_booking_providers, interval
    )
