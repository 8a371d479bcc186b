"""Queries that run the streaming jobs over the feeds in a data directory.

Each feed is delivered to the job's inbox in several batches. After each delivery the job starts, processes
the available data and stops, so every batch after the first resumes from a checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripledger.database import Database
from tripledger.frames import literal_columns, union_all
from tripledger.functions.money import to_report_amount
from tripledger.operators.details import detail_rows
from tripledger.operators.reports import client_portfolios, client_status
from tripledger.operators.spend import client_spend
from tripledger.plans.amendments import CLIENT_VERSIONS, provider_changes
from tripledger.queries.workspace import (
    AS_OF,
    create_empty_warehouse,
    open_database,
    create_seeded_warehouse,
)
from tripledger.scaling.ranges import range_partition_id
from tripledger.schema import (
    BOOKING_FEED,
    DETAIL_FEED,
    UPDATE_FEED,
    Feed,
    quarantine_table_name,
)
from tripledger.sources.scratch import new_scratch_path
from tripledger.sources.warehouse import Warehouse
from tripledger.streaming import awaiting, changelog, crossings, loads, revenue
from tripledger.streaming.inbox import Inbox, hash_partition_id
from tripledger.streaming.logs import CHANGE_LOG, INSERT_LOG

N_BATCHES = 3


class FeedBacklog(NamedTuple):
    """A feed's rows and the expression that assigns each row to a delivery batch."""

    feed: Feed
    rows: DataFrame
    part: Column


def stream_bookings(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Stream the booking feed and return each client's accepted bookings, spend and final wallet balance.

    Keeps wallets current between batch loads. The final balances match those of ``ingest_bookings``.
    """
    warehouse = create_seeded_warehouse(spark, data_dir)
    initial_version = warehouse.manifest().version
    backlog = _build_ordered_backlog(
        BOOKING_FEED, open_database(spark, data_dir)["booking_feed"], "seq", n_batches
    )
    db = _catch_up(warehouse, loads.stream_bookings, n_batches, backlog)
    new_spend_df = client_spend(
        warehouse.added_since(initial_version)["bookings"], db["trips"]
    )
    return (
        db["travellers"]
        .join(new_spend_df, "client_id", "left")
        .select(
            "client_id",
            F.zeroifnull("n_bookings").alias("n_accepted"),
            to_report_amount("spend").alias("spent"),
            "wallet",
        )
    )


def stream_details(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Stream the detail feed and return each booking's final provider and detail row counts.

    Every booking is included, with its numbers of accepted and rejected rows. The final providers match
    those of ``ingest_details``.
    """
    warehouse = create_seeded_warehouse(spark, data_dir)
    initial_version = warehouse.manifest().version
    backlog = _build_ordered_backlog(
        DETAIL_FEED, open_database(spark, data_dir)["detail_feed"], "seq", n_batches
    )
    db = _catch_up(warehouse, loads.stream_details, n_batches, backlog)
    outcome_dfs = [
        detail_rows(warehouse.added_since(initial_version)).select(
            "booking_id", *literal_columns(n_accepted=1)
        ),
        db[quarantine_table_name(DETAIL_FEED)].select(
            "booking_id", *literal_columns(n_rejected=1)
        ),
    ]
    counts_df = (
        union_all(outcome_dfs)
        .groupBy("booking_id")
        .agg(*(F.sum(c).alias(c) for c in ("n_accepted", "n_rejected")))
    )
    providers_df = db["bookings"].select("booking_id", "provider_id")
    return providers_df.join(counts_df, "booking_id", "left").fillna(
        0, counts_df.columns
    )


def stream_insert_log(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Stream the three insert feeds as a single log and return each client's final portfolio.

    The final tables match those of ``replay_insert_log``. The result is ``client_portfolios`` computed
    on those tables.
    """
    backlog = _build_ordered_backlog(
        INSERT_LOG, INSERT_LOG.merge(open_database(spark, data_dir)), "seq", n_batches
    )
    return client_portfolios(
        _catch_up(
            create_seeded_warehouse(spark, data_dir),
            loads.stream_insert_log,
            n_batches,
            backlog,
        )
    )


def stream_change_log(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Stream the inserts and updates from all four feeds as a single log and return the per-row change journal.

    A wallet, tier or provider update applies to all subsequent rows, in the same batch and in later ones.
    The final tables and the result match those of ``replay_change_log``.
    """
    backlog = _build_ordered_backlog(
        CHANGE_LOG, CHANGE_LOG.merge(open_database(spark, data_dir)), "seq", n_batches
    )
    db = _catch_up(
        create_seeded_warehouse(spark, data_dir),
        changelog.stream_change_log,
        n_batches,
        backlog,
    )
    return db[changelog.CHANGE_JOURNAL].drop("outcome")


def stream_client_updates(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Stream the update feed out of order and return each client's values with their versions.

    Each value is versioned by the ``seq`` that set it, so a late or duplicate update cannot overwrite a
    newer one.
    """
    backlog = FeedBacklog(
        UPDATE_FEED,
        open_database(spark, data_dir)["update_feed"],
        hash_partition_id("seq", n_batches),
    )
    db = _catch_up(
        create_seeded_warehouse(spark, data_dir),
        loads.stream_client_updates,
        n_batches,
        backlog,
    )
    return client_status(db).join(db[CLIENT_VERSIONS], "client_id", "left")


def stream_provider_updates(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Stream the update feed out of order and return each booking's old and new provider.

    ``winning_seq`` identifies the update that set the final provider, and ``n_refused`` counts the updates
    rejected for an unknown provider. The final bookings match those of ``update_booking_providers``.
    """
    source_db = open_database(spark, data_dir)
    backlog = FeedBacklog(
        UPDATE_FEED, source_db["update_feed"], hash_partition_id("seq", n_batches)
    )
    db = _catch_up(
        create_seeded_warehouse(spark, data_dir),
        loads.stream_provider_updates,
        n_batches,
        backlog,
    )
    rejected_df = db[quarantine_table_name(UPDATE_FEED)].where(
        "reason = 'unknown_provider'"
    )
    counts_df = rejected_df.groupBy("booking_id").agg(F.count("*").alias("n_refused"))
    return (
        provider_changes(source_db, db)
        .join(counts_df, "booking_id", "left")
        .fillna(0, ["n_refused"])
    )


def stream_tier_crossings(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES, as_of: date = AS_OF
) -> DataFrame:
    """Stream the booking feed and return the bookings that qualified a client for a higher tier.

    This lets clients be notified immediately instead of at the next refresh. At most one signal is emitted
    per client and tier, with the spend at which the threshold was crossed.
    """
    backlog = _build_ordered_backlog(
        BOOKING_FEED, open_database(spark, data_dir)["booking_feed"], "seq", n_batches
    )
    start_query = partial(crossings.stream_tier_crossings, as_of=as_of)
    return _catch_up(
        create_seeded_warehouse(spark, data_dir), start_query, n_batches, backlog
    )[crossings.TIER_SIGNALS]


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Stream the booking feed and aggregate revenue by booking date and provider.

    This live aggregate does not depend on any stored table. Bookings are deduplicated by id, and
    late-arriving bookings are still attributed to their booking date.
    """
    backlog = _build_ordered_backlog(
        BOOKING_FEED, open_database(spark, data_dir)["booking_feed"], "seq", n_batches
    )
    return _catch_up(
        create_empty_warehouse(spark), revenue.stream_daily_revenue, n_batches, backlog
    )[revenue.DAILY_REVENUE]


def stream_bookings_awaiting_details(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Stream the booking and detail feeds together and report which bookings received details in time.

    A booking row is flagged ``overdue``, for staff to follow up, if no detail row with its id arrives within
    48 hours after it does. Other rows report the number of detail rows and the first one's arrival time.
    """
    source_db = open_database(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    backlogs = [
        _build_ordered_backlog(feed, source_db[feed.name], "received_at", n_batches)
        for feed in (BOOKING_FEED, DETAIL_FEED)
    ]
    _catch_up(
        warehouse, awaiting.stream_bookings_awaiting_details, n_batches, *backlogs
    )
    warehouse.run(awaiting.close_waits)
    return warehouse.snapshot()[awaiting.DETAIL_VERDICTS]


def _build_ordered_backlog(
    feed: Feed, rows: DataFrame, order: str, n_batches: int
) -> FeedBacklog:
    return FeedBacklog(feed, rows, range_partition_id(rows, order, n_batches))


def _catch_up(
    warehouse: Warehouse,
    start: Callable[..., StreamingQuery],
    n_batches: int,
    *backlogs: FeedBacklog,
) -> Database:
    """Deliver each backlog to its own inbox in batches, run the job after each one and return the final snapshot."""
    spark = warehouse.spark
    streams = []
    deliveries = []
    for feed, rows, batch_id in backlogs:
        inbox = Inbox(spark, new_scratch_path(spark, feed.name), feed.ddl)
        streams.append(inbox.stream())
        deliveries.append(inbox.deliver_in_parts(rows, batch_id, n_batches))
    for _ in zip(*deliveries, strict=True):
        start(warehouse, *streams).awaitTermination()
    return warehouse.snapshot()
