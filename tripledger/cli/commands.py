"""Subcommand implementations. The first line of each docstring is used as the command's help text."""

from __future__ import annotations

import sys
from collections.abc import Collection
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tripledger.database import Database
from tripledger.operators.audits import audit_tables
from tripledger.operators.tiers import filter_clients_without_plan
from tripledger.plans import (
    accounts,
    amendments,
    changelog,
    closing,
    imports,
    loads,
    loyalty,
    reconciliation,
    retention,
    revenue,
)
from tripledger.plans.build import build_database
from tripledger.plans.moves import settle_all, settle_moves
from tripledger.plans.publishing import publish_reports
from tripledger.queries.catalog import QUERIES
from tripledger.schema import (
    BOOKING_FEED,
    DETAIL_FEED,
    FEEDS,
    INSERT_FEEDS,
    MASTER_FEED,
    UPDATE_FEED,
    Feed,
)
from tripledger.sources.deliveries import read_delivery
from tripledger.sources.files import (
    load_delivered_feeds,
    export_tables,
    open_folder,
    save_table,
)
from tripledger.sources.folders import Folder
from tripledger.sources.layout import TableLayout
from tripledger.sources.manifest import Manifest
from tripledger.sources.scripts import read_script
from tripledger.sources.warehouse import Warehouse
from tripledger.streaming.awaiting import close_waits, stream_bookings_awaiting_details
from tripledger.streaming.changelog import stream_change_log
from tripledger.streaming.crossings import stream_tier_crossings
from tripledger.streaming.inbox import Inbox
from tripledger.streaming.loads import (
    stream_bookings,
    stream_client_updates,
    stream_details,
    stream_insert_log,
    stream_provider_updates,
)
from tripledger.streaming.logs import CHANGE_LOG, INSERT_LOG
from tripledger.streaming.revenue import stream_daily_revenue

# Maps each streaming job name to its start function and input feeds.
STREAMS = {
    "bookings": (stream_bookings, [BOOKING_FEED]),
    "details": (stream_details, [DETAIL_FEED]),
    "insert-log": (stream_insert_log, [INSERT_LOG]),
    "change-log": (stream_change_log, [CHANGE_LOG]),
    "client-updates": (stream_client_updates, [UPDATE_FEED]),
    "provider-updates": (stream_provider_updates, [UPDATE_FEED]),
    "tier-crossings": (stream_tier_crossings, [BOOKING_FEED]),
    "daily-revenue": (stream_daily_revenue, [BOOKING_FEED]),
    "awaiting-details": (stream_bookings_awaiting_details, [BOOKING_FEED, DETAIL_FEED]),
}
# Streaming jobs that can defer wallet credits or provider reassignments.
_RATE_LIMITED_STREAMS = (
    stream_bookings,
    stream_details,
    stream_insert_log,
    stream_tier_crossings,
)
MAX_PRINTED_ROWS = 50


def init(spark: SparkSession, warehouse: str, adopt: str | None) -> None:
    """Create a warehouse with the eight tables, either empty or registered in place from a data folder."""
    if adopt:
        Warehouse(spark, warehouse).adopt(adopt)
    else:
        Warehouse(spark, warehouse).create_tables()


def build(spark: SparkSession, warehouse: str, data: str, file_format: str) -> None:
    """Populate a new warehouse from typed tables, crediting cashback and consolidating providers."""
    build_database(Warehouse(spark, warehouse), open_folder(spark, data, file_format))


def load(
    spark: SparkSession,
    warehouse: str,
    data: str,
    file_format: str,
    in_arrival_order: bool,
    label: str | None,
) -> None:
    """Load a data folder's insert feeds in one commit, quarantining malformed CSV or JSON records."""
    job = loads.replay_log if in_arrival_order else loads.load_feeds
    _load_delivery(spark, warehouse, data, file_format, INSERT_FEEDS, job, label)


def replay(
    spark: SparkSession, warehouse: str, data: str, file_format: str, label: str | None
) -> None:
    """Apply a data folder's inserts and updates in arrival order, so each update affects subsequent rows."""
    _load_delivery(
        spark,
        warehouse,
        data,
        file_format,
        FEEDS.values(),
        changelog.replay_changes,
        label,
    )


def reconcile(spark: SparkSession, warehouse: str, other: str, output: str) -> None:
    """Compare the eight tables with those of another warehouse, write the differences, and fail if there are any."""
    snapshots = (_read_with_pending_changes(spark, root) for root in (warehouse, other))
    summary = reconciliation.reconcile(*snapshots, Warehouse(spark, output))
    if not summary.isEmpty():
        _show_counts(summary, "table_name", "changed")
        sys.exit(f"The warehouses differ; {output} lists the rows")
    print("The warehouses hold the same rows")


def retry(spark: SparkSession, warehouse: str) -> None:
    """Retry the bookings, then the detail rows, that were quarantined for a missing parent row."""
    target = _open_and_commit_moves(spark, warehouse)
    retry_jobs = {
        BOOKING_FEED: loads.retry_rejected_bookings,
        DETAIL_FEED: loads.retry_rejected_details,
    }
    results = (
        target.run(job)
        for feed, job in retry_jobs.items()
        if loads.has_retryable_rows(target.snapshot(), feed)
    )
    _show_outcomes(reduce(loads.LoadResult.then, results, loads.LoadResult()))


def run_script(
    spark: SparkSession,
    warehouse: str,
    script: str,
    table_name: list[tuple[str, str]],
    label: str | None,
    as_of: date,
) -> None:
    """Run scripts of INSERT statements and tier refreshes in order, applying all rules and side effects."""
    target = _open_and_commit_moves(spark, warehouse)
    statements = read_script(spark, script, dict(table_name))
    _show_outcomes(
        imports.apply_scripts(
            target, statements, label or f"script {Folder(spark, script).path}", as_of
        )
    )


def update(spark: SparkSession, warehouse: str, data: str, file_format: str) -> None:
    """Apply a data folder's update feed to wallets, tiers and booking providers."""
    updates_df = open_folder(spark, data, file_format)[UPDATE_FEED.name]
    _show_outcomes(
        _open_warehouse(spark, warehouse).run(
            partial(amendments.apply_updates, update_rows=updates_df)
        )
    )


def upsert_clients(
    spark: SparkSession, warehouse: str, data: str, file_format: str
) -> None:
    """Upsert clients from a data folder's master feed, replacing existing records."""
    master_df = open_folder(spark, data, file_format)[MASTER_FEED.name]
    _show_outcomes(
        _open_warehouse(spark, warehouse).run(
            partial(amendments.upsert_clients, master_rows=master_df)
        )
    )


def merge_revenue(
    spark: SparkSession, warehouse: str, data: str, file_format: str
) -> None:
    """Load a data folder's booking feed and merge it into the revenue summary, creating the summary if needed."""
    target = _open_and_commit_moves(spark, warehouse)
    feed_df = open_folder(spark, data, file_format)[BOOKING_FEED.name]
    if revenue.REVENUE_SUMMARY not in target.snapshot():
        target.run(revenue.summarise_revenue)
    target.run(
        partial(revenue.ingest_and_merge_revenue, feed_rows=feed_df),
        f"bookings {Folder(spark, data).path}",
    )
    _show_counts(
        revenue.get_summary_with_merge_actions(target.snapshot()), "year", "action"
    )


def stream(
    spark: SparkSession,
    warehouse: str,
    job: str,
    inboxes: str,
    interval: str | None,
    as_of: date,
    settle_every: int,
) -> None:
    """Start or resume a streaming job."""
    start_stream, feeds = STREAMS[job]
    options = {"as_of": as_of} if start_stream is stream_tier_crossings else {}
    if start_stream in _RATE_LIMITED_STREAMS:
        options["settle_every"] = settle_every
    elif settle_every != 1:
        sys.exit(f"The {job} stream does not take --settle-every")
    target = (
        _open_and_commit_moves if start_stream is stream_change_log else _open_warehouse
    )(spark, warehouse)
    sources = [
        Inbox(spark, f"{inboxes}/{feed.name}", feed.ddl).stream() for feed in feeds
    ]
    start_stream(target, *sources, interval=interval, **options).awaitTermination()


def settle(spark: SparkSession, warehouse: str) -> None:
    """Write the credits and moves that streams with --settle-every have left pending to the wallets and bookings."""
    _open_warehouse(spark, warehouse).run(settle_all)


def end_waits(spark: SparkSession, warehouse: str) -> None:
    """Once its feeds have ended, judge the bookings that the awaiting-details stream still waits for."""
    _open_warehouse(spark, warehouse).run(close_waits)


def refresh_tiers(spark: SparkSession, warehouse: str, as_of: date) -> None:
    """Recompute every client's tier from their year-to-date spend."""
    target = _open_warehouse(spark, warehouse)
    loyalty.run_tier_refresh(target, as_of)
    _show_counts(target.snapshot()[loyalty.LAST_TIER_REFRESH], "old_tier", "new_tier")
    _warn_of_missing_plans(target)


def close_period(
    spark: SparkSession,
    warehouse: str,
    data: str,
    output: str,
    file_format: str,
    as_of: date,
) -> None:
    """Apply a delivery's updates and inserts, refresh tiers and publish reports, running each step only once."""
    target = _open_and_commit_moves(spark, warehouse)
    feeds = load_delivered_feeds(spark, data, file_format)
    if not feeds:
        sys.exit(f"{data} holds no feed in {file_format} format")
    _show(
        closing.close_period(target, feeds, Warehouse(spark, output), as_of).orderBy(
            "report"
        )
    )
    _warn_of_missing_plans(target)


def tier_history(
    spark: SparkSession, warehouse: str, data: str, file_format: str
) -> None:
    """Write the tier history derived from a data folder's update feed. Run this before 'update'."""
    updates_df = open_folder(spark, data, file_format)[UPDATE_FEED.name]
    _open_warehouse(spark, warehouse).run(
        partial(loyalty.write_tier_history, update_rows=updates_df)
    )


def backfill_loyalty(spark: SparkSession, warehouse: str) -> None:
    """Backfill each client's monthly tier, cashback and wallet balance from all bookings."""
    _open_warehouse(spark, warehouse).run(loyalty.backfill_loyalty)


def summarise_revenue(spark: SparkSession, warehouse: str) -> None:
    """Rebuild the revenue summary after other jobs have added or reassigned bookings."""
    _open_and_commit_moves(spark, warehouse).run(revenue.summarise_revenue)


def publish(spark: SparkSession, warehouse: str, output: str) -> None:
    """Write the eight standard reports from a single snapshot of the tables."""
    _show(
        publish_reports(
            _read_with_pending_changes(spark, warehouse), Warehouse(spark, output)
        ).orderBy("report")
    )


def export(spark: SparkSession, warehouse: str, data: str, file_format: str) -> None:
    """Write the eight tables to a new data folder."""
    export_tables(_read_with_pending_changes(spark, warehouse), data, file_format)


def archive(spark: SparkSession, warehouse: str, before: datetime) -> None:
    """Move trips last booked before a cutoff date, and all their related rows, to archive tables."""
    target = _open_and_commit_moves(spark, warehouse)
    target.run(partial(retention.archive_old_trips, cutoff=before))
    _show(retention.archive_report(target.snapshot()).orderBy("table_name"))


def purge(spark: SparkSession, warehouse: str, tables: list[str]) -> None:
    """Truncate tables in the given order, skipping any that are still referenced by other rows."""
    for step in retention.purge_tables(_open_warehouse(spark, warehouse), tables):
        detail = (
            f"by {step.blocking_rows} rows"
            if step.blocking_rows
            else f"of {step.rows_before} rows"
        )
        print(f"{step.table_name}: {step.status} {detail}")


def compact(
    spark: SparkSession,
    warehouse: str,
    tables: list[str],
    buckets: int | None,
    trip_bands: int | None,
) -> None:
    """Compact each table into a single folder for faster reads, optionally changing its layout."""
    layout = (
        None
        if buckets is None and trip_bands is None
        else TableLayout(buckets or 0, trip_bands or 0)
    )
    _open_warehouse(spark, warehouse).compact(tables, layout)


def teardown(spark: SparkSession, warehouse: str) -> None:
    """Truncate and drop the eight tables, child tables first, then clear all remaining warehouse state."""
    for step in retention.teardown_steps(_open_warehouse(spark, warehouse)):
        print(f"{step.table_name}: {step.status}")


def reset(spark: SparkSession, warehouse: str, data: str, file_format: str) -> None:
    """Tear down a warehouse and rebuild it from typed tables."""
    retention.reset_database(
        _open_warehouse(spark, warehouse), open_folder(spark, data, file_format)
    )


def audit(spark: SparkSession, warehouse: str) -> None:
    """Validate the stored rows against every declared rule, and fail on any violation."""
    findings = audit_tables(_open_warehouse(spark, warehouse).snapshot()).collect()
    failures = [finding for finding in findings if finding.n_violations]
    for finding in failures:
        print(
            f"{finding.table_name}.{finding.column_name}: {finding.n_violations} rows break '{finding.rule}'"
        )
    if failures:
        sys.exit(f"{len(failures)} of {len(findings)} rules are broken")
    print(f"All {len(findings)} rules hold")


def history(spark: SparkSession, warehouse: str) -> None:
    """List the commits, with their labels and the tables they changed."""
    previous = Manifest()
    for manifest in _open_warehouse(spark, warehouse).history():
        print(
            manifest.version,
            manifest.label or "-",
            ", ".join(manifest.changed_since(previous)),
            sep="\t",
        )
        previous = manifest


def unused_folders(spark: SparkSession, warehouse: str) -> None:
    """List the folders not referenced by the current version. Nothing is deleted."""
    for folder in _open_warehouse(spark, warehouse).unused_folders():
        print(folder)


def sql(
    spark: SparkSession,
    warehouse: str,
    statement: str,
    version: int | None,
    output: str | None,
    output_format: str,
) -> None:
    """Run a Spark SQL query against a warehouse's tables, including quarantine tables."""
    _open_warehouse(spark, warehouse).snapshot(version).create_views()
    _save_or_show(spark.sql(statement), output, output_format)


def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None,
    output_format: str,
    **parameters,
) -> None:
    """Run a report, check or model on a data folder or warehouse, or dry-run a job against it."""
    _save_or_show(QUERIES[name](spark, data, **parameters), output, output_format)


def _open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    warehouse = Warehouse(spark, root)
    if not warehouse.manifest().version:
        sys.exit(f"{root} holds no warehouse; create one with 'init' or 'build'")
    return warehouse


def _open_and_commit_moves(spark: SparkSession, root: str) -> Warehouse:
    """Open a warehouse and commit pending provider reassignments, for jobs that depend on booking providers."""
    warehouse = _open_warehouse(spark, root)
    if (reassignments := settle_moves(warehouse.snapshot())).tables:
        warehouse.run(lambda _: reassignments)
    return warehouse


def _read_with_pending_changes(spark: SparkSession, root: str) -> Database:
    """Return a snapshot with pending changes applied. Nothing is committed, so a stream can keep running."""
    db = _open_warehouse(spark, root).snapshot()
    return db.apply(settle_all(db))


def _load_delivery(
    spark: SparkSession,
    warehouse: str,
    data: str,
    file_format: str,
    feeds: Collection[Feed],
    job: loads.FeedJob,
    label: str | None,
) -> None:
    delivery = read_delivery(spark, data, [file_format], feeds)
    if not delivery.feeds:
        sys.exit(
            f"{data} holds no {'feed' if UPDATE_FEED in feeds else 'insert feed'} in {file_format} format"
        )
    load_job = partial(loads.load_delivery, delivery=delivery, job=job)
    result = _open_and_commit_moves(spark, warehouse).run(
        load_job, label or f"load {Folder(spark, data).path}"
    )
    _show_outcomes(result)
    if result is not None and (n_malformed := delivery.broken().count()):
        print(
            f"Warning: {n_malformed} broken records are in {loads.QUARANTINED_RECORDS}"
        )


def _warn_of_missing_plans(warehouse: Warehouse) -> None:
    db = warehouse.snapshot()
    for tier, n_clients in (
        filter_clients_without_plan(db, db["travellers"])
        .groupBy("tier")
        .count()
        .collect()
    ):
        print(
            f"Warning: {n_clients} clients hold the tier {tier}, which has no plan; their bookings will be refused"
        )


def _save_or_show(df: DataFrame, output: str | None, output_format: str) -> None:
    if output:
        save_table(df, output, output_format)
    else:
        _show(df)


def _show_outcomes(result: loads.LoadResult | None) -> None:
    if result is None or not result.screenings:
        print("Nothing to do")
    else:
        _show_counts(accounts.row_outcomes(result), "table_name", "outcome")


def _show_counts(df: DataFrame, *columns: str) -> None:
    _show(df.groupBy(*columns).count().orderBy(*columns))


def _show(df: DataFrame) -> None:
    df.show(MAX_PRINTED_ROWS, truncate=False)
