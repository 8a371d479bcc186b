"""Load the insert feeds into the stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.operators.admission import ScreeningResult, is_accepted
from tripledger.operators.validation import value_of
from tripledger.plans import (
    accounts,
    amendments,
    build,
    changelog,
    closing,
    loads,
    reconciliation,
    revenue,
)
from tripledger.queries.workspace import (
    split_by_arrival_time,
    create_empty_warehouse,
    open_database,
    create_seeded_warehouse,
)
from tripledger.scaling.joins import join_lookup
from tripledger.schema import (
    ACTIVITIES,
    BOOKINGS,
    CLIENTS,
    HOTELS,
    PROVIDERS,
    TRANSPORTS,
    TRIPS,
    Table,
    get_feed_for_table,
    quarantine_table_name,
)
from tripledger.session import run_in_parallel
from tripledger.sources.warehouse import Warehouse

MONTHLY_CUTOFFS = (date(2023, 11, 1), date(2023, 12, 1))
PERIOD_END = date(2023, 12, 31)


def build_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate an empty warehouse from the stored rows, applying cashback and consolidation, and report per client.

    This is the initial load of a new installation. Returns one row per client with their closing wallet
    balance, accepted bookings and detail rows, rejected detail rows, reassigned bookings and final
    providers.
    """
    warehouse = create_empty_warehouse(spark)
    build.build_database(warehouse, open_database(spark, data_dir))
    return build.build_report(warehouse.snapshot())


def load_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three insert feeds, parent tables first, and reconcile each table's row counts.

    Use this for periodic deliveries, in which a child row may arrive before its parent. For each table,
    the result shows the rows before, accepted, rejected, after and changed, and a control total of
    wallets or prices.
    """
    warehouse = create_seeded_warehouse(spark, data_dir)
    initial_snapshot = warehouse.snapshot()
    load_result = warehouse.run(
        partial(loads.load_feeds, feeds=open_database(spark, data_dir)),
        f"load {data_dir}",
    )
    return accounts.load_summary(initial_snapshot, warehouse, load_result)


def replay_insert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all three insert feeds in arrival order and show each row's effect.

    Use this to reproduce live, row-by-row entry: a row whose parent arrives later is rejected. Every
    feed row is listed. Accepted bookings show the resulting wallet balance, and accepted detail rows
    the resulting provider.
    """
    job = partial(loads.replay_log, feeds=open_database(spark, data_dir))
    return accounts.row_effects(
        create_seeded_warehouse(spark, data_dir).run(job, f"replay {data_dir}")
    ).drop("outcome")


def replay_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the inserts and updates of all four feeds in arrival order and show each row's effect.

    An updated wallet, tier or provider applies to subsequent rows. Accepted bookings and client updates show the
    client's resulting wallet and tier; accepted detail rows and provider updates show the booking's provider.
    """
    job = partial(changelog.replay_changes, feeds=open_database(spark, data_dir))
    return (
        create_seeded_warehouse(spark, data_dir)
        .run(job, f"changes {data_dir}")
        .effects()
        .drop("outcome")
    )


def reconcile_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one delivery both in bulk and in arrival order, and list the rows that differ between the results.

    The left side applies all updates before the inserts, as in ``close_period``. The right side interleaves them,
    as in ``replay_change_log``. The diff shows the impact of choosing the cheaper bulk load.
    """
    feeds = open_database(spark, data_dir)
    update_job = partial(amendments.apply_updates, update_rows=feeds["update_feed"])
    load_job, replay_job = (
        partial(job, feeds=feeds)
        for job in (loads.load_feeds, changelog.replay_changes)
    )

    def run_jobs(jobs: Sequence[Callable]) -> Database:
        warehouse = create_seeded_warehouse(spark, data_dir)
        for job in jobs:
            warehouse.run(job)
        return warehouse.snapshot()

    left, right = run_in_parallel(
        spark, run_jobs, [(update_job, load_job), (replay_job,)]
    )
    return reconciliation.reconcile(left, right, create_empty_warehouse(spark))


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the master feed's plans, clients, providers and trips together, and show each row's outcome.

    The four tables are updated in one commit, so a new trip may reference a client from the same delivery.
    """
    job = partial(
        loads.load_feeds,
        feeds={"master_feed": open_database(spark, data_dir)["master_feed"]},
    )
    return accounts.row_outcomes(
        create_seeded_warehouse(spark, data_dir).run(job, f"master rows {data_dir}")
    )


def ingest_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the master feed's clients and show each row's outcome and stored values.

    Rejection reasons, in order of precedence, are 'invalid', 'unknown_tier' and 'duplicate' (by id).
    Rejected rows show only their id; their raw text is kept in the quarantine table.
    """
    return _select_outcomes_and_values(
        _load_single_table(spark, data_dir, CLIENTS), CLIENTS
    )


def ingest_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the master feed's providers and show each row's outcome and stored values.

    Rejection reasons are 'invalid' and 'duplicate' (by id). Provider names need not be unique.
    """
    return _select_outcomes_and_values(
        _load_single_table(spark, data_dir, PROVIDERS), PROVIDERS
    )


def ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the master feed's trips and show each row's outcome.

    Rejection reasons are 'invalid', 'unknown_client' and 'duplicate' (by id). A trip's client is
    optional.
    """
    return _select_outcomes_and_values(
        _load_single_table(spark, data_dir, TRIPS), TRIPS
    )


def ingest_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the booking feed and show each row's outcome, cashback and closing wallet balance.

    Rejection reasons are 'invalid', 'unknown_provider', 'no_owner' (no client to credit) and
    'duplicate' (by id). Client, cashback and wallet are populated only for accepted rows. The wallet is
    the balance after the entire load.
    """
    warehouse = create_seeded_warehouse(spark, data_dir)
    job = partial(
        loads.ingest_bookings, feed_rows=open_database(spark, data_dir)["booking_feed"]
    )
    screening = warehouse.run(job, f"bookings {data_dir}").screenings[BOOKINGS]
    clients = warehouse.snapshot()["travellers"]
    with_wallets = join_lookup(
        screening.rows, clients, "client_id", spread_by="seq", how="left"
    )
    return with_wallets.select(
        "seq", "booking_id", "outcome", "client_id", "cashback", "wallet"
    )


def ingest_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the detail feed and show each row's outcome and any provider reassignment it caused.

    Rejection reasons are 'invalid', 'no_booking', 'no_provider' and 'not_capable' (the provider does not
    offer that kind of service). Accepted rows show the booking's provider before and after; the two
    are equal if the booking was not reassigned.
    """
    job = partial(
        loads.ingest_details, feed_rows=open_database(spark, data_dir)["detail_feed"]
    )
    screening = (
        create_seeded_warehouse(spark, data_dir)
        .run(job, f"details {data_dir}")
        .screenings[HOTELS]
    )
    return screening.rows.select(
        "seq", "kind", "booking_id", "outcome", "provider_before", "provider_after"
    )


def ingest_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the hotel rows and show the accepted ones with their provider.

    Use this when hotels are delivered separately. The provider shown is the booking's provider
    immediately after the row was applied.
    """
    return _select_accepted_details(_load_single_table(spark, data_dir, HOTELS), HOTELS)


def ingest_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the activity rows and show the accepted ones with their provider.

    Use this when activities are delivered separately. The provider shown is the booking's provider
    immediately after the row was applied.
    """
    return _select_accepted_details(
        _load_single_table(spark, data_dir, ACTIVITIES), ACTIVITIES
    )


def ingest_transports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the transport rows and show the accepted ones with their provider.

    Use this when transports are delivered separately. The provider shown is the booking's provider
    immediately after the row was applied.
    """
    return _select_accepted_details(
        _load_single_table(spark, data_dir, TRANSPORTS), TRANSPORTS
    )


def retry_rejected_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bookings, then their late-arriving parents, then retry the quarantined rows and show both outcomes.

    Bookings often arrive before their trip or provider, and this recovers them without a redelivery.
    Only retried rows are listed, with client and cashback if the retry accepted them.
    """
    feeds = open_database(spark, data_dir)
    warehouse = create_seeded_warehouse(spark, data_dir)
    for name in ("booking_feed", "master_feed"):
        warehouse.run(partial(loads.load_feeds, feeds={name: feeds[name]}), name)
    retried_df = _retry_and_compare_outcomes(
        warehouse, loads.retry_rejected_bookings, BOOKINGS
    )
    return retried_df.select(
        "seq", "booking_id", "first_outcome", "second_outcome", "client_id", "cashback"
    )


def retry_rejected_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load detail rows, then late-arriving bookings and provider corrections, then retry the quarantined rows.

    This restores the hotel, activity and transport rows of recovered bookings. Only retried rows are
    listed, with both outcomes and, if the retry accepted them, the provider before and after.
    """
    feeds = open_database(spark, data_dir)
    warehouse = create_seeded_warehouse(spark, data_dir)
    warehouse.run(
        partial(loads.ingest_details, feed_rows=feeds["detail_feed"]), "details"
    )
    parent_feeds = {name: feeds[name] for name in ("master_feed", "booking_feed")}
    warehouse.run(partial(loads.load_feeds, feeds=parent_feeds), "parents")
    warehouse.run(
        partial(amendments.update_booking_providers, update_rows=feeds["update_feed"])
    )
    return _retry_and_compare_outcomes(
        warehouse, loads.retry_rejected_details, HOTELS
    ).select(
        "seq",
        "kind",
        "booking_id",
        "first_outcome",
        "second_outcome",
        "provider_before",
        "provider_after",
    )


def close_period(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Apply the corrections, load the inserts, refresh the tiers and publish the reports, in one run.

    Returns one row per client with their tier before and after the refresh, closing wallet balance, published
    report metrics and final provider count. ``is_new`` marks the clients added by the load.
    """
    warehouse = create_seeded_warehouse(spark, data_dir)
    report_warehouse = create_empty_warehouse(spark)
    closing.close_period(
        warehouse, open_database(spark, data_dir), report_warehouse, as_of
    )
    return closing.build_closing_statement(warehouse, report_warehouse, as_of)


def merge_revenue_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise revenue per provider and year, then merge the booking feed into that summary.

    The merge reads only the new bookings, even if they are backdated. Every group of the summary
    is listed with its priced bookings, its revenue and an ``action``: 'inserted', 'updated' or 'kept'.
    """
    warehouse = create_seeded_warehouse(spark, data_dir)
    feed_rows = open_database(spark, data_dir)["booking_feed"]
    warehouse.run(revenue.summarise_revenue)
    warehouse.run(
        partial(revenue.ingest_and_merge_revenue, feed_rows=feed_rows),
        f"bookings {data_dir}",
    )
    return revenue.get_summary_with_merge_actions(warehouse.snapshot())


def resume_booking_loads(
    spark: SparkSession, data_dir: str, cuts: Sequence[date] = MONTHLY_CUTOFFS
) -> DataFrame:
    """Simulate failure recovery: load bookings in batches, interrupting the second and redelivering the first.

    The feed is split into batches by arrival time at ``cuts``. Returns one row per batch with its accepted
    and rejected counts and the resulting booking and wallet totals. These metrics match those of an
    uninterrupted run.
    """
    batch_dfs = split_by_arrival_time(
        open_database(spark, data_dir)["booking_feed"], cuts
    )
    batches = {f"batch {number}": df for number, df in enumerate(batch_dfs, start=1)}
    first_batch = {"batch 1": batches["batch 1"]}

    interrupted_warehouse = create_seeded_warehouse(spark, data_dir)
    loads.load_booking_batches(interrupted_warehouse, first_batch)
    # Simulate a crash: stage the second batch's bookings without writing their credits or a manifest.
    uncommitted_load = loads.ingest_bookings(
        interrupted_warehouse.snapshot(), batches["batch 2"]
    )
    interrupted_warehouse.stage(
        uncommitted_load.of(BOOKINGS.name), interrupted_warehouse.manifest()
    )

    restarted_warehouse = Warehouse(
        spark, interrupted_warehouse.folder.path, by_year=False
    )
    loads.load_booking_batches(restarted_warehouse, batches)
    loads.load_booking_batches(restarted_warehouse, first_batch)
    return accounts.booking_batch_figures(restarted_warehouse)


def _retry_and_compare_outcomes(
    warehouse: Warehouse,
    retry_job: Callable[[Database], loads.LoadResult],
    table: Table,
) -> DataFrame:
    """Run a retry job and return its screened rows with their ``first_outcome`` and ``second_outcome``."""
    first_outcomes = warehouse.snapshot()[
        quarantine_table_name(get_feed_for_table(table))
    ].select("seq", F.col("reason").alias("first_outcome"))
    return (
        warehouse.run(retry_job)
        .screenings[table]
        .rows.withColumnRenamed("outcome", "second_outcome")
        .join(first_outcomes, "seq")
    )


def _load_single_table(
    spark: SparkSession, data_dir: str, table: Table
) -> ScreeningResult:
    job = partial(
        loads.append_rows,
        table=table,
        feed_rows=open_database(spark, data_dir)[get_feed_for_table(table).name],
    )
    return (
        create_seeded_warehouse(spark, data_dir)
        .run(job, f"{table.name} {data_dir}")
        .screenings[table]
    )


def _select_outcomes_and_values(screening: ScreeningResult, table: Table) -> DataFrame:
    """Select every row's outcome and ids. The remaining columns are null unless the row was accepted."""
    value_columns = (
        (
            field.name
            if field.type == "bigint"
            else F.when(is_accepted(), value_of(field)).alias(field.name)
        )
        for field in table.fields
    )
    return screening.rows.select("seq", "outcome", *value_columns)


def _select_accepted_details(screening: ScreeningResult, table: Table) -> DataFrame:
    accepted_df = screening.accepted(
        table, "seq", F.col("provider_after").alias("provider_id")
    )
    return accepted_df.select("seq", *table.columns, "provider_id")
