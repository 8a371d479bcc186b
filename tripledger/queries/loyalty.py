"""Cashback, wallet and tier queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.frames import literal_columns, union_all
from tripledger.operators import loyalty, tiers
from tripledger.plans import loyalty as jobs
from tripledger.queries.workspace import (
    AS_OF,
    split_by_arrival_time,
    open_database,
    create_seeded_warehouse,
)
from tripledger.schema import BOOKINGS


def booking_cashback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cashback of every stored booking at its client's current rate.

    Bookings that do not join to a client with a plan are excluded. Amounts are before the wallet cap.
    """
    db = open_database(spark, data_dir)
    return loyalty.booking_cashback(db, db["bookings"]).select(
        "booking_id", "client_id", "cashback_pct", "cashback"
    )


def accrue_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the cashback of all stored bookings to the stored wallet balances.

    Returns one row per client with the number of bookings credited and the balance before and after. The
    balance is capped, and is null if the opening balance or any credit is null.
    """
    db = open_database(spark, data_dir)
    return loyalty.accrue_wallets(db, db["bookings"]).select(
        "client_id", "n_credited", "opening_wallet", "wallet"
    )


def wallet_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit the stored bookings in id order and show the running balance.

    This serves as a client's wallet statement. ``capped`` marks the credits that were reduced by the
    wallet cap.
    """
    return loyalty.stored_ledger(open_database(spark, data_dir))


def cashback_lost_to_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each tier's earned cashback into the amount credited and the amount lost to the wallet cap.

    This measures what the cap costs clients. Returns one row per plan; clients with a null balance
    are counted but excluded from the amounts.
    """
    return loyalty.cashback_lost_to_cap(open_database(spark, data_dir))


def cashback_at_insert_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cashback for incoming bookings, using the point-in-time tier from the update feed.

    A booking earns at the tier in effect when it arrives. Each valid booking with a client shows that
    tier and the ``change_seq`` that set it, which is null if the stored tier still applies.
    """
    db = open_database(spark, data_dir)
    return loyalty.cashback_at_insert_tier(db, db["booking_feed"], db["update_feed"])


def refresh_tiers(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Recompute every client's tier from this year's spend and show the change.

    Spend is counted from 1 January of the ``as_of`` year, with no upper date bound. Tiers can fall as
    well as rise, and a client without bookings drops to the lowest tier.
    """
    warehouse = create_seeded_warehouse(spark, data_dir)
    jobs.run_tier_refresh(warehouse, as_of)
    return warehouse.snapshot()[jobs.LAST_TIER_REFRESH]


def check_tier_plans(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    withdrawn: Sequence[str] = ("PLUS",),
) -> DataFrame:
    """List the clients a tier refresh would assign to a tier with no plan if the ``withdrawn`` plans were removed.

    These clients' bookings would be rejected as 'no_owner'. ``n_blocked`` counts the affected rows in the
    booking feed. No tables are modified.
    """
    db = open_database(spark, data_dir)
    return tiers.check_tier_plans(db, db["booking_feed"], as_of, withdrawn)


def ingest_across_tier_refresh(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load the bookings received before ``as_of`` and then the rest, refreshing tiers after each load.

    The second load earns cashback at the refreshed tiers; the first is never recomputed. Returns one row
    per client with their booking count per load, tier after each refresh and closing wallet balance.
    """
    warehouse = create_seeded_warehouse(spark, data_dir)
    first_batch, second_batch = split_by_arrival_time(
        open_database(spark, data_dir)["booking_feed"], [as_of]
    )
    load_results = jobs.run_loyalty_cycle(
        warehouse, {"first": first_batch, "second": second_batch}, as_of
    )

    accepted_df = union_all(
        load_result.screenings[BOOKINGS].accepted(
            BOOKINGS, "client_id", *literal_columns(delivery=label)
        )
        for label, load_result in load_results.items()
    )
    booking_counts = accepted_df.groupBy("client_id").agg(
        *(
            F.count_if(F.col("delivery") == label).alias(f"n_{label}")
            for label in load_results
        )
    )
    clients_after_first_refresh = warehouse.snapshot_after(
        jobs.build_refresh_label("first")
    )["travellers"]
    return (
        warehouse.snapshot()["travellers"]
        .join(
            clients_after_first_refresh.select(
                "client_id", F.col("tier").alias("mid_tier")
            ),
            "client_id",
        )
        .join(booking_counts, "client_id", "left")
        .fillna(0, booking_counts.columns)
        .select(
            *booking_counts.columns,
            "mid_tier",
            F.col("tier").alias("final_tier"),
            "wallet",
        )
    )


def client_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store an SCD Type 2 history from the update feed's tier changes.

    The clients table keeps only the latest tier. In the history, version 1 is the stored tier, each actual
    change starts a new version, and the latest version is marked ``is_current``.
    """
    warehouse = create_seeded_warehouse(spark, data_dir)
    warehouse.run(
        lambda db: jobs.write_tier_history(
            db, open_database(spark, data_dir)["update_feed"]
        )
    )
    return warehouse.snapshot()[jobs.TIER_HISTORY]


def tier_migration_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clients by tier transition between consecutive years.

    This shows how many clients are upgraded or downgraded. Tiers are derived from spend alone, and each
    year with bookings includes all clients.
    """
    return tiers.tier_migration_by_year(open_database(spark, data_dir))


def backfill_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the loyalty programme month by month over all bookings and store the resulting history.

    This shows the tiers and balances clients would have if tiers were refreshed on the first of every month,
    starting from empty wallets. Returns one row per client for each month in which they booked.
    """
    warehouse = create_seeded_warehouse(spark, data_dir)
    warehouse.run(jobs.backfill_loyalty)
    return warehouse.snapshot()[jobs.MONTHLY_LOYALTY]
