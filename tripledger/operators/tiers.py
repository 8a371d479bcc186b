"""Subscription tier assignment based on spend, and tier history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.frames import stack_rows, union_all
from tripledger.functions.conversion import converted
from tripledger.functions.money import TIER_THRESHOLDS, to_report_amount, earned_tier
from tripledger.operators.lookups import found, look_up, get_lookup_tables
from tripledger.operators.spend import client_spend, qualifying_spend, yearly_spend
from tripledger.operators.validation import valid_rows
from tripledger.scaling.ordered import OrderedGroups
from tripledger.schema import BOOKINGS, CLIENTS, PLANS, PROVIDERS


def refreshed_tiers(
    db: Database, as_of: date, thresholds: Mapping[str, int] = TIER_THRESHOLDS
) -> DataFrame:
    """Recompute each client's ``tier`` from year-to-date ``spend``, keeping the previous one as ``old_tier``."""
    return (
        db["travellers"]
        .join(qualifying_spend(db, as_of), "client_id", "left")
        .withColumnRenamed("tier", "old_tier")
        .withColumns(
            {
                "tier": earned_tier(F.col("spend"), thresholds),
                "spend": to_report_amount("spend"),
            }
        )
    )


def filter_clients_without_plan(
    db: Database, clients: DataFrame, withdrawn: Sequence[str] = ()
) -> DataFrame:
    """Return clients whose ``tier`` has no stored plan or is ``withdrawn``. These clients cannot book."""
    # Safe to broadcast: plans are keyed by tier, which has only three allowed values.
    active_plans = F.broadcast(db[PLANS.name].where(~F.col("tier").isin(*withdrawn)))
    return clients.join(active_plans, "tier", "left_anti")


def check_tier_plans(
    db: Database, booking_rows: DataFrame, as_of: date, withdrawn: Sequence[str] = ()
) -> DataFrame:
    """Return clients that a tier refresh would leave without a plan, with their count of blocked booking rows."""
    clients_without_plan = filter_clients_without_plan(
        db, refreshed_tiers(db, as_of), withdrawn
    )
    booking_counts = (
        look_up(
            valid_rows(booking_rows, BOOKINGS, "seq"),
            get_lookup_tables(db, booking_rows),
            PROVIDERS,
        )
        .where(F.isnull("provider_id") | found(PROVIDERS))
        .transform(client_spend, db["trips"])
        .select("client_id", "n_bookings")
    )
    return clients_without_plan.join(booking_counts, "client_id", "left").select(
        "client_id",
        "spend",
        "old_tier",
        F.col("tier").alias("new_tier"),
        F.zeroifnull("n_bookings").alias("n_blocked"),
    )


def tier_changes(db: Database, update_rows: DataFrame) -> DataFrame:
    """Return the deduplicated updates that set a client's tier to a stored plan or to null."""
    changes = update_rows.where(
        "column_name = 'tier' AND client_id IS NOT NULL"
    ).select(
        "client_id", "seq", "received_at", converted(CLIENTS["tier"]).alias("tier")
    )
    return (
        look_up(changes, db, PLANS)
        .where(F.isnull("tier") | found(PLANS))
        .select(*changes.columns)
        .distinct()
    )


def tier_history(db: Database, update_rows: DataFrame) -> DataFrame:
    """Build each client's tier history as versioned validity periods (SCD Type 2).

    The stored tier is included with a null ``seq``, so it sorts first and becomes the initial version.
    """
    stored_tiers = db["travellers"].select("client_id", "tier")
    tier_events = union_all(
        [
            stored_tiers,
            tier_changes(db, update_rows).join(stored_tiers, "client_id", "left_semi"),
        ]
    )
    periods = (
        OrderedGroups.of(tier_events, "client_id", ["seq"])
        .earlier(previous=(F.max, F.struct("seq", "tier")))
        .where(F.isnull("previous") | ~F.equal_null("tier", "previous.tier"))
        .so_far(version=(F.sum, F.lit(1)))
        .later(successor=(F.min, F.struct("seq", "received_at")))
    )
    return periods.rows.select(
        "client_id",
        "version",
        "tier",
        F.col("received_at").alias("valid_from"),
        F.col("successor.received_at").alias("valid_to"),
        F.isnull("successor").alias("is_current"),
    )


def tier_crossings(
    purchases: DataFrame, thresholds: Mapping[str, int] = TIER_THRESHOLDS
) -> DataFrame:
    """Return purchases that take a client's cumulative spend above a threshold, one row per ``tier`` earned.

    ``purchases`` must have ``client_id``, ``seq``, ``booking_id``, ``price`` and ``opening_spend``,
    the client's spend before any of these purchases.
    """
    running_totals = OrderedGroups.of(
        purchases.where("price > 0"), "client_id", ["seq"]
    ).so_far(added=(F.sum, "price"))
    tier_levels = stack_rows(
        ["tier", "level"],
        *((F.lit(tier), F.lit(level)) for tier, level in thresholds.items()),
    )
    return (
        running_totals.rows.select(
            "*",
            to_report_amount(F.col("opening_spend") + F.col("added")).alias("spend"),
            tier_levels,
        )
        .where("spend > level AND spend - price <= level")
        .select("client_id", "tier", "seq", "booking_id", "spend")
    )


def tier_migration_by_year(db: Database) -> DataFrame:
    """Count clients per year-over-year transition between earned tiers, for every year with bookings.

    Clients with no spend in either year stay in the lowest tier. To avoid a cross join of clients and
    years, they are counted as the total minus the active clients. Each year with bookings gets one
    placeholder row with a null ``client_id``, which marks the group that receives this remainder.
    """
    clients = db["travellers"]
    null_value = F.lit(None)
    this_and_next_year = stack_rows(
        ["year", "spend_before", "spend"],
        ("year", null_value, "spend"),
        (F.col("year") + 1, "spend", null_value),
    )
    active_clients = (
        yearly_spend(db)
        .join(clients, "client_id", "left_semi")
        .select("client_id", this_and_next_year)
        .groupBy("client_id", "year")
        .agg(F.max("spend_before").alias("spend_before"), F.max("spend").alias("spend"))
    )
    booking_years = db["bookings"].select(F.year("booked_at").alias("year")).distinct()
    transitions = (
        union_all([active_clients, booking_years])
        .withColumns(
            {
                "from_tier": earned_tier(F.col("spend_before")),
                "to_tier": earned_tier(F.col("spend")),
            }
        )
        .groupBy("year", "from_tier", "to_tier")
        .agg(
            F.count("client_id").alias("n_active"),
            to_report_amount(F.sum("spend")).alias("spend"),
            F.bool_or(F.isnull("client_id")).alias("takes_remainder"),
        )
        .withColumn("n_all", clients.agg(F.count("*")).scalar())
    )
    # The window is cheap: after aggregation, each year has at most nine rows.
    year_window = Window.partitionBy("year")
    inactive_count = F.when(
        F.col("takes_remainder"), F.col("n_all") - F.sum("n_active").over(year_window)
    ).otherwise(0)
    return (
        transitions.withColumn("n_clients", F.col("n_active") + inactive_count)
        .withColumn("has_bookings", F.bool_or("takes_remainder").over(year_window))
        .where("has_bookings AND n_clients > 0")
        .select("year", "from_tier", "to_tier", "n_clients", "spend")
    )
