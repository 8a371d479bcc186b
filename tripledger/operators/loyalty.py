"""Cashback and wallet balance calculations.

Every booking credits a percentage of its price to its owner's wallet, which is capped. Credits are never
negative, so capping after each booking equals capping the total once, and the balance is a plain
aggregate. A null price, rate or opening balance makes all subsequent balances null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.frames import literal_columns, union_all
from tripledger.functions.logic import is_true
from tripledger.functions.money import (
    WALLET_CAP,
    to_report_amount,
    cap_balance,
    cashback,
    earned_tier,
    from_cents,
    null_propagating_sum,
)
from tripledger.functions.times import month_start
from tripledger.operators.rate_card import RateCard
from tripledger.operators.tiers import tier_changes
from tripledger.operators.validation import valid_rows
from tripledger.scaling.joins import join_lookup
from tripledger.scaling.ordered import OrderedGroups
from tripledger.scaling.skew import has_hot_keys
from tripledger.schema import BOOKINGS
from tripledger.sources.scratch import materialize


def get_cashback_rates(db: Database) -> DataFrame:
    """Return each tier's ``cashback_pct``. There are at most three tiers, so the result is broadcast."""
    return F.broadcast(db["subscription_plans"].select("tier", "cashback_pct"))


def trip_owners(db: Database) -> DataFrame:
    """Return the trips whose client has a plan, with that client's ``opening_wallet`` and cashback rate."""
    clients = (
        db["travellers"]
        .join(get_cashback_rates(db), "tier")
        .withColumnRenamed("wallet", "opening_wallet")
    )
    client_rates = clients.select("client_id", "opening_wallet", "cashback_pct")
    return join_lookup(db["trips"], client_rates, "client_id", spread_by="trip_id")


def with_cashback(bookings: DataFrame) -> DataFrame:
    """Add a ``cashback`` column computed from ``price`` and ``cashback_pct``."""
    return bookings.withColumn(
        "cashback", cashback(F.col("price"), F.col("cashback_pct"))
    )


def booking_cashback(db: Database, bookings: DataFrame) -> DataFrame:
    """Return one credit per booking that has an owner, adding the ``trip_owners`` columns and ``cashback``."""
    return with_cashback(
        join_lookup(bookings, trip_owners(db), "trip_id", spread_by="booking_id")
    )


def closing_wallets(credits: DataFrame, cap: Decimal = WALLET_CAP) -> DataFrame:
    """Return the closing ``wallet`` balance of each client in ``credits``."""
    balance = F.max("opening_wallet") + null_propagating_sum("cashback")
    return credits.groupBy("client_id").agg(cap_balance(balance, cap).alias("wallet"))


def accrue_wallets(
    db: Database, bookings: DataFrame, cap: Decimal = WALLET_CAP
) -> DataFrame:
    """Return every client's ``tier``, ``n_credited`` bookings, ``earned`` cashback, and opening and closing balance."""
    rate_card = RateCard.of(db)
    is_credited = F.col("tier").isin(*rate_card.percent) & F.isnotnull("n_bookings")
    earned = F.when(is_credited, rate_card.cashback_at(F.col("tier"))).otherwise(0)
    return (
        db["travellers"]
        .join(rate_card.client_totals(bookings, db["trips"]), "client_id", "left")
        .select(
            "client_id",
            "tier",
            F.when(is_credited, F.col("n_bookings")).otherwise(0).alias("n_credited"),
            earned.alias("earned"),
            F.col("wallet").alias("opening_wallet"),
            cap_balance(F.col("wallet") + earned, cap).alias("wallet"),
        )
    )


def wallet_ledger(
    credits: DataFrame,
    order_by: str,
    cap: Decimal = WALLET_CAP,
    *,
    hot_keys: bool | None = None,
) -> DataFrame:
    """Add the running ``balance`` after each credit, ordered by ``order_by``, and whether the credit was ``capped``."""
    running = OrderedGroups.of(
        credits, "client_id", [order_by], hot_keys=hot_keys
    ).so_far(earned=(F.sum, "cashback"), all_known=(F.min, F.isnotnull("cashback")))
    uncapped = F.when(F.col("all_known"), F.col("opening_wallet") + F.col("earned"))
    is_capped = is_true((uncapped > cap) & (F.col("cashback") > 0))
    return running.rows.select(
        *credits.columns,
        cap_balance(uncapped, cap).alias("balance"),
        is_capped.alias("capped"),
    )


def ledger_with_updates(
    credits: DataFrame, updates: DataFrame, cap: Decimal = WALLET_CAP
) -> DataFrame:
    """Return ``client_id``, ``seq``, ``is_update`` and the resulting ``wallet`` and ``tier`` per credit and update.

    Both inputs include the client's ``opening_wallet`` and ``tier``. An update sets its ``column_name`` to
    ``new_wallet`` or ``new_tier`` and is applied after any credit with the same ``seq``. A wallet update resets
    the capped running sum, even if the balance is null.
    """
    common_columns = ("client_id", "seq", "opening_wallet", "tier")
    updated_column = F.col("column_name")
    entries = [
        credits.select(*common_columns, "cashback", *literal_columns(is_update=False)),
        updates.select(
            *common_columns,
            "column_name",
            "new_wallet",
            "new_tier",
            *literal_columns(is_update=True),
        ),
    ]
    is_null_credit = F.isnull("cashback") & ~F.col("is_update")
    running = (
        OrderedGroups.of(union_all(entries), "client_id", ["seq", "is_update"])
        .so_far(
            tier_update=(
                F.max,
                F.when(updated_column == "tier", F.struct("seq", "new_tier")),
            )
        )
        .since_restart(
            updated_column == "wallet",
            ["new_wallet"],
            earned=to_report_amount("cashback"),
            n_unknown=is_null_credit.cast("int"),
        )
    )
    base_balance = F.when(F.isnull("restart"), F.col("opening_wallet")).otherwise(
        F.col("restart.new_wallet")
    )
    wallet = cap_balance(
        F.when(F.col("n_unknown") == 0, base_balance + F.col("earned")), cap
    )
    tier = F.when(F.isnull("tier_update"), F.col("tier")).otherwise(
        F.col("tier_update.new_tier")
    )
    return running.rows.select(
        "client_id", "seq", "is_update", wallet.alias("wallet"), tier.alias("tier")
    )


def stored_ledger(db: Database, cap: Decimal = WALLET_CAP) -> DataFrame:
    """Build the ledger of all stored bookings, credited in id order on top of the stored wallet balances."""
    credits = booking_cashback(db, db["bookings"]).select(
        "client_id", "booking_id", "cashback", "opening_wallet"
    )
    has_hot_clients = has_hot_keys(
        db["bookings"], "client_id", lambda sample: sample.join(db["trips"], "trip_id")
    )
    return wallet_ledger(credits, "booking_id", cap, hot_keys=has_hot_clients).drop(
        "opening_wallet"
    )


def cashback_lost_to_cap(db: Database, cap: Decimal = WALLET_CAP) -> DataFrame:
    """Return the cashback earned, credited and forfeited to the wallet cap for each plan.

    Clients with a null balance are counted in ``n_unknown`` and excluded from the sums.
    """
    excess = F.col("opening_wallet") + F.col("earned") - cap
    per_tier = (
        accrue_wallets(db, db["bookings"], cap)
        .groupBy("tier")
        .agg(
            F.count("*").alias("n_clients"),
            F.count_if(excess.isNull()).alias("n_unknown"),
            F.count_if(excess > 0).alias("n_capped"),
            to_report_amount(F.sum(F.when(excess.isNotNull(), F.col("earned")))).alias(
                "earned"
            ),
            to_report_amount(F.sum(F.when(excess > 0, excess))).alias("forfeited"),
        )
    )
    return (
        db["subscription_plans"]
        .join(per_tier, "tier", "left")
        .select(
            "tier",
            *(
                F.zeroifnull(name).alias(name)
                for name in ("n_clients", "n_unknown", "n_capped")
            ),
            to_report_amount("earned").alias("earned"),
            to_report_amount(F.col("earned") - F.col("forfeited")).alias("credited"),
            to_report_amount("forfeited").alias("forfeited"),
        )
    )


def cashback_at_insert_tier(
    db: Database, booking_rows: DataFrame, update_rows: DataFrame
) -> DataFrame:
    """Compute each valid incoming booking's cashback using its owner's tier at insert time.

    This is an as-of join, implemented by merging bookings and tier changes into one sequence per client
    and forward-filling the latest change. A change with the same ``seq`` as a booking applies after it.
    """
    new_bookings = (
        valid_rows(booking_rows, BOOKINGS, "seq")
        .join(db["trips"], "trip_id")
        .join(db["travellers"], "client_id")
        .select(
            "client_id",
            "seq",
            "tier",
            "booking_id",
            "price",
            *literal_columns(is_change=False),
        )
    )
    changes = tier_changes(db, update_rows).select(
        "client_id", "seq", "tier", *literal_columns(is_change=True)
    )
    timeline = OrderedGroups.of(
        materialize(union_all([new_bookings, changes])),
        "client_id",
        ["seq", "is_change"],
    )
    effective_tier = F.when(F.isnull("latest"), F.col("tier")).otherwise(
        F.col("latest.tier")
    )
    bookings = (
        timeline.so_far(
            latest=(F.max, F.when(F.col("is_change"), F.struct("seq", "tier")))
        )
        .rows.where("NOT is_change")
        .withColumns({"tier": effective_tier, "change_seq": F.col("latest.seq")})
        .join(get_cashback_rates(db), "tier", "left")
    )
    return with_cashback(bookings).select(
        "seq", "booking_id", "client_id", "tier", "change_seq", "cashback"
    )


def monthly_loyalty(db: Database, cap: Decimal = WALLET_CAP) -> DataFrame:
    """Return each client's tier, spend, cashback and wallet by month, assuming monthly tier refreshes.

    The windows hold one row per calendar month, however many bookings a client has, and share one sort.
    """
    rate_card = RateCard.of(db)
    year_window = Window.partitionBy("client_id", "year").orderBy("month")
    client_window = Window.partitionBy("client_id").orderBy("year", "month")
    prior_months_window = year_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = client_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        rate_card.client_totals(
            db["bookings"], db["trips"], month=month_start("booked_at")
        )
        .repartition("client_id")
        .join(db["travellers"], "client_id", "left_semi")
        .withColumn("year", F.year("month"))
        .withColumn("spent", from_cents(F.sum("spend_cents").over(prior_months_window)))
        .withColumn("tier", earned_tier(F.col("spent")))
        .withColumns(
            {
                "spend": to_report_amount(from_cents(F.col("spend_cents"))),
                "cashback": rate_card.cashback_at(F.col("tier")),
            }
        )
        .withColumn(
            "earned",
            F.when(
                F.min(F.isnotnull("cashback")).over(running_window),
                F.sum("cashback").over(running_window),
            ),
        )
        .select(
            "client_id",
            "month",
            "tier",
            "spend",
            "cashback",
            cap_balance(F.col("earned"), cap).alias("wallet"),
        )
    )
