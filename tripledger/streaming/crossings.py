"""Emit a one-time signal when a client's year-to-date spend first qualifies for a higher tier."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripledger.database import Changes, Database
from tripledger.frames import union_all
from tripledger.functions.money import to_report_amount
from tripledger.functions.times import booked_since_year_start
from tripledger.operators.spend import qualifying_spend
from tripledger.operators.tiers import tier_crossings
from tripledger.plans.credits import after_settling, ingest_bookings_unpaid
from tripledger.plans.loads import ingest_bookings
from tripledger.scaling.joins import join_lookup
from tripledger.schema import BOOKINGS
from tripledger.sources.scratch import materialize
from tripledger.sources.warehouse import Warehouse
from tripledger.streaming.runner import make_settlement_trigger, start_job

TIER_SIGNALS = "tier_signals"


def stream_tier_crossings(
    warehouse: Warehouse,
    stream: DataFrame,
    interval: str | None = None,
    *,
    as_of: date,
    settle_every: int = 1,
) -> StreamingQuery:
    """Load bookings as they arrive in ``seq`` order, and append a signal for each tier reached.

    Stored bookings are aggregated once per year. After that, each batch incrementally updates the spend
    of its own clients only, so all of the warehouse's bookings must be loaded through this job.

    Wallets and stored spend are updated only every ``settle_every`` batches. The other batches are
    append-only, but still emit their signals immediately.
    """
    should_settle = make_settlement_trigger(warehouse, "tier_crossings", settle_every)
    spend_table = _spend_table_name(as_of)
    warehouse.run(
        lambda db: Changes().replace(spend_table, qualifying_spend(db, as_of)),
        f"open {spend_table}",
    )

    def load_batch(db: Database, batch_df: DataFrame) -> Changes:
        return signal_tier_crossings(db, batch_df, as_of, settle=should_settle())

    return start_job(warehouse, "tier_crossings", stream, load_batch, interval)


def signal_tier_crossings(
    db: Database, feed_rows: DataFrame, as_of: date, *, settle: bool = True
) -> Changes:
    """Load one batch of bookings, emit its tier signals and update the spend of its clients.

    If ``settle`` is false, the new totals are appended to a pending table. Spend never decreases, so a client's
    maximum total is the current one.
    """
    load = (after_settling(ingest_bookings) if settle else ingest_bookings_unpaid)(
        db, feed_rows
    )
    spend_table = _spend_table_name(as_of)
    pending_table = f"pending_{_spend_table_name(as_of)}"
    has_pending = pending_table in db and not db[pending_table].isEmpty()
    qualifying_bookings = (
        load.screenings[BOOKINGS]
        .accepted(BOOKINGS, "seq", "client_id")
        .where(booked_since_year_start(as_of) & F.isnotnull("price"))
        .select("client_id", "seq", "booking_id", "price")
    )
    with_spend = join_lookup(
        qualifying_bookings, db[spend_table], "client_id", spread_by="seq", how="left"
    )
    if has_pending:
        pending_spend = _max_spend_by_client(db[pending_table]).withColumnRenamed(
            "spend", "latest"
        )
        with_spend = join_lookup(
            with_spend,
            pending_spend,
            "client_id",
            spread_by="seq",
            how="left",
            origin=qualifying_bookings,
        )
        with_spend = with_spend.withColumn("spend", F.coalesce("latest", "spend"))
    purchases = materialize(
        with_spend.select(
            *qualifying_bookings.columns,
            to_report_amount("spend").alias("opening_spend"),
        )
    )
    spend = purchases.groupBy("client_id").agg(
        to_report_amount(F.max("opening_spend") + F.sum("price")).alias("spend")
    )

    changes = load.append(TIER_SIGNALS, tier_crossings(purchases))
    if not settle:
        return changes.append(pending_table, spend)
    if has_pending:
        changes = changes.replace(pending_table, spend.limit(0))
        spend = _max_spend_by_client(spend, db[pending_table])
    return changes.upsert(spend_table, spend, ["client_id"])


def _max_spend_by_client(*spend_dfs: DataFrame) -> DataFrame:
    return union_all(spend_dfs).groupBy("client_id").agg(F.max("spend").alias("spend"))


def _spend_table_name(as_of: date) -> str:
    return f"client_spend_{as_of.year}"
