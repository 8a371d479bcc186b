"""Evaluate any number of tier refreshes interleaved with log rows, without a separate pass per refresh.

Spend never decreases, so a client has at most three *milestones*: their insertion, and the bookings that
qualify them for PLUS and ELITE. A milestone takes effect at the next successful refresh, and a refresh succeeds
if every tier that a client qualifies for by then has a plan. Both are running aggregates over one timeline.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.frames import literal_columns, union_all
from tripledger.functions.logic import all_of, is_true
from tripledger.functions.money import to_report_amount, earned_tier
from tripledger.functions.times import booked_since_year_start
from tripledger.operators.admission import ScreeningResult, screen_bookings
from tripledger.operators.lookups import SINCE
from tripledger.operators.spend import qualifying_spend
from tripledger.operators.tiers import tier_crossings
from tripledger.scaling.joins import join_lookup
from tripledger.scaling.ordered import OrderedGroups
from tripledger.schema import BOOKINGS, CLIENTS, PLANS, TIERS
from tripledger.sources.scratch import materialize


@dataclass(frozen=True)
class TierRefreshes:
    """Refresh ``calls`` with their ``succeeded`` flag, and the resulting ``tier`` changes by ``client_id`` and ``seq``."""

    calls: DataFrame
    tier_updates: DataFrame

    def outcomes(self) -> DataFrame:
        """Return the outcome per ``seq``: 'refreshed' with the number of clients in ``n_changed``, or 'failed'."""
        change_counts = self.tier_updates.groupBy("seq").count()
        succeeded = F.col("succeeded")
        return self.calls.join(change_counts, "seq", "left").select(
            "seq",
            F.when(succeeded, "refreshed").otherwise("failed").alias("outcome"),
            F.when(succeeded, F.zeroifnull("count")).alias("n_changed"),
        )

    def final_tiers(self) -> DataFrame:
        """Return the latest ``tier`` of each client updated by a refresh."""
        return self.tier_updates.groupBy("client_id").agg(
            F.max_by("tier", "seq").alias("tier")
        )


def screen_between_refreshes(
    db: Database, booking_rows: DataFrame, refresh_calls: DataFrame, as_of: date
) -> tuple[ScreeningResult, TierRefreshes]:
    """Screen bookings, refreshing tiers at each ``seq`` of ``refresh_calls``. Clients and plans must have ``since``.

    A refresh lets clients without a tier book, and their spend can make a later refresh fail, so the calls
    are re-evaluated until their outcomes converge. Each iteration corrects at least the first wrong outcome,
    and a second iteration is needed only if a client qualifies for a tier that has no plan.
    """
    spend = materialize(qualifying_spend(db, as_of))
    insert_seq = F.col(SINCE).alias("seq")
    level = _tier_index(earned_tier(F.col("spend"))).alias("level")
    base_events = [
        db[CLIENTS.name]
        .join(spend, "client_id", "left")
        .select("client_id", insert_seq, level, "tier"),
        db[PLANS.name].select(insert_seq, _tier_index(F.col("tier")).alias("planned")),
        refresh_calls.select("seq", *literal_columns(is_call=True)),
    ]
    refreshes = _evaluate_refreshes(
        union_all(base_events).withColumn("left", F.lit(None).cast("int"))
    )
    converged = False
    while not converged:
        crossings = _find_threshold_crossings(
            screen_bookings(db, booking_rows, refreshes.tier_updates), spend, as_of
        )
        previous = refreshes
        refreshes = _evaluate_refreshes(union_all([*base_events, crossings]))
        converged = refreshes.calls.exceptAll(previous.calls).isEmpty()
    return screen_bookings(db, booking_rows, refreshes.tier_updates), refreshes


def _find_threshold_crossings(
    screening: ScreeningResult, spend: DataFrame, as_of: date
) -> DataFrame:
    """Find the accepted bookings that move a client up a ``level``. ``left`` holds the previous level."""
    qualifying_bookings = screening.accepted(BOOKINGS, "seq", "client_id").where(
        booked_since_year_start(as_of)
    )
    purchases = join_lookup(
        qualifying_bookings, spend, "client_id", spread_by="seq", how="left"
    )
    crossings = tier_crossings(
        purchases.select(
            *qualifying_bookings.columns,
            to_report_amount("spend").alias("opening_spend"),
        )
    )
    level = _tier_index(F.col("tier"))
    return crossings.select(
        "client_id", "seq", level.alias("level"), (level - 1).alias("left")
    )


def _evaluate_refreshes(events: DataFrame) -> TierRefreshes:
    """Process milestones, plans and calls in ``seq`` order. Pre-existing rows have a null ``seq`` and sort first."""
    aggregations = {}
    for level, tier in enumerate(TIERS):
        enters_tier, leaves_tier, adds_plan = (
            is_true(F.col(name) == level) for name in ("level", "left", "planned")
        )
        aggregations |= {
            f"n_{tier}": (F.sum, enters_tier.cast("int") - leaves_tier.cast("int")),
            f"has_{tier}": (F.max, adds_plan),
        }
    succeeded = F.col("is_call") & all_of(
        (F.col(f"n_{tier}") == 0) | F.col(f"has_{tier}") for tier in TIERS
    )
    running = (
        OrderedGroups.of(
            events.withColumn("log", F.lit(0)), "log", ["seq", "client_id", "level"]
        )
        .so_far(**aggregations)
        .later(due=(F.min, F.when(succeeded, F.col("seq"))))
    )
    timeline = materialize(
        running.rows.select(*events.columns, "due", succeeded.alias("succeeded"))
    )

    # A client's first row includes their insert event, which carries their initial tier.
    previous_tier = F.coalesce(
        F.lag("tier").over(Window.partitionBy("client_id").orderBy("seq")), "first_tier"
    )
    tier_updates = (
        timeline.dropna(subset=["client_id", "due"])
        .groupBy("client_id", F.col("due").alias("seq"))
        .agg(
            F.lit(list(TIERS))[F.max("level")].alias("tier"),
            F.max("tier").alias("first_tier"),
        )
        .withColumn("is_change", ~F.equal_null("tier", previous_tier))
        .where("is_change")
    )
    refresh_calls = timeline.where("is_call").select("seq", "succeeded")
    return TierRefreshes(
        refresh_calls, materialize(tier_updates.select("client_id", "seq", "tier"))
    )


def _tier_index(tier: Column) -> Column:
    """Return the zero-based index of a tier in ``TIERS``."""
    return (F.array_position(F.lit(list(TIERS)), tier) - 1).cast("int")
