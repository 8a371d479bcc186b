"""Pre-aggregate cashback at every plan's rate before the client's tier is known.

Cashback is rounded per booking, but a booking's rate is only known after joining its trip and client,
or summing earlier months. There are at most three plans, so the bookings scan sums the cashback at
every plan's rate. Per-trip totals are then shuffled instead of bookings, a trip with many bookings
joins as one row, and the sum for the client's tier is selected at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.functions.logic import select_by_name
from tripledger.functions.money import cashback_cents, from_cents, to_cents


@dataclass(frozen=True)
class RateCard:
    """The cashback ``percent`` of each stored plan, keyed by tier."""

    percent: dict[str, int | None]

    @classmethod
    def of(cls, db: Database) -> RateCard:
        """Load the cashback rates of the stored plans."""
        return cls(
            dict(db["subscription_plans"].select("tier", "cashback_pct").collect())
        )

    def client_totals(
        self, bookings: DataFrame, trips: DataFrame, **periods: Column
    ) -> DataFrame:
        """Aggregate ``n_bookings``, ``spend_cents`` and the sums used by ``cashback_at`` per client and period."""
        cents = F.col("cents")
        aggregations = {
            "n_bookings": F.count("*"),
            "n_priced": F.count(cents),
            "spend_cents": F.sum(cents),
        }
        for tier, column in self._columns.items():
            aggregations[column] = F.sum(
                cashback_cents(cents, F.lit(self.percent[tier]))
            )
        return (
            bookings.withColumns({"cents": to_cents(F.col("price")), **periods})
            .groupBy("trip_id", *periods)
            .agg(*(expr.alias(name) for name, expr in aggregations.items()))
            .join(trips, "trip_id")
            .groupBy("client_id", *periods)
            .agg(*(F.sum(name).alias(name) for name in aggregations))
        )

    def cashback_at(self, tier: Column) -> Column:
        """Return a ``client_totals`` row's cashback at ``tier``, or null if a price, the plan or its rate is missing."""
        cents = select_by_name(
            tier, {name: F.col(column) for name, column in self._columns.items()}
        )
        return F.when(F.col("n_priced") == F.col("n_bookings"), from_cents(cents))

    @property
    def _columns(self) -> dict[str, str]:
        return {
            tier: f"cents_at_plan_{index}" for index, tier in enumerate(self.percent)
        }
