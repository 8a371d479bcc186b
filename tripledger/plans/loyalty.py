"""Loyalty programme jobs: tier refreshes, the load-and-refresh cycle, and history tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.database import Changes, Database
from tripledger.operators.loyalty import monthly_loyalty
from tripledger.operators.tiers import refreshed_tiers, tier_history
from tripledger.plans.loads import LoadResult, ingest_bookings
from tripledger.schema import BOOKINGS, CLIENTS
from tripledger.sources.scratch import materialize
from tripledger.sources.warehouse import Warehouse

LAST_TIER_REFRESH = "last_tier_refresh"
TIER_HISTORY = "client_tier_history"
MONTHLY_LOYALTY = "monthly_loyalty"


def refresh_tiers(db: Database, as_of: date) -> Changes:
    """Recompute every client's tier from their spend since 1 January of the ``as_of`` year.

    The spend and the old and new tiers are written to a separate audit table to explain each change.
    """
    clients = materialize(refreshed_tiers(db, as_of))
    audit_df = clients.select(
        "client_id", "spend", "old_tier", F.col("tier").alias("new_tier")
    )
    return Changes.replacing(
        {CLIENTS.name: clients.select(*CLIENTS.columns), LAST_TIER_REFRESH: audit_df}
    )


def run_tier_refresh(
    warehouse: Warehouse, as_of: date, label: str | None = None
) -> None:
    """Run and commit ``refresh_tiers``, reading only bookings from the ``as_of`` year onwards."""

    def refresh(db: Database) -> Changes:
        return refresh_tiers(
            db.with_tables({BOOKINGS.name: warehouse.bookings_since(as_of.year)}), as_of
        )

    warehouse.run(refresh, label)


def run_loyalty_cycle(
    warehouse: Warehouse, deliveries: Mapping[str, DataFrame], as_of: date
) -> dict[str, LoadResult | None]:
    """Load each labelled delivery of bookings and refresh the tiers after it.

    Order matters: a booking earns cashback once, at the tier in effect when it is loaded. Steps that
    are already committed are skipped, so an interrupted cycle is safe to rerun.
    """
    load_results = {}
    for label, feed_df in deliveries.items():
        load_results[label] = warehouse.run(
            partial(ingest_bookings, feed_rows=feed_df), label
        )
        run_tier_refresh(warehouse, as_of, build_refresh_label(label))
    return load_results


def build_refresh_label(delivery: str) -> str:
    """Return the commit label for the tier refresh that follows a delivery."""
    return f"tiers after {delivery}"


def write_tier_history(db: Database, update_rows: DataFrame) -> Changes:
    """Write the tier validity periods derived from the stored tiers and the given tier updates."""
    return Changes().replace(TIER_HISTORY, tier_history(db, update_rows))


def backfill_loyalty(db: Database) -> Changes:
    """Write each client's monthly tier, cashback and wallet balance over the full booking history."""
    return Changes().replace(MONTHLY_LOYALTY, monthly_loyalty(db))
