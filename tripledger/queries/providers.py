"""Queries on provider services and per-trip provider consolidation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripledger.operators import providers
from tripledger.operators.admission import compute_detail_outcomes
from tripledger.queries.workspace import open_database


def provider_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the services offered by each stored booking's provider.

    Returns one row per booking. ``provider_found`` distinguishes a missing provider from one whose services
    are unknown.
    """
    db = open_database(spark, data_dir)
    return providers.provider_services(
        db, db["bookings"].select("booking_id", "provider_id")
    )


def first_providers(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Show the services offered by the ``n`` providers with the lowest ids."""
    return providers.first_providers(open_database(spark, data_dir), n)


def consolidate_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat every detail feed row as a consolidation request and show each booking's final provider.

    Unlike a load, this neither validates the rows nor checks the current provider. Every booking is
    listed with its original and final provider and ``n_moves``; reassignments can cancel out.
    """
    db = open_database(spark, data_dir)
    bookings = providers.before_and_after(
        db["bookings"], providers.consolidate_providers(db, db["detail_feed"])
    )
    return bookings.select(
        "booking_id", "old_provider_id", "new_provider_id", "n_moves"
    )


def consolidation_revenue_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how loading the detail feed would shift revenue between providers.

    Each provider with bookings is listed with its bookings, trips and revenue before and after.
    Reassignments only redistribute bookings, so the totals stay the same.
    """
    db = open_database(spark, data_dir)
    return providers.revenue_shift(
        db["bookings"], compute_detail_outcomes(db, db["detail_feed"])
    )


def minimum_provider_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a minimum set cover: the fewest of each trip's providers that offer every service the trip needs.

    Consolidation is greedy, and this is the best result it could achieve. Each trip with detail rows shows the
    kinds ``needed``, its current providers, and the size and provider ids of the cover, which are null if no
    cover exists.
    """
    return providers.minimum_provider_cover(open_database(spark, data_dir))
