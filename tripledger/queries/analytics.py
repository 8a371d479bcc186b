"""Client and provider grouping, provider bundles and sketch-based estimates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripledger.analytics import addresses, bundles, estimates, groups
from tripledger.database import Changes
from tripledger.queries.workspace import AS_OF, open_database, create_seeded_warehouse


def duplicate_client_groups(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Group accounts that belong to the same person and show their combined spend.

    A person with several accounts may miss a tier that they have earned. Every client is listed with
    their group, which is identified by its lowest client id.
    """
    return groups.duplicate_client_groups(open_database(spark, data_dir), as_of)


def provider_substitution_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group, per service kind, the providers between which consolidation could reassign bookings.

    Groups are connected components, in which providers of a kind are linked if they share a trip. Every
    provider of that kind is listed with its group's lowest id and size.
    """
    return groups.provider_substitution_groups(open_database(spark, data_dir))


def provider_bundles(
    spark: SparkSession, data_dir: str, min_trips: int = 5
) -> DataFrame:
    """List the pairs and triples of providers that are frequently booked on the same trip.

    They are candidates for package deals. The counts are exact, and ``provider_3`` is null for a pair.
    """
    return bundles.provider_bundles(open_database(spark, data_dir), min_trips)


def match_address_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every raw address to its canonical place.

    Join a listing to this table to group it by place regardless of case, accents, typos and appended
    notes.
    """
    return addresses.match_address_variants(open_database(spark, data_dir))


def approx_clients_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct clients per provider.

    The booking counts are exact; the client counts are typically within one percent.
    """
    return estimates.clients_per_provider(open_database(spark, data_dir))


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly client sketches and use them to estimate active clients per month, per year and overall.

    Distinct counts are not additive, but their sketches can be merged. ``period`` has the form '2023-05',
    '2023' or 'all'.
    """
    warehouse = create_seeded_warehouse(spark, data_dir)
    table_name = "monthly_client_sketches"
    warehouse.run(
        lambda db: Changes().replace(table_name, estimates.monthly_client_sketches(db))
    )
    return estimates.active_clients(warehouse.snapshot()[table_name])


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of yearly client spend, to put the tier thresholds in context.

    Each year has six rows, from the 25th to the 99th percentile of the clients who booked that year.
    """
    return estimates.spend_quantiles(open_database(spark, data_dir))


def approx_frequent_routes(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent routes without grouping by every pair of addresses.

    A route is a pair of raw departure and return addresses. It is listed if it accounts for at least
    ``min_share`` of all transports.
    """
    return estimates.frequent_routes(
        open_database(spark, data_dir)["transport_bookings"], min_share
    )
