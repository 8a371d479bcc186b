"""Reports and lookups on the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripledger.operators import reports
from tripledger.plans import publishing
from tripledger.queries.workspace import create_empty_warehouse, open_database


def clients_per_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clients in each subscription tier.

    Clients with a null tier are grouped into a separate row, whose count is 0.
    """
    return reports.clients_per_tier(open_database(spark, data_dir))


def clients_with_all_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clients who have bought all three kinds of service.

    The activity, hotel and transport may belong to different trips. The result has the schema of the
    clients table.
    """
    return reports.clients_with_all_kinds(open_database(spark, data_dir))


def clients_with_every_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each client's activity bookings and flag clients who own every activity booking.

    Returns every client row with the added columns ``n_owned``, ``n_required`` and ``qualifies``.
    """
    return reports.clients_with_every_activity(open_database(spark, data_dir))


def revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum booking prices by booking year.

    Revenue is attributed to the year in which the booking was made, regardless of the service date.
    """
    return reports.revenue_by_year(open_database(spark, data_dir))


def provider_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of priced bookings and the total revenue for each provider.

    Providers with no bookings are omitted. Bookings with a null provider are grouped into one row.
    """
    return reports.provider_revenue(open_database(spark, data_dir))


def revenue_by_kind_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by year and by each booking's combination of service kinds.

    A booking with several kinds is counted under a single combination, such as 'HT', so the groups sum to
    the year's revenue. Bookings with no detail rows yet are grouped under 'none'.
    """
    return reports.revenue_by_kind_mix(open_database(spark, data_dir))


def top_wallet_clients(
    spark: SparkSession, data_dir: str, tier: str = "ELITE"
) -> DataFrame:
    """List the clients with the highest wallet balance in the given tier.

    Balances are capped, so many clients can tie. All ties are included.
    """
    return reports.top_wallet_clients(open_database(spark, data_dir), tier)


def activity_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each activity with its date, location and client name.

    Activities whose booking has no matching trip are excluded. The name is null if the trip has no
    client.
    """
    return reports.activity_listing(open_database(spark, data_dir))


def client_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clients by lifetime spend.

    Only clients with bookings are included. Null totals sort first, and ties are broken by
    client id.
    """
    return reports.client_spend_ranking(open_database(spark, data_dir))


def client_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each client's trips, bookings, detail rows and providers.

    Intended as an overview for support staff. Includes every client, with their wallet balance.
    """
    return reports.client_portfolios(open_database(spark, data_dir))


def trip_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chronological itinerary for each trip, with client and provider names.

    Returns one row per activity, hotel stay and transport. ``position`` is the row number within the trip,
    ordered by date.
    """
    return reports.trip_itineraries(open_database(spark, data_dir))


def trip_bookings(
    spark: SparkSession, data_dir: str, trip_id: int | None = None
) -> DataFrame:
    """Return the stored bookings for one trip or, by default, for every trip referenced in the booking feed."""
    db = open_database(spark, data_dir)
    return reports.trip_bookings(db, db["booking_feed"] if trip_id is None else trip_id)


def client_status(
    spark: SparkSession, data_dir: str, client_id: int | None = None
) -> DataFrame:
    """Return the wallet balance and tier for one client or, by default, for all clients."""
    return reports.client_status(open_database(spark, data_dir), client_id)


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight standard reports and return their row counts and control totals.

    The reports are computed from a single snapshot and published atomically, so their totals can be
    reconciled with each other.
    """
    return publishing.publish_reports(
        open_database(spark, data_dir), create_empty_warehouse(spark)
    )
