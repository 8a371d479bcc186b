"""Reports and lookup queries on the agency's clients, trips and revenue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.frames import union_all
from tripledger.functions.money import AMOUNT_TYPE
from tripledger.functions.services import (
    ALL_KINDS_MASK,
    KIND_BITS,
    kind_letters,
    masks_overlap,
)
from tripledger.operators.details import booking_kinds, detail_rows
from tripledger.operators.lookups import filter_bookings_by_trips
from tripledger.operators.spend import client_spend
from tripledger.operators.totals import revenue_totals
from tripledger.scaling.joins import join_lookup, hybrid_skew_join
from tripledger.scaling.ordered import OrderedGroups, with_global_row_number
from tripledger.scaling.skew import has_hot_keys, hot_keys
from tripledger.schema import BOOKINGS


def clients_per_tier(db: Database) -> DataFrame:
    """Count clients by tier. Only non-null tiers are counted, so the null tier's row has a count of 0."""
    return db["travellers"].groupBy("tier").agg(F.count("tier").alias("n_clients"))


def client_purchases(db: Database) -> DataFrame:
    """Aggregate ``spend``, the ``kinds`` bitmask and ``n_owned`` activity bookings per client with bookings.

    Reports that run together can share this as ``purchases``. Otherwise, each computes only the column it needs.
    """
    kinds = F.bit_or("kinds").alias("kinds")
    return (
        db["bookings"]
        .join(booking_kinds(db), "booking_id", "left")
        .groupBy("trip_id")
        .agg(
            F.sum("price").alias("spend"),
            kinds,
            F.count_if(masks_overlap(F.col("kinds"), KIND_BITS["A"])).alias("n"),
        )
        .join(db["trips"], "trip_id")
        .groupBy("client_id")
        .agg(
            F.sum("spend").cast(AMOUNT_TYPE).alias("spend"),
            kinds,
            F.sum("n").alias("n_owned"),
        )
    )


def clients_with_all_kinds(
    db: Database, purchases: DataFrame | None = None
) -> DataFrame:
    """Return the clients who have booked an activity, a hotel and a transport across any of their trips."""
    if purchases is None:
        purchases = _roll_up_to_clients(
            db, booking_kinds(db), F.bit_or("kinds").alias("kinds")
        )
    return db["travellers"].join(
        purchases.where(F.col("kinds") == ALL_KINDS_MASK), "client_id", "left_semi"
    )


def clients_with_every_activity(
    db: Database, purchases: DataFrame | None = None
) -> DataFrame:
    """Return every client with their activity booking count, the overall count, and whether the two match.

    This is a relational division, implemented by counting. If there are no activities, every client qualifies.
    A null booking id counts as one activity that no client owns.
    """
    activities = db["activity_bookings"].select("booking_id").distinct()
    if purchases is None:
        activity_counts = activities.withColumn("n_owned", F.lit(1))
        purchases = _roll_up_to_clients(
            db, activity_counts, F.sum("n_owned").alias("n_owned")
        )
    return (
        db["travellers"]
        .join(purchases.select("client_id", "n_owned"), "client_id", "left")
        .fillna({"n_owned": 0})
        .withColumn("n_required", activities.agg(F.count("*")).scalar())
        .withColumn("qualifies", F.col("n_owned") == F.col("n_required"))
    )


def revenue_by_year(db: Database) -> DataFrame:
    """Sum revenue by booking year, not service year."""
    return revenue_totals(db["bookings"], F.year("booked_at").alias("year")).select(
        "year", "revenue"
    )


def provider_revenue(db: Database) -> DataFrame:
    """Return the priced booking count and revenue per provider. Bookings without a provider form one group."""
    return revenue_totals(db["bookings"], "provider_id")


def revenue_by_kind_mix(db: Database) -> DataFrame:
    """Sum yearly revenue by each booking's combination of service kinds, so that each booking counts once."""
    return (
        db["bookings"]
        .join(booking_kinds(db), "booking_id", "left")
        .groupBy(F.year("booked_at").alias("year"), "kinds")
        .agg(
            F.count("*").alias("n_bookings"),
            F.zeroifnull(F.sum("n_detail_rows")).alias("n_detail_rows"),
            F.sum("price").alias("revenue"),
        )
        .withColumn(
            "kinds",
            F.when(F.isnull("kinds"), "none").otherwise(kind_letters(F.col("kinds"))),
        )
    )


def top_wallet_clients(db: Database, tier: str = "ELITE") -> DataFrame:
    """Return the clients with the highest wallet balance in a tier, including ties."""
    tier_clients = db["travellers"].where(F.col("tier") == tier)
    max_wallet = tier_clients.agg(F.max("wallet")).scalar()
    return tier_clients.where(F.col("wallet") == max_wallet).select(
        "last_name", "first_name", "wallet"
    )


def activity_listing(db: Database) -> DataFrame:
    """List the activity rows that have a stored booking and trip, with the client's name if available."""
    activities = _with_booking_and_client(db, db["activity_bookings"], db["bookings"])
    return activities.select("booking_id", "activity_date", "address", "client_name")


def client_spend_ranking(db: Database, purchases: DataFrame | None = None) -> DataFrame:
    """Rank clients with bookings by lifetime spend, in descending order with nulls first."""
    if purchases is None:
        purchases = client_spend(db["bookings"], db["trips"])
    clients = purchases.join(db["travellers"], "client_id")
    totals = clients.select(
        "client_id", "last_name", "first_name", F.col("spend").alias("total_spent")
    )
    return with_global_row_number(
        totals, [F.desc_nulls_first("total_spent"), F.asc("client_id")]
    )


def trip_itineraries(db: Database) -> DataFrame:
    """List each trip's activities, hotels and transports, numbered in date order.

    A row's two dates may be stored in either order, so the earlier one is used as the start date.
    """
    details = detail_rows(db).select(
        "booking_id",
        "kind",
        F.least("first_date", "second_date").alias("starts_on"),
        F.greatest("first_date", "second_date").alias("ends_on"),
        F.col("first_address").alias("address"),
    )
    providers = db["providers"].withColumnRenamed("name", "provider_name")
    bookings = join_lookup(
        db["bookings"], providers, "provider_id", spread_by="booking_id", how="left"
    )
    columns = (*details.columns, "provider_name", "client_name")
    itinerary_items = OrderedGroups.of(
        _with_booking_and_client(db, details, bookings).select("trip_id", *columns),
        key="trip_id",
        order=["starts_on", "ends_on", "booking_id", "kind", "address"],
        has_ties=True,
        hot_keys=has_hot_keys(
            details, "trip_id", lambda sample: sample.join(db["bookings"], "booking_id")
        ),
    )
    return itinerary_items.so_far(position=(F.sum, F.lit(1))).rows.select(
        "trip_id", "position", *columns
    )


def client_portfolios(db: Database) -> DataFrame:
    """Return every client's wallet balance and their counts of trips, bookings, detail rows and providers."""
    with_kinds = db["bookings"].join(booking_kinds(db), "booking_id", "left")
    bookings = join_lookup(
        with_kinds,
        db["trips"],
        "trip_id",
        spread_by="booking_id",
        origin=db["bookings"],
    )
    # Add one row per trip with a null booking id, so that the same aggregation also counts trips without bookings.
    totals = (
        union_all([bookings, db["trips"]])
        .groupBy("client_id")
        .agg(
            F.count_if(F.isnull("booking_id")).alias("n_trips"),
            F.count("booking_id").alias("n_bookings"),
            F.sum("n_detail_rows").alias("n_details"),
            F.count_distinct("provider_id").alias("n_providers"),
        )
    )
    return (
        db["travellers"]
        .select("client_id", "wallet")
        .join(totals, "client_id", "left")
        .fillna(0, totals.columns)
    )


def trip_bookings(
    db: Database, trips: int | DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the bookings for one trip id, or for all trips in a DataFrame's ``trip_id`` column."""
    if isinstance(trips, DataFrame):
        bookings = filter_bookings_by_trips(db["bookings"], trips)
    else:
        bookings = db["bookings"].where(F.col("trip_id") == trips)
    return bookings.select(*(columns or BOOKINGS.columns))


def client_status(db: Database, client_id: int | None = None) -> DataFrame:
    """Return the wallet balance and tier of one client, or of all clients if ``client_id`` is None."""
    clients = db["travellers"].select("client_id", "wallet", "tier")
    return (
        clients if client_id is None else clients.where(F.col("client_id") == client_id)
    )


def _with_booking_and_client(
    db: Database, details: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Add the ``bookings`` columns and ``client_name`` to detail rows, keeping those whose booking has a trip."""
    if hot_booking_ids := hot_keys(details, "booking_id"):
        # Join the names first, since a later join on trip would shuffle a hot booking's rows back into one partition.
        return hybrid_skew_join(
            details, _with_client_name(db, bookings), "booking_id", hot=hot_booking_ids
        )
    return _with_client_name(db, details.join(bookings, "booking_id"))


def _with_client_name(db: Database, booking_rows: DataFrame) -> DataFrame:
    """Keep the stored booking rows that have a trip, and add the trip's ``client_name`` if available."""
    full_name = F.concat_ws("", "last_name", F.lit(" "), "first_name")
    clients = db["travellers"].select("client_id", full_name.alias("client_name"))
    trips = join_lookup(
        db["trips"], clients, "client_id", spread_by="trip_id", how="left"
    )
    return join_lookup(
        booking_rows, trips, "trip_id", spread_by="booking_id", origin=db["bookings"]
    )


def _roll_up_to_clients(
    db: Database, per_booking: DataFrame, agg_expr: Column
) -> DataFrame:
    """Aggregate a column from bookings to trips to clients, so that join keys are unique on both sides."""
    per_trip = (
        per_booking.join(db["bookings"], "booking_id").groupBy("trip_id").agg(agg_expr)
    )
    return per_trip.join(db["trips"], "trip_id").groupBy("client_id").agg(agg_expr)
