"""Client spend aggregations. Bookings are pre-aggregated per trip, so a trip with many bookings joins as one row."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.functions.money import AMOUNT_TYPE, to_report_amount
from tripledger.functions.times import booked_since_year_start
from tripledger.scaling.joins import join_lookup


def client_spend(bookings: DataFrame, trips: DataFrame, **periods: Column) -> DataFrame:
    """Aggregate ``spend``, ``n_bookings`` and ``n_trips`` by client and by each named expression in ``periods``.

    The spend is null if none of the bookings has a price. Bookings without a client are excluded.
    """
    return (
        bookings.groupBy(
            "trip_id", *(period.alias(name) for name, period in periods.items())
        )
        .agg(F.sum("price").alias("spend"), F.count("*").alias("n_bookings"))
        .join(trips.where(F.isnotnull("client_id")), "trip_id")
        .groupBy("client_id", *periods)
        .agg(
            F.sum("spend").cast(AMOUNT_TYPE).alias("spend"),
            F.sum("n_bookings").alias("n_bookings"),
            F.count("*").alias("n_trips"),
        )
    )


def qualifying_spend(db: Database, as_of: date) -> DataFrame:
    """Return each client's ``spend`` that counts towards a tier. Clients without qualifying bookings are omitted."""
    return client_spend(
        db["bookings"].where(booked_since_year_start(as_of)), db["trips"]
    ).select("client_id", "spend")


def yearly_spend(db: Database) -> DataFrame:
    """Return each client's ``spend`` for every calendar ``year`` in which they booked, treating nulls as 0."""
    per_year = client_spend(db["bookings"], db["trips"], year=F.year("booked_at"))
    return per_year.select(
        "client_id", "year", to_report_amount("spend").alias("spend")
    )


def owned_bookings(db: Database) -> DataFrame:
    """Return the bookings whose trip has a non-null ``client_id``, with that column added."""
    return join_lookup(
        db["bookings"],
        db["trips"].where(F.isnotnull("client_id")),
        "trip_id",
        spread_by="booking_id",
    )
