"""Approximate counts and percentiles using mergeable sketches, to avoid shuffling every value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.frames import local_frame
from tripledger.functions.money import from_cents, to_cents
from tripledger.functions.times import month_start
from tripledger.operators.spend import owned_bookings, yearly_spend

# HyperLogLog with 2^14 buckets: at most 16 KB per sketch and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
_ROUTE_COLUMNS = ("departure_address", "return_address")


def clients_per_provider(db: Database) -> DataFrame:
    """Return each provider's exact count of owned bookings and approximate distinct client count."""
    return (
        owned_bookings(db)
        .where(F.isnotnull("provider_id"))
        .groupBy("provider_id")
        .agg(
            F.count("*").alias("n_bookings"),
            F.hll_sketch_estimate(_client_sketch()).alias("approx_clients"),
        )
    )


def monthly_client_sketches(db: Database) -> DataFrame:
    """Return one row per ``month`` with ``n_bookings`` and a compact HyperLogLog sketch of ``clients``."""
    return (
        owned_bookings(db)
        .groupBy(month_start("booked_at").alias("month"))
        .agg(F.count("*").alias("n_bookings"), _client_sketch().alias("clients"))
    )


def active_clients(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into booking and approximate client counts per month, year and 'all'.

    A month may have several rows, so sketches from later loads can simply be appended.
    """
    month = F.format_string("%04d-%02d", F.year("month"), F.month("month"))
    year = F.format_string("%04d", F.year("month"))
    return (
        sketches.withColumn("period", F.explode(F.array(month, year, F.lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("n_bookings").alias("n_bookings"),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("approx_clients"),
        )
    )


def spend_quantiles(
    db: Database, percentiles: Sequence[int] = (25, 50, 75, 90, 95, 99)
) -> DataFrame:
    """Return approximate percentiles of yearly spend among the clients who booked in each year.

    The sketch stores doubles, so amounts are converted to whole cents to avoid losing precision.
    """
    cents = to_cents(F.col("spend"))
    estimates = F.percentile_approx(
        cents, [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates"))
    return (
        yearly_spend(db)
        .groupBy("year")
        .agg(F.count("*").alias("n_clients"), estimates.alias("estimates"))
        .select("year", "n_clients", by_percentile.alias("percentile", "cents"))
        .select(
            "year", "percentile", "n_clients", from_cents(F.col("cents")).alias("spend")
        )
    )


def frequent_routes(transports: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all transport rows.

    Most routes are rare, and grouping by them would shuffle nearly all address text. Instead a
    fixed-size heavy-hitters summary finds at most ``2 / min_share`` candidates, including every
    frequent route, and a second scan counts only those.
    """
    routes = transports.withColumn("route", F.xxhash64(*_ROUTE_COLUMNS))
    (candidates,) = routes.freqItems(["route"], min_share / 2).first()
    candidates_df = local_frame(
        transports.sparkSession, [(route,) for route in candidates], "route bigint"
    )
    return (
        routes.join(F.broadcast(candidates_df), "route", "left_semi")
        .groupBy(*_ROUTE_COLUMNS)
        .agg(F.count("*").alias("approx_rows"))
        .where(
            F.col("approx_rows") >= transports.agg(F.count("*") * min_share).scalar()
        )
    )


def _client_sketch() -> Column:
    return F.hll_sketch_agg("client_id", HLL_LG_CONFIG_K)
