"""Machine learning queries. Later bookings used to evaluate a model are held out of its training data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripledger.models import (
    forecast,
    kinds,
    prices,
    recommendations,
    segments,
    slips,
    tiers,
)
from tripledger.queries.workspace import open_database

HOLDOUT_START_DATE = date(2023, 1, 1)


def estimate_missing_prices(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Impute missing prices, and predict held-out prices to evaluate accuracy.

    An unpriced booking is excluded from revenue and makes the wallet balance null. ``role`` is 'missing' or
    'test'.
    """
    return prices.estimate_missing_prices(open_database(spark, data_dir), held_out_from)


def flag_unusual_bookings(
    spark: SparkSession, data_dir: str, threshold: float = slips.THRESHOLD
) -> DataFrame:
    """Compute an anomaly score from each booking's price and head count, and flag the outliers.

    A single mistyped price can max out a wallet or trigger a tier upgrade. Flagged bookings include a
    ``reason`` for manual review.
    """
    return slips.flag_unusual_bookings(open_database(spark, data_dir), threshold)


def infer_booking_kind(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the kind of bookings without detail rows, and of held-out bookings for evaluation.

    This lets reports by kind include bookings without detail rows. ``actual_kind`` is populated only for
    held-out bookings.
    """
    return kinds.infer_booking_kind(open_database(spark, data_dir), held_out_from)


def predict_year_end_tier(
    spark: SparkSession, data_dir: str, year: int = 2022
) -> DataFrame:
    """Predict, as of mid-year, each client's probability of exceeding the lowest tier by December.

    This identifies the clients for whom an offer could make the difference. ``reached`` is the actual
    outcome.
    """
    return tiers.predict_year_end_tier(open_database(spark, data_dir), year)


def segment_clients(
    spark: SparkSession, data_dir: str, n_segments: int = 5
) -> DataFrame:
    """Cluster clients by how much they travel, book and spend.

    Segments are numbered in ascending order of spend. Clients without bookings are not assigned a segment.
    """
    return segments.segment_clients(open_database(spark, data_dir), n_segments)


def recommend_providers(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Recommend five new providers to each client.

    Recommendations are based on the travel history of the client and others; ``position`` 1 is the best.
    """
    return recommendations.recommend_providers(
        open_database(spark, data_dir), held_out_from
    )


def forecast_monthly_revenue(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Forecast nine months of revenue per provider, alongside the actuals.

    The forecast starts at ``held_out_from`` and covers the providers with bookings in the preceding
    year.
    """
    return forecast.forecast_monthly_revenue(
        open_database(spark, data_dir), held_out_from
    )
