"""Anomaly detection for likely data entry errors in booking prices and head counts.

A price is compared with the expected price for its kind, party size, month and provider. A head count
is compared with the trip's other bookings, since most trips have a constant party size, and with the
price: a large party with a matching price is a real group, while one priced like the trip's usual party
is an error. All deviations are measured on a log scale and normalised by their typical spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.functions.logic import first_true_name
from tripledger.models.features import get_enriched_bookings
from tripledger.models.prices import MAX_PULL, with_expected_price
from tripledger.scaling.joins import join_lookup
from tripledger.sources.scratch import materialize

THRESHOLD = 3.5
# Lower bound on the spread, in log units, so small deviations are not flagged even if all other bookings agree.
MIN_SPREAD = 0.1

# The median absolute deviation (MAD) of the standard normal distribution.
_NORMAL_MAD = 0.6745
# Smooths a trip's mean party size by adding this many pseudo-bookings at the agency-wide mean.
_PRIOR_WEIGHT = 0.5
# The party score applies in full once the log price shortfall reaches this fraction of the excess log party size.
_UNPAID_SHARE = 0.25


def flag_unusual_bookings(
    db: Database,
    threshold: float = THRESHOLD,
    min_spread: float = MIN_SPREAD,
    max_residual: float = MAX_PULL,
) -> DataFrame:
    """Return each booking's ``score``, the larger of its price and party scores, with a ``reason`` if ``flagged``."""
    priced_df = with_expected_price(
        get_enriched_bookings(db), F.lit(True), max_residual
    )
    features_df = materialize(
        priced_df.withColumns(
            {
                "price_gap": F.ln(
                    (F.col("price") + 0.01) / (F.col("expected_price") + 0.01)
                ),
                # Use the larger count: a typo affects only one of the two, and summing would dilute it.
                "party": F.ln(F.greatest("adults", "children")),
                "has_one_kind": F.bit_count("kinds") == 1,
            }
        )
    )
    price_residual = F.col("price_gap")
    log_party_size = F.col("party")
    leave_one_out_sum = F.zeroifnull(
        F.col("party_total") - log_party_size
    ) + _PRIOR_WEIGHT * F.col("usual_party")
    party_excess = log_party_size - leave_one_out_sum / (
        F.zeroifnull(F.col("n_parties") - 1) + _PRIOR_WEIGHT
    )
    # F.least skips nulls, so a booking without a price gets the full party score.
    shortfall_factor = F.least(
        -price_residual / (_UNPAID_SHARE * party_excess), F.lit(1)
    )
    party_score = F.when(
        party_excess > 0, shortfall_factor * party_excess / F.col("party_spread")
    )
    score = F.greatest(
        F.abs(price_residual) / F.col("price_spread"), party_score, F.lit(0.0)
    )
    reason = first_true_name(
        {
            "zero_price": F.col("price") == 0,
            "price_too_high": price_residual > 0,
            "head_count": party_score >= threshold,
            "price_too_low": F.lit(True),
        }
    )
    result_columns = {
        "score": score,
        "flagged": score >= threshold,
        "reason": F.when(score >= threshold, reason),
    }
    return (
        join_lookup(
            features_df,
            _compute_trip_stats(features_df, db["trips"]),
            "trip_id",
            spread_by="booking_id",
            how="left",
        )
        .join(F.broadcast(_compute_baselines(features_df, min_spread)), "has_one_kind")
        .withColumns(result_columns)
        .select(
            "booking_id",
            "client_id",
            "provider_id",
            "price",
            "adults",
            "children",
            "expected_price",
            *result_columns,
        )
    )


def _compute_trip_stats(features_df: DataFrame, trips: DataFrame) -> DataFrame:
    party_stats = features_df.groupBy("trip_id").agg(
        F.sum("party").alias("party_total"), F.count("party").alias("n_parties")
    )
    return party_stats.join(trips, "trip_id", "left")


def _compute_baselines(features_df: DataFrame, min_spread: float) -> DataFrame:
    """Compute the mean log party size and the price and party spreads per ``has_one_kind`` (at most two rows)."""
    robust_stddev = F.percentile_approx(F.abs("price_gap"), 0.5, 1000) / _NORMAL_MAD
    return features_df.groupBy("has_one_kind").agg(
        F.greatest(robust_stddev, F.lit(min_spread)).alias("price_spread"),
        F.avg("party").alias("usual_party"),
        F.greatest(F.stddev_pop("party"), F.lit(min_spread)).alias("party_spread"),
    )
