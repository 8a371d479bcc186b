"""Mid-year prediction of which clients will spend enough by December to reach a higher tier.

A logistic regression is trained on the previous year's mid-year snapshot, whose outcomes are known.
Time is indexed in half-years, where half 0 is January to June of the target year.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.functions.money import TIER_THRESHOLDS, to_report_amount
from tripledger.functions.times import months_since
from tripledger.models.features import with_features
from tripledger.operators.spend import client_spend
from tripledger.sources.scratch import materialize

# Exponential decay factor per half-year. All earlier bookings contribute to a client's history features.
DECAY = 0.8

_THRESHOLD = min(TIER_THRESHOLDS.values())
_THIS_YEAR, _LAST_YEAR = 0, -2


def predict_year_end_tier(db: Database, year: int, decay: float = DECAY) -> DataFrame:
    """Predict each client's ``probability``, as of 1 July, of exceeding the lowest tier threshold in ``year``.

    ``reached`` is the actual outcome, included for evaluation only and not used in training.
    """
    half = F.floor(months_since(date(year, 1, 1), "booked_at") / 6)
    bookings = db["bookings"].where(half <= _THIS_YEAR + 1)
    snapshots = materialize(
        db["travellers"]
        .join(client_spend(bookings, db["trips"], half=half), "client_id", "left")
        .groupBy("client_id")
        .agg(
            _client_snapshot_at(_LAST_YEAR, decay).alias("last_year"),
            _client_snapshot_at(_THIS_YEAR, decay).alias("this_year"),
        )
    )
    already_reached = F.col("half_year_spend") > _THRESHOLD
    train_df = _with_model_features(
        snapshots.select("last_year.*").where(~already_reached)
    )
    scored_df = _with_predicted_probability(
        _with_model_features(snapshots.select("client_id", "this_year.*")), train_df
    )
    probability = F.when(already_reached, 1.0).otherwise(F.col("chance"))
    return scored_df.select(
        "client_id", "half_year_spend", "reached", probability.alias("probability")
    )


def _client_snapshot_at(as_of_half: int, decay: float) -> Column:
    """Aggregate a client's metrics through the end of ``as_of_half``, plus that year's ``reached`` label."""

    def range_sum(metric: str, first_half: int, last_half: int) -> Column:
        return F.zeroifnull(
            F.sum(F.when(F.col("half").between(first_half, last_half), F.col(metric)))
        )

    def decayed_sum(metric: str, last_half: int) -> Column:
        return F.zeroifnull(
            F.sum(
                F.when(
                    F.col("half") <= last_half,
                    F.col(metric) * F.pow(decay, last_half - F.col("half")),
                )
            )
        )

    return F.struct(
        to_report_amount(range_sum("spend", as_of_half, as_of_half)).alias(
            "half_year_spend"
        ),
        decayed_sum("spend", as_of_half - 1).alias("earlier_spend"),
        range_sum("n_trips", as_of_half, as_of_half).alias("half_year_trips"),
        decayed_sum("n_trips", as_of_half).alias("all_trips"),
        (range_sum("spend", as_of_half, as_of_half + 1) > _THRESHOLD).alias("reached"),
    )


def _with_model_features(snapshot: DataFrame) -> DataFrame:
    spend_ratio = F.col("half_year_spend").cast("double") / _THRESHOLD
    log_past_spend = F.log1p(F.col("earlier_spend") / _THRESHOLD)
    return with_features(
        snapshot,
        [
            spend_ratio,
            spend_ratio**3,
            log_past_spend,
            F.log1p("all_trips"),
            F.log1p("half_year_trips"),
        ],
    )


def _with_predicted_probability(clients: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add the predicted probability as ``chance``. Fall back to the smoothed base rate if all labels are equal."""
    n_examples, n_reached = train_df.agg(F.count("*"), F.count_if("reached")).first()
    if n_reached in (0, n_examples):
        return clients.withColumn("chance", F.lit((n_reached + 0.5) / (n_examples + 1)))
    estimator = LogisticRegression(regParam=1e-4, tol=1e-4)
    model = estimator.fit(train_df.withColumn("label", F.col("reached").cast("double")))
    # Score manually: model.transform would serialise the training summary, and with it the session, into the tasks.
    # A session cannot be serialised once it has observed metrics, which happens on every warehouse write.
    features = vector_to_array("features")
    terms = (
        features[i] * float(coefficient)
        for i, coefficient in enumerate(model.coefficients.toArray())
    )
    return clients.withColumn(
        "chance", 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    )
