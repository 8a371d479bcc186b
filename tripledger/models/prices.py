"""Expected booking prices, used to impute missing prices and detect outliers.

Price effects are multiplicative, so the model uses log price. A linear regression fits the
effects of kind, party size and month. These features have low cardinality, so bookings are first
averaged per *profile* (a distinct combination of feature values); weighted least squares on those
means has the same solution as on all bookings. Each provider's effect is its mean residual, shrunk
towards zero. The effects stay in a DataFrame and are joined, which scales to any number of providers.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.functions.services import ALL_KINDS_MASK
from tripledger.functions.times import booked_before
from tripledger.models.features import get_enriched_bookings, one_hot, with_features
from tripledger.scaling.joins import join_lookup
from tripledger.scaling.sizes import broadcast_if_small
from tripledger.sources.scratch import materialize

# Sentinel for a missing head count.
_UNKNOWN = -1
# Shrinks each provider's effect by adding this many pseudo-bookings with zero residual.
_PRIOR_WEIGHT = 1.0
# Log residuals are clipped to this magnitude to limit the impact of data entry errors on provider effects.
MAX_PULL = 1.5


def with_expected_price(
    bookings: DataFrame, is_training: Column, max_residual: float = MAX_PULL
) -> DataFrame:
    """Add ``expected_price`` to the output of ``get_enriched_bookings``, fitted on the training rows' prices."""
    profile_columns = {
        "mix": F.col("kinds"),
        "likely_mix": F.when(F.col("kinds") == 0, F.col("sells")).otherwise(0),
        "month": F.month("booked_at"),
        "n_adults": F.coalesce("adults", F.lit(_UNKNOWN)),
        "n_children": F.coalesce("children", F.lit(_UNKNOWN)),
    }
    # The log of a zero price is null, so zero prices are also excluded from training.
    df = bookings.withColumns(
        {**profile_columns, "label": F.when(is_training, F.ln("price"))}
    )
    profiles = materialize(
        df.groupBy(*profile_columns).agg(
            F.count("label").alias("weight"), F.avg("label").alias("label")
        )
    )
    if profiles.where("weight > 0").isEmpty():
        return bookings.withColumn("expected_price", F.lit(0.0))

    df = df.join(
        broadcast_if_small(
            materialize(_predict(profiles).select(*profile_columns, "prediction"))
        ),
        list(profile_columns),
    )
    clipped_residual = F.greatest(
        F.lit(-max_residual),
        F.least(F.lit(max_residual), F.col("label") - F.col("prediction")),
    )
    shrunk_mean = F.sum(clipped_residual) / (F.count("*") + _PRIOR_WEIGHT)
    provider_effects = materialize(
        df.where(F.isnotnull("label"))
        .groupBy("provider_id")
        .agg(shrunk_mean.alias("level"))
    )
    expected_price = F.exp(F.col("prediction") + F.zeroifnull("level"))
    joined_df = join_lookup(
        df, provider_effects, "provider_id", spread_by="booking_id", how="left"
    )
    return joined_df.select(*bookings.columns, expected_price.alias("expected_price"))


def estimate_missing_prices(
    db: Database, test_from: date, max_residual: float = MAX_PULL
) -> DataFrame:
    """Estimate prices for unpriced bookings and for held-out bookings from ``test_from`` onward."""
    is_training = booked_before(test_from)
    is_missing = F.isnull("price")
    role = F.when(is_missing, "missing").otherwise("test")
    return (
        with_expected_price(get_enriched_bookings(db), is_training, max_residual)
        .where(is_missing | ~is_training)
        .select(
            "booking_id",
            role.alias("role"),
            "price",
            F.col("expected_price").alias("estimate"),
        )
    )


def _predict(profiles: DataFrame) -> DataFrame:
    """Fit the regression and add a log price ``prediction`` to every profile, even those without training rows."""
    adults = F.col("n_adults")
    children = F.col("n_children")
    masks = range(1, ALL_KINDS_MASK + 1)
    features = [
        *one_hot(F.col("mix"), masks),
        *one_hot(F.col("likely_mix"), masks),
        *one_hot(F.col("month"), range(2, 13)),
        *one_hot(adults, [_UNKNOWN]),
        *one_hot(children, [_UNKNOWN]),
        F.when(adults > 0, F.ln(adults)).otherwise(0),
        F.when((adults > 0) & (children > 0), F.log1p(children / adults)).otherwise(0),
    ]
    features_df = with_features(profiles, features)
    model = LinearRegression(solver="normal", regParam=1e-4, weightCol="weight").fit(
        features_df.where("weight > 0")
    )
    return model.transform(features_df)
