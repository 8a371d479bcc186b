"""Feature engineering helpers shared across models."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.functions.services import kind_mask
from tripledger.operators.details import booking_kinds
from tripledger.scaling.joins import join_lookup
from tripledger.schema import BOOKINGS
from tripledger.sources.scratch import materialize


def get_enriched_bookings(db: Database) -> DataFrame:
    """Return all bookings with bitmasks of their ``kinds`` and their provider's services (``sells``); 0 if unknown."""
    providers = db["providers"].withColumn("sells", kind_mask(F.col("services")))
    return materialize(
        join_lookup(
            db["bookings"], providers, "provider_id", spread_by="booking_id", how="left"
        )
        .join(booking_kinds(db), "booking_id", "left")
        .select(*BOOKINGS.columns, "kinds", "sells")
        .fillna(0, ["kinds", "sells"])
    )


def one_hot(category: Column, values: Iterable[int]) -> list[Column]:
    """One-hot encode ``category``, returning one indicator column per value."""
    return [(category == value).cast("double") for value in values]


def with_features(df: DataFrame, features: Iterable[Column | str]) -> DataFrame:
    """Assemble numeric columns into the MLlib vector column ``features``. The inputs must not be null."""
    return df.withColumn(
        "features", array_to_vector(F.array(*features).cast("array<double>"))
    )
