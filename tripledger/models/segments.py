"""Client segmentation by trip count, booking count and spend.

The features are the standardised logarithms of these three metrics. Clients are first aggregated
into the cells of a fine grid, and k-means runs on the weighted cells. The number of cells barely
grows with the data, which keeps multiple restarts cheap.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.frames import literal_columns
from tripledger.functions.logic import sum_of
from tripledger.functions.money import to_report_amount
from tripledger.models.features import with_features
from tripledger.operators.spend import client_spend
from tripledger.session import run_in_parallel
from tripledger.sources.scratch import materialize

# Maps each feature column to its source metric.
_FEATURE_AXES = {"x": "n_trips", "y": "n_bookings", "z": "spend"}
# Grid cell width in standard deviations. Clients in the same cell form one weighted training point.
CELL_SIZE = 0.1
_RESTARTS = 3


def segment_clients(
    db: Database, n_segments: int = 5, cell_size: float = CELL_SIZE
) -> DataFrame:
    """Return trips, bookings, spend and ``segment`` for each client with bookings; segment 0 spends the least."""
    clients = materialize(
        client_spend(db["bookings"], db["trips"])
        .join(db["travellers"], "client_id")
        .select(
            "client_id",
            "n_trips",
            "n_bookings",
            to_report_amount("spend").alias("spend"),
        )
    )
    points = _with_standardized_features(clients)
    candidates = []
    for segment, centroid in enumerate(_fit_centroids(points, n_segments, cell_size)):
        squared_distance = sum_of(
            (F.col(axis) - value) ** 2
            for axis, value in zip(_FEATURE_AXES, centroid, strict=True)
        )
        candidates.append(
            F.struct(
                squared_distance.alias("distance"), *literal_columns(segment=segment)
            )
        )
    return points.select(
        *clients.columns, F.array_min(F.array(*candidates))["segment"].alias("segment")
    )


def _with_standardized_features(clients: DataFrame) -> DataFrame:
    """Add the log features, scaled to mean 0 and variance 1. A constant metric yields all zeros."""
    log_features = {axis: F.log1p(metric) for axis, metric in _FEATURE_AXES.items()}
    moments = clients.agg(
        *(
            F.struct(F.avg(feature), F.stddev_pop(feature))
            for feature in log_features.values()
        )
    ).first()
    return clients.withColumns(
        {
            axis: (log_features[axis] - mean) / stddev if stddev else F.lit(0.0)
            for axis, (mean, stddev) in zip(log_features, moments, strict=True)
        }
    )


def _fit_centroids(points: DataFrame, k: int, cell_size: float) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means run, sorted by the last feature (spend)."""
    grid = points.groupBy(
        *(
            F.floor(F.col(axis) / cell_size).alias(f"cell_{axis}")
            for axis in _FEATURE_AXES
        )
    )
    cells = materialize(
        grid.agg(
            F.count("*").alias("weight"),
            *(F.avg(axis).alias(axis) for axis in _FEATURE_AXES),
        )
    )
    if cells.isEmpty():
        return [[0.0] * len(_FEATURE_AXES)]
    train_df = with_features(cells, _FEATURE_AXES)

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, weightCol="weight", maxIter=100, tol=5e-3).fit(
            train_df
        )

    best_model = min(
        run_in_parallel(points.sparkSession, fit, range(_RESTARTS)),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()),
        key=lambda centroid: centroid[-1],
    )
