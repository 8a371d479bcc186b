"""Model evaluation metrics, measured on held-out bookings against a simple baseline."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa

from tests.comparison import connect_duckdb

LABELS_SQL = """
    SELECT booking_id, if(count(DISTINCT kind) = 1, min(kind), 'several') AS label
    FROM (SELECT booking_id, 'A' AS kind FROM activity_bookings UNION ALL SELECT booking_id, 'H' FROM hotel_bookings
          UNION ALL SELECT booking_id, 'T' FROM transport_bookings) GROUP BY ALL
"""
PROVIDER_USAGE_SQL = """
    SELECT DISTINCT client_id, provider_id, booked_at < '2023-01-01' AS training
    FROM bookings JOIN trips USING (trip_id) WHERE client_id IS NOT NULL AND provider_id IS NOT NULL
"""


def connect_with_result(data_dir: str, result: pa.Table) -> duckdb.DuckDBPyConnection:
    """Connect DuckDB to the tables in ``data_dir`` and register a query's output as the view ``result``."""
    connection = connect_duckdb(data_dir)
    connection.register("result", result)
    connection.sql(LABELS_SQL).create_view("labels")
    connection.sql(PROVIDER_USAGE_SQL).create_view("uses")
    return connection


def price_error_ratio(db: duckdb.DuckDBPyConnection) -> float:
    """Return the median absolute error relative to a baseline that predicts the median training price."""
    return db.sql("""
        WITH usual AS (SELECT median(price) FROM bookings WHERE booked_at < '2023-01-01')
        SELECT median(abs(estimate - price)) / median(abs(price - (FROM usual))) FROM result WHERE role = 'test'
    """).fetchall()[0][0]


def kind_accuracy_gain(db: duckdb.DuckDBPyConnection) -> float:
    """Return the accuracy gain over a baseline that predicts the most frequent training label."""
    return db.sql("""
        WITH usual AS (SELECT mode(label) FROM labels JOIN bookings USING (booking_id) WHERE booked_at < '2023-01-01')
        SELECT avg((predicted_kind = actual_kind)::INT - (actual_kind = (FROM usual))::INT) FROM result
    """).fetchall()[0][0]


def tier_prediction_scores(db: duckdb.DuckDBPyConnection) -> tuple[float, float]:
    """Return the Brier score relative to a constant baseline, and the AUC for clients yet to exceed the threshold."""
    brier = db.sql(
        "SELECT avg((probability - reached::INT) ** 2) / var_pop(reached::INT) FROM result"
    ).fetchall()[0][0]
    auc = db.sql("""
        WITH undecided AS (FROM result WHERE half_year_spend <= 5000)
        SELECT avg((sign(a.probability - b.probability) + 1) / 2)
        FROM undecided a JOIN undecided b ON a.reached > b.reached
    """).fetchall()[0][0]
    return brier, auc


def segment_scores(result: pa.Table) -> tuple[float, float]:
    """Return the within-segment share of variance, and the share of clients assigned to their nearest centroid."""
    features = np.log1p(
        np.array(
            [result[name].to_pylist() for name in ("n_trips", "n_bookings", "spend")],
            float,
        ).T
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    _, segments = np.unique(result["segment"].to_numpy(), return_inverse=True)
    centroids = np.array(
        [
            features[segments == segment].mean(axis=0)
            for segment in range(segments.max() + 1)
        ]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(features)), segments]
    return (
        assigned_distances.sum() / (features**2).sum(),
        (assigned_distances <= distances.min(axis=1)).mean(),
    )


def recommendation_lift(db: duckdb.DuckDBPyConnection) -> float:
    """Return the number of clients who later booked a recommended provider, relative to a popularity baseline."""
    return db.sql("""
        WITH known AS (FROM uses WHERE training),
        fresh AS (FROM uses ANTI JOIN known USING (client_id, provider_id)),
        ranked AS (
            SELECT provider_id, row_number() OVER (ORDER BY count(*) DESC, provider_id) AS place FROM known GROUP BY 1
        ),
        popular AS (
            SELECT client_id, provider_id
            FROM (SELECT client_id, count(*) AS n FROM known GROUP BY 1) JOIN ranked ON place <= n + 5
            ANTI JOIN known USING (client_id, provider_id)
            QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY place) <= 5
        )
        SELECT (SELECT count(DISTINCT client_id) FROM result JOIN fresh USING (client_id, provider_id))
             / (SELECT count(DISTINCT client_id) FROM popular JOIN fresh USING (client_id, provider_id))
    """).fetchall()[0][0]


def forecast_scores(db: duckdb.DuckDBPyConnection) -> tuple[float, float]:
    """Return the MAE relative to a seasonal naive forecast (same month last year), and the WAPE of monthly totals."""
    relative_mae = db.sql("""
        WITH repeated AS (
            SELECT provider_id, (date_trunc('month', booked_at) + INTERVAL 1 YEAR)::DATE AS month, sum(price) AS naive
            FROM bookings GROUP BY ALL
        )
        SELECT sum(abs(forecast - actual)) / sum(abs(coalesce(naive, 0) - actual))
        FROM result LEFT JOIN repeated USING (provider_id, month)
    """).fetchall()[0][0]
    monthly_wape = db.sql("""
        SELECT sum(abs(forecast - actual)) / sum(actual)
        FROM (SELECT sum(forecast) AS forecast, sum(actual) AS actual FROM result GROUP BY month)
    """).fetchall()[0][0]
    return relative_mae, monthly_wape
