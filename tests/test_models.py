"""Test that the models beat simple baselines on held-out bookings, avoid data leakage and handle edge cases."""

import math
from collections import defaultdict
from datetime import datetime
from random import Random
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests import samples, scores
from tests.comparison import assert_same_rows, connect_duckdb, records, sorted_rows
from tests.samples import booking, detail
from tripledger import open_folder
from tripledger.models.slips import flag_unusual_bookings
from tripledger.queries import models

OWNED_BOOKINGS_SQL = (
    "bookings JOIN trips USING (trip_id) JOIN travellers USING (client_id)"
)
# Per model: the prediction column, a validator for its values, and SQL for the expected rows without that column.
MODEL_OUTPUT_SPECS = {
    models.estimate_missing_prices: (
        "estimate",
        lambda value: math.isfinite(value) and value >= 0,
        """SELECT booking_id, if(price IS NULL, 'missing', 'test'), price FROM bookings
           WHERE price IS NULL OR booked_at >= '2023-01-01'""",
    ),
    models.infer_booking_kind: (
        "predicted_kind",
        lambda value: value in ("A", "H", "T"),
        f"""SELECT booking_id, label FROM bookings LEFT JOIN ({scores.LABELS_SQL}) USING (booking_id)
            WHERE label IS NULL OR label <> 'several' AND booked_at >= '2023-01-01'""",
    ),
    models.predict_year_end_tier: (
        "probability",
        lambda value: 0 <= value <= 1,
        """SELECT client_id, coalesce(sum(price) FILTER (month(booked_at) <= 6), 0), coalesce(sum(price), 0) > 5000
           FROM travellers
           LEFT JOIN (FROM bookings JOIN trips USING (trip_id) WHERE year(booked_at) = 2022) USING (client_id)
           GROUP BY client_id""",
    ),
    models.segment_clients: (
        "segment",
        lambda value: value in range(5),
        f"SELECT client_id, count(DISTINCT trip_id), count(*), coalesce(sum(price), 0) FROM {OWNED_BOOKINGS_SQL} GROUP BY client_id",
    ),
    models.recommend_providers: (
        "provider_id",
        lambda value: value is not None,
        f"""WITH known AS (FROM ({scores.PROVIDER_USAGE_SQL}) WHERE training),
            n_providers AS (SELECT count(DISTINCT provider_id) FROM known)
            SELECT client_id, unnest(generate_series(1, least(5, (FROM n_providers) - count(*))))
            FROM known GROUP BY client_id""",
    ),
    models.forecast_monthly_revenue: (
        "forecast",
        lambda value: math.isfinite(value) and value >= 0,
        """SELECT p.provider_id, make_date(2023, m, 1), coalesce(sum(price), 0)
           FROM (SELECT DISTINCT provider_id, unnest(range(1, 10)) AS m FROM bookings WHERE year(booked_at) = 2022) p
           LEFT JOIN bookings b
               ON b.provider_id = p.provider_id AND date_trunc('month', booked_at) = make_date(2023, m, 1)
           WHERE p.provider_id IS NOT NULL GROUP BY ALL""",
    ),
}
parametrize_models = pytest.mark.parametrize(
    "model", MODEL_OUTPUT_SPECS, ids=lambda model: model.__name__
)


def run_and_validate_model(spark, model, data_dir):
    """Run a model, validate its output, and return a DuckDB connection to the tables with the output as ``result``."""
    prediction_col, is_valid, expected_sql = MODEL_OUTPUT_SPECS[model]
    result = model(spark, data_dir).toArrow()
    assert all(map(is_valid, result[prediction_col].to_pylist()))
    assert_same_rows(
        result.drop_columns(prediction_col).to_pylist(),
        connect_duckdb(data_dir).sql(expected_sql).fetchall(),
    )
    return scores.connect_with_result(data_dir, result)


@parametrize_models
@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_every_row_gets_valid_prediction(spark, request, model, folder):
    run_and_validate_model(spark, model, request.getfixturevalue(folder))


def test_price_estimates_beat_median_baseline(spark, medium_dir):
    assert (
        scores.price_error_ratio(
            run_and_validate_model(spark, models.estimate_missing_prices, medium_dir)
        )
        < 0.6
    )


def test_inferred_kinds_beat_majority_class_baseline(spark, medium_dir):
    assert (
        scores.kind_accuracy_gain(
            run_and_validate_model(spark, models.infer_booking_kind, medium_dir)
        )
        > 0.45
    )


def test_tier_probabilities_are_calibrated_and_rank_undecided_clients(
    spark, medium_dir
):
    brier, auc = scores.tier_prediction_scores(
        run_and_validate_model(spark, models.predict_year_end_tier, medium_dir)
    )
    assert brier < 0.5 and auc > 0.75


def test_segments_have_low_within_cluster_variance(spark, medium_dir):
    result = (
        run_and_validate_model(spark, models.segment_clients, medium_dir)
        .sql("FROM result")
        .to_arrow_table()
    )
    unexplained_variance, nearest_centroid_rate = scores.segment_scores(result)
    assert set(result["segment"].to_pylist()) == set(range(5))
    assert unexplained_variance < 0.2 and nearest_centroid_rate > 0.97


def test_recommendations_exclude_used_providers_and_beat_popularity_baseline(
    spark, medium_dir
):
    conn = run_and_validate_model(spark, models.recommend_providers, medium_dir)
    assert (
        conn.sql(
            "FROM result SEMI JOIN (FROM uses WHERE training) USING (client_id, provider_id)"
        ).fetchall()
        == []
    )
    assert (
        conn.sql(
            "SELECT client_id FROM result GROUP BY client_id, provider_id HAVING count(*) > 1"
        ).fetchall()
        == []
    )
    assert scores.recommendation_lift(conn) > 1.5


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    conn = run_and_validate_model(spark, models.forecast_monthly_revenue, medium_dir)
    relative_error, aggregate_error = scores.forecast_scores(conn)
    assert relative_error < 0.9 and aggregate_error < 0.2


@pytest.mark.parametrize(
    ("model", "key", "held_out_from"),
    [
        (models.estimate_missing_prices, ["booking_id"], datetime(2023, 1, 1)),
        (models.predict_year_end_tier, ["client_id"], datetime(2022, 7, 1)),
        (models.recommend_providers, ["client_id", "position"], datetime(2023, 1, 1)),
        (
            models.forecast_monthly_revenue,
            ["provider_id", "month"],
            datetime(2023, 1, 1),
        ),
    ],
)
def test_held_out_bookings_do_not_leak_into_training(
    spark, write_folder, odd_dir, model, key, held_out_from
):
    tables = samples.generate_edge_case_tables(seed=1)
    for row in tables["bookings"]:
        if row["booked_at"] >= held_out_from:
            row.update(price=samples.to_decimal(7777), trip_id=5)
    prediction_col = MODEL_OUTPUT_SPECS[model][0]
    original, altered = (
        sorted_rows(model(spark, folder), *key, prediction_col)
        for folder in (odd_dir, write_folder(**tables))
    )
    assert [row[:-1] for row in altered] == [row[:-1] for row in original]
    assert [row[-1] for row in altered] == pytest.approx([row[-1] for row in original])


def test_held_out_kind_labels_do_not_leak_into_training(spark, write_folder, odd_dir):
    tables = samples.generate_edge_case_tables(seed=1)
    held_out_ids = {
        row["booking_id"] for row in tables["bookings"] if row["booked_at"].year >= 2023
    }
    for name in ("activity_bookings", "hotel_bookings", "transport_bookings"):
        tables[name] = [
            row for row in tables[name] if row["booking_id"] not in held_out_ids
        ]
    original, altered = (
        set(
            sorted_rows(
                models.infer_booking_kind(spark, folder), "booking_id", "predicted_kind"
            )
        )
        for folder in (odd_dir, write_folder(**tables))
    )
    assert original <= altered


def test_flags_injected_anomalies_but_not_valid_group_bookings(database):
    normal_rows = [
        booking(
            n, 1, n % 5, (1 + n % 5) * (1 + n % 3) * (90 + n % 23), adults=1 + n % 3
        )
        for n in range(2000)
    ]
    anomalies = {
        "price_too_high": booking(-1, 1, 0, 20000, adults=2),
        "price_too_low": booking(-2, 1, 4, "5.00"),
        "zero_price": booking(-3, None, None, 0),
        "head_count": booking(-4, 1, 0, 200, adults=222),
    }
    rows = [
        *normal_rows,
        *anomalies.values(),
        booking(-5, 1, 0, 4000, adults=40),
        booking(-6, 1, 0, None, adults=None),
    ]
    db = database(
        bookings=rows, hotel_bookings=[detail("H", row["booking_id"]) for row in rows]
    )
    scored = records(flag_unusual_bookings(db))
    assert len(scored) == len(rows) and all(row["score"] >= 0 for row in scored)
    flagged = {row["booking_id"]: row["reason"] for row in scored if row["flagged"]}
    assert flagged == {row["booking_id"]: reason for reason, row in anomalies.items()}


def test_anomaly_detection_has_high_recall_and_few_false_positives_on_generated_data(
    spark, medium_dir, database
):
    rng = Random(1)
    rows = pq.read_table(f"{medium_dir}/bookings.parquet").to_pylist()
    cases = {}
    for row in rows:
        can_perturb = (
            row["price"]
            and row["price"] < 9000
            and row["adults"]
            and row["adults"] < 10
        )
        weights = [97, 1, 1, 1] if can_perturb else [1, 0, 0, 0]
        (case,) = rng.choices(["untouched", "head count", "price", "group"], weights)
        children = row["children"] or 0
        if case == "head count":
            row["adults"] *= 11
        elif case == "price":
            row["price"] *= 10
        elif case == "group":
            row.update(
                adults=row["adults"] * 11,
                children=children * 11,
                price=row["price"] * 6,
            )
        cases[row["booking_id"]] = case
    db = open_folder(spark, medium_dir).with_tables(
        {"bookings": database(bookings=rows)["bookings"]}
    )
    flags_by_case = defaultdict(list)
    for booking_id, flagged in sorted_rows(
        flag_unusual_bookings(db), "booking_id", "flagged"
    ):
        flags_by_case[cases[booking_id]].append(flagged)
    flag_rates = {case: mean(flags) for case, flags in flags_by_case.items()}
    assert min(flag_rates["head count"], flag_rates["price"]) >= 0.8, flag_rates
    assert flag_rates["untouched"] < 0.01 and flag_rates["group"] < 0.1, flag_rates


@pytest.mark.parametrize(
    ("model", "key"),
    [
        (models.predict_year_end_tier, "client_id"),
        (models.forecast_monthly_revenue, "provider_id"),
    ],
)
def test_old_booking_still_affects_prediction(spark, write_folder, model, key):
    rng = Random(1)
    prediction_col = MODEL_OUTPUT_SPECS[model][0]
    timestamps = [
        datetime(year, month, 1) for year in (2020, 2021, 2022) for month in (3, 9)
    ]
    recent_bookings = [
        booking(
            100 * owner + n,
            owner,
            owner,
            rng.randrange(200 * owner),
            booked_at=booked_at,
        )
        for owner in range(1, 40)
        for n, booked_at in enumerate(timestamps)
    ]
    parent_tables = {
        "travellers": [*map(samples.client, range(40))],
        "trips": [samples.trip(n, n) for n in range(40)],
    }
    without_old, with_old = (
        sorted_rows(
            model(
                spark,
                write_folder(**parent_tables, bookings=recent_bookings + old_bookings),
            ).where(f"{key} = 20"),
            prediction_col,
        )
        for old_bookings in (
            [],
            [booking(1, 20, 20, 4000, booked_at=datetime(2012, 3, 1))],
        )
    )
    assert with_old[-1][0] != pytest.approx(without_old[-1][0], rel=1e-4, abs=0)


def test_tier_prediction_works_in_session_with_observed_metrics(spark, write_folder):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    # Every client with high spend by June qualifies for a tier by year end.
    bookings = [
        booking(
            10 * n + i,
            n,
            price=4000 if n % 2 else 100,
            booked_at=datetime(year, month, 1),
        )
        for n in range(20)
        for i, (year, month) in enumerate([(2021, 3), (2021, 9), (2022, 3)])
    ]
    trips = [samples.trip(n, n) for n in range(20)]
    data_dir = write_folder(
        travellers=[samples.client(n) for n in range(20)],
        trips=trips,
        bookings=bookings,
    )
    predictions = sorted_rows(
        models.predict_year_end_tier(spark, data_dir), "client_id", "round(probability)"
    )
    assert predictions == [(n, n % 2) for n in range(20)]
