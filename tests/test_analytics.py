"""Test provider bundles against brute force, sketches against exact results, and address matching on examples."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tests.comparison import connect_duckdb, records, spy_on_row_counts, sorted_rows
from tests.samples import booking, detail
from tripledger.analytics import addresses, bundles
from tripledger.queries import analytics

OWNED_BOOKINGS_SQL = "bookings JOIN trips USING (trip_id) WHERE client_id IS NOT NULL"


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_bundles_with_wide_trips_match_brute_force(database):
    random = Random(1)
    widths = [70, 60, 55, 50, 48, 45, 44, 40, 36] + [
        random.randint(1, 8) for _ in range(150)
    ]
    trips = [
        sorted(random.sample(range(70 if width > 8 else 25), width)) for width in widths
    ]
    rows = [
        (trip_id, provider_id)
        for trip_id, basket in enumerate(trips)
        for provider_id in [*basket, basket[0], None]
    ]
    db = database(
        bookings=[
            booking(n, *row) for n, row in enumerate(rows + [(None, 1), (None, 2)])
        ]
    )
    counts = Counter(
        bundle
        for basket in trips
        for size in (2, 3)
        for bundle in combinations(basket, size)
    )
    expected = {(*bundle, None)[:3] + (n,) for bundle, n in counts.items() if n >= 5}
    actual = sorted_rows(bundles.provider_bundles(db))
    assert len(actual) == len(expected) and set(actual) == expected


def test_trip_with_every_provider_is_not_exploded_into_pairs(spark, monkeypatch):
    items_df = spark.range(2000).selectExpr(
        "explode(array(-1, id DIV 2)) AS trip_id", "id AS item"
    )
    candidate_counts = spy_on_row_counts(monkeypatch, bundles, "_pairs_in_slices")
    pairs_df = bundles._find_frequent_pairs(
        items_df, [], bundles._find_wide_baskets(items_df, []), min_trips=2
    )
    assert sorted_rows(pairs_df) == [(low, low + 1, 2) for low in range(0, 2000, 2)]
    assert candidate_counts == [1000]


def test_overlapping_wide_trips_materialize_only_frequent_pair_occurrences(
    database, monkeypatch
):
    random = Random(2)
    trips = [sorted(random.sample(range(1000), 100)) for _ in range(60)]
    rows = [
        (trip_id, provider_id)
        for trip_id, basket in enumerate(trips)
        for provider_id in basket
    ]
    counts = Counter(pair for basket in trips for pair in combinations(basket, 2))
    materialized_counts = spy_on_row_counts(monkeypatch, bundles, "materialize")
    bundles_df = bundles.provider_bundles(
        database(bookings=[booking(n, *row) for n, row in enumerate(rows)])
    )
    pairs = sorted_rows(
        bundles_df.where("provider_3 IS NULL"), "provider_1", "provider_2", "n_trips"
    )
    assert pairs == sorted((*pair, n) for pair, n in counts.items() if n >= 5)
    assert (
        sum(n for *_, n in pairs) in materialized_counts
        and max(materialized_counts) <= len(rows) < counts.total() / 40
    )


def test_address_matching_groups_variants_without_merging_similar_places(database):
    # Synthetic addresses as (canonical form, row count, variants).
    places = [
        (
            "Gare de Pivemont",
            300,
            [
                "GARE DE PIVEMONT",
                "Gare  de Pivemont ",
                "Gare de Pivemnt",
                "Gare de Pievmont",
            ],
        ),
        ("Gare de Pavemont", 40, ["gare de pavemont\r\nboîte 12"]),
        ("Gare de Pivemont Sud", 60, []),
        (
            "Gîte Été, 12 rue Haute",
            5,
            ["Gite Ete 12 rue Haute", 'Gi\u0302te Été, 12 rue Hate, entrée "B"'],
        ),
        ("Gîte Été, 13 rue Haute", 1, []),
        ("Gîte Été, 1 rue Haute", 1, []),
        ("Halte de Zivra", 9, []),
        ("Halte de Zivra-sur-Anse", 1, []),
        ("🧭", 1, []),
        ("🏖", 1, []),
    ]
    rows = [
        detail("H", 1, address)
        for canonical, n, variants in places
        for address in [canonical] * n + variants
    ]
    actual = records(addresses.match_address_variants(database(hotel_bookings=rows)))
    assert {
        row["address"]: (row["place"], row["place_rows"], row["n_variants"])
        for row in actual
    } == {
        address: (canonical, n + len(variants), 1 + len(variants))
        for canonical, n, variants in places
        for address in [canonical, *variants]
    }


def test_every_address_is_listed_once_with_its_row_count(spark, data_dir):
    expected = connect_duckdb(data_dir).sql("""
        SELECT address, count(*) FROM (
            SELECT address FROM hotel_bookings UNION ALL SELECT address FROM activity_bookings
            UNION ALL SELECT unnest([departure_address, return_address]) FROM transport_bookings
        ) GROUP BY ALL
    """)
    assert sorted_rows(
        analytics.match_address_variants(spark, data_dir), "address", "n_rows"
    ) == sorted(expected.fetchall())


def assert_close_counts(estimated: list[tuple], exact: list[tuple]) -> None:
    assert [row[:2] for row in estimated] == [row[:2] for row in sorted(exact)]
    for (*_, estimate), (*_, n_clients) in zip(estimated, sorted(exact), strict=True):
        assert abs(estimate - n_clients) <= max(2, 0.05 * n_clients)


def test_approx_clients_per_provider_is_within_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"SELECT provider_id, count(*), count(DISTINCT client_id) FROM {OWNED_BOOKINGS_SQL} AND provider_id IS NOT NULL GROUP BY ALL"
    )
    assert_close_counts(
        sorted_rows(analytics.approx_clients_per_provider(spark, data_dir)),
        exact.fetchall(),
    )


def test_approx_active_clients_is_within_tolerance_for_every_period(
    spark, configure, data_dir
):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT period, count(*), count(DISTINCT client_id) FROM (
            SELECT client_id, unnest([strftime(booked_at, '%Y-%m'), strftime(booked_at, '%Y'), 'all']) AS period
            FROM {OWNED_BOOKINGS_SQL}
        ) GROUP BY ALL
    """)
    assert_close_counts(
        sorted_rows(analytics.approx_active_clients(spark, data_dir)), exact.fetchall()
    )


def test_approx_spend_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    per_client_sql = f"SELECT year(booked_at) AS y, coalesce(sum(price), 0) AS spend FROM {OWNED_BOOKINGS_SQL} GROUP BY y, client_id"
    per_year_sql = (
        f"SELECT y, list(spend ORDER BY spend) FROM ({per_client_sql}) GROUP BY y"
    )
    spends_by_year = dict(connect_duckdb(data_dir).sql(per_year_sql).fetchall())
    rows = sorted_rows(analytics.approx_spend_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (year, p) for year in sorted(spends_by_year) for p in (25, 50, 75, 90, 95, 99)
    ]
    for year, percentile, n, spend in rows:
        assert n == len(spends_by_year[year])
        ranks = [
            rank
            for rank, value in enumerate(spends_by_year[year], start=1)
            if value == spend
        ]
        assert min(abs(rank - n * percentile / 100) for rank in ranks) <= 0.001 * n + 1


def test_approx_frequent_routes_match_exact_counts(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT departure_address, return_address, count(*) FROM transport_bookings
        GROUP BY ALL HAVING count(*) >= 0.002 * (SELECT count(*) FROM transport_bookings)
    """)
    assert sorted_rows(analytics.approx_frequent_routes(spark, data_dir)) == sorted(
        exact.fetchall()
    )
