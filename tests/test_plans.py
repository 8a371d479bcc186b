"""Test the physical plan properties the design relies on: pruning, pushdown and no shuffles of stored tables."""

import re
from pathlib import Path

import pytest

from tests.comparison import physical_plan, sorted_rows
from tripledger import Changes, Warehouse, open_folder
from tripledger.operators import admission, reports, spend
from tripledger.operators.lookups import (
    look_up_owner,
    look_up_provider,
    get_lookup_tables,
)
from tripledger.operators.totals import merge_totals
from tripledger.scaling.sizes import for_reuse, has_tiny_sources
from tripledger.scaling.skew import has_hot_keys
from tripledger.settings import MAX_BROADCAST_ROWS, TINY_TABLE_BYTES


@pytest.fixture
def db(spark, odd_dir, configure):
    """Open the tables with automatic broadcast joins disabled, so Spark plans them as large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )
    return open_folder(spark, odd_dir)


def scanned_columns(plan: str) -> list[list[str]]:
    return sorted(
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    )


@pytest.mark.parametrize(
    ("look_up", "feed"),
    [(look_up_owner, "booking_feed"), (look_up_provider, "detail_feed")],
)
def test_only_batch_within_row_limit_is_broadcast_and_avoids_shuffle(
    db, configure, look_up, feed
):
    broadcast_df = look_up(db[feed], get_lookup_tables(db, db[feed]))
    configure({MAX_BROADCAST_ROWS: db[feed].count() - 1})
    non_broadcast_df = look_up(db[feed], get_lookup_tables(db, db[feed]))
    assert "Exchange hashpartitioning" not in physical_plan(broadcast_df)
    assert "LeftSemi" not in physical_plan(non_broadcast_df)
    assert sorted_rows(broadcast_df) == sorted_rows(non_broadcast_df)


def test_validating_small_booking_batch_uses_one_shuffle(db, monkeypatch):
    monkeypatch.setattr(admission, "materialize", lambda df: df)
    validated_df = admission.screen_bookings(db, db["booking_feed"]).rows
    assert physical_plan(validated_df).count("Exchange hashpartitioning") == 1


def test_planning_for_tiny_tables_triggers_no_spark_jobs(spark, db, configure):
    configure({TINY_TABLE_BYTES: 2**20})
    status_tracker = spark.sparkContext.statusTracker()
    batch_df = db["booking_feed"]
    spark.sparkContext.setJobGroup("planning", "choosing plans")
    assert not has_hot_keys(
        for_reuse(look_up_owner(batch_df, get_lookup_tables(db, batch_df))), "client_id"
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert status_tracker.getJobIdsForGroup("planning") == []


def test_large_table_joined_through_tiny_table_is_filtered_to_batch_keys(
    db, odd_dir, configure
):
    configure({TINY_TABLE_BYTES: Path(odd_dir, "trips.parquet").stat().st_size + 1})
    assert has_tiny_sources(db["trips"]) and not has_tiny_sources(
        db["trips"].join(db["travellers"], "client_id")
    )
    trip = db["trips"].join(db["travellers"], "client_id").first()
    lookup_tables = get_lookup_tables(
        db, db["trips"].select("trip_id").where(f"trip_id = {trip.trip_id}")
    )
    assert lookup_tables["trips"] is db["trips"]
    assert sorted_rows(lookup_tables["travellers"], "client_id") == [(trip.client_id,)]


def test_small_batch_filter_is_pushed_down_to_updated_table_scan(
    db, odd_dir, warehouse_of
):
    warehouse = warehouse_of(odd_dir, rewrite_bytes=0)
    warehouse.run(
        lambda _: Changes().update(
            "bookings", db["bookings"].select("booking_id", "provider_id").limit(3)
        )
    )
    plan_lines = physical_plan(
        get_lookup_tables(warehouse.snapshot(), db["detail_feed"])["bookings"]
    ).splitlines()
    scan_index = next(
        i for i, line in enumerate(plan_lines) if "/tables/bookings/" in line
    )
    assert "BroadcastHashJoin" in next(
        line
        for line in reversed(plan_lines[:scan_index])
        if "Join" in line or "Exchange" in line
    )


def test_small_increment_is_merged_without_shuffling_stored_totals(spark, db):
    select_exprs = (
        "nullif(id, 0) AS provider_id",
        "2023 AS year",
        "1L AS n_bookings",
        "2.50 AS revenue",
    )
    stored_df, increment_df = (
        spark.range(start, end).selectExpr(*select_exprs)
        for start, end in ((0, 1000), (-1, 2))
    )
    merged_df = merge_totals(stored_df, increment_df, ["provider_id", "year"])
    assert "Exchange hashpartitioning" not in physical_plan(merged_df)
    expected = [(None, 2, "updated"), (-1, 1, "inserted"), (1, 2, "updated")]
    assert sorted_rows(merged_df, "provider_id", "n_bookings", "action") == expected


def test_bookings_since_prunes_earlier_year_partitions(
    spark, db, odd_dir, warehouse_of, tmp_path
):
    warehouse = warehouse_of(odd_dir, rewrite_bytes=0)
    warehouse.compact(["bookings"])
    updates_df = db["bookings"].selectExpr("booking_id", "9 AS adults").limit(9)
    warehouse.run(lambda _: Changes().update("bookings", updates_df))
    expected = sorted_rows(
        warehouse.snapshot()["bookings"].where("year(booked_at) >= 2023")
    )
    for reader in (warehouse, Warehouse(spark, tmp_path).adopt(warehouse.folder.path)):
        recent_df = reader.bookings_since(2023)
        assert re.search(
            r"PartitionFilters: \[[^]]*booked_year#\d+ >= 2023",
            physical_plan(recent_df),
        )
        assert sorted_rows(recent_df) == expected
    assert 0 < len(expected) < db["bookings"].count()


def test_id_filters_are_pushed_down_to_scan(db):
    assert "EqualTo(trip_id,7)" in physical_plan(reports.trip_bookings(db, 7))
    assert "EqualTo(client_id,7)" in physical_plan(reports.client_status(db, 7))


def test_reports_prune_unused_columns(db):
    assert scanned_columns(physical_plan(reports.revenue_by_year(db))) == [
        ["booked_at", "price"]
    ]
    assert scanned_columns(physical_plan(reports.revenue_by_kind_mix(db))) == [
        *[["booking_id"]] * 3,
        ["booking_id", "booked_at", "price"],
    ]


def test_spend_is_partially_aggregated_before_shuffle(db):
    plan_lines = physical_plan(spend.yearly_spend(db)).splitlines()
    scan_index = next(
        i for i, line in enumerate(plan_lines) if "/bookings.parquet" in line
    )
    first_agg_or_exchange = next(
        line
        for line in reversed(plan_lines[:scan_index])
        if "Aggregate" in line or "Exchange" in line
    )
    assert "partial_sum" in first_agg_or_exchange
