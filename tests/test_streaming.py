"""Streaming results match batch results regardless of micro-batch boundaries, restarts and replayed batches."""

import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import row_model, samples
from tests.comparison import (
    assert_matches_sql,
    assert_same_tables,
    fail_once_after,
    sorted_rows,
)
from tests.samples import RECEIVED_AT, client, feed
from tripledger import Warehouse, open_folder
from tripledger.queries import streams
from tripledger.schema import BOOKING_FEED, DETAIL_FEED, UPDATE_FEED
from tripledger.streaming import awaiting, loads, revenue
from tripledger.streaming.inbox import Inbox


@pytest.mark.parametrize(
    ("start", "source"),
    [(loads.stream_bookings, BOOKING_FEED), (loads.stream_details, DETAIL_FEED)],
)
def test_stream_recovers_from_crashes_before_and_after_commit(
    spark, write_folder, warehouse_of, tmp_path, monkeypatch, start, source
):
    tables = samples.generate_edge_case_tables(seed=6)
    data_dir = write_folder(**tables)
    warehouse = warehouse_of(data_dir, rewrite_bytes=0)
    inbox = Inbox(spark, tmp_path, source.ddl)
    for predicate, crash_after in (("seq < 100", "stage"), ("seq >= 100", "run")):
        inbox.deliver(
            open_folder(spark, data_dir)[source.name].where(predicate).repartition(3)
        )
        fail_once_after(monkeypatch, crash_after)
        with pytest.raises(StreamingQueryException, match="power cut"):
            start(warehouse, inbox.stream()).awaitTermination()
        start(
            Warehouse(spark, warehouse.folder.path, rewrite_bytes=0), inbox.stream()
        ).awaitTermination()
    assert warehouse.manifest().version == 3
    assert_same_tables(
        warehouse.snapshot(), row_model.replay_feeds(tables, [source.name])
    )


def test_revenue_stream_state_stays_consistent_with_totals_across_crashes(
    spark, odd_dir, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    inbox = Inbox(spark, tmp_path / "inbox", BOOKING_FEED.ddl)
    for predicate, crash_after in (("seq < 100", "run"), ("seq >= 100", "stage")):
        inbox.deliver(
            open_folder(spark, odd_dir)["booking_feed"].where(predicate).repartition(3)
        )
        fail_once_after(monkeypatch, crash_after)
        with pytest.raises(StreamingQueryException, match="power cut"):
            revenue.stream_daily_revenue(warehouse, inbox.stream()).awaitTermination()
        revenue.stream_daily_revenue(warehouse, inbox.stream()).awaitTermination()
    assert_matches_sql(
        warehouse.snapshot()[revenue.DAILY_REVENUE], "stream_daily_revenue", odd_dir
    )


def test_running_stream_ignores_stale_and_duplicate_updates(
    spark, write_folder, warehouse_of, tmp_path
):
    updates = [
        {"wallet": "1"},
        {"column_name": "tier"},
        {"wallet": "3"},
        {"wallet": "x"},
    ]
    rows = feed(
        *({"client_id": 1, "column_name": "wallet"} | update for update in updates)
    )
    data_dir = write_folder(travellers=[client(1)], update_feed=rows)
    warehouse = warehouse_of(data_dir)
    inbox = Inbox(spark, tmp_path, UPDATE_FEED.ddl)
    query = loads.stream_client_updates(
        warehouse, inbox.stream(), interval="50 milliseconds"
    )
    try:
        for version, seqs in enumerate(("3, 4", "1, 2, 4"), start=2):
            inbox.deliver(
                open_folder(spark, data_dir)["update_feed"].where(f"seq IN ({seqs})")
            )
            while warehouse.manifest().version < version:
                query.processAllAvailable()
    finally:
        query.stop()
    db = warehouse.snapshot()
    assert sorted_rows(db["travellers"], "wallet", "tier") == [(3, None)]
    assert sorted_rows(db["quarantine_update_feed"], "seq", "violations") == [
        (4, ["malformed:wallet"])
    ]


def test_files_with_old_modification_times_are_not_skipped(spark, database, tmp_path):
    feed_df = database(booking_feed=feed(samples.booking(1, 1), samples.booking(2, 1)))[
        "booking_feed"
    ]
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    inbox = Inbox(spark, tmp_path / "inbox", BOOKING_FEED.ddl)
    inbox.deliver(feed_df.where("seq = 1"))
    revenue.stream_daily_revenue(warehouse, inbox.stream()).awaitTermination()
    inbox.deliver(feed_df.where("seq = 2"))
    for file in (tmp_path / "inbox").rglob("*.parquet"):
        os.utime(file, (1, 1))
    revenue.stream_daily_revenue(warehouse, inbox.stream()).awaitTermination()
    assert sorted_rows(warehouse.snapshot()[revenue.DAILY_REVENUE], "n_bookings") == [
        (2,)
    ]


@pytest.mark.parametrize("ahead", ["booking_feed", "detail_feed"])
def test_overdue_detection_is_independent_of_stream_arrival_order(
    spark, database, tmp_path, ahead
):
    def make_event(hours: float, booking_id: int) -> dict:
        return {
            "booking_id": booking_id,
            "received_at": RECEIVED_AT + timedelta(hours=hours),
        }

    source = database(
        booking_feed=feed(
            make_event(1, 1),
            make_event(1, 2),
            make_event(30, 1),
            make_event(200, 3),
            make_event(290, 4),
        ),
        detail_feed=feed(
            make_event(0, 2),
            make_event(1, 1),
            make_event(49, 1),
            make_event(49, 1),
            make_event(49.01, 2),
            make_event(201, 3),
            make_event(300, 9),
        ),
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    inboxes = {
        f.name: Inbox(spark, Path(tmp_path, f.name), f.ddl)
        for f in (BOOKING_FEED, DETAIL_FEED)
    }
    (behind,) = inboxes.keys() - {ahead}
    for name, predicate in ((ahead, "true"), (behind, "seq <= 3"), (behind, "seq > 3")):
        inboxes[name].deliver(source[name].where(predicate))
        stream_dfs = [inbox.stream() for inbox in inboxes.values()]
        awaiting.stream_bookings_awaiting_details(
            warehouse, *stream_dfs
        ).awaitTermination()

    assert sorted_rows(
        warehouse.snapshot()[awaiting.AWAITING_DETAILS], "booking_id"
    ) == [(4,), (9,)]
    for _ in range(2):
        warehouse.run(awaiting.close_waits)
    results = sorted_rows(
        warehouse.snapshot()[awaiting.DETAIL_VERDICTS], "seq", "n_details", "overdue"
    )
    assert results == [
        (1, 3, False),
        (2, 0, True),
        (3, 2, False),
        (4, 1, False),
        (5, 0, True),
    ]


@pytest.mark.parametrize(
    ("query", "n_batches"),
    [(streams.stream_daily_revenue, 5), (streams.stream_tier_crossings, 1)],
)
def test_results_are_independent_of_batch_count(spark, odd_dir, query, n_batches):
    assert_matches_sql(query(spark, odd_dir, n_batches), query.__name__, odd_dir)
