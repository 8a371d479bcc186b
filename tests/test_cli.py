"""End-to-end tests for the command-line interface."""

import json
from datetime import datetime

import pytest

from tests.comparison import sorted_rows
from tests.samples import PLANS, booking, client, detail, feed, provider, trip
from tripledger import Warehouse
from tripledger.cli import main
from tripledger.schema import BOOKING_FEED
from tripledger.settings import TINY_TABLE_BYTES
from tripledger.streaming.inbox import Inbox

INITIAL_TABLES = {
    "subscription_plans": PLANS,
    "travellers": [client(1), client(2, "ELITE")],
    "providers": [provider(1, "H"), provider(2, "AH")],
    "trips": [trip(1, 1), trip(2, 2)],
    "bookings": [booking(1, 1, 1), booking(2, 2, 2, booked_at=datetime(2019, 4, 2))],
    "hotel_bookings": [detail("H", 2)],
}


@pytest.fixture
def run(spark, capsys):
    """Run a command and return its stdout with column separators and padding removed."""

    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return " ".join(capsys.readouterr().out.replace("|", " ").split())

    return run_command


@pytest.fixture
def root(run, write_folder, tmp_path):
    run("init", tmp_path / "warehouse", "--adopt", write_folder(**INITIAL_TABLES))
    return tmp_path / "warehouse"


def read_clients(spark, root) -> list[tuple]:
    return sorted_rows(
        Warehouse(spark, root).snapshot()["travellers"], "client_id", "wallet", "tier"
    )


def test_load_is_idempotent_and_retry_accepts_quarantined_rows_after_parents_arrive(
    spark, run, root, write_folder
):
    bookings_dir = write_folder(
        booking_feed=feed(booking(3, 1, price=6000), booking(4, 9))
    )
    assert "bookings accepted 1 bookings no_owner 1" in run("load", root, bookings_dir)
    assert run("load", root, bookings_dir) == "Nothing to do"
    run(
        "load",
        root,
        write_folder(master_feed=feed(trip(9, 2) | {"entity": "trip"})),
        "--in-arrival-order",
    )
    assert "bookings accepted 1" in run("retry", root)
    assert "BASIC PLUS 1 ELITE BASIC 1" in run(
        "refresh-tiers", root, "--as-of", "2023-12-01"
    )
    assert read_clients(spark, root) == [(1, 120, "PLUS"), (2, 10, "BASIC")]
    assert "no_owner" in run(
        "sql", root, "SELECT reason FROM quarantine_booking_feed", "--version", 2
    )
    assert run("history", root).endswith("5 - travellers, last_tier_refresh")


def test_corrupt_log_is_replayed_into_bucketed_tables_and_reconciled(
    spark, run, root, write_folder, tmp_path, configure
):
    configure({TINY_TABLE_BYTES: 2**22})
    clone_dir, diff_dir, delivery_dir = (
        tmp_path / name for name in ("twin", "differences", "delivery")
    )
    run("init", clone_dir, "--adopt", root)
    run("compact", root, "travellers", "bookings", "--buckets", 3)
    assert (
        run("reconcile", root, clone_dir, diff_dir)
        == "The warehouses hold the same rows"
    )

    update_row, booking_row = feed(
        {"column_name": "wallet", "client_id": 1, "wallet": "7"}, booking(3, 1)
    )
    delivery_dir.mkdir()
    (delivery_dir / "update_feed.json").write_text(json.dumps(update_row, default=str))
    # The second record is deliberately truncated.
    (delivery_dir / "booking_feed.json").write_text(
        json.dumps(booking_row, default=str) + '\n{"seq": 3, "boo'
    )
    assert run("replay", root, delivery_dir, "--format", "json").endswith(
        "1 broken records are in quarantine_records"
    )
    assert read_clients(spark, root) == [(1, 9, "BASIC"), (2, 0, "ELITE")]
    with pytest.raises(SystemExit, match="differ"):
        run("reconcile", root, clone_dir, diff_dir)
    summary = sorted_rows(Warehouse(spark, diff_dir).snapshot()["reconciliation"])
    assert summary == [
        ("bookings", "3", 1, 0, None),
        ("travellers", "1", 1, 1, "wallet"),
    ]


def test_update_and_upsert_clients(spark, run, root, write_folder):
    data_dir = write_folder(
        update_feed=feed(
            {"column_name": "wallet", "client_id": 1, "wallet": "7"},
            {"column_name": "city"},
        ),
        master_feed=feed(client(2, None, "8") | {"entity": "client"}),
    )
    assert "NULL invalid 1 travellers accepted 1" in run("update", root, data_dir)
    run("upsert-clients", root, data_dir)
    assert read_clients(spark, root) == [(1, 7, "BASIC"), (2, 8, None)]
    run("compact", root, "travellers")
    assert run("unused-folders", root).count("/tables/travellers/") == 2


def test_merge_revenue_updates_summary_and_is_visible_to_queries(
    run, root, write_folder
):
    data_dir = write_folder(booking_feed=feed(booking(3, 1, 1, price=50)))
    total_sql = "SELECT sum(revenue) FROM revenue_summary"
    for _ in range(2):
        assert "2019 kept 1 2023 updated 1" in run("merge-revenue", root, data_dir)
    assert "250.00" in run("sql", root, total_sql)
    run("summarise-revenue", root)
    assert "250.00" in run("sql", root, total_sql)
    assert "2023 150.00" in run("query", "revenue_by_year", root)
    assert "1 150.00 BASIC BASIC" in run("query", "refresh_tiers", root)
    assert "last_tier_refresh" not in run("history", root)


def test_history_tables_are_stored(spark, run, root, write_folder):
    run(
        "tier-history",
        root,
        write_folder(
            update_feed=feed({"column_name": "tier", "client_id": 1, "tier": "PLUS"})
        ),
    )
    run("backfill-loyalty", root)
    db = Warehouse(spark, root).snapshot()
    assert sorted_rows(
        db["client_tier_history"].where("client_id = 1"), "version", "tier"
    ) == [(1, "BASIC"), (2, "PLUS")]
    assert sorted_rows(db["monthly_loyalty"], "client_id", "wallet") == [(1, 2), (2, 2)]


def test_end_waits_marks_pending_bookings_overdue(spark, run, root, database, tmp_path):
    feed_df = database(booking_feed=feed(booking(3, 1)))["booking_feed"]
    Inbox(spark, tmp_path / "inboxes" / "booking_feed", BOOKING_FEED.ddl).deliver(
        feed_df
    )
    run("stream", root, "awaiting-details", tmp_path / "inboxes")
    run("end-waits", root)
    assert sorted_rows(
        Warehouse(spark, root).snapshot()["detail_verdicts"], "booking_id", "overdue"
    ) == [(3, True)]


def test_run_script_maps_table_names_and_is_idempotent(spark, run, root, tmp_path):
    script = tmp_path / "sales.sql"
    script.write_text(
        "INSERT INTO Sales VALUES (3, '2023-02-01', 50, 1, 0, 2, NULL);\n"
    )
    assert "bookings accepted 1" in run(
        "run-script", root, script, "--table-name", "SALES=bookings"
    )
    assert run("run-script", root, script) == "Nothing to do"
    assert read_clients(spark, root)[1] == (2, 5, "ELITE")


def test_stream_processes_inbox_backlog(spark, run, root, database, tmp_path):
    feed_df = database(booking_feed=feed(booking(3, 1, price=4901)))["booking_feed"]
    Inbox(spark, tmp_path / "inboxes" / "booking_feed", BOOKING_FEED.ddl).deliver(
        feed_df
    )
    run("stream", root, "tier-crossings", tmp_path / "inboxes", "--as-of", "2023-12-01")
    assert sorted_rows(
        Warehouse(spark, root).snapshot()["tier_signals"], "tier", "spend"
    ) == [("PLUS", 5001)]


def test_pending_credits_are_included_in_export_and_committed_by_settle(
    spark, run, root, database, tmp_path
):
    feed_df = database(booking_feed=feed(booking(3, 2, price=50)))["booking_feed"]
    Inbox(spark, tmp_path / "inboxes" / "booking_feed", BOOKING_FEED.ddl).deliver(
        feed_df
    )
    run("stream", root, "bookings", tmp_path / "inboxes", "--settle-every", "9")
    run("export", root, tmp_path / "files")
    assert sorted_rows(
        spark.read.parquet(str(tmp_path / "files" / "travellers.parquet")), "wallet"
    ) == [(0,), (5,)]
    assert read_clients(spark, root)[1] == (2, 0, "ELITE")
    run("settle", root)
    assert read_clients(spark, root)[1] == (2, 5, "ELITE")


def test_warehouse_built_from_export_can_be_published(spark, run, root, tmp_path):
    run("export", root, tmp_path / "files", "--format", "csv")
    run("build", tmp_path / "second", tmp_path / "files", "--format", "csv")
    assert read_clients(spark, tmp_path / "second") == [
        (1, 2, "BASIC"),
        (2, 10, "ELITE"),
    ]
    assert "revenue_by_year 2 200.00" in run(
        "publish", tmp_path / "second", tmp_path / "reports"
    )


def test_archive_purge_and_teardown(run, root):
    assert "bookings 1 1 100.00" in run("archive", root, "--before", "2021-01-01")
    assert (
        run("purge", root, "trips", "bookings")
        == "trips: blocked by 1 rows bookings: emptied of 1 rows"
    )
    assert run("teardown", root).count("dropped") == 8
    assert run("teardown", root).count("absent") == 8


def test_close_period_warns_of_tiers_without_plan_and_is_reverted_by_reset(
    spark, run, write_folder, tmp_path
):
    root = tmp_path / "warehouse"
    initial_dir = write_folder(**INITIAL_TABLES | {"subscription_plans": PLANS[::2]})
    run("init", root, "--adopt", initial_dir)
    delivery_dir = write_folder(booking_feed=feed(booking(3, 1, price=6000)))
    output = run(
        "close-period",
        root,
        delivery_dir,
        tmp_path / "reports",
        "--as-of",
        "2023-12-31",
    )
    assert (
        "revenue_by_year 2 6200.00" in output
        and "1 clients hold the tier PLUS" in output
    )
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run("reset", root, tmp_path / "nowhere")
    assert read_clients(spark, root) == [(1, 120, "PLUS"), (2, 0, "BASIC")]
    run("reset", root, initial_dir)
    assert read_clients(spark, root) == [(1, 2, "BASIC"), (2, 10, "ELITE")]


def test_audit_fails_on_rule_violation(run, root, write_folder, tmp_path):
    assert run("audit", root).endswith("rules hold")
    run("init", tmp_path / "broken", "--adopt", write_folder(trips=[trip(1, 5)]))
    with pytest.raises(SystemExit, match=r"1 of \d+ rules are broken"):
        run("audit", tmp_path / "broken")


def test_invalid_paths_fail_before_any_commit(spark, run, root, tmp_path):
    with pytest.raises(SystemExit, match="holds no warehouse"):
        run("retry", tmp_path / "nowhere")
    with pytest.raises(SystemExit, match="holds no insert feed"):
        run("load", root, tmp_path / "nowhere")
    assert Warehouse(spark, root).manifest().version == 1
