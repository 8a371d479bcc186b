"""Test that recomputation after executor loss changes neither a job's output nor the control totals observed on write."""

from functools import partial

import pytest

from tests import row_model, samples
from tests.comparison import assert_same_tables
from tests.failures import losing_executors
from tripledger import open_folder
from tripledger.plans.loads import replay_log
from tripledger.settings import MAX_BROADCAST_ROWS
from tripledger.sources.control import compute_control_totals

CREDITED_TABLES = ("travellers", "bookings")


def test_large_load_credits_and_counts_each_booking_exactly_once(
    spark, odd_dir, warehouse_of, configure
):
    configure({MAX_BROADCAST_ROWS: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    warehouse = warehouse_of(odd_dir, rewrite_bytes=0)
    feeds = open_folder(spark, odd_dir)
    warehouse.compact(CREDITED_TABLES)
    with losing_executors(spark):
        warehouse.run(
            partial(replay_log, feeds={"booking_feed": feeds["booking_feed"]})
        )

    db = warehouse.snapshot()
    table_metadata = warehouse.manifest().tables
    assert_same_tables(
        db,
        row_model.replay_feeds(
            samples.generate_edge_case_tables(seed=1), ["booking_feed"]
        ),
    )
    assert [table_metadata[name].totals for name in CREDITED_TABLES] == [
        compute_control_totals(name, db[name]) for name in CREDITED_TABLES
    ]


def test_fault_injection_fails_if_no_executor_loss_affects_the_job(spark):
    with pytest.raises(AssertionError, match="no loss took effect"), losing_executors(
        spark
    ):
        spark.range(9).collect()
