"""Test that deferred cashback gives the same wallet balances as immediate payment, whichever jobs run in between."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests import row_model, samples
from tests.comparison import assert_same_tables, fail_once_after, sorted_rows
from tests.samples import PLANS, booking, client, feed, to_decimal, trip
from tripledger import open_folder
from tripledger.plans.amendments import apply_updates, upsert_clients
from tripledger.plans.changelog import replay_changes
from tripledger.plans.credits import (
    PENDING_CREDITS,
    ingest_bookings_unpaid,
    settle_credits,
)
from tripledger.plans.loads import ingest_bookings
from tripledger.schema import BOOKING_FEED
from tripledger.settings import TINY_TABLE_BYTES
from tripledger.streaming.inbox import Inbox
from tripledger.streaming.loads import stream_bookings

# Jobs that can run while credits are pending, with the expected balances of clients 1 to 3 after settlement.
INTERLEAVED_JOBS = {
    "load": (
        lambda db, source: ingest_bookings(db, source["booking_feed"]),
        ("13", "999.99", None),
    ),
    "update": (
        lambda db, source: apply_updates(db, source["update_feed"]),
        ("5", "999.99", "7"),
    ),
    "upsert": (
        lambda db, source: upsert_clients(db, source["master_feed"]),
        ("3", "8", None),
    ),
    "replay": (replay_changes, ("15", "999.99", "7")),
}


@pytest.fixture
def owing(spark, write_folder, warehouse_of, configure):
    """Return a warehouse with three clients' credits pending (2.00, over the wallet cap, NULL) and the source feeds."""
    configure({TINY_TABLE_BYTES: 2**22})
    updates = [
        {"client_id": client_id, "column_name": "wallet", "wallet": wallet}
        for client_id, wallet in ((1, "5"), (3, "7"))
    ]
    unpaid_bookings = feed(
        booking(1, 1), booking(2, 2), booking(3, 3), booking(4, 3, price=None)
    )
    data_dir = write_folder(
        subscription_plans=PLANS,
        travellers=[client(1, wallet="1"), client(2, wallet="999"), client(3)],
        trips=[trip(n, n) for n in (1, 2, 3)],
        booking_feed=unpaid_bookings + feed(booking(5, 1, price="500"), first_seq=9),
        update_feed=feed(*updates, first_seq=5),
        master_feed=feed(client(2, wallet="8") | {"entity": "client"}, first_seq=7),
    )
    warehouse = warehouse_of(data_dir, rewrite_bytes=0)
    source = open_folder(spark, data_dir)
    warehouse.run(
        partial(
            ingest_bookings_unpaid, feed_rows=source["booking_feed"].where("seq < 5")
        )
    )
    return warehouse, source


@pytest.mark.parametrize("name", INTERLEAVED_JOBS)
def test_pending_credit_is_not_lost_or_applied_to_overwritten_balance(owing, name):
    (warehouse, source), (job, wallets) = owing, INTERLEAVED_JOBS[name]
    warehouse.run(lambda db: job(db, source))
    for _ in range(2):
        warehouse.run(settle_credits)
    expected = [
        (client_id, to_decimal(wallet))
        for client_id, wallet in enumerate(wallets, start=1)
    ]
    assert (
        sorted_rows(warehouse.snapshot()["travellers"], "client_id", "wallet")
        == expected
    )


def test_stream_settling_every_other_batch_matches_model_after_crashes(
    spark, write_folder, warehouse_of, tmp_path, monkeypatch
):
    tables = samples.generate_edge_case_tables(seed=6)
    data_dir = write_folder(**tables)
    warehouse = warehouse_of(data_dir, rewrite_bytes=0)
    inbox = Inbox(spark, tmp_path, BOOKING_FEED.ddl)
    wrote_clients = []
    for predicate, crash_after in (
        ("seq < 100", "run"),
        ("seq BETWEEN 100 AND 200", "stage"),
        ("seq > 200", "run"),
    ):
        inbox.deliver(open_folder(spark, data_dir)["booking_feed"].where(predicate))
        previous_manifest = warehouse.manifest()
        fail_once_after(monkeypatch, crash_after)
        with pytest.raises(StreamingQueryException, match="power cut"):
            stream_bookings(
                warehouse, inbox.stream(), settle_every=2
            ).awaitTermination()
        stream_bookings(warehouse, inbox.stream(), settle_every=2).awaitTermination()
        wrote_clients.append(
            "travellers" in warehouse.manifest().changed_since(previous_manifest)
        )
    assert wrote_clients == [False, True, False]
    assert not warehouse.snapshot()[PENDING_CREDITS].isEmpty()

    warehouse.run(settle_credits)
    assert_same_tables(
        warehouse.snapshot(), row_model.replay_feeds(tables, ["booking_feed"])
    )
