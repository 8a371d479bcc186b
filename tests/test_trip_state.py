"""The detail stream uses its state instead of table lookups where possible and always matches the reference model."""

from functools import partial
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest

from tests import row_model
from tests.comparison import assert_same_tables
from tests.samples import PLANS, booking, client, detail_request, feed, provider, trip
from tripledger import Changes, Warehouse, open_folder
from tripledger.plans.amendments import update_booking_providers
from tripledger.plans.loads import ingest_bookings
from tripledger.schema import DETAIL_FEED, SERVICE_CODES
from tripledger.settings import MAX_GROUP_ROWS, TINY_TABLE_BYTES
from tripledger.streaming import trip_state
from tripledger.streaming.inbox import Inbox
from tripledger.streaming.loads import stream_details

# Large enough that ids would lose precision if converted to floats.
BASE_ID = 2**60


def make_agency_tables(requests: list[dict], **extra_tables) -> dict[str, list[dict]]:
    rng = Random(1)
    base_bookings = [
        booking(BASE_ID + n, n % 12 or None, rng.choice([None, *range(8)]))
        for n in range(60)
    ]
    return {
        "subscription_plans": PLANS,
        "travellers": [client(1)],
        "providers": [
            provider(n, services) for n, services in enumerate((*SERVICE_CODES, None))
        ],
        "trips": [trip(n, 1) for n in range(20)],
        "bookings": base_bookings + extra_tables.pop("bookings", []),
        "detail_feed": feed(*requests),
    } | extra_tables


def generate_requests(id_offsets: range, n_rows: int) -> list[dict]:
    rng = Random(n_rows)
    return [
        detail_request(rng.choice("AHTx"), BASE_ID + rng.choice(id_offsets))
        for _ in range(n_rows)
    ]


class StreamHarness:
    """Runs the detail stream on a warehouse and applies the same input to the reference model."""

    def __init__(self, spark, tables, data_dir, folder, monkeypatch):
        self.tables = tables
        self.agency = row_model.AgencyModel(tables)
        self.source = open_folder(spark, data_dir)
        self.warehouse = Warehouse(spark, folder / "warehouse", by_year=False).adopt(
            data_dir
        )
        self.inbox = Inbox(spark, folder / "inbox", DETAIL_FEED.ddl)
        self.folder = folder
        # Sequence numbers of the rows that fell back to a table lookup.
        self.looked_up = set()
        for name in ("screen_details", "ingest_details"):
            monkeypatch.setattr(
                trip_state, name, partial(self._spy, getattr(trip_state, name))
            )

    def _spy(self, func, db, df):
        self.looked_up |= {row.seq for row in df.collect()}
        return func(db, df)

    def deliver(self, first_seq: int, last_seq: int) -> None:
        self.inbox.deliver(
            self.source["detail_feed"].where(f"seq BETWEEN {first_seq} AND {last_seq}")
        )
        for raw_row in self.tables["detail_feed"][first_seq - 1 : last_seq]:
            self.agency.offer("detail_feed", raw_row)

    def run(self, first_seq: int, last_seq: int, **options) -> None:
        self.deliver(first_seq, last_seq)
        stream_details(
            self.warehouse, self.inbox.stream(), **options
        ).awaitTermination()

    def correct_providers(self) -> None:
        self.warehouse.run(
            partial(update_booking_providers, update_rows=self.source["update_feed"])
        )
        for raw_row in self.tables["update_feed"]:
            self.agency.update(raw_row)

    def loads(self) -> list[tuple[int, int]]:
        """Return the epoch and booking count of each state load."""
        paths = sorted(self.folder.glob("warehouse/streams/details_state/loads/0*"))
        return [
            (
                int(path.name.split("-")[1]),
                self.source.spark.read.parquet(str(path)).count() - 1,
            )
            for path in paths
        ]


@pytest.fixture
def rig(spark, write_folder, tmp_path, monkeypatch, configure):
    configure({TINY_TABLE_BYTES: 2**22, "spark.sql.shuffle.partitions": 2})
    monkeypatch.setattr(trip_state, "GROUP_BOOKINGS", 16)
    return lambda tables: StreamHarness(
        spark, tables, write_folder(**tables), tmp_path, monkeypatch
    )


CORRECTIONS = feed(
    *(
        {"column_name": "provider_id", "booking_id": BASE_ID + n, "provider_id": n % 7}
        for n in range(9)
    )
)


def test_external_changes_load_into_state_incrementally_without_table_lookups(rig):
    new_bookings = feed(*(booking(BASE_ID + n, n % 12, n % 8) for n in range(60, 66)))
    harness = rig(
        make_agency_tables(
            generate_requests(range(70), 300),
            booking_feed=new_bookings,
            update_feed=CORRECTIONS,
        )
    )
    harness.run(1, 150)
    harness.correct_providers()
    harness.warehouse.run(
        partial(ingest_bookings, feed_rows=harness.source["booking_feed"])
    )
    for raw_row in new_bookings:
        harness.agency.offer("booking_feed", raw_row)
    harness.run(151, 250)
    harness.warehouse.run(
        lambda db: Changes().replace(
            "bookings", db["bookings"].where(f"booking_id >= {BASE_ID + 10}")
        )
    )
    del harness.agency.tables["bookings"][:10]
    harness.run(251, 300)

    assert_same_tables(harness.warehouse.snapshot(), harness.agency)
    assert harness.looked_up == set()
    full_load, (incremental_epoch, n_changed), load_after_delete = harness.loads()
    assert (full_load, incremental_epoch, load_after_delete) == (
        (1, 60),
        1,
        (2, 56),
    ) and 6 < n_changed <= 15


def test_batches_between_settlements_do_not_scan_bookings(rig):
    harness = rig(
        make_agency_tables(generate_requests(range(70), 300), update_feed=CORRECTIONS)
    )
    harness.run(1, 100, settle_every=3)
    (path,) = (
        Path(urlparse(file).path) for file in harness.source["bookings"].inputFiles()
    )
    content = path.read_bytes()
    # Corrupt the file on purpose so that any scan fails.
    path.write_bytes(bytes(len(content)))
    harness.run(101, 200, settle_every=3)
    path.write_bytes(content)
    harness.run(201, 250, settle_every=3)
    assert_same_tables(harness.warehouse.snapshot(), harness.agency)

    harness.run(251, 300, settle_every=3)
    assert not harness.warehouse.snapshot()[trip_state.PENDING_REASSIGNMENTS].isEmpty()
    harness.correct_providers()
    harness.warehouse.run(trip_state.settle_moves)
    assert_same_tables(harness.warehouse.snapshot(), harness.agency)
    assert harness.warehouse.snapshot()[trip_state.PENDING_REASSIGNMENTS].isEmpty()


def test_only_large_trips_and_trips_with_dangling_providers_fall_back_to_lookups(
    rig, monkeypatch
):
    monkeypatch.setattr(trip_state, "MAX_TRIP_BOOKINGS", 10)
    fallback_bookings = [booking(BASE_ID + n, 15, n % 7) for n in range(60, 75)] + [
        booking(BASE_ID + n, 16, n - 70) for n in (75, 79)
    ]
    harness = rig(
        make_agency_tables(
            generate_requests(range(80), 200), bookings=fallback_bookings
        )
    )
    harness.run(1, 100)
    harness.run(101, 200)
    assert_same_tables(harness.warehouse.snapshot(), harness.agency)
    fallback_ids = {row["booking_id"] for row in fallback_bookings}
    valid_requests = (
        row for row in harness.tables["detail_feed"] if row["kind"] != "x"
    )
    assert harness.looked_up == {
        row["seq"] for row in valid_requests if row["booking_id"] in fallback_ids
    }


def test_concurrent_write_and_hot_key_each_fall_back_to_lookups_until_restart(
    rig, configure
):
    configure({MAX_GROUP_ROWS: 200})
    requests = [
        *generate_requests(range(60), 150),
        *[detail_request("T", BASE_ID + 5)] * 201,
        *generate_requests(range(60), 49),
    ]
    harness = rig(make_agency_tables(requests, update_feed=CORRECTIONS))
    harness.deliver(1, 50)
    query = stream_details(
        harness.warehouse, harness.inbox.stream(), interval="50 milliseconds"
    )
    try:
        query.processAllAvailable()
        harness.correct_providers()
        harness.deliver(51, 100)
        while harness.warehouse.manifest().version < 4:
            query.processAllAvailable()
    finally:
        query.stop()
    for first_seq, last_seq in ((101, 150), (151, 351), (352, 400)):
        harness.run(first_seq, last_seq)
    assert_same_tables(harness.warehouse.snapshot(), harness.agency)
    assert harness.looked_up == {*range(51, 101), *range(151, 352)}
    assert harness.loads() == [(1, 60), (2, 60), (3, 60)]
