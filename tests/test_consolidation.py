"""Test provider consolidation against brute force, for regular trips and trips large enough to be sharded."""

from operator import itemgetter
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import sorted_rows
from tests.row_model import AgencyModel, load_parents_first, replay_feeds
from tests.samples import PLANS, booking, client, detail_request, feed, provider, trip
from tripledger.kernels import trip_walk
from tripledger.operators import consolidation
from tripledger.operators.admission import screen_details
from tripledger.plans.loads import load_feeds, replay_log
from tripledger.schema import SERVICE_CODES
from tripledger.settings import MAX_GROUP_ROWS

SAMPLE_PROVIDERS = [
    provider(n, services) for n, services in enumerate((*SERVICE_CODES, "T", "T", None))
]
A, H, T, AH, AT, HT, AHT, T2, T3, UNKNOWN = range(10)
EVENT_COLUMNS = (
    "trip_id",
    "shard",
    "turn",
    "booking_id",
    "kind",
    "provider_id",
    "sells",
    "is_copy",
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    masks=st.lists(
        st.sampled_from([*range(8), trip_walk.UNKNOWN_SERVICES]), min_size=5, max_size=5
    ),
    trips=st.lists(
        st.lists(
            st.tuples(
                st.integers(0, 11), st.integers(0, 4), st.sampled_from([1, 2, 4])
            ),
            max_size=80,
        ),
        max_size=4,
    ),
    test_capability=st.booleans(),
    batch_rows=st.integers(1, 100),
)
@pytest.mark.parametrize("lockstep_events", [0, 6, 1000])
def test_both_walk_implementations_match_brute_force(
    lockstep_events, masks, trips, test_capability, batch_rows
):
    events, expected = [], []
    for trip_index, steps in enumerate(trips):
        provider_by_booking = {}
        for booking_id, provider_id, kind in steps:
            if booking_id in provider_by_booking:
                current = provider_by_booking[booking_id]
                capable = (
                    not test_capability
                    or masks[current] & (kind | trip_walk.UNKNOWN_SERVICES) > 0
                )
                candidates = (
                    p
                    for _, p in sorted(provider_by_booking.items())
                    if capable and p != current and masks[p] & kind
                )
                provider_by_booking[booking_id] = next(candidates, current)
                expected.append(
                    (len(events), capable, current, provider_by_booking[booking_id])
                )
            else:
                provider_by_booking[booking_id], kind = provider_id, 0
            values = (
                *divmod(trip_index, 2),
                len(events),
                booking_id,
                kind,
                provider_id,
                masks[provider_id],
                False,
            )
            events.append(dict(zip(EVENT_COLUMNS, values, strict=True)))

    with patch.object(trip_walk, "MAX_LOCKSTEP_EVENTS", lockstep_events):
        batches = trip_walk.walk_trips(
            pa.Table.from_pylist(events).to_batches(batch_rows), test_capability
        )
        actual = [row for batch in batches for row in batch.to_pylist()]
    assert (
        list(
            map(
                itemgetter("turn", "capable", "provider_before", "provider_after"),
                actual,
            )
        )
        == expected
    )


LARGE_TRIPS = {
    "some bookings untouched": lambda random: [
        random.randrange(10, 300) for _ in range(400)
    ],
    "every booking in id order": lambda random: list(range(300)),
    "every booking in reverse": lambda random: list(range(299, -1, -1)),
    "one booking again and again": lambda random: [
        random.choice((150, random.randrange(300))) for _ in range(400)
    ],
}


def expected_provider_changes(tables: dict) -> list[tuple]:
    """Return (seq, provider before, provider after) for each request, using the row-by-row reference model."""
    agency, changes = AgencyModel(tables), []
    for request in tables["detail_feed"]:
        row = agency.find("bookings", request["booking_id"])
        provider_before = row["provider_id"]
        agency.consolidate(row, request["kind"])
        changes.append((request["seq"], provider_before, row["provider_id"]))
    return changes


@pytest.fixture
def groups(monkeypatch) -> list[int]:
    """Record the number of requests in each shard passed to ``_walk``."""
    original_walk = consolidation._walk
    shard_sizes = []

    def spy_walk(events, test_capability):
        shard_sizes.extend(
            row["count"]
            for row in events.where("kind > 0")
            .groupBy("trip_id", "shard")
            .count()
            .collect()
        )
        return original_walk(events, test_capability)

    monkeypatch.setattr(consolidation, "_walk", spy_walk)
    return shard_sizes


def test_sharded_trip_with_interleaved_bookings_and_requests_matches_model(
    database, configure
):
    random = Random(5)
    ids = random.sample(range(200), 200)
    seqs = random.sample(range(500), 500)
    tables = {
        "subscription_plans": PLANS,
        "travellers": [client(1)],
        "trips": [trip(1, 1)],
        "providers": SAMPLE_PROVIDERS,
        "bookings": [booking(n, 1, random.randrange(10)) for n in ids[:4]],
        "booking_feed": feed(
            *(
                booking(n, 1, random.randrange(10)) | {"seq": seqs.pop()}
                for n in ids[4:]
            )
        ),
        "detail_feed": feed(
            *(
                detail_request(random.choice("AHT"), random.choice(ids))
                for _ in range(500)
            )
        ),
    }
    configure({MAX_GROUP_ROWS: 128})
    db = database(**tables)
    updated_db = db.apply(
        replay_log(db, {name: db[name] for name in ("booking_feed", "detail_feed")})
    )
    expected_bookings = replay_feeds(tables, ("booking_feed", "detail_feed")).tables[
        "bookings"
    ]
    expected_providers = sorted(
        (row["booking_id"], row["provider_id"]) for row in expected_bookings
    )
    assert (
        sorted_rows(updated_db["bookings"], "booking_id", "provider_id")
        == expected_providers
    )
