"""Test that unreferenced stored rows are filtered out before joins, even when the batch is too large to broadcast."""

from tests.comparison import sorted_rows
from tests.samples import booking, detail_request, feed, trip
from tripledger.operators import lookups
from tripledger.schema import BOOKINGS, TRIPS


def test_large_batch_joins_only_referenced_stored_rows(database, monkeypatch):
    referenced_ids = (5, 5, 4999, 7000, None)
    db = database(
        bookings=[booking(n, n + 1) for n in range(5000)],
        detail_feed=feed(*(detail_request("H", n) for n in referenced_ids)),
    )
    original_join = lookups._join_parents
    parent_counts = []

    def counting_join(df, parents_df, is_match):
        parent_counts.append(parents_df.count())
        return original_join(df, parents_df, is_match)

    monkeypatch.setattr(lookups, "_join_parents", counting_join)
    result_df = lookups.look_up(
        db["detail_feed"],
        lookups.FullTableLookup(db, db["detail_feed"]),
        BOOKINGS,
        "trip_id",
    )
    expected = [
        (1, True, 6),
        (2, True, 6),
        (3, True, 5000),
        (4, False, None),
        (5, False, None),
    ]
    assert sorted_rows(result_df, "seq", "has_booking", "trip_id") == expected
    assert parent_counts == [2]


def test_narrow_table_with_many_more_rows_than_batch_is_prefiltered(
    database, monkeypatch
):
    db = database(
        trips=[trip(n, 1) for n in range(100)],
        bookings=[booking(1, 5), booking(2, 500), booking(3, None)],
    )
    monkeypatch.setattr(lookups, "source_bytes", lambda df: 1)
    assert sorted_rows(
        lookups.FullTableLookup(db, db["bookings"]).within_reach(TRIPS), "trip_id"
    ) == [(5,)]
