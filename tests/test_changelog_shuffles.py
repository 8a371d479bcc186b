"""Test that change log replay joins and rewrites only the bookings it can affect."""

from tests.comparison import sorted_rows
from tests.samples import booking, detail_request, feed, provider
from tripledger.operators import admission, consolidation
from tripledger.plans.changelog import replay_changes


def test_only_updated_bookings_are_persisted_with_first_update(
    spark, database, monkeypatch
):
    db = database(
        providers=[provider(1, "H"), provider(2, "H")],
        bookings=[booking(n, 1, 1) for n in range(30)],
        detail_feed=feed(
            detail_request("H", 1), detail_request("H", 2), detail_request("H", 3)
        ),
    )
    persisted_dfs = []
    for_reuse = consolidation.for_reuse
    monkeypatch.setattr(
        consolidation,
        "for_reuse",
        lambda df: persisted_dfs.append(for_reuse(df)) or persisted_dfs[-1],
    )
    updates_df = spark.createDataFrame(
        [(9, 2, 2)], "booking_id long, seq long, provider_id long"
    )
    screening = admission.screen_details(
        db, db["detail_feed"], provider_updates=updates_df
    )
    assert sorted_rows(screening.rows, "seq", "provider_after") == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]
    assert [df.count() for df in persisted_dfs if "first_update" in df.columns] == [1]


def test_booking_with_unchanged_provider_is_not_updated(database):
    db = database(
        providers=[provider(1, "H"), provider(2, "H")],
        bookings=[booking(1, 1, 1), booking(2, 1, 2), booking(3, 2, 1)],
        detail_feed=feed(
            detail_request("H", 1), detail_request("H", 1), detail_request("H", 3)
        ),
    )
    replay = replay_changes(db, {"detail_feed": db["detail_feed"]})
    assert [
        sorted_rows(change.rows)
        for change in replay.of("bookings")
        if change.mode == "update"
    ] == [[(1, 2)]]
    assert sorted_rows(replay.effects(), "seq", "provider_id") == [
        (1, 2),
        (2, 2),
        (3, 1),
    ]
