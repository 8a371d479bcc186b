"""Test that raw detail rows are joined to their validation outcomes without shuffling the ordering key."""

from pyspark.sql import functions as F

from tests.comparison import sorted_rows
from tests.samples import booking, detail_request, feed, provider
from tripledger.operators import admission


def test_raw_rows_are_joined_without_extra_columns(database, monkeypatch):
    requests = feed(
        detail_request("H", 1), detail_request("A", 1), detail_request("H", 2)
    )
    db = database(
        providers=[provider(1, "H")], bookings=[booking(1, 1, 1)], detail_feed=requests
    )
    df_class, left_dfs = type(db["detail_feed"]), []
    original_join = df_class.join
    monkeypatch.setattr(
        df_class,
        "join",
        lambda df, *args, **kwargs: left_dfs.append(df)
        or original_join(df, *args, **kwargs),
    )
    screening = admission.screen_details(
        db, db["detail_feed"], F.struct(F.length("kind").alias("phase"), "seq")
    )
    assert [df.columns for df in left_dfs if "first_address" in df.columns] == [
        db["detail_feed"].columns
    ]
    assert sorted_rows(screening.rows, "seq", "outcome") == [
        (1, "accepted"),
        (2, "not_capable"),
        (3, "no_booking"),
    ]
