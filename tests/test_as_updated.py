"""Test that the as-of join sorts only the rows whose join key has updates."""

from tests.comparison import sorted_rows
from tripledger.scaling.ordered import OrderedGroups, as_of_join


def test_as_of_join_does_not_shuffle_rows_without_updates(spark, monkeypatch):
    ddl = "client_id bigint, seq bigint, tier string"
    unmatched_rows = [
        (None, 9, "BASIC"),
        *((n, 10 + n, "BASIC") for n in range(2, 200)),
    ]
    input_df = spark.createDataFrame(
        [*((1, seq, "BASIC") for seq in (1, 2, 3, 5)), *unmatched_rows], ddl
    )
    updates_df = spark.createDataFrame([(1, 2, "PLUS"), (1, 4, None)], ddl)
    original_of, row_counts = OrderedGroups.of, []
    monkeypatch.setattr(
        OrderedGroups,
        "of",
        lambda df, *args: row_counts.append(df.count()) or original_of(df, *args),
    )
    actual = sorted_rows(
        as_of_join(input_df, updates_df, "client_id", "tier"),
        "seq",
        "client_id",
        "tier",
    )
    assert actual[:4] == [
        (1, 1, "BASIC"),
        (2, 1, "BASIC"),
        (3, 1, "PLUS"),
        (5, 1, None),
    ]
    assert actual[4:] == [
        (seq, client_id, tier) for client_id, seq, tier in unmatched_rows
    ]
    assert row_counts == [6]
