"""Updating a bucketed table shuffles only the rows that may change and preserves correct bucketing."""

import pytest

from tests.comparison import physical_plan, spy_on_row_counts, sorted_rows
from tests.samples import booking
from tripledger import Changes, open_folder
from tripledger.plans.reconciliation import diff_rows
from tripledger.sources import warehouse as storage

N_BOOKINGS = 600


@pytest.fixture
def warehouse(write_folder, warehouse_of):
    data_dir = write_folder(bookings=[booking(n, n, 1) for n in range(N_BOOKINGS)])
    return warehouse_of(data_dir, rewrite_bytes=0, by_year=False, in_buckets=True)


def set_providers(warehouse, provider_by_booking: dict) -> None:
    updates_df = warehouse.spark.createDataFrame(
        list(provider_by_booking.items()), "booking_id int, provider_id bigint"
    )
    warehouse.run(lambda _: Changes().update("bookings", updates_df))


def test_bucketing_a_table_does_not_shuffle_unchanged_rows(warehouse, monkeypatch):
    updates = dict.fromkeys(range(0, N_BOOKINGS, 60), 2) | {7: None}
    shuffled_counts = spy_on_row_counts(monkeypatch, storage, "_changed")
    set_providers(warehouse, updates | {9999: 2})
    assert shuffled_counts == [len(updates)]
    bookings_df = warehouse.snapshot()["bookings"]
    assert sorted_rows(bookings_df, "booking_id", "provider_id") == [
        (n, updates.get(n, 1)) for n in range(N_BOOKINGS)
    ]

    warehouse.compact(["bookings"])
    diff_df = diff_rows(bookings_df, warehouse.snapshot()["bookings"])
    assert "Exchange" not in physical_plan(diff_df)
    assert diff_df.isEmpty()


def test_partial_rewrite_across_folders_does_not_shuffle_unchanged_rows(
    spark, warehouse, write_folder, monkeypatch
):
    set_providers(warehouse, dict.fromkeys(range(N_BOOKINGS), 2))
    appended_df = open_folder(
        spark,
        write_folder(bookings=[booking(N_BOOKINGS + n, n, 2) for n in range(100)]),
    )["bookings"]
    warehouse.run(lambda _: Changes().append("bookings", appended_df))
    updates = {3: 5, N_BOOKINGS + 4: None}
    shuffled_counts = spy_on_row_counts(monkeypatch, storage, "_changed")
    set_providers(warehouse, updates)
    assert shuffled_counts == [len(updates)]
    expected = [(n, updates.get(n, 2)) for n in range(N_BOOKINGS + 100)]
    assert (
        sorted_rows(warehouse.snapshot()["bookings"], "booking_id", "provider_id")
        == expected
    )
