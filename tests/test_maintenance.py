"""Test the output and idempotency of updates, merges, archiving and teardown."""

from datetime import date
from functools import partial

import pytest

from tests.comparison import records, sorted_rows
from tests.samples import booking, feed, provider
from tripledger import open_folder
from tripledger.plans import amendments
from tripledger.plans.loyalty import refresh_tiers


@pytest.mark.parametrize(
    ("job", "feed", "table", "changed"),
    [
        (amendments.update_clients, "update_feed", "travellers", ["wallet", "tier"]),
        (
            amendments.update_booking_providers,
            "update_feed",
            "bookings",
            ["provider_id"],
        ),
        (amendments.upsert_clients, "master_feed", "travellers", None),
    ],
)
def test_applying_changes_is_idempotent_for_table_and_quarantine(
    spark, odd_dir, warehouse_of, job, feed, table, changed
):
    source = open_folder(spark, odd_dir)
    warehouse = warehouse_of(odd_dir)
    states = []
    for _ in range(2):
        warehouse.run(lambda db: job(db, source[feed]))
        db = warehouse.snapshot()
        states.append(
            (
                sorted_rows(db[table]),
                sorted_rows(db[f"quarantine_{feed}"], "seq", "reason"),
            )
        )
    assert states[0] == states[1]
    assert states[0][0] != sorted_rows(source[table]) and states[0][1]
    if changed:
        assert sorted_rows(db[table].drop(*changed)) == sorted_rows(
            source[table].drop(*changed)
        )


def test_replayed_stale_provider_update_is_ignored(spark, write_folder, warehouse_of):
    updates = feed(
        *(
            {"column_name": "provider_id", "booking_id": 1, "provider_id": n}
            for n in (1, 2)
        )
    )
    providers = [provider(1, "H"), provider(2, "H")]
    data_dir = write_folder(
        providers=providers, bookings=[booking(1, 1)], update_feed=updates
    )
    updates_df = open_folder(spark, data_dir)["update_feed"]
    warehouse = warehouse_of(data_dir)
    provider_history = []
    for seq in (1, 2, 1):
        warehouse.run(
            partial(
                amendments.update_booking_providers,
                update_rows=updates_df.where(f"seq = {seq}"),
            )
        )
        provider_history += sorted_rows(warehouse.snapshot()["bookings"], "provider_id")
    assert provider_history == [(1,), (2,), (2,)]


def test_tier_refresh_updates_only_tier_and_is_idempotent(spark, odd_dir, warehouse_of):
    warehouse = warehouse_of(odd_dir)
    for _ in range(2):
        warehouse.run(partial(refresh_tiers, as_of=date(2023, 12, 1)))
    db = warehouse.snapshot()
    assert sorted_rows(db["travellers"].drop("tier")) == sorted_rows(
        open_folder(spark, odd_dir)["travellers"].drop("tier")
    )
    assert db["last_tier_refresh"].where("old_tier IS DISTINCT FROM new_tier").isEmpty()
