"""Test multi-stage jobs: closing a period and reinitializing after a teardown."""

from datetime import date
from functools import partial
from operator import itemgetter

import pytest

from tests import row_model, samples
from tests.comparison import assert_same_rows, assert_same_tables, records, sorted_rows
from tests.samples import (
    PLANS,
    booking,
    client,
    detail,
    detail_request,
    feed,
    provider,
    trip,
)
from tripledger import Warehouse, open_folder
from tripledger.plans import closing, loads
from tripledger.schema import DETAIL_TABLES
from tripledger.streaming.loads import stream_bookings

AS_OF = date(2023, 12, 31)
SAMPLE_TABLES = {
    "subscription_plans": PLANS,
    "travellers": [client(1)],
    "providers": [provider(1, "H"), provider(2, "H")],
    "trips": [trip(1, 1)],
    "bookings": [booking(1, 1, 1), booking(2, None)],
    "hotel_bookings": [detail("H", 1)],
    "booking_feed": feed(
        booking(3, 1, 2, price=50), booking(4, 9), booking(5, 1, price=1000)
    ),
    "detail_feed": feed(detail_request("T", 3)),
    "update_feed": feed({"column_name": "tier", "client_id": 1, "tier": "ELITE"}),
}


def run_reference_closure(tables: dict) -> tuple[row_model.AgencyModel, list[tuple]]:
    updated_model = row_model.AgencyModel(tables)
    for update_row in sorted(tables["update_feed"], key=itemgetter("seq")):
        updated_model.update(update_row)
    model = row_model.load_parents_first(tables | updated_model.tables)
    rows_by_sort_key = {}
    for owner in model.tables["travellers"]:
        bookings = [
            row for row in model.tables["bookings"] if model.owner_of(row) is owner
        ]
        prices, booking_ids = [
            row["price"] for row in bookings if row["price"] is not None
        ], {row["booking_id"] for row in bookings}
        spend = sum(
            row["price"] or 0 for row in bookings if row["booked_at"].year >= AS_OF.year
        )
        old_tier, owner["tier"] = owner["tier"], (
            "ELITE" if spend > 10000 else "PLUS" if spend > 5000 else "BASIC"
        )
        rows_by_sort_key[
            not bookings, bool(prices), -sum(prices), owner["client_id"]
        ] = {
            "client_id": owner["client_id"],
            "is_new": not updated_model.find("travellers", owner["client_id"]),
            "old_tier": old_tier,
            "new_tier": owner["tier"],
            "wallet": owner["wallet"],
            "total_spent": sum(prices) if prices else None,
            "position": bool(bookings) or None,
            "has_all_kinds": all(
                booking_ids & {row["booking_id"] for row in model.tables[t.name]}
                for t in DETAIL_TABLES
            ),
            "n_providers": len({row["provider_id"] for row in bookings} - {None}),
        }
    ranked = enumerate(
        (rows_by_sort_key[sort_key] for sort_key in sorted(rows_by_sort_key)), start=1
    )
    return model, [
        row | {"position": row["position"] and position} for position, row in ranked
    ]


def test_period_close_resumed_after_failure_matches_reference_model(
    spark, odd_dir, warehouse_of, tmp_path, monkeypatch
):
    warehouse = warehouse_of(odd_dir)
    output = Warehouse(spark, tmp_path)
    run_close = partial(
        closing.close_period, warehouse, open_folder(spark, odd_dir), output, AS_OF
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(closing, "run_tier_refresh", lambda *_: 1 / 0)
        run_close()
    assert sorted_rows(run_close()) == sorted_rows(run_close())
    assert (warehouse.manifest().version, output.manifest().version) == (4, 1)
    model, expected = run_reference_closure(samples.generate_edge_case_tables(seed=1))
    assert_same_tables(warehouse.snapshot(), model)
    assert_same_rows(
        records(closing.build_closing_statement(warehouse, output, AS_OF)), expected
    )
