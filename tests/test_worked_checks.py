"""Test data quality checks on incoming and stored rows against hand-computed results. Invalid values are synthetic."""

from datetime import date, datetime

from tests.comparison import assert_same_rows, records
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
from tripledger.queries import quality


def master(entity: str | None, row: dict | None = None, **overrides) -> dict:
    return {"entity": entity} | (row or {}) | overrides


def test_required_values(spark, write_folder):
    data_dir = write_folder(
        master_feed=feed(
            master(
                "client",
                client(
                    None, last_name="", first_name=" ", email=None, subscribed_on="soon"
                ),
            ),
            master("provider"),
            master("trip"),
            master("voucher"),
        ),
        booking_feed=feed(
            booking(1, 1, booked_at=""), booking(2, None, price=None), first_seq=5
        ),
        detail_feed=feed(
            *(
                detail_request(kind, 1, second_date=None, second_address="")
                for kind in "AHT"
            ),
            first_seq=7
        ),
    )
    expected = [
        ("travellers", 1, "last_name", True),
        ("travellers", 1, "email", False),
        ("providers", 2, "name", False),
        ("bookings", 5, "booked_at", True),
        ("hotel_bookings", 8, "arrival_date", False),
        ("transport_bookings", 9, "return_date", False),
        ("transport_bookings", 9, "return_address", True),
    ]
    assert_same_rows(records(quality.check_required(spark, data_dir)), expected)


def test_allowed_values(spark, write_folder):
    rows = [master("plan", tier=tier) for tier in ("PLUS", "plus", "")]
    rows += [
        master("provider", services=services) for services in ("AH", "HA", "T ", None)
    ]
    data_dir = write_folder(
        master_feed=feed(
            *rows, master("client", tier="GOLD"), master("Plan", tier="GOLD")
        )
    )
    expected = [
        (2, "subscription_plans", "tier", "plus"),
        (5, "providers", "services", "HA"),
        (6, "providers", "services", "T "),
    ]
    assert_same_rows(records(quality.check_domains(spark, data_dir)), expected)


def test_column_widths(spark, write_folder):
    data_dir = write_folder(
        master_feed=feed(
            master(
                "client",
                last_name="🧭" * 15,
                first_name="e\u0301" * 8,
                wallet="999.994",
                name="x" * 99,
            ),
            master("plan", fee="-999.995", cashback_pct="1e9"),
        ),
        booking_feed=feed(
            booking(1, 1, price="1000000", adults="999.5", children="0999"), first_seq=3
        ),
        detail_feed=feed(
            *(detail_request(kind, 1, second_address="x" * 201) for kind in "HT"),
            first_seq=4
        ),
    )
    expected = [
        ("travellers", 1, "first_name", 16),
        ("subscription_plans", 2, "fee", 8),
        ("bookings", 3, "price", 7),
        ("bookings", 3, "adults", 5),
        ("transport_bookings", 5, "return_address", 201),
    ]
    assert_same_rows(records(quality.check_widths(spark, data_dir)), expected)


def test_primary_keys(spark, write_folder):
    new_bookings = [
        booking(7, 99, adults=0),
        booking(7, 99),
        booking(7, 1),
        booking(7, 1),
        booking(None, 1, adults=0),
    ]
    data_dir = write_folder(
        subscription_plans=PLANS[:1],
        trips=[trip(7, None)],
        master_feed=feed(
            master("plan", tier="BASIC"),
            master("plan", tier=""),
            *[master("trip", trip_id=7)] * 2
        ),
        booking_feed=feed(*new_bookings, first_seq=5),
    )
    expected = [
        ("subscription_plans", 1, "BASIC", "stored", None),
        ("subscription_plans", 2, None, "null_key", None),
        ("trips", 3, "7", "stored", None),
        ("trips", 4, "7", "stored", None),
        ("bookings", 7, "7", "repeated", 6),
        ("bookings", 8, "7", "repeated", 6),
        ("bookings", 9, None, "null_key", None),
    ]
    assert_same_rows(records(quality.check_primary_keys(spark, data_dir)), expected)


def test_foreign_keys(spark, write_folder):
    data_dir = write_folder(
        subscription_plans=PLANS,
        trips=[trip(1, None)],
        bookings=[booking(1, 1)],
        master_feed=feed(
            *(master("client", tier=tier) for tier in ("PLUS", "PLUS ", "")),
            master("trip", trip(2, -5))
        ),
        booking_feed=feed(booking(2, 2, 8), booking(3, 1), first_seq=5),
        detail_feed=feed(*map(detail_request, "AHTX", (1, 2, None, 2)), first_seq=7),
    )
    expected = [
        ("travellers", 2, "tier", "PLUS "),
        ("trips", 4, "client_id", "-5"),
        ("bookings", 5, "trip_id", "2"),
        ("bookings", 5, "provider_id", "8"),
        ("hotel_bookings", 8, "booking_id", "2"),
    ]
    assert_same_rows(records(quality.check_foreign_keys(spark, data_dir)), expected)


def test_provider_capability(spark, write_folder):
    data_dir = write_folder(
        providers=[provider(1, "AT"), provider(2, None), provider(3, "H")],
        bookings=[
            booking(n, 1, provider_id)
            for n, provider_id in enumerate((1, 2, 3, None, 9), start=1)
        ],
        hotel_bookings=[
            detail("H", booking_id) for booking_id in (1, 1, 2, 3, 4, 5, 6, None, None)
        ],
        activity_bookings=[detail("A", 1)],
    )
    expected = [
        ("H", 1, "not_capable", 1, "AT", 2),
        ("H", 4, "no_provider", None, None, 1),
        ("H", 5, "no_provider", 9, None, 1),
        ("H", 6, "no_booking", None, None, 1),
        ("H", None, "no_booking", None, None, 2),
    ]
    assert_same_rows(
        records(quality.check_provider_capability(spark, data_dir)), expected
    )


def test_booking_owners(spark, write_folder):
    data_dir = write_folder(
        subscription_plans=[PLANS[0] | {"cashback_pct": None}],
        travellers=[client(1, wallet=None), client(2, None), client(3, "PLUS")],
        trips=[trip(1, 1), trip(2, 2), trip(3, 3), trip(4, None), trip(5, 9)],
        booking_feed=feed(
            *(
                booking(7, trip_id, adults="none")
                for trip_id in (1, 2, 3, 4, 5, 6, None)
            )
        ),
    )
    expected = [
        (2, 7, 2, 2, "no_plan"),
        (3, 7, 3, 3, "no_plan"),
        (4, 7, 4, None, "no_client"),
        (5, 7, 5, 9, "no_client"),
        (6, 7, 6, None, "no_trip"),
        (7, 7, None, None, "no_trip"),
    ]
    assert_same_rows(records(quality.check_booking_owner(spark, data_dir)), expected)


def test_feed_quality_scorecard(spark, write_folder):
    data_dir = write_folder(
        master_feed=feed(master("provider", provider(1, "H" * 16)), master(None)),
        booking_feed=feed(
            booking(1, 1),
            booking(1, 1),
            booking(None, 1, booked_at="", adults="x", children="y"),
            booking(2, 1, price="-1000000"),
            booking(
                3, 1, price="-1", adults=0, received_at=datetime(2023, 10, 2, 23, 59)
            ),
        ),
        detail_feed=feed(detail_request("h", 1, first_date="")),
    )
    first_day = date(2023, 10, 1)
    second_day = date(2023, 10, 2)
    expected = [
        (first_day, "providers", 1, 0, 0, 0, 1, 0, 1, 0),
        (first_day, "none", 2, 0, 0, 0, 0, 0, 0, 0),
        (first_day, "bookings", 4, 1, 1, 1, 1, 0, 0, 2),
        (second_day, "bookings", 1, 0, 0, 0, 0, 1, 0, 0),
    ]
    assert_same_rows(records(quality.feed_quality_scorecard(spark, data_dir)), expected)
