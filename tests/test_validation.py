"""Tests for type coercion of raw strings and for column constraints. The invalid values are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import row_model
from tests.comparison import assert_same_rows, records, sorted_rows
from tests.samples import PLANS, booking, client, detail, feed, provider, trip
from tripledger.operators import audits, checks
from tripledger.operators.validation import coerce_rows, valid_rows, validate
from tripledger.schema import BOOKINGS, MASTER_TABLES, TABLES


def test_schema_declares_all_constraints():
    fields = [field for table in TABLES.values() for field in table.fields]
    constraint_attrs = ("required", "allowed", "is_key", "parent")
    constraint_counts = {
        rule: sum(bool(getattr(field, rule)) for field in fields)
        for rule in constraint_attrs
    }
    constraint_counts["range"] = sum(field.minimum is not None for field in fields)
    assert constraint_counts == {
        "required": 15,
        "allowed": 2,
        "range": 6,
        "is_key": 5,
        "parent": 7,
    }


def test_violations_report_rule_and_column(database):
    rows = feed(
        client(1, last_name="") | {"entity": "client"},
        client(2, city="x" * 16, subscribed_on="2023-02-30") | {"entity": "client"},
        client(None, wallet="-0.005") | {"entity": "client"},
        client(4, None, None, last_name=" ", city="🧭" * 15) | {"entity": "client"},
        provider(5, "HA") | {"entity": "provider"},
        provider(6, None) | {"entity": "provider", "wallet": "ignored"},
        {
            "entity": "plan",
            "tier": "ELITE INTERNATIONAL",
            "fee": "0.004",
            "cashback_pct": "1000",
        },
        {"entity": "Trip", "trip_id": 8},
    )
    violations = sorted_rows(
        validate(database(master_feed=rows)["master_feed"], *MASTER_TABLES),
        "seq",
        "faults",
    )
    assert [text for _, text in violations] == [
        "required:last_name",
        "width:city,malformed:subscribed_on",
        "null_key:client_id,range:wallet",
        "",
        "list:services",
        "",
        "width:tier,list:tier,range:fee,width:cashback_pct",
        "no_target",
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_coercion_rounds_half_away_from_zero_and_preserves_wall_clock_times(
    database, configure, ansi
):
    configure(
        {"spark.sql.session.timeZone": "Europe/Paris", "spark.sql.ansi.enabled": ansi}
    )
    rows = feed(
        {
            "booked_at": "2023-03-26 02:30:00",
            "price": "1.005",
            "adults": "1.5",
            "children": "-2.5",
        },
        {
            "booking_id": 2,
            "booked_at": "1582-10-10",
            "price": "999999.995",
            "adults": "",
            "children": "two",
        },
    )
    typed_df, failures_df = coerce_rows(
        database(booking_feed=rows)["booking_feed"], BOOKINGS
    )
    assert sorted_rows(
        typed_df, "seq", "booked_at", "price", "adults", "children", "failed"
    ) == [
        (1, datetime(2023, 3, 26, 2, 30), Decimal("1.01"), 2, -3, None),
        (2, datetime(1582, 10, 10), None, None, None, "children,price"),
    ]
    assert sorted_rows(failures_df, "seq", "price", "violations") == [
        (2, "999999.995", ["width:price", "malformed:children"])
    ]


number_strings = st.from_regex(
    r"[+-]?[0-9]{1,7}(\.[0-9]{1,5})?", fullmatch=True
) | st.text("0123456789+-.e \n", max_size=5)
timestamp_strings = (
    st.datetimes().map(lambda dt: dt.isoformat(" ", "seconds"))
    | st.from_regex(
        r"[0-9]{4}-[01][0-9]-[0-3][0-9]( [0-2][0-9]:[0-6][0-9]:[0-6][0-9])?",
        fullmatch=True,
    )
    | st.text("0123-: T", max_size=12)
)


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(number_strings, min_size=60, unique=True),
    st.lists(timestamp_strings, min_size=60, unique=True),
)
def test_coercion_of_arbitrary_strings_matches_reference_model(
    database, raw_numbers, raw_timestamps
):
    overrides = [{name: text} for name in ("price", "adults") for text in raw_numbers]
    overrides += [{"booked_at": text} for text in raw_timestamps]
    rows = feed(*(booking(n, 1) | override for n, override in enumerate(overrides)))
    expected = []
    for row in rows:
        try:
            expected.append(
                tuple(
                    row_model.convert(field, row[field.name])
                    for field in BOOKINGS.fields
                )
            )
        except ValueError:
            continue
    assert_same_rows(
        records(valid_rows(database(booking_feed=rows)["booking_feed"], BOOKINGS)),
        expected,
    )


def test_audit_counts_violations_per_rule_in_stored_tables(database):
    db = database(
        subscription_plans=[PLANS[0], PLANS[1] | {"tier": "GOLD", "cashback_pct": 101}],
        travellers=[
            client(1),
            client(1),
            client(1, city="x" * 16),
            client(None, "PLUS"),
        ],
        trips=[trip(1, 1), trip(None, 1), trip(2, None)],
        bookings=[booking(1, 1, adults=1000), booking(2, 3), booking(3, 3, price=None)],
        hotel_bookings=[detail("H", None, address=None)] * 2,
    )
    assert sorted_rows(audits.audit_tables(db).where("n_violations > 0")) == [
        ("bookings", "adults", "width", 1),
        ("bookings", "trip_id", "foreign_key", 2),
        ("hotel_bookings", "address", "required", 2),
        ("subscription_plans", "cashback_pct", "range", 1),
        ("subscription_plans", "tier", "list", 1),
        ("travellers", "city", "width", 1),
        ("travellers", "client_id", "null_key", 1),
        ("travellers", "client_id", "unique", 2),
        ("travellers", "tier", "foreign_key", 1),
        ("trips", "trip_id", "null_key", 1),
    ]


def test_check_runs_on_a_single_feed(database):
    feeds = {
        "booking_feed": database(
            booking_feed=feed(booking(1, 1, adults="0.4", price="-0.004"))
        )["booking_feed"]
    }
    assert sorted_rows(checks.check_ranges(feeds)) == [("bookings", 1, "adults", 0)]
    with pytest.raises(ValueError, match="list rule"):
        checks.check_domains(feeds)
