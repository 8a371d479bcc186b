"""Test edge cases of the cashback and tier rules."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests.comparison import sorted_rows
from tests.samples import PLANS, booking, client, feed, trip
from tripledger.functions.money import cashback
from tripledger.operators import loyalty, tiers


def test_cashback_in_cents_matches_exact_decimal_rounding(spark):
    cents_df = spark.range(-500, 500).union(spark.range(99_999_900, 100_000_000))
    cases_df = cents_df.selectExpr(
        "CAST(id * 0.01 AS decimal(8,2)) AS price",
        "explode(sequence(0, 100)) AS percent",
    )
    expected = F.expr("round(price * percent * 0.01, 2)")
    assert (
        cases_df.where(cashback(F.col("price"), F.col("percent")) == expected).count()
        == 1100 * 101
    )


def test_wallet_ledger_rounds_per_booking_caps_balance_and_propagates_nulls(database):
    prices = {
        1: ["0.25", "0.25"],
        2: ["0.50", "0.50", "0"],
        3: ["100", None, "100"],
        4: ["100"],
        5: ["99999", None],
    }
    db = database(
        subscription_plans=PLANS,
        travellers=[
            client(n, wallet=wallet)
            for n, wallet in enumerate(["0", "999.98", "0", None, "0", "7"], start=1)
        ],
        trips=[trip(n, n) for n in prices],
        bookings=[
            booking(10 * n + i, n, price=price)
            for n in prices
            for i, price in enumerate(prices[n])
        ],
    )
    credits_df = loyalty.booking_cashback(db, db["bookings"])
    assert sorted_rows(
        loyalty.wallet_ledger(credits_df, "booking_id"),
        "booking_id",
        "string(balance)",
        "capped",
    ) == [
        (10, "0.01", False),
        (11, "0.02", False),
        (20, "999.99", False),
        (21, "999.99", True),
        (22, "999.99", False),
        (30, "2.00", False),
        (31, None, False),
        (32, None, False),
        (40, None, False),
        (50, "999.99", True),
        (51, None, False),
    ]
    closing_balances = sorted_rows(
        loyalty.accrue_wallets(db, db["bookings"]), "client_id", "string(wallet)"
    )
    assert [wallet for _, wallet in closing_balances] == [
        "0.02",
        "999.99",
        None,
        None,
        None,
        "7.00",
    ]
    assert sorted_rows(loyalty.closing_wallets(credits_df, cap=Decimal("0.01")))[0] == (
        1,
        Decimal("0.01"),
    )


def test_tier_thresholds_are_exclusive_and_spend_period_has_no_end_date(database):
    cases = [
        ("5000", datetime(2023, 1, 1), "BASIC"),
        ("5000.01", datetime(2023, 1, 1), "PLUS"),
        ("10000", datetime(2023, 6, 1), "PLUS"),
        ("10000.01", datetime(2025, 6, 1), "ELITE"),
        ("20000", datetime(2022, 12, 31, 23, 59, 59), "BASIC"),
        (None, datetime(2023, 6, 1), "BASIC"),
    ]
    db = database(
        travellers=[client(n, "ELITE" if n % 2 else None) for n in range(7)],
        trips=[trip(n, n) for n in range(7)],
        bookings=[
            booking(n, n, price=price, booked_at=booked_at)
            for n, (price, booked_at, _) in enumerate(cases)
        ],
    )
    refreshed = sorted_rows(
        tiers.refreshed_tiers(db, date(2023, 12, 1)), "client_id", "tier"
    )
    assert [tier for _, tier in refreshed] == [tier for *_, tier in cases] + ["BASIC"]
    custom_tiers_df = tiers.refreshed_tiers(
        db, date(2023, 12, 1), {"PLUS": 100, "ELITE": 5000}
    )
    assert sorted_rows(custom_tiers_df, "client_id", "tier")[:2] == [
        (0, "PLUS"),
        (1, "ELITE"),
    ]


def test_tier_change_applies_only_to_bookings_with_higher_seq(database):
    change = {"column_name": "tier", "client_id": 1}
    db = database(
        subscription_plans=PLANS,
        travellers=[client(1)],
        trips=[trip(1, 1)],
        booking_feed=feed(*(booking(n, 1) for n in range(5))),
        update_feed=feed(
            change | {"tier": "ELITE"},
            change | {"tier": "gold"},
            change | {"tier": ""},
            first_seq=2,
        ),
    )
    cashback_df = loyalty.cashback_at_insert_tier(
        db, db["booking_feed"], db["update_feed"]
    )
    expected = [(1, None, 2), (2, None, 2), (3, 2, 10), (4, 2, 10), (5, 4, None)]
    assert sorted_rows(cashback_df, "seq", "change_seq", "cashback") == expected
