"""Exact cashback, wallet and tier arithmetic. Amounts are never represented as floats."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripledger.functions.logic import first_true_name
from tripledger.schema import BOOKINGS, CLIENTS, TIERS

# Maximum wallet balance.
WALLET_CAP = Decimal("999.99")
# Annual spend that a client must exceed to qualify for each tier above the lowest.
TIER_THRESHOLDS = {"PLUS": 5000, "ELITE": 10000}
LOWEST_TIER = TIERS[0]
# Data type of all monetary amounts in reports.
AMOUNT_TYPE = "decimal(18,2)"


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents. Integer arithmetic is several times cheaper than decimal."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents * Decimal("0.01")).cast(AMOUNT_TYPE)


def cashback_cents(price_cents: Column, percent: Column) -> Column:
    """Compute a booking's cashback in cents, rounded half away from zero. Null if the price or rate is null."""
    cent_hundredths = price_cents * percent
    return F.call_function(
        "div",
        cent_hundredths + F.when(cent_hundredths < 0, -50).otherwise(50),
        F.lit(100),
    )


def cashback(price: Column, percent: Column) -> Column:
    """Compute a booking's cashback, cast to the type of the price column."""
    return from_cents(cashback_cents(to_cents(price), percent)).cast(
        BOOKINGS["price"].type
    )


def cap_balance(balance: Column, cap: Decimal = WALLET_CAP) -> Column:
    """Cap a balance and cast it to the wallet type. Unlike ``least``, this preserves nulls."""
    return F.when(balance > cap, cap).otherwise(balance).cast(CLIENTS["wallet"].type)


def null_propagating_sum(column: Column | str) -> Column:
    """Return an aggregate sum that is null if any input value is null."""
    return F.when(F.count(column) == F.count("*"), F.sum(column))


def to_report_amount(total: Column | str) -> Column:
    """Cast a total to the report amount type, replacing null with 0.00."""
    return F.coalesce(total, F.lit(0)).cast(AMOUNT_TYPE)


def earned_tier(
    spend: Column, thresholds: Mapping[str, int] = TIER_THRESHOLDS
) -> Column:
    """Return the tier for an annual spend. Thresholds are exclusive, and null maps to the lowest tier."""
    tiers_desc = sorted(thresholds, key=thresholds.get, reverse=True)
    return F.coalesce(
        first_true_name({tier: spend > thresholds[tier] for tier in tiers_desc}),
        F.lit(LOWEST_TIER),
    )
