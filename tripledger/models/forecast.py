"""Monthly revenue forecasts per provider.

Most providers have too few monthly bookings to estimate their own seasonality or trend, so the
forecast is top-down: the agency total is forecast from its seasonality and growth, then allocated
by each provider's revenue share. All earlier bookings are used, with exponentially decaying weights.
Only agency totals by price bucket, calendar month and three age buckets are collected to the driver,
regardless of the length of the history.

Month offsets are relative to the first forecast month, so historical months are negative.
"""

from __future__ import annotations

import math
from collections import Counter
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.frames import stack_rows
from tripledger.functions.money import to_report_amount
from tripledger.functions.times import months_since

# Exponential decay factor applied per year of booking age.
DECAY = 0.8
# Prices are capped at this percentile so that data entry errors do not distort the forecast.
PRICE_PERCENTILE = 0.999
# Last year's growth factor is clamped to this range.
GROWTH_LIMITS = (0.8, 1.25)

# Bucket width in log price, giving under 300 buckets. The percentile is accurate to within one bucket.
_BAND_WIDTH = 0.05
_LAST_YEAR, _YEAR_BEFORE, _OLDER = range(3)


def forecast_monthly_revenue(
    db: Database,
    start: date,
    n_months: int = 9,
    decay: float = DECAY,
    price_percentile: float = PRICE_PERCENTILE,
    growth_limits: tuple[float, float] = GROWTH_LIMITS,
) -> DataFrame:
    """Return ``forecast`` and ``actual`` revenue from the month of ``start`` onward, fitted on all earlier months.

    Only providers with a booking in the preceding twelve months are included.
    """
    month_offset = F.col("ahead")
    price = F.col("price")
    bookings = (
        db["bookings"]
        .where(F.isnotnull("provider_id"))
        .withColumn("ahead", months_since(start, "booked_at"))
        .withColumn(
            "years_back", F.when(month_offset < 0, F.floor((-month_offset - 1) / 12))
        )
        .withColumn("weight", F.pow(decay, "years_back"))
    )
    price_cap, totals = _capped_totals(
        bookings.where(month_offset < 0), price_percentile
    )
    capped_price = F.least(F.zeroifnull(price.cast("double")), F.lit(price_cap))
    providers = bookings.groupBy("provider_id").agg(
        F.bool_or(month_offset.between(-12, -1)).alias("is_active"),
        (F.sum(capped_price * F.col("weight")) / (totals.total() or 1.0)).alias(
            "share"
        ),
        *(
            F.sum(F.when(month_offset == month, price)).alias(f"actual_{month}")
            for month in range(n_months)
        ),
    )
    monthly_rows = (
        (
            F.lit(month),
            f"actual_{month}",
            F.lit(_agency_forecast(totals, month, decay, growth_limits)),
        )
        for month in range(n_months)
    )
    return (
        providers.where("is_active")
        .select(
            "provider_id",
            "share",
            stack_rows(["ahead", "actual", "agency_total"], *monthly_rows),
        )
        .select(
            "provider_id",
            F.add_months(F.lit(start.replace(day=1).isoformat()), month_offset).alias(
                "month"
            ),
            to_report_amount("actual").alias("actual"),
            (F.col("share") * F.col("agency_total")).alias("forecast"),
        )
    )


def _capped_totals(
    history: DataFrame, price_percentile: float
) -> tuple[float, Counter]:
    """Return the price cap and the weighted revenue from capped prices, keyed by age bucket and month of year."""
    price_bucket = F.ceil(F.log1p("price") / _BAND_WIDTH)
    age_bucket = F.least("years_back", F.lit(_OLDER))
    agg_exprs = (
        F.count("*").alias("n_bookings"),
        F.sum("weight"),
        F.sum(F.col("weight") * F.col("price")),
    )
    histogram = (
        history.where("price > 0")
        .groupBy(price_bucket, age_bucket, F.pmod("ahead", 12))
        .agg(*agg_exprs)
        .collect()
    )
    remaining_rank = price_percentile * sum(row.n_bookings for row in histogram)
    price_cap, totals = 0.0, Counter()
    for bucket, age, month, n_bookings, weight, revenue in sorted(histogram):
        if remaining_rank > 0:
            price_cap = math.expm1(bucket * _BAND_WIDTH)
        remaining_rank -= n_bookings
        totals[age, month] += min(revenue, weight * price_cap)
    return price_cap, totals


def _agency_forecast(
    totals: Counter, month: int, decay: float, growth_limits: tuple[float, float]
) -> float:
    """Grow last year's total at half the latest growth rate and apply the month's weighted share across all years."""
    last_year, year_before = (
        sum(totals[age, m] for m in range(12)) for age in (_LAST_YEAR, _YEAR_BEFORE)
    )
    if not last_year:
        return 0.0
    min_growth, max_growth = growth_limits
    growth = (
        min(max_growth, max(min_growth, last_year * decay / year_before)) ** 0.5
        if year_before
        else 1.0
    )
    seasonal_share = (
        sum(totals[age, month % 12] for age in (_LAST_YEAR, _YEAR_BEFORE, _OLDER))
        / totals.total()
    )
    return last_year * growth ** (1 + month // 12) * seasonal_share
