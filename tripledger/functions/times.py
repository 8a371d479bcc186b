"""Helpers for timezone-naive dates and timestamps. None depends on the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal for a naive datetime, or for midnight on a date."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def booked_before(cutoff: date) -> Column:
    """Return whether a booking was made before ``cutoff``."""
    return F.col("booked_at") < timestamp_ntz_literal(cutoff)


def booked_since_year_start(as_of: date) -> Column:
    """Return whether a booking counts towards a tier. There is no upper bound, so future bookings count too."""
    return ~booked_before(date(as_of.year, 1, 1))


def month_start(timestamp_col: str) -> Column:
    """Truncate a column to the first day of its month, as a date."""
    return F.trunc(F.col(timestamp_col).cast("date"), "month")


def months_since(start: date, timestamp_col: str) -> Column:
    """Return the number of calendar months from ``start`` to ``timestamp_col``, negative for earlier months."""
    return (
        (F.year(timestamp_col) - start.year) * 12 + F.month(timestamp_col) - start.month
    )
