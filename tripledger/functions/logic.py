"""Helpers for named conditions and null-aware arithmetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, so that negating the result keeps the null rows."""
    return condition.eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(and_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of several columns."""
    return reduce(add, terms)


def add_known(left: Column, right: Column) -> Column:
    """Add two partial sums with SQL ``sum`` semantics: nulls are skipped, and two nulls give null."""
    return F.coalesce(left + right, left, right)


def first_true_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def concat_true_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, or an empty string if there are none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def select_by_name(selector: Column, options: Mapping[str, Column]) -> Column:
    """Return the option whose name equals ``selector``, or null if none matches."""
    return F.coalesce(
        *(F.when(selector == name, option) for name, option in options.items()),
        F.lit(None),
    )
