"""Array expression helpers for operators that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` and its lambdas reference it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def running_totals(numbers: Column) -> Column:
    """Return the cumulative sums of a non-empty integer array.

    Appending to an array copies it, so the sums are computed in blocks to keep long arrays cheap.
    """

    def scan_block(initial: Column, block: Column) -> Column:
        totals = F.aggregate(
            block,
            F.array(initial),
            lambda acc, x: F.array_append(acc, _last_element(acc) + x),
        )
        return F.slice(totals, 2, _BLOCK_SIZE)

    def scan_all_blocks(values: Column) -> Column:
        blocks = F.aggregate(
            F.sequence(F.lit(1), F.size(values), F.lit(_BLOCK_SIZE)),
            F.array(F.array(F.lit(0))),
            lambda acc, start: F.array_append(
                acc,
                scan_block(
                    _last_element(_last_element(acc)),
                    F.slice(values, start, _BLOCK_SIZE),
                ),
            ),
        )
        return F.slice(F.flatten(blocks), 2, F.size(values))

    return bind(numbers, scan_all_blocks)


def _last_element(values: Column) -> Column:
    return F.element_at(values, -1)
