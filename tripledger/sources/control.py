"""Table control totals, collected as observed metrics during writes to avoid a second scan."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple, dataclass
from decimal import Decimal
from operator import add, sub

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tripledger.functions.money import to_cents
from tripledger.schema import BOOKINGS, CLIENTS

# The column whose sum serves as a table's control total.
MONEY_COLUMNS = {CLIENTS.name: "wallet", BOOKINGS.name: "price"}


@dataclass(frozen=True)
class ControlTotals:
    """A table's row count, its count of non-null amounts, and their sum in cents."""

    n_rows: int = 0
    n_amounts: int = 0
    cents: int = 0

    def __add__(self, other: ControlTotals) -> ControlTotals:
        return ControlTotals(*map(add, astuple(self), astuple(other)))

    def __sub__(self, other: ControlTotals) -> ControlTotals:
        return ControlTotals(*map(sub, astuple(self), astuple(other)))

    @property
    def amount(self) -> Decimal | None:
        """The total amount, or None if there are no non-null amounts, as with SQL ``SUM``."""
        return Decimal(self.cents).scaleb(-2) if self.n_amounts else None


def compute_control_totals(table_name: str, df: DataFrame) -> ControlTotals:
    """Compute control totals by scanning ``df``, which holds rows of the table ``table_name``."""
    return ControlTotals(*df.agg(*_build_control_aggregates(table_name)).first())


def observe_control_totals(
    table_name: str, df: DataFrame, write_fn: Callable[[DataFrame], None]
) -> ControlTotals:
    """Collect control totals while ``write_fn`` writes ``df``.

    ``write_fn`` must not shuffle, because task metrics are counted exactly once only in the final stage.
    """
    observation = Observation()
    write_fn(df.observe(observation, *_build_control_aggregates(table_name)))
    return ControlTotals(**observation.get)


def _build_control_aggregates(table_name: str) -> list[Column]:
    aggregates = [F.count("*").alias("n_rows")]
    if amount_col := MONEY_COLUMNS.get(table_name):
        aggregates += [
            F.count(amount_col).alias("n_amounts"),
            F.zeroifnull(to_cents(F.sum(amount_col))).alias("cents"),
        ]
    return aggregates
