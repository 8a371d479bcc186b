"""Salted joins and group aggregates that spread every key across tasks, regardless of session configuration.

Each row's salt is derived from columns that vary within its key. Per-key values are replicated only to the
salts that occur with that key, so a rare key costs one extra narrow row and a hot key is distributed
evenly. No sampling is needed to detect hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.settings import shuffle_partitions

# An aggregate function and its input column. The function must be able to merge its own partial results,
# as F.sum and F.max can.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]

_SALTS_PER_PARTITION = 2


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join with salting, so that any key in ``df`` may be hot. ``df`` is read twice."""
    salted_df = _with_salt(df, spread_by)
    salted_lookup_df = (
        salted_df.select(*key, "salt").distinct().join(lookup_df, list(key))
    )
    return salted_df.join(salted_lookup_df, [*key, "salt"], how).drop("salt")


def with_group_totals(
    df: DataFrame,
    key: Sequence[str],
    *,
    spread_by: Sequence[str],
    **totals: AggregateSpec,
) -> DataFrame:
    """Add aggregates over all rows with the same non-null key, specified as ``name=(F.sum, "price")``.

    Equivalent to a window partitioned by the key, without sending all of a key's rows to one task.
    ``df`` is read twice.
    """
    salted_df = _with_salt(df, spread_by)
    key_window = Window.partitionBy(*key)
    totals_df = salted_df.groupBy(*key, "salt").agg(
        *(
            agg(agg(term)).over(key_window).alias(name)
            for name, (agg, term) in totals.items()
        )
    )
    return salted_df.join(totals_df, [*key, "salt"]).select(*df.columns, *totals)


def _with_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    n_salts = _SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    return df.withColumn("salt", F.pmod(F.xxhash64(*spread_by), n_salts))
