"""Running aggregates and row numbers that avoid processing a hot key, or a whole table, in one task.

A window function sends all rows for a key to one task. When a key is too large for that, the rows are
range-partitioned into blocks instead. Each block is windowed separately and then combined with the
aggregates of the preceding blocks, as in a parallel prefix scan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripledger.frames import local_frame, union_all
from tripledger.functions.logic import add_known, any_of
from tripledger.scaling.salting import AggregateSpec
from tripledger.scaling.sieves import held_back, build_bloom_filter, sifted
from tripledger.scaling.sizes import for_reuse, has_tiny_sources
from tripledger.scaling.skew import has_hot_keys
from tripledger.settings import shuffle_partitions
from tripledger.sources.scratch import materialize

# For each aggregate, the function that merges the result from other blocks with the result within a block.
_MERGE_FUNCTIONS = {F.sum: add_known, F.min: F.least, F.max: F.greatest}


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by a non-null key and sorted within each group by the ``order`` columns, ascending.

    Aggregates are specified as ``name=(F.sum, "price")``. As in SQL, they ignore nulls and return null
    when there are no input values.
    """

    frame: DataFrame
    key: str
    order: tuple[str, ...]
    in_blocks: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order: Sequence[str],
        *,
        has_ties: bool = False,
        hot_keys: bool | None = None,
    ) -> OrderedGroups:
        """Group ``df`` by ``key``. Set ``has_ties`` if rows can tie on ``order``; ties are broken arbitrarily.

        If ``hot_keys`` is None, ``df`` is evaluated one extra time to detect skew.
        """
        if hot_keys is None:
            hot_keys = has_hot_keys(df, key)
        if not hot_keys:
            return cls(df, key, tuple(order), in_blocks=False)
        if has_ties:
            # Materialize first so that a task retry cannot assign different tiebreaker ids.
            df = materialize(df.withColumn("tie", F.monotonically_increasing_id()))
            order = [*order, "tie"]
        partitioned_df = df.repartitionByRange(
            shuffle_partitions(df.sparkSession), key, *order
        )
        return cls(
            partitioned_df.withColumn("block", F.spark_partition_id()),
            key,
            tuple(order),
            in_blocks=True,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all aggregates added so far, without the internal helper columns."""
        return self.frame.drop("block", "tie") if self.in_blocks else self.frame

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows. Subsequent aggregates include only the remaining rows."""
        return replace(self, frame=self.frame.where(condition))

    def so_far(self, **totals: AggregateSpec) -> OrderedGroups:
        """Add running aggregates over the current row and all preceding rows in its group."""
        return self._scan(totals, F.asc, last_row=Window.currentRow)

    def earlier(self, **totals: AggregateSpec) -> OrderedGroups:
        """Add aggregates over the preceding rows in the group, excluding the current row."""
        return self._scan(totals, F.asc, last_row=-1)

    def later(self, **totals: AggregateSpec) -> OrderedGroups:
        """Add aggregates over the following rows in the group, excluding the current row."""
        return self._scan(totals, F.desc, last_row=-1)

    def since_restart(
        self, is_restart: Column, carry_cols: Sequence[str], **terms: Column
    ) -> OrderedGroups:
        """Add running sums of non-null ``terms`` that reset after each ``is_restart`` row (a segmented scan).

        The ``restart`` struct holds the ``carry_cols`` of the latest restart row, and is null before the first.
        Each sum is the overall running sum minus its value at the restart, so a segment can span multiple blocks.
        """
        with_sums = self.so_far(**{name: (F.sum, term) for name, term in terms.items()})
        with_restart = with_sums.so_far(
            restart=(
                F.max,
                F.when(is_restart, F.struct(*self.order, *carry_cols, *terms)),
            )
        )
        segment_sums = {
            name: F.col(name) - F.zeroifnull(f"restart.{name}") for name in terms
        }
        return replace(with_restart, frame=with_restart.frame.withColumns(segment_sums))

    def _scan(
        self,
        totals: Mapping[str, AggregateSpec],
        sort_direction: Callable[[str], Column],
        last_row: int,
    ) -> OrderedGroups:
        def build_window(
            partition_cols: Sequence[str], order: Sequence[str], frame_end: int
        ) -> WindowSpec:
            window = Window.partitionBy(*partition_cols).orderBy(
                *map(sort_direction, order)
            )
            return window.rowsBetween(Window.unboundedPreceding, frame_end)

        def aggregate_over(window: WindowSpec) -> dict[str, Column]:
            return {
                name: agg(term).over(window) for name, (agg, term) in totals.items()
            }

        if not self.in_blocks:
            return replace(
                self,
                frame=self.frame.withColumns(
                    aggregate_over(build_window([self.key], self.order, last_row))
                ),
            )

        df = materialize(self.frame)
        block_key = [self.key, "block"]
        prior_blocks_window = build_window([self.key], ["block"], -1)
        carry_df = (
            df.groupBy(*block_key)
            .agg(
                *(
                    agg(agg(term)).over(prior_blocks_window).alias(f"carried_{name}")
                    for name, (agg, term) in totals.items()
                )
            )
            .where(any_of(F.isnotnull(f"carried_{name}") for name in totals))
        )
        block_aggs = aggregate_over(build_window(block_key, self.order, last_row))
        merged_aggs = {
            name: _MERGE_FUNCTIONS[agg](F.col(f"carried_{name}"), block_aggs[name])
            for name, (agg, _) in totals.items()
        }
        # At most one key per block continues from an adjacent block, which bounds the size of this broadcast.
        joined_df = df.join(F.broadcast(carry_df), block_key, "left")
        return replace(
            self, frame=joined_df.withColumns(merged_aggs).select(*df.columns, *totals)
        )


def as_of_join(df: DataFrame, updates: DataFrame, key: str, column: str) -> DataFrame:
    """Set ``column`` to the value of the key's latest update with a lower ``seq``, even if that value is null.

    Rows and updates are unioned and ordered per key, and the latest update is forward-filled.
    A Bloom filter keeps rows whose key is never updated out of that shuffle.
    """
    df = for_reuse(df)
    tagged_updates_df = updates.select(
        key, "seq", column, F.lit(True).alias("is_update")
    )
    candidates_df = df.where(F.isnotnull(key))
    unchanged_dfs = [df.where(F.isnull(key))]
    if not has_tiny_sources(df):
        bloom_filter = materialize(
            build_bloom_filter(
                updates.select(F.col(key).cast(df.schema[key].dataType)), key
            )
        )
        candidates_df, unchanged_dfs = sifted(candidates_df, bloom_filter, key), [
            *unchanged_dfs,
            held_back(candidates_df, bloom_filter, key),
        ]
    groups = OrderedGroups.of(
        union_all([candidates_df, tagged_updates_df]), key, ["seq", "is_update"]
    )
    filled_df = groups.so_far(
        latest=(F.max, F.when(F.col("is_update"), F.struct("seq", column)))
    ).rows
    as_of_value = F.when(F.isnull("latest"), F.col(column)).otherwise(
        F.col("latest")[column]
    )
    updated_df = (
        filled_df.where(F.isnull("is_update"))
        .withColumn(column, as_of_value)
        .select(*df.columns)
    )
    return union_all([updated_df, *unchanged_dfs])


def with_global_row_number(
    df: DataFrame, order: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Add consecutive row numbers from 1 without moving all rows to one partition. ``order`` must have no ties.

    One row count per shuffle partition is collected to the driver, and the resulting offsets are broadcast.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"block": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    block_stats = sorted(
        sorted_df.groupBy("block").agg(F.min("serial"), F.count("*")).collect()
    )
    block_starts = accumulate((size for _, _, size in block_stats), initial=1)
    offsets = [
        (block, start - first_serial)
        for (block, first_serial, _), start in zip(
            block_stats, block_starts, strict=False
        )
    ]
    joined_df = sorted_df.join(
        F.broadcast(local_frame(df.sparkSession, offsets, "block int, shift bigint")),
        "block",
    )
    return joined_df.select((F.col("serial") + F.col("shift")).alias(name), *df.columns)
