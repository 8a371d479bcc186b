"""Compute the results of repeatedly resent requests without replaying every duplicate.

As long as no other event occurs on its trip, a *run* of identical requests alternates the booking between
the same two providers. From the fourth on, each request in a run therefore has the same result as the
second or the third, and skipping an even number of them does not affect later events.

See ``consolidation`` for a description of the events.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.frames import union_all
from tripledger.scaling.skew import find_large_keys
from tripledger.settings import shuffle_partitions
from tripledger.sources.scratch import materialize


def replay_with_deduplication(
    events: DataFrame, walk: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replay events with ``walk``. If any booking has very many requests, duplicates get their results via a join."""
    if find_large_keys(events.where("kind > 0"), "booking_id").isEmpty():
        return walk(events)
    marked_events = materialize(
        _mark_duplicate_requests(events.where(F.isnotnull("turn")))
    )
    deduplicated_events = union_all(
        [
            events.where(F.isnull("turn")),
            marked_events.where(F.isnull("echoes")).drop("echoes"),
        ]
    )
    results = materialize(walk(deduplicated_events))
    duplicate_results = marked_events.select("turn", "echoes").join(
        results.withColumnRenamed("turn", "echoes"), "echoes"
    )
    return results.unionByName(duplicate_results.drop("echoes"))


def _mark_duplicate_requests(events: DataFrame) -> DataFrame:
    """Add ``echoes``: for a duplicate that can be skipped, the ``turn`` of the request with the same result.

    Events are first range-partitioned by trip and turn. A run that spans several partitions counts as several runs.
    """
    block_window = Window.partitionBy("trip_id", "block").orderBy("turn", "kind")
    run_window = Window.partitionBy("trip_id", "block", "run").orderBy("turn")
    full_run_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    request = F.struct("booking_id", "kind", "provider_id", "sells")
    row_number = F.row_number().over(run_window)
    second_turn, third_turn = (F.nth_value("turn", n).over(run_window) for n in (2, 3))
    n_replayed = 4 - F.count("*").over(full_run_window) % 2
    return (
        events.repartitionByRange(
            shuffle_partitions(events.sparkSession), "trip_id", "turn"
        )
        .withColumn("block", F.spark_partition_id())
        .withColumn(
            "starts_run", ~request.eqNullSafe(F.lag(request).over(block_window))
        )
        .withColumn("run", F.count_if("starts_run").over(block_window))
        .withColumn(
            "echoes",
            F.when(
                row_number > n_replayed,
                F.when(row_number % 2 == 0, second_turn).otherwise(third_turn),
            ),
        )
        .select(*events.columns, "echoes")
    )
