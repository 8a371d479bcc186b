"""Consolidation for trips that are too large for one task, with the same result as a sequential replay.

A request only ever selects the provider of one of its trip's lowest-ID bookings, so the work can be split:

* Among inactive bookings (those with no events after the start), only the *anchors* can be selected: for
  each kind, the lowest-ID inactive bookings of two distinct providers. The rest are dropped by aggregation.
* A booking whose ID is above the second anchor of every kind (the *horizon*) is never selected either. Such
  bookings cannot affect others, so they are hash-partitioned into shards. The anchors and the few
  *leading* bookings below the horizon are replicated to every shard.
* If the leading bookings, or a single booking, still have too many events, the trip is split once into
  time *slices*, which are replayed sequentially. Between the slices that involve it, a booking is *idle*:
  it keeps its latest provider and can be an anchor. Each pass writes only the bookings in its own slice.

See ``consolidation`` for the event schema.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.frames import literal_columns, union_all
from tripledger.functions.logic import is_true
from tripledger.functions.services import KIND_BITS, masks_overlap
from tripledger.kernels.trip_walk import REASSIGN
from tripledger.scaling.keyed import update_by_key
from tripledger.settings import max_group_rows
from tripledger.sources.scratch import materialize

ReplayFn = Callable[[DataFrame], DataFrame]

_PROVIDER_COLUMNS = ("provider_id", "sells")
_BOOKING_COLUMNS = ("trip_id", "booking_id", *_PROVIDER_COLUMNS)
_NO_HORIZON = 2**63 - 1
# Sampled events per slice boundary. This keeps a pass within about one eighth of its target size.
_SAMPLES_PER_PASS = 64
# Step offset per pass. It exceeds any shard's step count, so later passes always have higher steps.
_STEPS_PER_PASS = 2**40


def walk_in_passes(events: DataFrame, walk: ReplayFn) -> DataFrame:
    """Replay large trips with ``walk`` and union the results of all passes. Most trips need only one pass."""
    events = materialize(_flag_active_bookings(events))
    horizons = materialize(_compute_horizons(events))
    slice_boundaries = materialize(_compute_slice_boundaries(events, horizons))
    pass_results = [
        walk(
            _assign_shards(
                events, horizons.join(slice_boundaries, "trip_id", "left_anti")
            )
        )
    ]
    if not slice_boundaries.isEmpty():
        pass_results += _replay_slices(events.join(slice_boundaries, "trip_id"), walk)
    return union_all(
        moves.withColumn("step", F.col("step") + i * _STEPS_PER_PASS)
        for i, moves in enumerate(pass_results)
    )


def _replay_slices(events: DataFrame, walk: ReplayFn) -> Iterator[DataFrame]:
    """Yield replay results slice by slice. ``events`` must include each trip's slice boundaries in ``cuts``."""
    event_slice = F.size(F.filter("cuts", lambda boundary: boundary < F.col("turn")))
    sliced_events = (
        events.where(F.isnotnull("turn")).withColumn("slice", event_slice).drop("cuts")
    )
    timed_events = materialize(sliced_events.sortWithinPartitions("slice"))
    initial_bookings = events.where(F.isnull("turn")).select(*_BOOKING_COLUMNS)
    next_slice = F.lead("slice").over(Window.partitionBy("booking_id").orderBy("slice"))
    booking_slices = (
        union_all([initial_bookings.withColumn("slice", F.lit(-1)), timed_events])
        .select("booking_id", "slice")
        .distinct()
    )
    slice_schedule = materialize(
        booking_slices.withColumn("due", next_slice).sortWithinPartitions("slice")
    )

    def snapshot_bookings(bookings: DataFrame, slice_index: int) -> DataFrame:
        """Materialize a slice's bookings with ``due``, the next slice that involves each one, or null if none does."""
        scheduled = bookings.join(
            slice_schedule.where(F.col("slice") == slice_index), "booking_id"
        ).select(*_BOOKING_COLUMNS, "due")
        return materialize(scheduled.sortWithinPartitions("due"))

    snapshots = [snapshot_bookings(initial_bookings, -1)]
    anchor_candidates = materialize(_select_anchor_candidates(snapshots[0]))

    def get_events_for_slices(first: int, last: int) -> DataFrame:
        is_due = is_true(F.col("due").between(first, last))
        active_bookings = (
            union_all(snapshots)
            .where(F.col("due").between(first, last))
            .select("*", *literal_columns(is_eventful=True))
        )
        bookings = (
            union_all([active_bookings, anchor_candidates.where(~is_due)])
            .drop("due")
            .select("*", *literal_columns(kind=0))
        )
        return union_all(
            [
                timed_events.where(F.col("slice").between(first, last)).drop("slice"),
                bookings,
            ]
        )

    last_slice = timed_events.agg(F.max("slice")).first()[0]
    for slice_index in range(last_slice + 1):
        # New anchors may let the remaining slices run in one pass. Checking scans them all, so only do it at powers of two.
        if slice_index.bit_count() == 1 and slice_index < last_slice:
            remaining_events = get_events_for_slices(slice_index, last_slice)
            horizons = materialize(_compute_horizons(remaining_events))
            if _compute_slice_boundaries(remaining_events, horizons).isEmpty():
                yield walk(_assign_shards(remaining_events, horizons))
                return
        current_events = get_events_for_slices(slice_index, slice_index)
        moves = materialize(
            walk(
                _assign_shards(
                    current_events, materialize(_compute_horizons(current_events))
                )
            )
        )
        yield moves
        if slice_index < last_slice:
            latest_providers = moves.groupBy("booking_id").agg(
                F.max_by("provider_after", "step").alias("provider_id"),
                F.max_by("sells", "step").alias("sells"),
            )
            snapshots.append(
                snapshot_bookings(
                    update_by_key(
                        current_events.where("kind = 0"),
                        latest_providers,
                        ["booking_id"],
                    ),
                    slice_index,
                )
            )
            idle_candidates = anchor_candidates.where(
                ~is_true(F.col("due") == slice_index)
            )
            anchor_candidates = materialize(
                _select_anchor_candidates(idle_candidates.unionByName(snapshots[-1]))
            )


def _select_anchor_candidates(idle_bookings: DataFrame) -> DataFrame:
    """Return the lowest-ID idle bookings of up to two distinct providers per trip, ``due`` slice and kind."""
    rank_window = Window.partitionBy("trip_id", "due", "kind").orderBy("booking_id")
    return (
        _explode_by_kind(
            idle_bookings.groupBy("trip_id", "due", *_PROVIDER_COLUMNS).agg(
                F.min("booking_id").alias("booking_id")
            )
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where("place <= 2")
        .select(*idle_bookings.columns)
        .distinct()
    )


def _explode_by_kind(sellers: DataFrame) -> DataFrame:
    """Explode each row into one row per ``kind`` that its provider sells."""
    exploded_kinds = F.explode(F.lit(list(KIND_BITS.values())))
    return sellers.withColumn("kind", exploded_kinds).where(
        masks_overlap(F.col("sells"), F.col("kind"))
    )


def _flag_active_bookings(events: DataFrame) -> DataFrame:
    """Add ``is_eventful``: true if the booking has any event with a non-null ``turn``, otherwise null."""
    flag_columns = literal_columns(is_eventful=True)
    timed_events = events.where(F.isnotnull("turn"))
    active_bookings = (
        timed_events.select("booking_id").distinct().select("*", *flag_columns)
    )
    return union_all(
        [
            timed_events.select("*", *flag_columns),
            events.where(F.isnull("turn")).join(active_bookings, "booking_id", "left"),
        ]
    )


def _compute_horizons(events: DataFrame) -> DataFrame:
    """Return the ``horizon``, ``anchors`` (at most six booking IDs) and ``n_shards`` for each trip with requests."""
    n_shards = F.ceil(F.count("*") / max_group_rows(events.sparkSession))
    request_stats = (
        events.where(F.isnotnull("turn"))
        .groupBy("trip_id")
        .agg(F.bit_or("kind").alias("wanted"), n_shards.alias("n_shards"))
        .where("wanted > 0")
    )
    is_requested = masks_overlap(F.col("wanted"), F.col("kind"))
    return (
        request_stats.join(_anchors_by_kind(events), "trip_id", "left")
        .groupBy("trip_id", "n_shards")
        .agg(
            F.max(F.when(is_requested, F.col("horizon"))).alias("horizon"),
            F.flatten(F.collect_list("anchors")).alias("anchors"),
        )
    )


def _anchors_by_kind(events: DataFrame) -> DataFrame:
    """Return up to two ``anchors`` and the resulting ``horizon`` for each trip and each kind sold on it.

    A kind with fewer than two anchors has an unbounded horizon, unless it has a single provider and that
    provider has an anchor. In that case, as for a kind that no provider sells, no booking can change
    another's outcome, so the kind does not contribute to the trip's horizon.
    """
    rank_window = Window.partitionBy("trip_id", "kind").orderBy(
        F.asc_nulls_last("anchor")
    )
    top_two_providers = (
        events.where(F.col("kind").isin(0, REASSIGN))
        .groupBy("trip_id", "provider_id", "sells")
        .agg(
            F.min(F.when(F.isnull("is_eventful"), F.col("booking_id"))).alias("anchor")
        )
        .transform(_explode_by_kind)
        .withColumn("place", F.row_number().over(rank_window))
        .where("place <= 2")
    )
    n_providers = F.count("*")
    horizon = F.when(F.count("anchor") < n_providers, _NO_HORIZON).when(
        n_providers == 2, F.max("anchor")
    )
    return top_two_providers.groupBy("trip_id", "kind").agg(
        horizon.alias("horizon"), F.collect_list("anchor").alias("anchors")
    )


def _compute_slice_boundaries(events: DataFrame, horizons: DataFrame) -> DataFrame:
    """Return ``cuts``, the ``turn`` values that end each slice, for trips with too many events that must share a task."""
    max_rows = max_group_rows(events.sparkSession)
    n_samples = min(max_rows, _SAMPLES_PER_PASS)
    # Leading bookings share one window partition (null key), and every other booking has its own.
    partition_key = F.when(
        ~is_true(F.col("booking_id") <= F.col("horizon")), F.col("booking_id")
    )
    return (
        events.where(F.isnotnull("turn"))
        .sample(n_samples / max_rows, seed=1)
        .join(horizons, "trip_id")
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("trip_id", partition_key).orderBy("turn")
            ),
        )
        .where(F.col("place") % n_samples == 0)
        .groupBy("trip_id")
        .agg(F.collect_set("turn").alias("cuts"))
    )


def _assign_shards(events: DataFrame, horizons: DataFrame) -> DataFrame:
    """Assign a ``shard`` to events of active bookings and anchors, replicating anchors and leading bookings to all shards."""
    is_anchor = F.array_contains("anchors", F.col("booking_id"))
    all_shards = F.sequence(F.lit(0), F.col("n_shards") - 1)
    hashed_shard = F.array(F.pmod(F.xxhash64("booking_id"), "n_shards"))
    shards = F.when(
        is_anchor | (F.col("booking_id") <= F.col("horizon")), all_shards
    ).otherwise(hashed_shard)
    columns = events.drop("is_eventful").columns
    return (
        events.join(horizons, "trip_id")
        .where(F.col("is_eventful") | is_anchor)
        .select(*columns, F.posexplode(shards).alias("copy", "shard"))
        .select(*columns, "shard", (F.col("copy") > 0).alias("is_copy"))
    )
