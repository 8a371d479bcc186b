"""Provider consolidation: move a booking to another capable provider that its trip already uses.

A request names a booking and a kind. It selects the provider of the trip's lowest-ID booking whose
provider is different and sells that kind. Each request depends on earlier moves, so a trip must be
replayed in order, while separate trips are independent. Bookings and requests are combined into one
DataFrame of *events*, which is partitioned by trip, sorted and streamed through ``trip_walk``. An event has:

* ``trip_id``, ``booking_id``, the booking's ``provider_id`` and ``sells``, that provider's bitmask of kinds,
* ``kind``: the bit of the requested kind, 0 for the booking itself, or ``REASSIGN`` for a provider update, and
* ``turn``: the event's position in processing order, or null for a booking that exists from the start.

Trips that are too large for one task are deduplicated by ``resent_requests`` and split by
``large_trips``, without affecting the result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.frames import literal_columns, union_all
from tripledger.functions.services import kind_mask, masks_overlap
from tripledger.kernels.trip_walk import (
    NO_PROVIDER,
    REASSIGN,
    UNKNOWN_SERVICES,
    walk_trips,
)
from tripledger.operators.large_trips import walk_in_passes
from tripledger.operators.lookups import SINCE, filter_bookings_by_trips
from tripledger.operators.resent_requests import replay_with_deduplication
from tripledger.scaling.joins import join_lookup
from tripledger.scaling.sieves import held_back, build_bloom_filter, sifted
from tripledger.scaling.sizes import for_reuse, is_broadcastable, has_tiny_sources
from tripledger.scaling.skew import find_large_keys
from tripledger.sources.scratch import materialize

_MOVE_COLUMNS = (
    "turn",
    "booking_id",
    "step",
    "capable",
    "provider_before",
    "provider_after",
)


def consolidate(
    db: Database, requests: DataFrame, *, test_capability: bool
) -> DataFrame:
    """Apply requests to the bookings in ``db``, ordered by their unique ``turn``.

    ``requests`` has ``turn``, ``kind``, ``booking_id`` and that booking's ``trip_id``, non-null
    ``provider_id`` and ``services``. It is read more than once. Nearly all trips without requests are skipped.
    See ``resolve_requests`` for the output columns.
    """
    events = build_trip_events(
        _build_candidates(db, _get_affected_bookings(db, requests)),
        requests,
        arrival=F.col("arrival"),
    )
    return resolve_requests(events, test_capability=test_capability)


def consolidate_between_updates(
    db: Database, requests: DataFrame, updates: DataFrame
) -> DataFrame:
    """Consolidate with the capability check, interleaving ``updates`` that set a booking's ``provider_id``.

    ``turn`` must be ``seq``, and each request carries the provider set by its booking's latest update.
    An update is applied after the request with the same ``seq``. A null provider removes the booking as a candidate.
    """
    first_updates = updates.groupBy("booking_id").agg(
        F.min("seq").alias("first_update")
    )
    affected_bookings = _get_affected_bookings(db, requests)
    unchanged_parts = []
    if not has_tiny_sources(affected_bookings):
        # Few bookings are ever updated, so use a Bloom filter to avoid shuffling and rematerializing the rest.
        bloom_filter = materialize(build_bloom_filter(updates, "booking_id"))
        affected_bookings, unchanged_parts = sifted(
            affected_bookings, bloom_filter, "booking_id"
        ), [held_back(affected_bookings, bloom_filter, "booking_id")]
    with_first_update = for_reuse(
        affected_bookings.join(first_updates, "booking_id", "left")
    )
    bookings = _build_candidates(
        db, union_all([with_first_update, *unchanged_parts])
    ).withColumn("arrival", F.col("arrival").cast("long"))
    updates_with_trip = updates.join(
        with_first_update.where(F.isnotnull("first_update")).select(
            "booking_id", "trip_id"
        ),
        "booking_id",
    )
    updates_with_services = join_lookup(
        updates_with_trip, db["providers"], "provider_id", spread_by="seq", how="left"
    )

    arrival = F.when(
        F.col("arrival") > F.col("first_update"), F.col("first_update")
    ).otherwise(F.col("arrival"))
    events = union_all(
        [
            _to_events(bookings, arrival, F.lit(0)),
            _to_events(requests, F.col("turn"), kind_mask(F.col("kind"))),
            for_reuse(_to_events(updates_with_services, F.col("seq"), F.lit(REASSIGN))),
        ]
    )
    turn = F.struct(
        F.col("turn").alias("seq"), (F.col("kind") == REASSIGN).alias("is_update")
    )
    moves = resolve_requests(
        events.withColumn("turn", F.when(F.isnotnull("turn"), turn)),
        test_capability=True,
    )
    return moves.where("NOT turn.is_update").withColumn("turn", F.col("turn.seq"))


def build_trip_events(
    bookings: DataFrame, requests: DataFrame, arrival: Column | None = None
) -> DataFrame:
    """Combine requests and bookings into events. The bookings must also include their provider's ``services``."""
    booking_events = _to_events(
        bookings.dropna(subset=["trip_id", "provider_id"]), F.lit(arrival), F.lit(0)
    )
    return _to_events(requests, F.col("turn"), kind_mask(F.col("kind"))).unionByName(
        booking_events
    )


def provider_kinds_mask() -> Column:
    """Return the bitmask of kinds a row's provider sells, or a sentinel if ``provider_id`` or ``services`` is null."""
    services = F.col("services")
    services_mask = F.when(services.isNull(), UNKNOWN_SERVICES).otherwise(
        kind_mask(services)
    )
    return F.when(F.isnull("provider_id"), NO_PROVIDER).otherwise(services_mask)


def resolve_requests(
    rows: DataFrame,
    *,
    test_capability: bool,
    unfold: Callable[[DataFrame], DataFrame] = lambda events: events,
) -> DataFrame:
    """Return each request's ``turn``, ``booking_id``, ``capable``, ``provider_before`` and ``provider_after``.

    With ``test_capability``, a request whose current provider does not sell its kind is marked not capable
    and causes no move. A booking's moves are also ordered by ``step``, which unlike ``turn`` is always
    numeric. Unless ``rows`` is tiny, it is read more than once and should be materialized.

    Each input row is either one event or several packed events with the same ``trip_id``. Packed rows are expanded
    by ``unfold`` after the shuffle. It must preserve partitioning, so it cannot use unions, joins or aggregations.
    """
    events = unfold(rows)
    replay_fn = partial(_walk, test_capability=test_capability)
    moves = [
        _resolve_tripless_requests(
            events.where("trip_id IS NULL AND kind > 0"), test_capability
        )
    ]
    rows = rows.where(F.isnotnull("trip_id"))
    events = events.where(F.isnotnull("trip_id"))
    large_trips = find_large_keys(events, "trip_id")
    if not has_tiny_sources(events) and not large_trips.isEmpty():
        large_trips = materialize(large_trips)
        large_trip_events = events.join(large_trips, "trip_id", "left_semi")
        moves.append(
            replay_with_deduplication(
                large_trip_events, partial(walk_in_passes, walk=replay_fn)
            )
        )
        rows = rows.join(large_trips, "trip_id", "left_anti")
    partitioned_events = unfold(rows.repartition("trip_id")).select(
        "*", *literal_columns(shard=0, is_copy=False)
    )
    moves.append(_replay_within_partitions(partitioned_events, test_capability))
    return union_all(part.select(*_MOVE_COLUMNS) for part in moves)


def final_providers(moves: DataFrame) -> DataFrame:
    """Return the final ``provider_id`` and ``n_moves`` for each booking that changed provider."""
    return (
        moves.where("provider_after <> provider_before")
        .groupBy("booking_id")
        .agg(
            F.max_by("provider_after", "step").alias("provider_id"),
            F.count("*").alias("n_moves"),
        )
    )


def _get_affected_bookings(db: Database, requests: DataFrame) -> DataFrame:
    """Return the bookings on trips that have requests. Materializing them gives an accurate size estimate."""
    columns = (
        name
        for name in ("booking_id", "trip_id", "provider_id", SINCE)
        if name in db["bookings"].columns
    )
    return for_reuse(
        filter_bookings_by_trips(db["bookings"], requests, exactly=False).select(
            *columns
        )
    )


def _build_candidates(db: Database, affected_bookings: DataFrame) -> DataFrame:
    """Add provider ``services`` and a nullable ``arrival`` to bookings. The result can be reread without a shuffle."""
    columns = (
        name
        for name in ("provider_id", "services", SINCE)
        if name in db["providers"].columns
    )
    providers = (
        db["providers"].select(*columns).withColumnRenamed(SINCE, "provider_since")
    )
    if has_tiny_sources(providers) or (
        not is_broadcastable(affected_bookings) and is_broadcastable(providers)
    ):
        bookings = affected_bookings.join(F.broadcast(providers), "provider_id", "left")
    else:
        bookings = materialize(
            join_lookup(
                affected_bookings,
                providers,
                "provider_id",
                spread_by="booking_id",
                how="left",
            )
        )
    # A booking inserted during the replay becomes a candidate once both it and its provider exist.
    arrival_columns = (
        name if name in bookings.columns else F.lit(None)
        for name in (SINCE, "provider_since")
    )
    return bookings.withColumn("arrival", F.greatest(*arrival_columns))


def _to_events(rows: DataFrame, turn: Column, kind: Column) -> DataFrame:
    provider_columns = F.zeroifnull("provider_id").alias(
        "provider_id"
    ), provider_kinds_mask().alias("sells")
    return rows.select(
        "trip_id",
        "booking_id",
        *provider_columns,
        turn.alias("turn"),
        kind.alias("kind"),
    )


def _walk(events: DataFrame, test_capability: bool) -> DataFrame:
    """Replay each ``shard`` of each trip. A request replicated across shards produces only one result."""
    return _replay_within_partitions(
        events.repartition("trip_id", "shard"), test_capability
    )


def _replay_within_partitions(events: DataFrame, test_capability: bool) -> DataFrame:
    output_schema = (
        f"turn {dict(events.dtypes)['turn']}, booking_id bigint, is_copy boolean, step bigint, "
        "capable boolean, provider_before bigint, provider_after bigint, sells int"
    )
    return (
        events.sortWithinPartitions("trip_id", "shard", "turn", "kind")
        .mapInArrow(partial(walk_trips, test_capability=test_capability), output_schema)
        .where("NOT is_copy")
    )


def _resolve_tripless_requests(requests: DataFrame, test_capability: bool) -> DataFrame:
    """Resolve requests for bookings without a trip, which always keep their current provider."""
    is_capable = (
        masks_overlap(F.col("sells"), F.col("kind") + UNKNOWN_SERVICES)
        if test_capability
        else F.lit(True)
    )
    provider_columns = dict.fromkeys(
        ("provider_before", "provider_after"), F.col("provider_id")
    )
    return requests.withColumns(
        {"step": F.lit(0), "capable": is_capable, **provider_columns}
    )
