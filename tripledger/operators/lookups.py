"""Foreign key lookups from incoming rows to their stored parent rows.

A stored table may have a ``since`` column, the ``seq`` at which a row was inserted (null for
pre-existing rows). An incoming row then matches only parents inserted at or before its own ``seq``.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.scaling.joins import hybrid_skew_join
from tripledger.scaling.ordered import as_of_join
from tripledger.scaling.ranges import should_prune_scan, filter_by_key_ranges
from tripledger.scaling.sieves import build_bloom_filter, sifted
from tripledger.scaling.sizes import is_broadcastable, has_tiny_sources, source_bytes
from tripledger.scaling.skew import hot_keys, aggregate_for_skew_join
from tripledger.schema import BOOKINGS, CLIENTS, PLANS, PROVIDERS, TABLES, TRIPS, Table

SINCE = "since"
# Intermediate table to join through when rows have no client or provider key of their own.
_LOOKUP_VIA_TABLE = {CLIENTS.name: TRIPS.name, PROVIDERS.name: BOOKINGS.name}
# Columns that can distribute rows with a null or hot join key across a join's tasks.
_ROW_ID_COLUMNS = ("seq", "turn", "booking_id", "trip_id")
# A narrow table may have fewer bytes than a batch. Above this row count ratio, a Bloom filter still pays off.
_SIZE_RATIO_THRESHOLD = 4


class FullTableLookup(Database):
    """The tables of ``db``, used for lookups from a large ``batch`` whose join keys may be skewed."""

    def __init__(self, db: Database, batch: DataFrame):
        super().__init__(db.spark, db, db.__getitem__, db._buckets)
        self._batch = batch

    def within_reach(self, table: Table) -> DataFrame:
        """Return a lookup table, Bloom-filtered by the batch's keys if it is larger and would be shuffled."""
        rows, key = self[table.name], table.key
        batch_has_key = (key, "bigint") in self._batch.dtypes
        needs_shuffle = (
            batch_has_key
            and table.name not in self._buckets
            and not has_tiny_sources(rows)
        )
        if needs_shuffle and self._is_larger(rows):
            return sifted(rows, build_bloom_filter(self._batch, key), key)
        return rows

    def hot_keys(self, table: Table) -> list:
        """Detect a table's hot keys by sampling the batch. Tiny tables are skipped, as Spark broadcasts them."""
        if table is PLANS or has_tiny_sources(self[table.name]):
            return []

        def resolve_key(sample: DataFrame) -> DataFrame:
            return look_up(
                sample,
                get_lookup_tables(self, sample),
                TABLES[_LOOKUP_VIA_TABLE[table.name]],
                table.key,
            )

        return hot_keys(
            self._batch,
            table.key,
            None if table.key in self._batch.columns else resolve_key,
        )

    def _is_larger(self, rows: DataFrame) -> bool:
        return (
            source_bytes(rows) > source_bytes(self._batch)
            or rows.count() > _SIZE_RATIO_THRESHOLD * self._batch.count()
        )


def look_up(
    rows: DataFrame,
    db: Database,
    parent: Table,
    *columns: Column | str,
    on: str | None = None,
) -> DataFrame:
    """Left join ``columns`` from ``parent`` using the foreign key ``on``, which defaults to the parent's key name.

    A flag such as ``has_trip`` indicates whether a parent matched. No row is dropped or duplicated.
    """
    parent_df = (
        db.within_reach(parent) if isinstance(db, FullTableLookup) else db[parent.name]
    )
    parents = parent_df.select(
        F.col(parent.key).alias("parent_key"),
        *columns,
        *{SINCE}.intersection(parent_df.columns),
    )
    is_match = F.col(on or parent.key) == F.col("parent_key")
    spread_by = next((name for name in _ROW_ID_COLUMNS if name in rows.columns), None)
    if parent is PLANS:
        # Plans are keyed by one of three tiers, so they are always small enough to broadcast.
        joined = _join_parents(rows, F.broadcast(parents), is_match)
    elif on is not None:
        # If the rows are already hashed into more partitions than the table has buckets, Spark shuffles the table.
        joined = _join_parents(db.hashed_like(parent.name, rows, on), parents, is_match)
    elif spread_by is None:
        joined = _join_parents(rows, parents, is_match)
    else:
        hot = db.hot_keys(parent) if isinstance(db, FullTableLookup) else []
        joined = _skew_join(rows, parents, F.col(parent.key), spread_by, hot)
    return joined.withColumn(f"has_{parent.tag}", F.isnotnull("parent_key")).drop(
        "parent_key", SINCE
    )


def found(parent: Table) -> Column:
    """Return the flag column indicating whether ``look_up`` matched a row of ``parent``."""
    return F.col(f"has_{parent.tag}")


def look_up_owner(
    rows: DataFrame, db: Database, tier_updates: DataFrame | None = None
) -> DataFrame:
    """Join the trip, client and plan via ``trip_id`` to get the opening wallet balance and cashback rate.

    ``tier_updates`` (``client_id``, ``seq``, ``tier``) override the tier for subsequent rows.
    """
    rows = look_up(rows, db, TRIPS, "client_id")
    rows = look_up(rows, db, CLIENTS, F.col("wallet").alias("opening_wallet"), "tier")
    if tier_updates is not None:
        rows = as_of_join(rows, tier_updates, "client_id", "tier")
    return look_up(rows, db, PLANS, "cashback_pct")


def look_up_provider(
    rows: DataFrame, db: Database, provider_updates: DataFrame | None = None
) -> DataFrame:
    """Join via ``booking_id`` to get the booking's trip, its provider and that provider's ``services``.

    ``provider_updates`` (``booking_id``, ``seq``, ``provider_id``) override the provider for subsequent rows.
    """
    rows = look_up(rows, db, BOOKINGS, "trip_id", "provider_id")
    if provider_updates is not None:
        rows = as_of_join(rows, provider_updates, "booking_id", "provider_id")
    return look_up(rows, db, PROVIDERS, "services")


def filter_bookings_by_trips(
    bookings: DataFrame, trip_refs: DataFrame, *, exactly: bool = True
) -> DataFrame:
    """Return the bookings whose ``trip_id`` is in ``trip_refs``. A small set of ids is pushed down to the scan.

    With ``exactly=False``, a Bloom filter avoids shuffling the bookings but may include other trips in full.
    """
    can_broadcast = has_tiny_sources(trip_refs)
    if should_prune_scan(bookings, trip_refs) and is_broadcastable(trip_refs):
        bookings = filter_by_key_ranges(bookings, trip_refs, "trip_id")
        can_broadcast = True
    if can_broadcast:
        return bookings.where(
            F.col("trip_id").isin(F.broadcast(trip_refs.select("trip_id")))
        )
    if not exactly:
        return sifted(
            bookings.where(F.isnotnull("trip_id")),
            build_bloom_filter(trip_refs, "trip_id"),
            "trip_id",
        )
    return hybrid_skew_join(
        bookings,
        aggregate_for_skew_join(trip_refs, ["trip_id"]),
        "trip_id",
        "left_semi",
    ).select(*bookings.columns)


def build_working_set(db: Database, batch: DataFrame) -> Database:
    """Filter the keyed tables to the rows that a batch references. The batch must satisfy ``is_broadcastable``.

    An outer join from a batch to a large table shuffles that table, however few rows the batch has.
    Instead, the batch's keys are broadcast to filter the table during the scan. Keys are unique, so at
    most one row per batch row remains, and the result is broadcast in turn. Tiny tables are not filtered.
    For a table far larger than the batch, the scan is also pruned to the ranges around those keys.
    """

    @cache
    def get_referenced_rows(name: str) -> DataFrame:
        key = TABLES[name].key
        child_df = (
            batch
            if key in batch.columns
            else get_referenced_rows(_LOOKUP_VIA_TABLE[name])
        )
        table = (
            filter_by_key_ranges(db[name], child_df, key)
            if should_prune_scan(db[name], batch)
            else db[name]
        )
        return F.broadcast(
            table.where(F.col(key).isin(F.broadcast(child_df.select(key))))
        )

    def load_table(name: str) -> DataFrame:
        return (
            db[name]
            if name == PLANS.name or has_tiny_sources(db[name])
            else get_referenced_rows(name)
        )

    return Database(
        db.spark, [name for name, table in TABLES.items() if table.key], load_table
    )


def get_lookup_tables(db: Database, batch: DataFrame) -> Database:
    """Return the batch's working set if the batch is broadcastable, otherwise the full tables."""
    return (
        build_working_set(db, batch)
        if is_broadcastable(batch)
        else FullTableLookup(db, batch)
    )


def _join_parents(rows: DataFrame, parents: DataFrame, is_match: Column) -> DataFrame:
    if SINCE in parents.columns:
        is_match &= F.coalesce(SINCE, "seq") <= F.col("seq")
    return rows.join(parents, is_match, "left")


def _skew_join(
    rows: DataFrame, parents: DataFrame, key: Column, spread_by: str, hot: list
) -> DataFrame:
    """Left join, distributing rows with a null or ``hot`` key by a hash of ``spread_by`` and broadcasting hot parents.

    Salting would add a second join key, which would force a shuffle of a bucketed table.
    """
    is_regular_key = key.isNotNull() & ~key.isin(hot)
    shuffle_key = F.when(is_regular_key, key).otherwise(F.xxhash64(spread_by))
    joined = _join_parents(
        rows, parents, (shuffle_key == F.col("parent_key")) & is_regular_key
    )
    if not hot:
        return joined
    aliases = {name: f"ordinary_{name}" for name in parents.columns}
    hot_parents = F.broadcast(parents.where(F.col("parent_key").isin(hot)))
    combined = _join_parents(
        joined.withColumnsRenamed(aliases), hot_parents, key == F.col("parent_key")
    )
    return combined.withColumns(
        {name: F.coalesce(name, alias) for name, alias in aliases.items()}
    ).drop(*aliases.values())
