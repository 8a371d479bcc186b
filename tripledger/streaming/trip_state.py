"""Screen streamed detail rows against Spark's keyed state store to avoid per-batch booking lookups.

The store holds each booking's trip and each trip's providers. It is populated by *state loads*, read from
an inbox that is a second source of the same query: a full load of all bookings at first, then on later starts
an incremental load of those that other jobs have added or changed. Spark checkpoints both sources and the
state together, so a replayed batch gets the same outcomes. Each full load begins a new *epoch*.

The state is only an optimization. Rows that it cannot resolve, such as those of a very large trip, fall back
to screening against the tables. All rows fall back once the state is *stale*, which happens when another job
changes the bookings while the stream is running or a key exceeds the row limit. The next start then begins
a new epoch.

Applying provider reassignments rewrites the files that contain the affected bookings, so a job can defer
them, as described in ``plans.moves``. Batches between two settlements do not read the bookings table at all.
"""

from __future__ import annotations

import logging
import math
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripledger.database import Database
from tripledger.frames import literal_columns, local_frame, union_all
from tripledger.functions.logic import first_true_name
from tripledger.functions.services import kind_mask
from tripledger.kernels.held_trips import (
    NOT_IN_STATE,
    OVERRUN,
    ROUTED_COLUMNS,
    TripLookupProcessor,
    TripRequestProcessor,
    pack_groups,
)
from tripledger.operators.admission import ScreeningResult, is_accepted, screen_details
from tripledger.operators.consolidation import provider_kinds_mask
from tripledger.operators.validation import validate
from tripledger.plans.loads import (
    LoadResult,
    build_append_load,
    build_detail_load,
    ingest_details,
)
from tripledger.plans.moves import (
    PENDING_REASSIGNMENTS,
    append_pending_reassignments,
    settle_moves,
)
from tripledger.scaling.joins import join_lookup
from tripledger.schema import BOOKINGS, DETAIL_FEED, DETAIL_TABLES, PROVIDERS
from tripledger.session import configured
from tripledger.settings import max_group_rows, shuffle_partitions
from tripledger.sources.folders import Folder
from tripledger.sources.scratch import materialize, scratch_scope
from tripledger.sources.warehouse import Warehouse
from tripledger.streaming.inbox import Inbox
from tripledger.streaming.runner import (
    build_commit_label,
    make_settlement_trigger,
    start_job,
)

logger = logging.getLogger(__name__)

GROUP_BOOKINGS = 1000
# Each request reads its whole group, so trips with more bookings than this fall back to table lookups.
MAX_TRIP_BOOKINGS = 10_000

_PARTITION_GROUPS = 1000
_STATE_COLUMNS = (
    "epoch",
    "version",
    "booking_id",
    "trip_group",
    "trip_id",
    "provider_id",
    "sells",
)
_REASSIGNMENT_COLUMNS = ("provider_before", "provider_after")
_OUTCOME_SCHEMA = (
    "seq bigint, outcome string, provider_before bigint, provider_after bigint"
)
# RocksDB keeps the state off-heap, and with changelog checkpointing each batch uploads only its changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = Lock()


class TripState:
    """Keyed state for the streaming job ``name``, which settles reassignments every ``settle_every`` batches."""

    def __init__(self, warehouse: Warehouse, name: str, settle_every: int = 1):
        self._warehouse = warehouse
        self._name = name
        self._spark = warehouse.spark
        self._is_due = make_settlement_trigger(warehouse, name, settle_every)
        self._notes = Folder(self._spark, warehouse.stream_checkpoint(f"{name}_state"))
        self._loads = Inbox(
            self._spark, self._notes.locate("loads"), _build_bigint_ddl(*_STATE_COLUMNS)
        )
        self._max_rows = max_group_rows(self._spark)
        # Each state load's name encodes its warehouse version, epoch and group count.
        latest_load = max(self._loads.deliveries(), default="0-0-0")
        self._version, self._epoch, self._n_groups = map(int, latest_load.split("-"))

    def start(self, stream: DataFrame, interval: str | None) -> StreamingQuery:
        """Sync the state with the warehouse, then start or resume the job on the detail feed."""
        with scratch_scope(self._spark):
            self._catch_up()
        # Limit the partition count: every batch opens and commits each partition's state stores.
        n_partitions = max(
            self._spark.sparkContext.defaultParallelism,
            self._n_groups // _PARTITION_GROUPS,
        )
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(
                min(n_partitions, shuffle_partitions(self._spark))
            )
        }
        # A query captures these session settings at startup, so they only need to be set while it starts.
        with _start_lock, configured(self._spark, _STATE_STORE_SETTINGS | shuffle_conf):
            return start_job(
                self._warehouse,
                self._name,
                self._with_answers(stream),
                self._load_batch,
                interval,
            )

    def _catch_up(self) -> None:
        """Write a full or incremental state load to the inbox if the state is out of date."""
        synced_version = max(self._version, self._last_commit())
        is_state_valid = self._epoch > 0 and not self._notes.exists(
            f"stale/{self._epoch}"
        )
        if is_state_valid and self._is_unchanged_since(synced_version):
            return
        if (settlement := settle_moves(self._warehouse.snapshot())).tables:
            self._warehouse.run(lambda _: settlement)
        db = self._warehouse.snapshot()
        if is_state_valid and not self._has_lost_rows(synced_version):
            bookings = self._warehouse.added_since(synced_version)[BOOKINGS.name]
        else:
            bookings, self._epoch = db[BOOKINGS.name], self._epoch + 1
            self._n_groups = math.ceil(
                (bookings.count() + 1) / self._bounded(GROUP_BOOKINGS)
            )
        self._version = self._warehouse.manifest().version
        # Add a sentinel row with a null booking_id so that the consuming batch can detect this load.
        state_rows = union_all(
            [
                self._as_held(bookings, db),
                local_frame(self._spark, [(None,)], _build_bigint_ddl("booking_id")),
            ]
        )
        versioned_rows = state_rows.select(
            "*", *literal_columns(epoch=self._epoch, version=self._version)
        )
        state_load = versioned_rows.select(
            *(F.col(name).cast("long") for name in _STATE_COLUMNS)
        )
        self._loads.deliver(
            state_load, f"{self._version:08d}-{self._epoch:08d}-{self._n_groups}"
        )

    def _as_held(self, bookings: DataFrame, db: Database) -> DataFrame:
        """Convert bookings to state rows. A booking without a trip becomes its own trip, in a separate group."""
        trip_sizes = bookings.groupBy("trip_id").agg(
            F.count("trip_id").alias("size"), F.min("booking_id").alias("marked")
        )
        large_trips = materialize(
            trip_sizes.where(F.col("size") > self._bounded(MAX_TRIP_BOOKINGS))
        )
        providers = db[PROVIDERS.name].select(
            "provider_id", "services", *literal_columns(is_stored=True)
        )
        for lookup, key in ((providers, "provider_id"), (large_trips, "trip_id")):
            bookings = join_lookup(
                bookings, lookup, key, spread_by="booking_id", how="left"
            )

        trip_key = F.coalesce("trip_id", "booking_id")
        marker_booking_id = F.col("marked")
        trip_group = 2 * self._group(trip_key) + F.isnull("trip_id").cast("int")
        # A missing provider may be added later, so trips that reference one are also excluded from the state.
        is_trip_excluded = marker_booking_id.isNotNull() | (
            F.isnotnull("provider_id") & F.isnull("is_stored")
        )
        return bookings.select(
            "booking_id",
            F.when(marker_booking_id != F.col("booking_id"), NOT_IN_STATE)
            .otherwise(trip_group)
            .alias("trip_group"),
            trip_key.alias("trip_id"),
            F.zeroifnull("provider_id").alias("provider_id"),
            F.when(is_trip_excluded, NOT_IN_STATE)
            .otherwise(provider_kinds_mask())
            .alias("sells"),
        )

    def _with_answers(self, stream: DataFrame) -> DataFrame:
        """Union the raw rows with the state's outcomes and a ``version`` row for each consumed state load."""
        state_loads = (
            self._loads.stream().where(F.col("epoch") == self._epoch).drop("epoch")
        )
        state_rows = state_loads.where(F.isnotnull("booking_id"))
        requests = (
            validate(stream, *DETAIL_TABLES)
            .where("faults = '' AND booking_id IS NOT NULL")
            .select(
                "seq", "booking_id", kind_mask(F.col("kind")).cast("long").alias("kind")
            )
        )
        keyed_requests, state_by_booking = (
            df.withColumn("group", self._group("booking_id"))
            for df in (requests, state_rows)
        )
        routed_requests = self._step(
            TripLookupProcessor,
            keyed_requests,
            state_by_booking,
            _build_bigint_ddl(*ROUTED_COLUMNS),
        )
        state_by_trip = state_rows.where(
            F.col("trip_group") != NOT_IN_STATE
        ).withColumnRenamed("trip_group", "group")
        outcomes = self._step(
            TripRequestProcessor, routed_requests, state_by_trip, _OUTCOME_SCHEMA
        )
        return union_all(
            [
                stream,
                outcomes,
                state_loads.where(F.isnull("booking_id")).select("version"),
            ]
        )

    def _step(
        self, processor_cls: type, requests: DataFrame, bookings: DataFrame, schema: str
    ) -> DataFrame:
        partitioned = (
            bookings.select("group", "version", *processor_cls.columns)
            .fillna(0)
            .repartition("group")
        )
        blocks = partitioned.mapInArrow(pack_groups, "`group` bigint, block binary")
        # Fill nulls, or pandas would convert the ID columns to floats.
        grouped = union_all([requests, blocks]).fillna(0).groupBy("group")
        return grouped.transformWithStateInPandas(
            processor_cls(self._epoch, self._max_rows), schema, "Append", "None"
        )

    def _load_batch(self, db: Database, batch: DataFrame) -> LoadResult:
        raw_rows = batch.where("outcome IS NULL AND version IS NULL").select(
            *DETAIL_FEED.columns
        )
        if not self._can_trust(batch):
            logger.warning(
                "The state of %r is stale. Until a restart, rows are judged against the tables",
                self._name,
            )
            self._notes.make(f"stale/{self._epoch}")
            settlement = settle_moves(db)
            return LoadResult(settlement).then(
                ingest_details(db.apply(settlement), raw_rows)
            )

        screened = materialize(_attach_outcomes(raw_rows, batch))
        resolved = screened.where(F.isnotnull("outcome"))
        unresolved = screened.where(F.isnull("outcome"))
        all_resolved = unresolved.isEmpty()
        if all_resolved and not self._is_due():
            pending_reassignments = append_pending_reassignments(
                resolved, self._warehouse.manifest().version
            )
            return build_append_load(
                ScreeningResult(DETAIL_FEED, resolved),
                DETAIL_TABLES,
                pending_reassignments,
            )

        settlement = settle_moves(db)
        screened_dfs = [resolved]
        if not all_resolved:
            screened_dfs.append(
                screen_details(
                    db.apply(settlement),
                    materialize(unresolved.select(*DETAIL_FEED.columns)),
                ).rows
            )
        return LoadResult(settlement).then(
            build_detail_load(ScreeningResult(DETAIL_FEED, union_all(screened_dfs)))
        )

    def _can_trust(self, batch: DataFrame) -> bool:
        """Return whether the state exactly matched the current bookings when it processed this batch."""
        version, n_overruns = batch.agg(
            F.max("version"), F.count_if(F.col("outcome") == OVERRUN)
        ).first()
        if version:
            self._notes.make(f"loaded/{self._epoch}")
        is_state_valid = self._notes.exists(
            f"loaded/{self._epoch}"
        ) and not self._notes.exists(f"stale/{self._epoch}")
        return (
            is_state_valid
            and not n_overruns
            and self._is_unchanged_since(version or self._last_commit())
        )

    def _is_unchanged_since(self, version: int) -> bool:
        changed_tables = self._warehouse.manifest().changed_since(
            self._warehouse.manifest(version)
        )
        return {BOOKINGS.name, PROVIDERS.name, PENDING_REASSIGNMENTS}.isdisjoint(
            changed_tables
        )

    def _has_lost_rows(self, version: int) -> bool:
        """Return whether a provider changed or a booking left its trip, either of which requires a full load."""
        removed = self._warehouse.removed_since(version)
        added = self._warehouse.added_since(version)
        removed_keys, added_keys = (
            delta[BOOKINGS.name].select("booking_id", "trip_id")
            for delta in (removed, added)
        )
        return not (
            removed[PROVIDERS.name].isEmpty()
            and removed_keys.exceptAll(added_keys).isEmpty()
        )

    def _last_commit(self) -> int:
        label = build_commit_label(self._name)
        return (
            self._warehouse.version_of(label)
            if label in self._warehouse.manifest().done
            else 0
        )

    def _group(self, key: Column | str) -> Column:
        return F.pmod(F.xxhash64(key), self._n_groups)

    def _bounded(self, n_bookings: int) -> int:
        """Cap ``n_bookings`` to leave room for requests within the per-group row limit."""
        return min(n_bookings, math.ceil(self._max_rows / 8))


def _attach_outcomes(raw_rows: DataFrame, batch: DataFrame) -> DataFrame:
    """Join outcomes to raw rows in the ``screen_details`` format, with a null ``outcome`` for unresolved rows."""
    outcomes = batch.where(F.isnotnull("outcome")).select(
        "seq", "outcome", *_REASSIGNMENT_COLUMNS
    )
    rejection_reason = first_true_name(
        {"invalid": F.col("faults") != "", "no_booking": F.isnull("booking_id")}
    )
    reassignment_columns = {
        name: F.when(is_accepted(), F.col(name)) for name in _REASSIGNMENT_COLUMNS
    }
    outcome_columns = {
        "outcome": F.coalesce(rejection_reason, "outcome"),
        "step": F.col("seq"),
        **reassignment_columns,
    }
    return (
        validate(raw_rows, *DETAIL_TABLES)
        .join(outcomes, "seq", "left")
        .withColumns(outcome_columns)
    )


def _build_bigint_ddl(*names: str) -> str:
    return ", ".join(f"`{name}` bigint" for name in names)
