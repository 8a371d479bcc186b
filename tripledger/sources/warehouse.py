"""A folder of Parquet tables with atomic multi-table commits.

A booking and its cashback live in different tables, and must be written exactly once, together.
Jobs therefore never overwrite data: Spark writes to new folders, and a small manifest then records
the folders that make up each table and the jobs that have completed::

    manifests/00000007.json    one per commit; the highest version is the current state
    tables/<table>/<id>/       immutable Parquet files, organized as described in ``layout``
    streams/<job>/             Structured Streaming checkpoints; <job>.n after the n-th teardown

Updates are copy-on-write: files containing the updated keys are rewritten and the old ones retired,
so reads are always plain scans. A job that fails before writing its manifest has no visible effect.
A warehouse supports a single writer and any number of concurrent readers.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import cache, partial
from os import PathLike
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.database import Changes, Database
from tripledger.frames import local_frame, union_all
from tripledger.scaling.keyed import join_on_key, prune_to_batch_keys
from tripledger.scaling.sieves import held_back, build_bloom_filter, sifted
from tripledger.scaling.sizes import has_tiny_sources, source_bytes
from tripledger.schema import BOOKINGS, TABLES
from tripledger.session import run_in_parallel
from tripledger.sources.control import compute_control_totals, observe_control_totals
from tripledger.sources.files import table_path
from tripledger.sources.folders import Folder
from tripledger.sources.layout import (
    YEAR_PARTITION_COLUMN,
    TableLayout,
    partition_for_write,
    make_union_safe,
    save,
    scan_buckets,
)
from tripledger.sources.manifest import Manifest, StoredTable
from tripledger.sources.scratch import materialize, packed_scratch, scratch_scope

logger = logging.getLogger(__name__)

# Tables below this size are rewritten in full when updated.
REWRITE_BYTES = 8 * 2**20
# Maximum rows per file, which roughly bounds the rewrite caused by updating one key in a larger table.
ROWS_PER_FILE = 2**22
# Rows whose source size exceeds this multiple of ``rewrite_bytes`` are range-partitioned by key on write.
_RANGE_FACTOR = 8
# Approximate maximum bucket size when the bucket count is chosen automatically.
BUCKET_BYTES = 32 * 2**20
# Without a shuffle, each task writes one file per bucket. Above this bucket count, those files would be too small.
MAX_UNSHUFFLED_BUCKETS = 128
# Once a table has this many folders, the smaller half is compacted into the next append.
MAX_PARTS = 32
# Name suffix of folders that are partitioned by year.
_BY_YEAR_SUFFIX = "-by-year"
_FILE_NAME_COLUMN = "_file_name"
# Label for teardown commits. It stays in the manifest until the final teardown commit clears all labels.
TEARDOWN_LABEL = "teardown"

JobChanges = TypeVar("JobChanges", bound=Changes)


class Snapshot(Database):
    """A database view that reads the ``stored`` tables with ``scan``. Folder paths must be fully qualified."""

    def __init__(
        self,
        spark: SparkSession,
        stored: Mapping[str, StoredTable],
        scan: Callable[[StoredTable], DataFrame],
    ):
        buckets = {
            name: table.layout.buckets
            for name, table in stored.items()
            if table.layout.buckets
        }
        super().__init__(spark, stored, lambda name: scan(stored[name]), buckets)
        self._stored, self._scan = stored, scan

    def apart_from(self, other: Snapshot) -> Snapshot:
        """Return a snapshot that excludes the folders from which ``other`` reads identical rows."""

        def exclude_shared_parts(name: str, table: StoredTable) -> StoredTable:
            other_table = other._stored.get(name)
            if other_table is None or (other_table.ddl, set(other_table.retired)) != (
                table.ddl,
                set(table.retired),
            ):
                return table
            return replace(
                table,
                parts=[part for part in table.parts if part not in other_table.parts],
            )

        return Snapshot(
            self.spark,
            {
                name: exclude_shared_parts(name, table)
                for name, table in self._stored.items()
            },
            self._scan,
        )


class Warehouse:
    """Reads the committed tables under ``root`` and commits changes to them.

    Bookings are partitioned by year unless ``by_year`` is disabled. Both layouts are always readable.

    Enable ``in_buckets`` when loads are large relative to the tables. A large keyed table is then hash-bucketed
    on its initial load, or when a change affects most of its files. Later loads can look up and update rows by
    key without shuffling the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | PathLike,
        *,
        rewrite_bytes: int = REWRITE_BYTES,
        file_rows: int = ROWS_PER_FILE,
        by_year: bool = True,
        in_buckets: bool = False,
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._rewrite_bytes = rewrite_bytes
        self._file_rows = file_rows
        self._by_year = by_year
        self._in_buckets = in_buckets
        self._last_seen = Manifest()

    def create_tables(self) -> Warehouse:
        """Create any of the eight tables that are missing, as empty tables with their declared schemas."""
        base = self._writable_manifest()
        missing_tables = {
            name: StoredTable(TABLES[name].ddl, []).emptied()
            for name in TABLES
            if name not in base.tables
        }
        if missing_tables:
            self._publish(base, base.tables | missing_tables)
        return self

    def adopt(self, data_folder: str) -> Warehouse:
        """Initialize an empty warehouse as a shallow clone of the eight tables in a data folder or another warehouse."""
        base = self._writable_manifest()
        if base.tables:
            raise FileExistsError(f"{self.folder.path} already holds a warehouse")
        source = Warehouse(self.spark, data_folder)
        tables = {
            name: StoredTable(TABLES[name].ddl, [table_path(source.folder.path, name)])
            for name in TABLES
        }
        tables |= {
            name: table.located_in(source.folder)
            for name, table in source.manifest().tables.items()
        }
        self._publish(base, {name: tables[name] for name in TABLES})
        return self

    def manifest(self, version: int | None = None) -> Manifest:
        """Return the manifest for ``version``, defaulting to the current version."""
        if version is None:
            self._last_seen = self.manifest(self._current_version())
            return self._last_seen
        if version == self._last_seen.version:
            return self._last_seen
        return Manifest.from_json(self.folder.read_text(_manifest_path(version)))

    def history(self) -> list[Manifest]:
        """Return all committed manifests, oldest first."""
        return [
            self.manifest(version) for version in range(1, self.manifest().version + 1)
        ]

    def snapshot(self, version: int | None = None) -> Database:
        """Return the tables as of ``version`` (default: current), isolated from later commits."""
        return self.read(self.manifest(version).tables)

    def snapshot_after(self, label: str) -> Database:
        """Return the tables as of the latest commit with this label."""
        return self.snapshot(self.version_of(label))

    def version_of(self, label: str) -> int:
        """Return the version of the latest commit with this label."""
        for version in range(self.manifest().version, 0, -1):
            if self.manifest(version).label == label:
                return version
        raise KeyError(f"no commit has the label {label!r}")

    def bookings_since(self, year: int) -> DataFrame:
        """Return the current bookings made in ``year`` or later, pruning the partitions of earlier years."""
        return self._scan(self.manifest().tables[BOOKINGS.name], from_year=year).where(
            F.year("booked_at") >= year
        )

    def added_since(self, version: int) -> Database:
        """Return each table's current rows that were not in ``version``. Files common to both are not read."""
        return self._surplus(self.manifest(), self.manifest(version))

    def removed_since(self, version: int) -> Database:
        """Return each table's rows as of ``version`` that have since been deleted or updated."""
        return self._surplus(self.manifest(version), self.manifest())

    def run(
        self,
        job: Callable[[Database], JobChanges],
        label: str | None = None,
        batch: int = 0,
    ) -> JobChanges | None:
        """Run ``job`` on the current tables, then commit and return its changes.

        Labelled jobs are idempotent per ``batch`` ID: if this batch or a later one is already
        committed, the job is skipped and None is returned.
        """
        base = self._writable_manifest()
        if label in base.done and batch <= base.done[label]:
            logger.info("Skipping %r, batch %d: it is already committed", label, batch)
            return None
        with packed_scratch():
            changes = job(self.read(base.tables))
        self.commit(base, self.stage(changes, base), label, batch)
        return changes

    def stage(self, changes: Changes, base: Manifest) -> dict[str, StoredTable]:
        """Write the data files for ``changes``. They are not visible to readers until committed."""
        staged = run_in_parallel(
            self.spark,
            lambda name: self._stage_table(name, changes.of(name), base),
            changes.tables,
        )
        return dict(zip(changes.tables, staged, strict=True))

    def commit(
        self,
        base: Manifest,
        staged: dict[str, StoredTable],
        label: str | None = None,
        batch: int = 0,
    ) -> None:
        """Publish staged tables as the current version. Fails if another writer has committed since ``base``."""
        self._publish(base, base.tables | staged, label, batch)

    def read(self, tables: Mapping[str, StoredTable]) -> Database:
        """Return a database view of committed or staged tables."""
        return Snapshot(
            self.spark,
            {name: table.located_in(self.folder) for name, table in tables.items()},
            self._scan,
        )

    def compact(self, names: Iterable[str], layout: TableLayout | None = None) -> None:
        """Rewrite each table, including any adopted external files, into a single folder in the warehouse.

        A new ``layout`` also applies to all later writes to these tables.
        """
        base = self._writable_manifest()
        names = list(names)
        for name in names if layout else ():
            if (layout.buckets and not _get_key_columns(name)) or (
                layout.trip_bands and name != BOOKINGS.name
            ):
                raise ValueError(f"{name} cannot have {layout}")

        def rewrite_table(name: str) -> StoredTable:
            table = base.tables[name]
            return self._append(
                name,
                replace(table.emptied(), layout=layout or table.layout),
                self._scan(table),
            )

        self.commit(
            base,
            dict(
                zip(
                    names,
                    run_in_parallel(self.spark, rewrite_table, names),
                    strict=True,
                )
            ),
        )

    def truncate(self, name: str, label: str | None = None) -> None:
        """Remove all rows from a table, preserving its schema."""
        base = self.manifest()
        self._publish(base, base.tables | {name: base.tables[name].emptied()}, label)

    def drop(self, name: str, label: str | None = None) -> None:
        """Drop a table. Its files are retained for readers of earlier versions."""
        base = self.manifest()
        self._publish(
            base,
            {
                table_name: table
                for table_name, table in base.tables.items()
                if table_name != name
            },
            label,
        )

    def clear(self) -> None:
        """Reset the warehouse: drop all tables and discard completed-job records and streaming progress."""
        base = self.manifest()
        if base.tables or base.done:
            self._write_manifest(
                base,
                Manifest(
                    base.version + 1, TEARDOWN_LABEL, generation=base.generation + 1
                ),
            )

    def stream_checkpoint(self, job: str) -> str:
        """Return the checkpoint location of a streaming job. The location changes after ``clear``."""
        generation = self.manifest().generation
        return self.folder.locate(
            f"streams/{job}.{generation}" if generation else f"streams/{job}"
        )

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the current version, for cleanup by a retention policy."""
        referenced_paths = {
            path for table in self.manifest().tables.values() for path in table.parts
        }
        table_paths = (f"tables/{name}" for name in self.folder.names("tables"))
        part_paths = (
            f"{table_dir}/{part}"
            for table_dir in table_paths
            for part in self.folder.names(table_dir)
        )
        job_by_checkpoint = {
            self.folder.locate(f"streams/{name}"): name.split(".")[0]
            for name in self.folder.names("streams")
        }
        stale_checkpoints = [
            path
            for path, job in job_by_checkpoint.items()
            if path != self.stream_checkpoint(job)
        ]
        return [
            self.folder.locate(path)
            for path in part_paths
            if path not in referenced_paths
        ] + stale_checkpoints

    def _writable_manifest(self) -> Manifest:
        manifest = self.manifest()
        if TEARDOWN_LABEL in manifest.done:
            raise ValueError(
                f"the teardown of {self.folder.path} is unfinished; run it again first"
            )
        return manifest

    def _scan(
        self,
        table: StoredTable,
        *,
        from_year: int | None = None,
        with_file: bool = False,
    ) -> DataFrame:
        """Read a table, optionally with a file name column. Filtering on that column lets Spark skip other files."""
        scans, unpartitioned_paths = [], []
        for path in map(self.folder.locate, table.parts):
            if table.layout.buckets:
                scan = scan_buckets(self.spark, path, table.ddl, table.layout.buckets)
                scans.append(make_union_safe(scan) if len(table.parts) > 1 else scan)
            elif path.endswith(_BY_YEAR_SUFFIX):
                partitioned_df = self.spark.read.schema(
                    f"{table.ddl}, {YEAR_PARTITION_COLUMN} int"
                ).parquet(path)
                scans.append(
                    (
                        partitioned_df.where(F.col(YEAR_PARTITION_COLUMN) >= from_year)
                        if from_year
                        else partitioned_df
                    ).drop(YEAR_PARTITION_COLUMN)
                )
            else:
                unpartitioned_paths.append(path)
        if unpartitioned_paths:
            scans.append(
                self.spark.read.schema(table.ddl).parquet(*unpartitioned_paths)
            )
        if not scans:
            return local_frame(
                self.spark,
                [],
                f"{table.ddl}, {_FILE_NAME_COLUMN} string" if with_file else table.ddl,
            )
        if not with_file and not table.retired:
            return union_all(scans)
        with_file_df = union_all(
            scan.withColumn(_FILE_NAME_COLUMN, F.col("_metadata.file_name"))
            for scan in scans
        )
        active_df = with_file_df.where(~F.col(_FILE_NAME_COLUMN).isin(table.retired))
        return active_df if with_file else active_df.drop(_FILE_NAME_COLUMN)

    def _surplus(self, own: Manifest, other: Manifest) -> Database:
        def scan_unshared_files(
            table: StoredTable, other_table: StoredTable
        ) -> list[DataFrame]:
            shared = replace(
                table, parts=[part for part in table.parts if part in other_table.parts]
            )
            unshared = replace(
                table,
                parts=[part for part in table.parts if part not in other_table.parts],
            )
            scans = [self._scan(unshared)] if unshared.parts else []
            if files := sorted(set(other_table.retired) - set(table.retired)):
                scans.append(self._rows_of_files(shared, files))
            return scans

        def diff_table(name: str) -> DataFrame:
            table = own.tables[name]
            other_table = other.tables.get(name, table.emptied())
            rows = union_all(
                scan_unshared_files(table, other_table) or [self._scan(table.emptied())]
            )
            return (
                rows.exceptAll(union_all(other_scans))
                if (other_scans := scan_unshared_files(other_table, table))
                else rows
            )

        return Database(self.spark, own.tables, diff_table)

    def _rows_of_files(self, table: StoredTable, files: list[str]) -> DataFrame:
        with_file_df = self._scan(table if files else table.emptied(), with_file=True)
        return with_file_df.where(F.col(_FILE_NAME_COLUMN).isin(files)).drop(
            _FILE_NAME_COLUMN
        )

    def _stage_table(self, name: str, changes: Changes, base: Manifest) -> StoredTable:
        """Stage changes with the smallest write possible: an append, a rewrite of affected files, or a full rewrite."""
        table = base.tables.get(name)
        modes = {change.mode for change in changes}
        key = next((change.key for change in changes if change.key), ())
        if table and not table.parts and self._takes_buckets(name, table):
            table = self._emptied_for(
                table, max(source_bytes(change.rows) for change in changes)
            )
        if table and modes == {"append"}:
            return self._append(name, table, changes.applied_to(None))
        if (
            table
            and "replace" not in modes
            and sum(map(self.folder.size, table.parts)) > self._rewrite_bytes
        ):
            with scratch_scope(self.spark), packed_scratch():
                return self._rewrite_touched(name, table, changes, key)
        rows = (
            _changed(name, table, self._scan(table), changes)
            if table
            else changes.applied_to(None)
        )
        ddl = ", ".join(f"{column} {data_type}" for column, data_type in rows.dtypes)
        return self._append(
            name, replace(table or StoredTable(ddl, []), ddl=ddl).emptied(), rows, key
        )

    def _rewrite_touched(
        self, name: str, table: StoredTable, changes: Changes, key: Sequence[str]
    ) -> StoredTable:
        changed_keys = union_all(
            change.rows.select(*key) for change in changes if change.key
        )
        stored_keys = self._scan(table, with_file=True).select(*key, _FILE_NAME_COLUMN)
        candidate_keys = prune_to_batch_keys(stored_keys, changed_keys, key)
        can_use_bloom_filter = tuple(key) == _get_key_columns(name)

        @cache
        def get_bloom_filter() -> DataFrame:
            return materialize(
                build_bloom_filter(
                    changed_keys.to(stored_keys.select(*key).schema), *key
                )
            )

        def apply_and_write(
            target: StoredTable, rows: DataFrame, *, is_bucketed: bool = False
        ) -> StoredTable:
            """Apply the changes and write. Unless ``rows`` are already bucketed, shuffle only those that may change."""
            if (
                is_bucketed
                or not can_use_bloom_filter
                or not 0 < target.layout.buckets <= MAX_UNSHUFFLED_BUCKETS
            ):
                return self._append(
                    name, target, _changed(name, target, rows, changes), key
                )
            updated_df = _changed(
                name, target, sifted(rows, get_bloom_filter(), *key), changes
            )
            return self._append(
                name,
                target,
                held_back(rows, get_bloom_filter(), *key).unionByName(updated_df),
                key,
                in_place=True,
            )

        if table.layout.buckets:
            changed_keys = changed_keys.repartition(table.layout.buckets, *key)
        elif (
            can_use_bloom_filter
            and candidate_keys is stored_keys
            and not has_tiny_sources(changed_keys)
        ):
            candidate_keys = sifted(stored_keys, get_bloom_filter(), *key)
        affected_files_df = (
            join_on_key(candidate_keys, changed_keys, key, "left_semi")
            .select(_FILE_NAME_COLUMN)
            .distinct()
        )
        affected_files = [row[_FILE_NAME_COLUMN] for row in affected_files_df.collect()]
        if not affected_files and all(change.mode == "update" for change in changes):
            return table
        if self._takes_buckets(name, table) and 2 * len(affected_files) > self._n_files(
            table
        ):
            bucketed_table = self._emptied_for(
                table, sum(map(self.folder.size, table.parts))
            )
            return apply_and_write(
                bucketed_table,
                self._scan(table),
                is_bucketed=bool(table.layout.buckets),
            )
        old_rows = self._rows_of_files(table, affected_files)
        totals = table.totals and table.totals - compute_control_totals(name, old_rows)
        remaining_table = self._without_spent_parts(
            replace(table, retired=[*table.retired, *affected_files], totals=totals)
        )
        return apply_and_write(remaining_table, old_rows)

    def _takes_buckets(self, name: str, table: StoredTable) -> bool:
        return (
            self._in_buckets
            and bool(_get_key_columns(name))
            and not table.layout.trip_bands
        )

    def _n_files(self, table: StoredTable) -> int:
        return len(self._scan(table).inputFiles()) - len(table.retired)

    def _emptied_for(self, table: StoredTable, n_bytes: int) -> StoredTable:
        """Return an empty copy of the table, bucketed for ``n_bytes`` (at least one bucket per core) unless small."""
        if table.layout.buckets or n_bytes <= self._rewrite_bytes:
            return table.emptied()
        n_buckets = self.spark.sparkContext.defaultParallelism
        while n_buckets * BUCKET_BYTES < n_bytes:
            n_buckets *= 2
        return replace(table.emptied(), layout=TableLayout(buckets=n_buckets))

    def _without_spent_parts(self, table: StoredTable) -> StoredTable:
        """Remove references to folders whose files are all retired."""
        parts = []
        referenced_files = set()
        retired_files = set(table.retired)
        for part in table.parts:
            files = {
                path.rpartition("/")[2]
                for path in self._scan(StoredTable(table.ddl, [part])).inputFiles()
            }
            if not files <= retired_files:
                parts = [*parts, part]
                referenced_files = referenced_files | files
        return replace(
            table, parts=parts, retired=sorted(retired_files & referenced_files)
        )

    def _append(
        self,
        name: str,
        table: StoredTable,
        rows: DataFrame,
        key: Sequence[str] = (),
        *,
        in_place: bool = False,
    ) -> StoredTable:
        """Write ``rows`` to a new folder and return the updated table. ``in_place`` skips the shuffle before writing."""
        if name in TABLES and rows.dtypes != [
            (column.name, column.type) for column in TABLES[name].fields
        ]:
            raise ValueError(
                f"{name} is declared as ({TABLES[name].ddl}), not as {rows.schema.simpleString()}"
            )
        parts = table.parts
        totals = table.totals if name in TABLES else None
        key = key or _get_key_columns(name)
        if len(parts) >= MAX_PARTS:
            parts_by_size = sorted(parts, key=self.folder.size, reverse=True)
            parts = parts_by_size[: MAX_PARTS // 2]
            small_parts_df = self._scan(
                replace(table, parts=parts_by_size[MAX_PARTS // 2 :])
            )
            rows = small_parts_df.unionByName(rows)
            totals = totals and totals - compute_control_totals(name, small_parts_df)
            in_place = False

        by_year = name == BOOKINGS.name and self._by_year and not table.layout.buckets
        path = f"tables/{name}/{uuid.uuid4().hex}{_BY_YEAR_SUFFIX if by_year else ''}"
        is_large = (
            bool(key) and source_bytes(rows) > _RANGE_FACTOR * self._rewrite_bytes
        )
        if not in_place:
            rows = partition_for_write(
                rows, key, table.layout, by_year=by_year, is_large=is_large
            )
        write = partial(
            save,
            path=self.folder.locate(path),
            key=key,
            layout=table.layout,
            file_rows=self._file_rows,
        )
        if totals:
            totals += observe_control_totals(name, rows, write)
        else:
            write(rows)
        return replace(table, parts=[*parts, path], totals=totals)

    def _publish(
        self,
        base: Manifest,
        tables: dict[str, StoredTable],
        label: str | None = None,
        batch: int = 0,
    ) -> None:
        committed_batches = base.done | ({label: batch} if label else {})
        self._write_manifest(
            base,
            Manifest(
                base.version + 1, label, committed_batches, tables, base.generation
            ),
        )

    def _write_manifest(self, base: Manifest, manifest: Manifest) -> None:
        self.folder.create_text(_manifest_path(manifest.version), manifest.to_json())
        self._last_seen = manifest
        changed_tables = ", ".join(manifest.changed_since(base))
        logger.info(
            "Committed version %d of %s: %s",
            manifest.version,
            self.folder.path,
            changed_tables,
        )

    def _current_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = self._last_seen.version, 1
        while step:
            if self.folder.exists(_manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _changed(
    name: str, target: StoredTable, rows: DataFrame, changes: Changes
) -> DataFrame:
    """Apply ``changes`` to ``rows``. For a bucketed target, co-partition both first so no row is shuffled twice."""
    if n_buckets := target.layout.buckets:
        # Spark skips this shuffle when the input is already bucketed the same way.
        rows = rows.repartition(n_buckets, *_get_key_columns(name))
        changes = changes.hashed(n_buckets, _get_key_columns(name))
    return changes.applied_to(rows)


def _get_key_columns(name: str) -> tuple[str, ...]:
    return (TABLES[name].key,) if name in TABLES and TABLES[name].key else ()


def _manifest_path(version: int) -> str:
    return f"manifests/{version:08d}.json"
