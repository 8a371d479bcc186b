"""An immutable collection of named tables, and the changesets that produce the next version of it."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripledger.frames import local_frame, union_all
from tripledger.scaling.keyed import update_by_key, upsert_by_key
from tripledger.schema import PROVIDERS, TABLES

# Spark plans each call as an outer join, so an unknown provider returns null.
_SERVICES_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION services_of(wanted BIGINT) RETURNS STRING
RETURN SELECT max(services) FROM providers WHERE provider_id = wanted
"""


@dataclass(frozen=True)
class TableChange:
    """A single append, update, upsert or replace operation on one table."""

    table: str
    mode: Literal["append", "update", "upsert", "replace"]
    rows: DataFrame
    key: tuple[str, ...] = ()

    def applied_to(self, target_df: DataFrame | None) -> DataFrame:
        """Return the table with this change applied. ``target_df`` is None if the table does not exist yet."""
        if self.mode == "update":
            if target_df is None:
                raise KeyError(f"cannot update the missing table {self.table}")
            return update_by_key(target_df, self.rows, self.key)
        if target_df is None or self.mode == "replace":
            return self.rows
        if self.mode == "upsert":
            return upsert_by_key(target_df, self.rows, self.key)
        return target_df.unionByName(self.rows)


class Changes:
    """An ordered, immutable changeset. Builder methods return a new instance with the change added."""

    def __init__(self, changes: Iterable[TableChange] = ()):
        self._changes = tuple(changes)

    def __iter__(self) -> Iterator[TableChange]:
        return iter(self._changes)

    def __add__(self, other: Iterable[TableChange]) -> Changes:
        return Changes((*self, *other))

    @classmethod
    def replacing(cls, tables: Mapping[str, DataFrame]) -> Changes:
        """Build a changeset that overwrites each of ``tables``."""
        return cls(TableChange(name, "replace", df) for name, df in tables.items())

    @property
    def tables(self) -> list[str]:
        """The distinct names of the affected tables."""
        return list(dict.fromkeys(change.table for change in self))

    def of(self, table: str) -> Changes:
        """Return only the changes to ``table``."""
        return Changes(change for change in self if change.table == table)

    def hashed(self, n_buckets: int, key: Sequence[str]) -> Changes:
        """Repartition each change's rows to match a table bucketed by ``key``."""
        return Changes(
            replace(change, rows=change.rows.repartition(n_buckets, *key))
            for change in self
        )

    def applied_to(self, target_df: DataFrame | None) -> DataFrame:
        """Apply the changes to ``target_df`` in order. They must all target that table."""
        for change in self:
            target_df = change.applied_to(target_df)
        return target_df

    def append(self, table: str, rows: DataFrame) -> Changes:
        """Append rows. If the table has a key, their keys must not already exist."""
        return self + [TableChange(table, "append", rows)]

    def update(self, table: str, updates_df: DataFrame) -> Changes:
        """Update existing rows. ``updates_df`` contains the key and the columns to set."""
        return self + [TableChange(table, "update", updates_df, (TABLES[table].key,))]

    def upsert(self, table: str, rows: DataFrame, key: Sequence[str]) -> Changes:
        """Insert full rows, replacing any existing rows with the same key."""
        return self + [TableChange(table, "upsert", rows, tuple(key))]

    def replace(self, table: str, rows: DataFrame) -> Changes:
        """Overwrite the table with ``rows``."""
        return self + [TableChange(table, "replace", rows)]


class Database(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames. Tables load lazily, so a job lists only the files it reads.

    ``buckets`` maps each table that is bucketed by its key to its partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_names: Iterable[str],
        open_table: Callable[[str], DataFrame],
        buckets: Mapping[str, int] | None = None,
    ):
        self.spark = spark
        self._buckets = buckets or {}
        self._tables: dict[str, DataFrame | None] = dict.fromkeys(table_names)
        self._open_table = open_table

    @classmethod
    def empty(cls, spark: SparkSession) -> Database:
        """Create a database of the eight tables with their declared schemas and no rows."""
        return cls(spark, TABLES, lambda name: local_frame(spark, [], TABLES[name].ddl))

    def __getitem__(self, name: str) -> DataFrame:
        if self._tables[name] is None:
            self._tables[name] = self._open_table(name)
        return self._tables[name]

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def or_empty(self, name: str, schema: str | StructType) -> DataFrame:
        """Return the table, or an empty DataFrame with ``schema`` if no job has created it yet."""
        return self[name] if name in self else local_frame(self.spark, [], schema)

    def create_views(self) -> None:
        """Register each table as a temp view, along with the SQL function ``services_of(provider_id)``."""
        for name, df in self.items():
            df.createOrReplaceTempView(name)
        if PROVIDERS.name in self:
            self.spark.sql(_SERVICES_FUNCTION_SQL)

    def with_tables(self, tables: Mapping[str, DataFrame]) -> Database:
        """Return a new database with ``tables`` added or replaced."""
        buckets = (
            ChainMap(tables._buckets, self._buckets)
            if isinstance(tables, Database)
            else self._buckets
        )
        return Database(
            self.spark, [*self, *tables], ChainMap(tables, self).__getitem__, buckets
        )

    def with_rows(self, name: str, rows: DataFrame) -> Database:
        """Return a new database with ``rows`` appended to one table. A union preserves partitioning that both sides share."""
        return self.with_tables(
            {
                name: union_all(
                    [self[name], self.hashed_like(name, rows, TABLES[name].key)]
                )
            }
        )

    def hashed_like(self, name: str, rows: DataFrame, partition_col: str) -> DataFrame:
        """Repartition ``rows`` by ``partition_col`` to match the table's buckets. No-op if it is not bucketed."""
        return (
            rows.repartition(self._buckets[name], partition_col)
            if name in self._buckets
            else rows
        )

    def apply(self, changes: Changes) -> Database:
        """Return a new database with ``changes`` applied lazily. Nothing is computed or written."""
        return self.with_tables(
            {
                name: changes.of(name).applied_to(self.get(name))
                for name in changes.tables
            }
        )
