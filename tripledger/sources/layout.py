"""Physical layout of Parquet files, optimized for data skipping.

* Files are range-partitioned and sorted by key, with small pages. A pushed-down key filter then uses
  Parquet's page index to read one page per key, regardless of table size.
* Bookings also get a Bloom filter on ``trip_id``, and can be clustered into ``trip_id`` ranges (*bands*).
* A *bucketed* table is already partitioned for a join on its key, so a large load does not shuffle it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.scaling.ranges import range_partition_id
from tripledger.sources.scratch import COMPRESSED_PARQUET_OPTIONS

# A point lookup reads one page plus its row group's page index and Bloom filter, so keep pages and row groups small.
_LOOKUP_OPTIONS = {
    "parquet.page.row.count.limit": 2**10,
    "parquet.block.row.count.limit": 2**17,
    "parquet.bloom.filter.max.bytes": 2**17,
    "parquet.bloom.filter.adaptive.enabled": True,
}
# The partition column of the bookings table.
YEAR_PARTITION_COLUMN = "booked_year"


@dataclass(frozen=True)
class TableLayout:
    """The number of hash ``buckets`` on a table's key, or of ``trip_bands`` (``trip_id`` ranges in separate files).

    With n bands, a trip's bookings are confined to 1/n of the files, and a lookup by booking ID reads n pages.
    """

    buckets: int = 0
    trip_bands: int = 0

    def __post_init__(self):
        if min(self.buckets, self.trip_bands) != 0:
            raise ValueError(
                "a table has a positive number of buckets or of trip bands, but not of both"
            )


def partition_for_write(
    rows: DataFrame,
    key: Sequence[str],
    layout: TableLayout,
    *,
    by_year: bool,
    is_large: bool,
) -> DataFrame:
    """Partition and sort rows for ``save``. Small inputs skip range partitioning, which is not worth a shuffle."""
    if layout.buckets:
        return rows.repartition(layout.buckets, *key)
    if not key:
        return rows
    output_cols, sort_cols = rows.columns, list(key)
    if layout.trip_bands and is_large:
        rows = rows.withColumn(
            "band", range_partition_id(rows, "trip_id", layout.trip_bands)
        )
        sort_cols = ["band", *sort_cols]
    if by_year:
        rows = rows.withColumn(YEAR_PARTITION_COLUMN, F.year("booked_at"))
        output_cols = [*output_cols, YEAR_PARTITION_COLUMN]
        sort_cols = [YEAR_PARTITION_COLUMN, *sort_cols]
    return (
        (rows.repartitionByRange(*sort_cols) if is_large else rows)
        .sortWithinPartitions(*sort_cols)
        .select(*output_cols)
    )


def save(
    rows: DataFrame, path: str, key: Sequence[str], layout: TableLayout, file_rows: int
) -> None:
    """Write the output of ``partition_for_write`` to a new directory."""
    # The warehouse manifest records that a directory is complete, so no _SUCCESS marker is needed.
    writer = rows.write.format("parquet").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer = writer.options(maxRecordsPerFile=file_rows, **COMPRESSED_PARQUET_OPTIONS)
    if key:
        # Disable dictionary encoding for IDs: reading one page loads the whole dictionary, and IDs rarely repeat.
        id_encoding_options = {
            f"parquet.enable.dictionary#{name}": False
            for name in rows.columns
            if name.endswith("_id")
        }
        writer = writer.options(**id_encoding_options, **_LOOKUP_OPTIONS)
    if key and "trip_id" not in key and "trip_id" in rows.columns:
        writer = writer.option("parquet.bloom.filter.enabled#trip_id", True)
    if layout.buckets:
        with _temp_catalog_table(rows.sparkSession) as table_name:
            writer.bucketBy(layout.buckets, *key).sortBy(*key).saveAsTable(
                table_name, path=path
            )
    else:
        writer.partitionBy(*{YEAR_PARTITION_COLUMN}.intersection(rows.columns)).save(
            path
        )


def scan_buckets(spark: SparkSession, path: str, ddl: str, n_buckets: int) -> DataFrame:
    """Read a directory bucketed by its first column, exposing the bucket spec to Spark's planner."""
    key = ddl.split()[0]
    bucket_spec = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets} BUCKETS"
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({ddl}) USING parquet {bucket_spec} LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


def make_union_safe(bucketed_df: DataFrame) -> DataFrame:
    """Add an always-true filter so that a ``scan_buckets`` result can be safely unioned with other bucketed scans.

    Spark 4.1 plans a union of unfiltered scans as if it merged matching buckets, but only concatenates their
    partitions, which splits a key's rows across tasks. With a filter over each scan, the buckets are merged correctly.
    """
    return bucketed_df.where(F.hash(bucketed_df.columns[0]) >= -(2**31))


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. The table is external, so dropping it keeps the files.
    """
    table_name = f"tripledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
