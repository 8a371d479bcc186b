"""Read and write tables as Parquet, JSON Lines or CSV. Reads always use the declared schema."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tripledger.database import Database
from tripledger.schema import FEEDS, TABLES, Feed, Table
from tripledger.session import run_in_parallel
from tripledger.sources.folders import Folder
from tripledger.sources.scratch import COMPRESSED_PARQUET_OPTIONS

_TIME_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
# RFC 4180 CSV: embedded quotes are doubled, and backslash is not an escape character.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "parquet": {},
    "json": _TIME_FORMAT,
    # Multiline CSV files are not splittable, so cap each file at a size suitable for one task.
    "csv": _CSV_OPTIONS | _TIME_FORMAT | {"maxRecordsPerFile": "500000"},
}
# Gzip files are not splittable either. Readers infer the codec from the file extension and need no option.
COMPRESSED_TEXT_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "500000",
}
_COMPRESSION_OPTIONS = {
    "parquet": COMPRESSED_PARQUET_OPTIONS,
    "json": COMPRESSED_TEXT_OPTIONS,
    "csv": COMPRESSED_TEXT_OPTIONS,
}
_READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    # An unquoted empty field is null and a quoted one is an empty string. Spark distinguishes them only
    # if nullValue is non-empty, so use a random sentinel that will not occur in the data.
    "csv": _CSV_OPTIONS
    | {"mode": "FAILFAST", "multiLine": "true", "nullValue": uuid.uuid4().hex},
}
FORMATS = tuple(_READ_OPTIONS)


def load_table(
    spark: SparkSession, table: Table | Feed, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table or feed. The read fails on any record that does not match the schema."""
    return create_reader(spark, file_format).schema(table.ddl).load(path)


def create_reader(spark: SparkSession, file_format: str) -> DataFrameReader:
    """Create a reader configured for files written by ``save_table``."""
    return spark.read.options(**_READ_OPTIONS[file_format]).format(file_format)


def save_table(
    df: DataFrame, path: str, file_format: str = "parquet", *, compressed: bool = False
) -> None:
    """Write ``df`` to a new directory. All values round-trip through ``load_table``, ``compressed`` or not."""
    options = _WRITE_OPTIONS[file_format] | (
        _COMPRESSION_OPTIONS[file_format] if compressed else {}
    )
    df.write.options(**options).format(file_format).save(path)


def table_path(folder: str, name: str, file_format: str = "parquet") -> str:
    """Return the path of a table's or feed's file or subdirectory within a data directory."""
    return f"{folder}/{name}.{file_format}"


def open_folder(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> Database:
    """Open a data directory as a ``Database``. Only the tables and feeds that a job uses need to exist."""
    definitions = TABLES | FEEDS

    def open_table(name: str) -> DataFrame:
        return load_table(
            spark, definitions[name], table_path(folder, name, file_format), file_format
        )

    return Database(spark, definitions, open_table)


def load_delivered_feeds(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Load the feeds present in a data directory, keyed by name."""
    db = open_folder(spark, folder, file_format)
    data_dir = Folder(spark, folder)
    return {
        name: db[name]
        for name in FEEDS
        if data_dir.exists(table_path(data_dir.path, name, file_format))
    }


def export_tables(
    db: Database, folder: str, file_format: str = "parquet", *, compressed: bool = False
) -> None:
    """Export the eight tables to a data directory. If ``compressed``, use gzip for text and Zstandard for Parquet."""

    def export_table(name: str) -> None:
        save_table(
            db[name],
            table_path(folder, name, file_format),
            file_format,
            compressed=compressed,
        )

    run_in_parallel(db.spark, export_table, TABLES)
