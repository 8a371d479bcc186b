"""Import and export tables using data files and insert scripts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripledger.operators.profile import profile_columns
from tripledger.plans import imports
from tripledger.queries.workspace import create_empty_warehouse, open_database
from tripledger.session import run_in_parallel
from tripledger.sources.files import FORMATS, export_tables, open_folder, table_path
from tripledger.sources.scratch import new_scratch_path
from tripledger.sources.scripts import parse_scripts

SCRIPT_LINES_SCHEMA = "line_id bigint, script_id bigint, line string"


def load_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "bookings",
    file_format: str = "parquet",
) -> DataFrame:
    """Read one table or feed using its declared schema."""
    return open_database(spark, data_dir, file_format)[table]


def load_table_files(
    spark: SparkSession, data_dir: str, formats: Sequence[str] = FORMATS
) -> DataFrame:
    """Export the eight tables in each format, read them back, and profile every column of each copy.

    The profile counts rows, nulls, distinct values and characters. Matching metrics across formats show that
    the round trip is lossless. The files are compressed because plain text is many times larger than the source.
    """
    source_db = open_database(spark, data_dir)
    export_dir = new_scratch_path(spark, "export")
    run_in_parallel(
        spark,
        lambda file_format: export_tables(
            source_db, export_dir, file_format, compressed=True
        ),
        formats,
    )
    copies = {
        file_format: open_folder(spark, export_dir, file_format)
        for file_format in formats
    }
    return profile_columns(copies).withColumnRenamed("copy", "file_format")


def run_insert_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scripts in the ``insert_scripts`` table against an empty warehouse and show each statement's effect.

    A statement sees only the rows accepted before it. It is 'unreadable' unless it is an insert that matches
    one of the eight tables. Accepted statements show their first value and text length. Bookings also show
    the resulting wallet balance, and detail rows the resulting provider.
    """
    statements = parse_scripts(
        spark.read.schema(SCRIPT_LINES_SCHEMA).parquet(
            table_path(data_dir, "insert_scripts")
        )
    )
    load_result = imports.apply_scripts(
        create_empty_warehouse(spark), statements, f"scripts {data_dir}"
    )
    return imports.statement_effects(statements, load_result).drop("n_changed")
