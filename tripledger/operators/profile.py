"""Column statistics for verifying that tables were copied without data loss."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.frames import literal_columns, local_frame, stack_rows, union_all
from tripledger.functions.money import to_cents
from tripledger.functions.times import timestamp_ntz_literal
from tripledger.schema import TABLES, Field, Table

# Every column of every table. Unpivoted cells use an index into this list instead of table and column names.
_COLUMNS = [(table, field) for table in TABLES.values() for field in table.fields]


def profile_columns(databases: Mapping[str, Database]) -> DataFrame:
    """Return row, null, exact distinct and character counts per ``copy``, table and column.

    All columns go through a single aggregation, so every file is parsed once. Numbers are grouped into
    64-bit bitmaps, so that adjacent ids, days or cents share one shuffle row.
    """
    unpivot_exprs = {table: _unpivot_cells(table) for table in TABLES.values()}
    cells = union_all(
        db[table.name].select(*literal_columns(copy_no=copy_no), unpivot_exprs[table])
        for copy_no, db in enumerate(databases.values())
        for table in TABLES.values()
    )
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("number").bitwiseAND(63).cast("int")
    )
    n_cells = F.col("n_cells")
    is_null = F.isnull("block") & F.isnull("text")
    stats = (
        cells.groupBy(
            "copy_no", "column_no", F.shiftright("number", 6).alias("block"), "text"
        )
        .agg(F.count("*").alias("n_cells"), F.bit_or(bitmask).alias("seen"))
        .groupBy("copy_no", "column_no")
        .agg(
            F.sum(n_cells).alias("n_rows"),
            F.sum(F.when(is_null, n_cells)).alias("n_null"),
            (F.count("text") + F.zeroifnull(F.sum(F.bit_count("seen")))).alias(
                "n_distinct"
            ),
            F.sum(F.char_length("text") * n_cells).alias("n_chars"),
        )
    )
    column_metadata = local_frame(
        cells.sparkSession,
        (
            (
                copy_no,
                column_no,
                copy_name,
                table.name,
                field.name,
                field.type == "string",
            )
            for copy_no, copy_name in enumerate(databases)
            for column_no, (table, field) in enumerate(_COLUMNS)
        ),
        "copy_no int, column_no int, copy string, table_name string, column_name string, is_text boolean",
    )
    # The statistics have at most one row per copy and declared column, so they are safe to broadcast.
    return column_metadata.join(
        F.broadcast(stats), ["copy_no", "column_no"], "left"
    ).select(
        "copy",
        "table_name",
        "column_name",
        *(
            F.zeroifnull(name).alias(name)
            for name in ("n_rows", "n_null", "n_distinct")
        ),
        F.when(F.col("is_text"), F.zeroifnull("n_chars")).alias("n_chars"),
    )


def _unpivot_cells(table: Table) -> Column:
    """Unpivot a row into one row per ``column_no``, with the value in either ``number`` or ``text``."""
    null_number = F.lit(None).cast("bigint")
    null_text = F.lit(None).cast("string")
    cells = []
    for field in table.fields:
        value = (
            (null_number, field.name)
            if field.type == "string"
            else (_as_number(field).cast("bigint"), null_text)
        )
        cells.append((F.lit(_COLUMNS.index((table, field))), *value))
    return stack_rows(["column_no", "number", "text"], *cells)


def _as_number(field: Field) -> Column:
    """Encode a field as an integer, so that two encodings are equal if and only if the values are."""
    if field.type == "date":
        return F.unix_date(field.name)
    if field.type == "timestamp_ntz":
        return F.timestamp_diff(
            "MICROSECOND", timestamp_ntz_literal(date(1970, 1, 1)), field.name
        )
    if field.type.startswith("decimal"):
        return to_cents(F.col(field.name))
    return F.col(field.name)
