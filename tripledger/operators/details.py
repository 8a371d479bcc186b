"""A unified view of the three detail tables. Bookings have no kind column, so kinds come from their detail rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.frames import literal_columns, union_all
from tripledger.functions.services import KIND_BITS
from tripledger.schema import DETAIL_TABLES


def detail_rows(db: Database) -> DataFrame:
    """Union the detail tables using the detail feed's column names, adding ``kind`` and ``kind_bit``."""
    return union_all(
        db[table.name]
        .withColumnsRenamed({field.name: field.source for field in table.fields})
        .select("*", *literal_columns(kind=table.tag, kind_bit=KIND_BITS[table.tag]))
        for table in DETAIL_TABLES
    )


def booking_kinds(db: Database) -> DataFrame:
    """Return the ``kinds`` bitmask and ``n_detail_rows`` for each booking that has detail rows."""
    return (
        detail_rows(db)
        .where(F.isnotnull("booking_id"))
        .groupBy("booking_id")
        .agg(F.bit_or("kind_bit").alias("kinds"), F.count("*").alias("n_detail_rows"))
    )
