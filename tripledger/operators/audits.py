"""Data-quality reports on the stored tables, covering rows that bypassed load validation."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.frames import literal_columns, stack_rows, union_all
from tripledger.functions.conversion import stored_violations
from tripledger.functions.logic import first_true_name
from tripledger.operators.details import detail_rows
from tripledger.operators.lookups import FullTableLookup, found, look_up
from tripledger.schema import BOOKINGS, PROVIDERS, TABLES, Table

_FINDING_COLUMNS = ("column_name", "rule", "n_violations")


def audit_tables(db: Database) -> DataFrame:
    """Return one row per declared rule of the eight tables, with the number of stored rows that violate it.

    In addition to the column rules, the report includes 'foreign_key' and 'unique'. The latter counts
    the rows beyond the first for each key. All counts are zero for a valid database.
    """
    return union_all(
        findings.select(*literal_columns(table_name=table.name), *_FINDING_COLUMNS)
        for table in TABLES.values()
        for findings in _audit_table(db, table)
    )


def check_provider_capability(db: Database) -> DataFrame:
    """Count the stored detail rows that their booking's provider cannot supply, by kind and booking.

    Providers with unknown services pass the check.
    """
    reason = first_true_name(
        {
            "no_booking": ~found(BOOKINGS),
            "no_provider": ~found(PROVIDERS),
            "not_capable": ~F.contains("services", "kind"),
        }
    )
    detail_counts = (
        detail_rows(db).groupBy("kind", "booking_id").agg(F.count("*").alias("n_rows"))
    )
    counts_with_provider = look_up(detail_counts, db, BOOKINGS, "provider_id")
    return (
        look_up(
            counts_with_provider,
            FullTableLookup(db, db[BOOKINGS.name]),
            PROVIDERS,
            "services",
        )
        .select(
            "kind",
            "booking_id",
            reason.alias("reason"),
            "provider_id",
            "services",
            "n_rows",
        )
        .where(F.isnotnull("reason"))
    )


def _audit_table(db: Database, table: Table) -> Iterator[DataFrame]:
    """Yield a table's violation counts, using one scan for all column rules and one per key column."""
    rows = db[table.name]
    violations = {
        (field.name, rule): condition
        for field in table.fields
        for rule, condition in stored_violations(field).items()
    }
    if violations:
        counts = rows.agg(
            *(
                F.count_if(violations[column, rule]).alias(f"{column}_{rule}")
                for column, rule in violations
            )
        )
        findings = (
            (F.lit(column), F.lit(rule), f"{column}_{rule}")
            for column, rule in violations
        )
        yield counts.select(stack_rows(_FINDING_COLUMNS, *findings))

    for field in table.foreign_keys:
        # Aggregate before joining, so that a hot key contributes only one row to the join.
        key_counts = rows.groupBy(field.name).agg(F.count(field.name).alias("n_rows"))
        orphaned_keys = key_counts.join(db[field.parent], field.name, "left_anti")
        n_violations = F.zeroifnull(F.sum("n_rows")).alias("n_violations")
        yield orphaned_keys.agg(
            n_violations, *literal_columns(column_name=field.name, rule="foreign_key")
        )

    if table.key:
        n_duplicates = F.count(table.key) - F.count_distinct(table.key)
        yield rows.agg(
            n_duplicates.alias("n_violations"),
            *literal_columns(column_name=table.key, rule="unique"),
        )
