"""Data-quality checks on the feeds and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripledger.database import Changes
from tripledger.operators import audits, checks, validation
from tripledger.queries.workspace import create_empty_warehouse, open_database
from tripledger.schema import BOOKING_FEED, BOOKINGS, quarantine_table_name


def coerce_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the booking feed's strings to their column types and quarantine a raw copy of rows that fail.

    No rows are dropped. A date or number that cannot be parsed or overflows becomes null, and ``failed``
    lists those columns. Ranges, primary keys and foreign keys are not checked.
    """
    typed_df, failed_df = validation.coerce_rows(
        open_database(spark, data_dir)["booking_feed"], BOOKINGS
    )
    create_empty_warehouse(spark).run(
        lambda _: Changes().append(quarantine_table_name(BOOKING_FEED), failed_df)
    )
    return typed_df


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null or empty values in the required columns of incoming rows.

    Returns one row per missing value, with its target table and column. ``was_empty`` distinguishes an
    empty field from a null one.
    """
    return checks.check_required(open_database(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming tier names and service codes that are not among the allowed values.

    Returns one row per invalid plan or provider, with the raw value. Values must match
    exactly.
    """
    return checks.check_domains(open_database(spark, data_dir)).select(
        "seq", "table_name", "column_name", "raw_value"
    )


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming fees, rates, wallet balances, prices and head counts that are out of range.

    Returns one row per invalid value. Values are rounded to the column's scale before being checked and reported.
    """
    return checks.check_ranges(open_database(spark, data_dir))


def check_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming values that exceed their column's length or precision.

    Returns one row per string that is too long or number that overflows, with the length of the raw value.
    """
    return checks.check_widths(open_database(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming rows with a null or duplicate primary key.

    The ``reason`` is 'null_key', 'stored' or 'repeated'. For 'repeated', ``first_seq`` identifies the
    key's first occurrence. Rows that fail other checks can never be loaded, so they are excluded from
    duplicate detection.
    """
    db = open_database(spark, data_dir)
    return checks.check_primary_keys(db, feeds=db)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming rows whose foreign key has no match in the stored parent table.

    Returns one row per orphaned value. Parent rows that are still in a feed do not count as matches, so
    the result also shows which rows depend on them.
    """
    db = open_database(spark, data_dir)
    return checks.check_foreign_keys(db, feeds=db)


def check_booking_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming bookings that cannot be resolved to a wallet and a cashback rate.

    The ``reason`` identifies the first lookup that failed: 'no_trip', 'no_client' or
    'no_plan'.
    """
    db = open_database(spark, data_dir)
    return checks.check_booking_owner(db, db["booking_feed"])


def check_provider_capability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored detail rows for a service kind that their provider does not offer.

    Later reassignments and corrections can invalidate rows that were valid at load time. Rows are counted
    per kind and booking, with the ``reason`` 'no_booking', 'no_provider' or 'not_capable'.
    """
    return audits.check_provider_capability(open_database(spark, data_dir))


def audit_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each declared constraint of the eight tables.

    Use this on tables that were adopted or restored without load-time validation. Returns one row per
    constraint, with a count of 0 if there are no violations.
    """
    return audits.audit_tables(open_database(spark, data_dir))


def feed_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise incoming rows per day and table by violation type.

    Use this to detect a decline in upstream data quality. A row may count under several violation
    types; ``n_valid`` counts the rows with no violations.
    """
    return checks.quality_scorecard(open_database(spark, data_dir))
