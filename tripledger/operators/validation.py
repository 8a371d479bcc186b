"""Type conversion and column rule validation for raw feed rows, in a single pass with no shuffle.

The column expressions depend only on the schema and are expensive to build, so they are cached.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.conversion import (
    converted,
    feed_violations,
    needs_parsing,
    parse_field,
)
from tripledger.functions.logic import first_true_name, concat_true_names
from tripledger.schema import Feed, Field, Table, get_feed_for_table

NO_TARGET = "no_target"


@cache
def is_for(table: Table) -> Column:
    """Return a predicate that is true for feed rows targeting ``table``."""
    selector = get_feed_for_table(table).selector
    return F.col(selector) == table.tag if selector else F.lit(True)


def filter_by_target(rows: DataFrame, table: Table) -> DataFrame:
    """Return the feed rows that target ``table``."""
    return rows.where(is_for(table))


def validate(rows: DataFrame, *tables: Table) -> DataFrame:
    """Validate feed rows against the column rules of the given target tables.

    Adds the typed columns that ``value_of`` reads, ``target`` (null if the row targets none of
    the tables) and ``faults``: comma-separated ``rule:column`` entries, empty for a valid row.
    """
    typed_rows = rows.withColumns(
        {column: converted(field) for column, field in _typed_columns(tables).items()}
    )
    return typed_rows.withColumns(_validation_columns(tables))


def complete_validation(rows: DataFrame, *tables: Table) -> DataFrame:
    """Add the remaining ``validate`` columns to rows that already have ``faults``. Only valid rows are parsed."""
    is_valid = F.col("faults") == ""
    typed_values = {
        column: F.when(is_valid, parse_field(field))
        for column, field in _typed_columns(tables).items()
    }
    return rows.withColumns(
        {**typed_values, "target": _validation_columns(tables)["target"]}
    )


@cache
def value_of(field: Field) -> Column:
    """Return the typed value of ``field`` on a validated row, aliased to the field name."""
    return (
        F.col(_typed_column_name(field)) if needs_parsing(field) else converted(field)
    ).alias(field.name)


def to_table_rows(
    validated: DataFrame, table: Table, *extra_cols: Column | str
) -> DataFrame:
    """Project validated rows onto the schema of ``table``, followed by ``extra_cols``."""
    return validated.select(*map(value_of, table.fields), *extra_cols)


def valid_rows(rows: DataFrame, table: Table, *extra_cols: Column | str) -> DataFrame:
    """Return the typed feed rows for ``table`` that pass all column rules."""
    # A plain filter would be pushed down below the conversions, re-evaluating each of them for every rule.
    row_if_valid = F.when(
        F.col("faults") == "",
        F.array(F.struct(*map(value_of, table.fields), *extra_cols)),
    )
    return validate(filter_by_target(rows, table), table).select(F.inline(row_if_valid))


def quarantine_rows(rejected: DataFrame, feed: Feed, reason: Column) -> DataFrame:
    """Return rejected rows in their raw form, with their target, rejection reason and rule violations."""
    violations = F.array_remove(F.split("faults", ","), "")
    return rejected.select(
        *feed.columns, "target", reason.alias("reason"), violations.alias("violations")
    )


def coerce_rows(rows: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Convert the feed rows for ``table`` to their column types without enforcing any other rule.

    Returns a tuple of all typed rows and the raw rows that failed conversion. Malformed or
    overflowing values become null; ``failed`` lists those columns in alphabetical order.
    """
    parse_failures = {
        field.name: (F.col(field.source) != "") & F.isnull(_typed_column_name(field))
        for field in sorted(table.fields, key=lambda field: field.name)
        if needs_parsing(field)
    }
    flagged_rows = validate(filter_by_target(rows, table), table).withColumn(
        "failed", concat_true_names(parse_failures)
    )
    typed_rows = flagged_rows.select(
        "seq",
        *map(value_of, table.fields),
        F.nullif("failed", F.lit("")).alias("failed"),
    )
    return typed_rows, quarantine_rows(
        flagged_rows.where("failed <> ''"),
        get_feed_for_table(table),
        F.lit("not_convertible"),
    )


def _typed_column_name(field: Field) -> str | None:
    """Return the name of the intermediate column that lets a date or number be parsed only once, else None."""
    return f"typed_{field.source}" if needs_parsing(field) else None


def _typed_columns(tables: tuple[Table, ...]) -> dict[str, Field]:
    return {
        _typed_column_name(field): field
        for table in tables
        for field in table.fields
        if needs_parsing(field)
    }


@cache
def _validation_columns(tables: tuple[Table, ...]) -> dict[str, Column]:
    return {
        "target": first_true_name({table.name: is_for(table) for table in tables}),
        "faults": F.coalesce(
            *(F.when(is_for(table), _rule_violations(table)) for table in tables),
            F.lit(NO_TARGET),
        ),
    }


@cache
def _rule_violations(table: Table) -> Column:
    return concat_true_names(
        {
            f"{rule}:{field.name}": is_violated
            for field in table.fields
            for rule, is_violated in feed_violations(
                field, _typed_column_name(field)
            ).items()
        }
    )
