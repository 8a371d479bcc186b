"""Read-only data-quality reports that show which incoming rows violate which rules.

Unlike a load, a check reports a violation regardless of any other problems with the row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.frames import literal_columns, stack_rows, union_all
from tripledger.functions.conversion import RULES, converted, feed_violations
from tripledger.functions.logic import any_of, first_true_name
from tripledger.operators.lookups import (
    found,
    look_up,
    look_up_owner,
    get_lookup_tables,
)
from tripledger.operators.validation import is_for, filter_by_target, validate
from tripledger.scaling.joins import hybrid_skew_join
from tripledger.scaling.sizes import for_reuse
from tripledger.scaling.skew import aggregate_for_skew_join
from tripledger.schema import (
    CLIENTS,
    INSERT_FEEDS,
    PLANS,
    TABLES,
    TRIPS,
    Feed,
    Field,
    Table,
)
from tripledger.session import run_in_parallel

# Any subset of the insert feeds, keyed by feed name.
Feeds = Mapping[str, DataFrame]


def check_required(feeds: Feeds) -> DataFrame:
    """Return one row per missing required value. ``was_empty`` distinguishes empty strings from nulls."""
    return _find_cell_violations(
        feeds, "required", "was_empty", lambda field: F.isnotnull(field.source)
    )


def check_domains(feeds: Feeds) -> DataFrame:
    """Return one row per tier name or service code that is not an allowed value."""
    return _find_cell_violations(
        feeds, "list", "raw_value", lambda field: F.col(field.source)
    )


def check_ranges(feeds: Feeds) -> DataFrame:
    """Return one row per number that is out of range after rounding to its column's scale."""
    return _find_cell_violations(
        feeds,
        "range",
        "rounded_value",
        lambda field: converted(field).cast("decimal(8,2)"),
    )


def check_widths(feeds: Feeds) -> DataFrame:
    """Return one row per string that is too long or number that overflows its column."""
    return _find_cell_violations(
        feeds, "width", "n_chars", lambda field: F.char_length(field.source)
    )


def check_primary_keys(db: Database, feeds: Feeds) -> DataFrame:
    """Return rows with a null key, and valid rows that duplicate the key of a stored or earlier valid row."""
    batches = {
        table: filter_by_target(rows, table)
        for feed, rows in _get_provided_feeds(feeds)
        for table in feed.targets
        if table.key
    }
    return union_all(
        run_in_parallel(
            db.spark,
            lambda table: _find_key_conflicts(db, batches[table], table),
            batches,
        )
    )


def check_foreign_keys(db: Database, feeds: Feeds) -> DataFrame:
    """Return one row per incoming foreign key that is missing from the stored parent table. Nulls pass."""
    findings = []
    for feed, rows in _get_provided_feeds(feeds):
        lookup_db = get_lookup_tables(db, rows)
        # The three detail tables declare the same foreign key, so they share one lookup.
        for field in dict.fromkeys(
            field for table in feed.targets for field in table.foreign_keys
        ):
            parent = TABLES[field.parent]
            target = first_true_name(
                {
                    table.name: is_for(table)
                    for table in feed.targets
                    if field in table.fields
                }
            )
            keys = rows.select(
                target.alias("table_name"), "seq", converted(field).alias(parent.key)
            ).dropna()
            orphaned_keys = look_up(keys, lookup_db, parent).where(~found(parent))
            missing_value = F.col(parent.key).cast("string").alias("missing_value")
            findings.append(
                orphaned_keys.select(
                    "table_name",
                    "seq",
                    *literal_columns(column_name=field.name),
                    missing_value,
                )
            )
    return union_all(findings)


def check_booking_owner(db: Database, booking_rows: DataFrame) -> DataFrame:
    """Return incoming bookings that cannot earn cashback, with the first missing parent (trip, client or plan)."""
    reason = first_true_name(
        {f"no_{parent.tag}": ~found(parent) for parent in (TRIPS, CLIENTS, PLANS)}
    )
    return (
        look_up_owner(booking_rows, get_lookup_tables(db, booking_rows))
        .where(~found(PLANS))
        .select("seq", "booking_id", "trip_id", "client_id", reason.alias("reason"))
    )


def quality_scorecard(feeds: Feeds) -> DataFrame:
    """Count the rows that violate each rule type, by received date and target table."""
    validated = union_all(
        validate(rows, *feed.targets).select("received_at", "target", "faults")
        for feed, rows in _get_provided_feeds(feeds)
    )
    faults = F.col("faults")
    return validated.groupBy(
        F.col("received_at").cast("date").alias("received_on"),
        F.coalesce("target", F.lit("none")).alias("table_name"),
    ).agg(
        F.count("*").alias("n_rows"),
        *(F.count_if(faults.contains(f"{rule}:")).alias(f"n_{rule}") for rule in RULES),
        F.count_if(faults == "").alias("n_valid"),
    )


def _get_provided_feeds(feeds: Feeds) -> list[tuple[Feed, DataFrame]]:
    return [(feed, feeds[feed.name]) for feed in INSERT_FEEDS if feed.name in feeds]


def _find_cell_violations(
    feeds: Feeds, rule: str, detail_name: str, detail_fn: Callable[[Field], Column]
) -> DataFrame:
    """Return one row per cell that violates ``rule``, scanning each feed once and unpivoting only violating rows."""
    findings = []
    for feed, rows in _get_provided_feeds(feeds):
        cells = [
            (
                is_for(table) & feed_violations(field)[rule],
                F.lit(table.name),
                F.lit(field.name),
                detail_fn(field),
            )
            for table in feed.targets
            for field in table.fields
            if rule in feed_violations(field)
        ]
        if cells:
            invalid_rows = rows.where(
                any_of(is_violation for is_violation, *_ in cells)
            )
            unpivoted = invalid_rows.select(
                "seq",
                stack_rows(
                    ["broken", "table_name", "column_name", detail_name], *cells
                ),
            )
            findings.append(unpivoted.where("broken"))
    if not findings:
        raise ValueError(f"none of the given feeds has a {rule} rule")
    return union_all(findings).select("table_name", "seq", "column_name", detail_name)


def _find_key_conflicts(db: Database, rows: DataFrame, table: Table) -> DataFrame:
    key = table.key
    valid_seq = F.when(F.col("faults") == "", F.col("seq")).alias("valid_seq")
    incoming_keys = for_reuse(
        validate(rows, table).select("seq", converted(table[key]).alias(key), valid_seq)
    )
    key_stats = aggregate_for_skew_join(
        incoming_keys,
        [key],
        F.min("valid_seq").alias("first_seq"),
        F.count("valid_seq").alias("n"),
    )
    reason = first_true_name(
        {
            "null_key": F.isnull(key),
            "stored": F.isnotnull("valid_seq") & found(table),
            "repeated": F.col("valid_seq") > F.col("first_seq"),
        }
    )
    return (
        look_up(
            hybrid_skew_join(incoming_keys, key_stats.where("n > 1"), key, "left"),
            get_lookup_tables(db, rows),
            table,
        )
        .where(reason.isNotNull())
        .select(
            *literal_columns(table_name=table.name),
            "seq",
            F.col(key).cast("string").alias("key_value"),
            reason.alias("reason"),
            F.when(reason == "repeated", F.col("first_seq")).alias("first_seq"),
        )
    )
