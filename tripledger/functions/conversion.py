"""Parse raw feed text into typed values and validate them against column rules.

Spark's casts are lenient: they trim whitespace and accept '2023' as a date and '1e3' as a number.
Each conversion therefore validates the text format first. None depends on the session time
zone, and none raises an error in ANSI mode.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripledger.schema import Field

RULES = ("null_key", "malformed", "required", "width", "range", "list")

# Accepted formats: yyyy-MM-dd, the same with an optional HH:mm:ss, and plain decimal numbers.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"
_TEMPORAL_PATTERNS = {
    "date": _DATE_PATTERN,
    "timestamp_ntz": f"{_DATE_PATTERN}(?: {_TIME_PATTERN})?",
}


def needs_parsing(field: Field) -> bool:
    """Return whether the field is a date or number, which feeds deliver as text. IDs are already typed."""
    return field.type not in ("string", "bigint")


@cache
def converted(field: Field) -> Column:
    """Convert a field's feed column to its type. Empty, malformed or overflowing values become null."""
    raw = F.col(field.source)
    if field.type == "bigint":
        return raw
    if field.type == "string":
        return F.when(raw != "", raw)
    return F.when(_is_well_formed(field), parse_field(field))


def parse_id(text: Column) -> Column:
    """Parse a text ID, rounding it like any other number. Malformed or overflowing values become null."""
    return F.when(
        text.rlike(rf"\A{NUMBER_PATTERN}\z"),
        text.try_cast("decimal(19,0)").try_cast("bigint"),
    )


def parse_field(field: Field) -> Column:
    """Parse a date or number from a feed column that is already known to be well formed."""
    raw = F.col(field.source)
    if field.type == "int":
        # A direct cast would truncate; casting via decimal rounds half away from zero.
        return raw.try_cast(f"decimal({field.width},0)").cast("int")
    return raw.try_cast(field.type)


@cache
def feed_violations(field: Field, typed_column: str | None = None) -> dict[str, Column]:
    """Map each rule on ``field`` to a condition that is true when the feed value violates it.

    ``typed_column`` names a column that already holds the converted value. A malformed value violates
    no other rule, and a number that exceeds its width is not range-checked.
    """
    raw = F.col(field.source)
    value = F.col(typed_column) if typed_column else converted(field)
    is_missing = raw.isNull() if field.type == "bigint" else raw.isNull() | (raw == "")
    violations = _constraint_violations(field, value, is_missing)
    if field.type in _TEMPORAL_PATTERNS:
        violations["malformed"] = ~is_missing & value.isNull()
    elif needs_parsing(field):
        violations["malformed"] = ~is_missing & value.isNull() & ~_is_well_formed(field)
        violations["width"] = value.isNull() & _is_well_formed(field)
    return violations


def stored_violations(field: Field) -> dict[str, Column]:
    """Map each rule on ``field`` to a condition that is true when the stored value violates it."""
    value = F.col(field.name)
    violations = _constraint_violations(field, value, value.isNull())
    if field.type == "int":
        max_value = 10**field.width - 1
        violations["width"] = ~value.between(-max_value, max_value)
    return violations


def _constraint_violations(
    field: Field, value: Column, is_missing: Column
) -> dict[str, Column]:
    violations = {}
    if field.is_key:
        violations["null_key"] = is_missing
    if field.required:
        violations["required"] = is_missing
    if field.type == "string":
        violations["width"] = F.char_length(value) > field.width
    if field.maximum is not None:
        violations["range"] = ~value.between(field.minimum, field.maximum)
    elif field.minimum is not None:
        violations["range"] = value < field.minimum
    if field.allowed:
        violations["list"] = ~value.isin(*field.allowed)
    return violations


@cache
def _is_well_formed(field: Field) -> Column:
    return F.col(field.source).rlike(
        rf"\A{_TEMPORAL_PATTERNS.get(field.type, NUMBER_PATTERN)}\z"
    )
