"""Sets of service kinds encoded as bitmasks, so that unions and membership tests are integer operations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripledger.functions.logic import sum_of
from tripledger.schema import KINDS

KIND_BITS = {kind: 1 << position for position, kind in enumerate(KINDS)}
ALL_KINDS_MASK = sum(KIND_BITS.values())


def letters_to_mask(letters: str) -> int:
    """Encode a literal service code such as 'HT' as a bitmask."""
    return sum(KIND_BITS[letter] for letter in letters)


def kind_mask(letters: Column) -> Column:
    """Encode a column of service kind letters as a bitmask. Null maps to 0."""
    return sum_of(
        F.when(letters.contains(kind), bit).otherwise(0)
        for kind, bit in KIND_BITS.items()
    )


def kind_letters(mask: Column) -> Column:
    """Decode a bitmask into letters in canonical order. 0 and null map to an empty string."""
    return F.concat_ws(
        "", *(F.when(masks_overlap(mask, bit), kind) for kind, bit in KIND_BITS.items())
    )


def masks_overlap(mask: Column, other_mask: Column | int) -> Column:
    """Return whether two bitmasks share a service kind."""
    return mask.bitwiseAND(other_mask) != 0
