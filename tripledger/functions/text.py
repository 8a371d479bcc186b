"""Normalization of free text for matching."""

from __future__ import annotations

import unicodedata
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps accented lowercase Latin letters to their ASCII base letter.
_ACCENT_FOLDING_MAP = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and unicodedata.normalize("NFD", letter)[0].isascii()
}


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, strip accents and separate words with single spaces. Hyphens are preserved."""
    folded = F.translate(
        F.lower(text),
        "".join(_ACCENT_FOLDING_MAP),
        "".join(_ACCENT_FOLDING_MAP.values()),
    )
    unaccented = _lower_if_ascii(text).otherwise(
        F.regexp_replace(folded, r"\p{InCombiningDiacriticalMarks}", "")
    )
    return F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{M}\p{N}-]+", " "))


def normalize_email(email: Column | str) -> Column:
    """Trim an email address and lowercase its ASCII letters. Other letters keep their case."""
    return F.trim(
        _lower_if_ascii(email).otherwise(
            F.translate(email, ascii_uppercase, ascii_lowercase)
        )
    )


def _lower_if_ascii(text: Column | str) -> Column:
    """Start a ``when`` chain with a fast path: most text is ASCII and can skip the much slower ``translate``."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
