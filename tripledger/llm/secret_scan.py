"""Detect secrets by regex and by entropy, using only built-in DataFrame functions and no shuffle.

Regex patterns match secrets with a known format. Every other long run of key-like characters is a
*candidate*. It is assigned to the narrowest character class that contains it, and is reported if the
Shannon entropy of some window reaches that class's threshold and no allow-list match overlaps that window.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.arrays import bind, running_totals
from tripledger.llm.corpus import select_texts


@dataclass(frozen=True)
class SecretPattern:
    """A secret type, detected as the leftmost, non-overlapping matches of ``pattern``.

    A match is dropped if its ``value_group`` is shorter than ``min_value_length``.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_value_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and the entropy threshold, in bits per character, at which a window is considered random."""

    name: str
    alphabet: str
    min_entropy: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_value_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

WINDOW = 20
# Narrowest first. Each threshold is about two standard deviations below the entropy of WINDOW random characters.
# Letter-only classes use a stricter threshold, since long words have nearly as much entropy.
CHARACTER_CLASSES = (
    CharacterClass("hex", hexdigits, 3.0),
    CharacterClass("capitals", ascii_uppercase, 3.55),
    CharacterClass("letters", ascii_lowercase, 3.55),
    CharacterClass("upper", ascii_uppercase + digits, 3.45),
    CharacterClass("lower", ascii_lowercase + digits, 3.45),
    CharacterClass("base64", ascii_letters + digits + "+/_-", 3.7),
)
_LONG_WORD = r"[a-z]{20}|[A-Z]{20}"
_UNPRONOUNCEABLE = r"(?i:[b-df-hj-np-tv-z]{5})"
# High-entropy false positives. The first pattern exempts whole candidates made of words, numbers, names and paths:
# letters are never adjacent to digits, capitals only start words, and long words are pronounceable. The others
# match UUIDs, documentation placeholders and sequential characters, and exempt only the matched substring.
ALLOW_LIST = (
    rf"^(?!.*([A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z][a-z]?[A-Z]))(?!(?=.*({_LONG_WORD})).*{_UNPRONOUNCEABLE}).+",
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"(?i)example|placeholder|dummy",
    r"(?i)abcdefgh(ijklmnopqrstuvwxyz)?|12345678",
)
# Windows per block. A candidate is scanned block by block, stopping at the first with a high-entropy window.
_BLOCK_WINDOWS = 128


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    window: int = WINDOW,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, an array of (kind, start, end) in code points, end exclusive.

    A pattern span covers the whole match. An entropy span covers the whole candidate, and its kind is
    ``entropy_`` followed by the class name. The allow list never suppresses a pattern span. Spans are
    sorted by start, with ties in ``patterns`` order and entropy spans last. A null or empty text has no spans,
    and duplicate rows are all reported. Texts and candidates of any length are scanned in full, in linear time.
    """
    text = F.col("text")
    span_arrays = [
        *(_pattern_spans(text, pattern) for pattern in patterns),
        _entropy_spans(text, classes, allow_list, window),
    ]
    ranked = F.sort_array(
        F.concat(
            *(_tag_with_rank(spans, rank) for rank, spans in enumerate(span_arrays))
        )
    )
    return select_texts(docs, for_python=False).select(
        "doc_id", ranked["span"].alias("spans")
    )


def peak_entropy(value: Column, alphabet: Column, window: int = WINDOW) -> Column:
    """Return the maximum Shannon entropy, in bits, of any ``window`` consecutive characters over ``alphabet``.

    The entropy is log2(window) - mass / window, where mass is the sum of c log2(c) over the character
    counts c. Sliding the window changes two counts, so only two terms need updating. The window is initially
    filled with padding (symbol 0), and is scored only once no padding remains. A shorter value returns null.
    """
    mass_increments = F.lit(
        [_c_log_c(count + 1) - _c_log_c(count) for count in range(window)]
    )

    def min_mass(state: Column) -> Column:
        return F.when(state["counts"][0] == 0, F.least(state["lowest"], state["mass"]))

    def make_state(counts: Column, mass: Column, lowest: Column) -> Column:
        return F.struct(
            counts.alias("counts"), mass.alias("mass"), lowest.alias("lowest")
        )

    def scan(symbols: Column) -> Column:
        def slide_window(state: Column, index: Column) -> Column:
            entering = symbols[index]
            leaving = F.coalesce(F.get(symbols, index - window), F.lit(0))
            counts = state["counts"]
            delta = F.when(
                entering != leaving,
                mass_increments[counts[entering]]
                - mass_increments[counts[leaving] - 1],
            ).otherwise(0.0)
            new_counts = bind(
                _increment_at(counts, leaving, -1),
                lambda decremented: _increment_at(decremented, entering, 1),
            )
            return make_state(new_counts, state["mass"] + delta, min_mass(state))

        initial_counts = F.concat(
            F.array(F.lit(window)), F.array_repeat(F.lit(0), F.length(alphabet))
        )
        initial_state = make_state(
            initial_counts, F.lit(_c_log_c(window)), F.lit(None).cast("double")
        )
        return F.aggregate(
            F.transform(symbols, lambda _, index: index),
            initial_state,
            slide_window,
            min_mass,
        )

    symbols = F.transform(
        F.split(value, ""), lambda character: F.position(character, alphabet)
    )
    return math.log2(window) - bind(symbols, scan) / window


def _pattern_spans(text: Column, rule: SecretPattern) -> Column:
    def is_long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], rule.pattern, rule.value_group))
            >= rule.min_value_length
        )

    matches = F.filter(_find_matches(text, rule.pattern), is_long_enough)
    return F.transform(matches, lambda match: _span(F.lit(rule.kind), match))


def _entropy_spans(
    text: Column,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    window: int,
) -> Column:
    def evaluate_candidate(match: Column) -> Column:
        # Mask allow-listed text with newlines. Blocks never span a newline, so no window includes that text.
        masked = reduce(
            lambda value, pattern: F.regexp_replace(value, pattern, "\n"),
            allow_list,
            match["value"],
        )
        block_pattern = (
            f"(?=(.{{{window},{window + _BLOCK_WINDOWS - 1}}})).{{1,{_BLOCK_WINDOWS}}}"
        )

        def span_if_high_entropy(char_class: Column) -> Column:
            def has_high_entropy(block: Column) -> Column:
                has_enough_distinct_chars = (
                    F.log2(F.size(F.array_distinct(F.split(block, ""))))
                    >= char_class["min_entropy"]
                )
                return F.when(
                    has_enough_distinct_chars,
                    peak_entropy(block, char_class["alphabet"], window)
                    >= char_class["min_entropy"],
                )

            span = _span(F.concat(F.lit("entropy_"), char_class["name"]), match)
            return F.when(
                F.exists(
                    F.regexp_extract_all(masked, F.lit(block_pattern)), has_high_entropy
                ),
                span,
            )

        return bind(_narrowest_class(match["value"], classes), span_if_high_entropy)

    charset = _character_set("".join(char_class.alphabet for char_class in classes))
    return F.array_compact(
        F.transform(
            _find_matches(text, f"(?<!{charset}){charset}{{{window},}}"),
            evaluate_candidate,
        )
    )


def _narrowest_class(value: Column, classes: Sequence[CharacterClass]) -> Column:
    def to_struct(char_class: CharacterClass) -> Column:
        return F.struct(
            *(F.lit(field).alias(name) for name, field in vars(char_class).items())
        )

    return F.coalesce(
        *(
            F.when(
                value.rlike(f"^{_character_set(char_class.alphabet)}+$"),
                to_struct(char_class),
            )
            for char_class in classes
        )
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value`` and ``end`` offset, computed as a running total of match and gap lengths."""

    def with_end_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = F.when(F.size(values) > 0, running_totals(lengths)).otherwise(F.array())
        return F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(value.alias("value"), end.alias("end")),
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), with_end_offsets)


def _span(kind: Column, match: Column) -> Column:
    start = match["end"] - F.length(match["value"])
    return F.struct(kind.alias("kind"), start.alias("start"), match["end"].alias("end"))


def _tag_with_rank(spans: Column, rank: int) -> Column:
    return F.transform(
        spans,
        lambda span: F.struct(
            span["start"].alias("start"), F.lit(rank).alias("rank"), span.alias("span")
        ),
    )


def _increment_at(counts: Column, index: Column, amount: int) -> Column:
    suffix = F.slice(counts, index + 2, F.size(counts))
    return F.concat(F.slice(counts, 1, index), F.array(counts[index] + amount), suffix)


def _character_set(alphabet: str) -> str:
    """Build a regex character class for ``alphabet``. Ranges match much faster than long character lists."""
    code_points = set(map(ord, alphabet))
    range_starts = sorted(
        point for point in code_points if point - 1 not in code_points
    )
    range_ends = sorted(point for point in code_points if point + 1 not in code_points)
    ranges = (
        f"{re.escape(chr(first))}-{re.escape(chr(last))}"
        for first, last in zip(range_starts, range_ends, strict=True)
    )
    return f"[{''.join(ranges)}]"


def _c_log_c(count: int) -> float:
    return count * math.log2(count) if count else 0.0
