"""Fuzzy matching of address variants that refer to the same place.

Case, accents, spacing and punctuation are normalized first. A normalized spelling is a variant of
another if it differs by one typo (a letter deleted, inserted, substituted or transposed, never a
digit), or is the other plus a suffix such as a floor or directions. Neighbouring places can also
differ by one letter, so a variant must be rare relative to the spelling it matches.

To avoid pairwise comparison, spellings are matched on blocking keys (the ``form`` column): hashes
of the spelling with up to one letter deleted. Only the most frequent spelling per key is a match
candidate, and each variant links to a single spelling, so a typo that is close to two real places
cannot merge them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.frames import union_all
from tripledger.functions.text import normalize_text
from tripledger.operators.details import detail_rows
from tripledger.scaling.components import with_connected_component
from tripledger.scaling.salting import salted_join
from tripledger.settings import shuffle_partitions
from tripledger.sources.scratch import materialize

# Columns carried with each blocking key, ordered so that the max struct is the most frequent spelling.
_SPELLING_COLUMNS = ("n_rows", "n_chars", "spelling_id")


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for treating one spelling as a variant of another."""

    # A variant has at most stray_rows + stray_share * (row count of the matched spelling) rows.
    stray_rows: int = 2
    stray_share: float = 0.02
    # Minimum length for typo matching; in shorter spellings, one letter is too significant a change.
    min_slip_chars: int = 8
    # Minimum number of words for a prefix to identify a place once its suffix is removed.
    min_place_words: int = 3


DEFAULT_THRESHOLDS = MatchThresholds()


def match_address_variants(
    db: Database, thresholds: MatchThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per distinct address in the detail tables, mapped to its canonical place.

    ``place`` is the group's most frequent address and ``place_id`` is its hash. ``n_rows`` counts
    occurrences of this address, ``place_rows`` occurrences of the place, and ``n_variants`` the
    place's distinct addresses.
    """
    addresses = materialize(
        detail_rows(db)
        .select(F.explode(F.array("first_address", "second_address")).alias("address"))
        .dropna()
        .groupBy("address")
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "spelling",
            F.coalesce(F.nullif(normalize_text("address"), F.lit("")), "address"),
        )
    ).withColumn("spelling_id", F.xxhash64("spelling"))
    edges = _build_variant_edges(addresses, thresholds)
    members = materialize(
        with_connected_component(addresses.drop("spelling"), "spelling_id", edges)
    )
    places = members.groupBy("component").agg(
        F.max_by("address", F.struct("n_rows", -F.length("address"), "address")).alias(
            "place"
        ),
        F.sum("n_rows").alias("place_rows"),
        F.count("*").alias("n_variants"),
    )
    return salted_join(members, places, ["component"], spread_by=["address"]).select(
        "address",
        F.xxhash64("place").alias("place_id"),
        "place",
        "n_rows",
        "place_rows",
        "n_variants",
    )


def _build_variant_edges(
    addresses: DataFrame, thresholds: MatchThresholds
) -> DataFrame:
    """Return an edge from each variant ``a`` to its best-matching spelling ``b``."""
    spellings = (
        addresses.groupBy("spelling_id", "spelling").agg(
            F.sum("n_rows").alias("n_rows"), F.length("spelling").alias("n_chars")
        )
        # Repartition before exploding to one row per letter, which adaptive execution cannot anticipate.
        .repartition(shuffle_partitions(addresses.sparkSession), "spelling_id")
    )
    prefixes = _word_prefix_forms(spellings, thresholds.min_place_words)

    # Few spellings share a deletion key, so these window partitions stay small. Prefix keys can be
    # skewed, so each is looked up once, with null spelling columns, and the result is joined back.
    most_frequent = F.max(F.struct(*_SPELLING_COLUMNS)).over(Window.partitionBy("form"))
    matches = materialize(
        union_all(
            [
                _single_deletion_forms(spellings, thresholds.min_slip_chars),
                prefixes.select("form").distinct(),
            ]
        )
        .withColumn("usual", most_frequent)
        .where(~F.equal_null("spelling_id", "usual.spelling_id"))
    )
    typo_matches = matches.where(F.isnotnull("spelling_id"))
    prefix_matches = prefixes.join(
        matches.where(F.isnull("spelling_id")).select("form", "usual"), "form"
    )
    return (
        union_all([typo_matches, prefix_matches])
        .where(
            F.col("n_rows")
            <= thresholds.stray_rows + thresholds.stray_share * F.col("usual.n_rows")
        )
        .groupBy(F.col("spelling_id").alias("a"))
        .agg(F.max("usual")["spelling_id"].alias("b"))
    )


def _single_deletion_forms(spellings: DataFrame, min_typo_chars: int) -> DataFrame:
    """Return a blocking key (``form``) for each spelling and each of its single-letter deletions."""
    pos, n_chars = F.col("at"), F.col("n_chars")
    is_digit = F.substr("spelling", pos + 1, F.lit(1)).between("0", "9")
    shortened = F.concat(F.left("spelling", pos), F.substr("spelling", pos + 2))
    return (
        spellings.withColumn("at", F.explode(F.sequence(F.lit(0), n_chars)))
        .where((pos == n_chars) | ((n_chars >= min_typo_chars) & ~is_digit))
        .select(*_SPELLING_COLUMNS, F.xxhash64(shortened).alias("form"))
    )


def _word_prefix_forms(spellings: DataFrame, min_place_words: int) -> DataFrame:
    """Return a blocking key (``form``) for each proper prefix of at least ``min_place_words`` words."""
    prefix = F.array_join(F.slice("words", 1, "n_kept"), " ")
    return (
        spellings.withColumn("words", F.split("spelling", " "))
        .where(F.size("words") > min_place_words)
        .withColumn(
            "n_kept", F.explode(F.sequence(F.lit(min_place_words), F.size("words") - 1))
        )
        .select(*_SPELLING_COLUMNS, F.xxhash64(prefix).alias("form"))
    )
