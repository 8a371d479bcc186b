"""Bloom filters that keep unmatched rows out of a shuffle join when the other side has too many keys to broadcast.

The filter (the ``sieve`` parameter) is stored as a table of 64-bit words, and its size is bounded regardless of the
number of keys. It allows false positives, so the join itself is still required for an exact result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of words (rows) in a filter. The false positive rate is about 2% with 4 million keys
# and 25% with 24 million.
BLOOM_FILTER_WORDS = 2**20


def build_bloom_filter(
    rows: DataFrame, key: str, n_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Build a Bloom filter over the values of ``key``, including null. Probe keys must have the same data type."""
    word_index, mask = _hash_to_word_and_mask(key, n_words)
    return rows.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )


def sifted(
    rows: DataFrame, sieve: DataFrame, key: str, n_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return the rows whose key might be in the Bloom filter, including false positives, without a shuffle."""
    return rows.join(F.broadcast(sieve), _might_contain(key, n_words), "left_semi")


def held_back(
    rows: DataFrame, sieve: DataFrame, key: str, n_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return the rows whose key is definitely not in the Bloom filter, the complement of ``sifted``."""
    return rows.join(F.broadcast(sieve), _might_contain(key, n_words), "left_anti")


def _might_contain(key: str, n_words: int) -> Column:
    word_index, mask = _hash_to_word_and_mask(key, n_words)
    return (word_index == F.col("sieve_word")) & (
        F.col("sieve_bits").bitwiseAND(mask) == mask
    )


def _hash_to_word_and_mask(key: str, n_words: int) -> tuple[Column, Column]:
    """Hash a key to a word index and a two-bit mask. ``shiftleft`` uses only the low six bits of the shift amount."""
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("long")
    first_bit, second_bit = (
        F.call_function("shiftleft", one, F.shiftrightunsigned(key_hash, n).cast("int"))
        for n in (40, 52)
    )
    return F.pmod(key_hash, n_words), first_bit.bitwiseOR(second_bit)
