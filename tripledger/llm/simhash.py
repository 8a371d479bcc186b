"""Near-duplicate detection by SimHash fingerprints and pigeonring filtering.

Arrange the m segments of a fingerprint in a ring. If two fingerprints differ in at most t bits, there
is a start from which every chain of l consecutive segments differs in at most l * t / m bits (Qin
and Xiao, "Pigeonring: a principle for faster thresholded similarity search", VLDB 2018).

With m = 2t + 1 those thresholds are 0, 0, 1, 1, 2 and so on. The first two segments of the chain are
thus equal, as is one of the next two, and these three segments form the bucket key. Within a bucket
the longer chains prune candidate pairs before the full Hamming distance check.

Fingerprints are deduplicated first. A bucket that is still oversized is split again, without losing matches,
on the bits in which its members vary. Each bucket emits a spanning forest rather than all matching pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.frames import union_all
from tripledger.llm.corpus import (
    DOCUMENT_KEY,
    apply_dedup_decisions,
    make_text_udf,
    select_texts,
)
from tripledger.llm.kernels.fingerprints import bucket_links, fingerprints, split_bits
from tripledger.llm.kernels.text import SMALL_SLICE_BYTES
from tripledger.scaling.components import with_connected_component
from tripledger.scaling.salting import salted_join, with_group_totals
from tripledger.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET = 256

_BUCKET_COLUMNS = ("start", "mask", "key")


@dataclass(frozen=True)
class SegmentRing:
    """Pigeonring segments, chains and thresholds for matching fingerprints within ``max_distance`` bits."""

    max_distance: int

    @property
    def rotations(self) -> list[list[int]]:
        """The bit masks of all segments in ring order, for each start position."""
        segments = split_bits(2**64 - 1, 2 * self.max_distance + 1)
        return [segments[start:] + segments[:start] for start in range(len(segments))]

    @property
    def chains(self) -> np.ndarray:
        """The cumulative bit masks of chains of increasing length, for each start position."""
        return np.array(
            [list(accumulate(segments)) for segments in self.rotations], np.uint64
        )

    @property
    def budgets(self) -> list[int]:
        """The maximum Hamming distance allowed for each chain length shorter than the full ring."""
        n_segments = len(self.rotations)
        return [
            length * self.max_distance // n_segments for length in range(1, n_segments)
        ]

    @property
    def key_masks(self) -> list[tuple[int, int]]:
        """The (start, mask) bucket keys. A pair with a viable chain from a start is equal under one of its masks."""
        prefixes = (
            (start, (segments * 4)[:4]) for start, segments in enumerate(self.rotations)
        )
        return sorted(
            {
                (start, prefix[0] | prefix[1] | third)
                for start, prefix in prefixes
                for third in prefix[2:]
            }
        )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a non-null text, as a signed long.

    ASCII letters are lowercased, and words are split on ASCII whitespace. Every shingle contributes its XXH64 hash,
    including repeats. A text shorter than ``shingle_words`` is a single shingle, and one without words returns zero.
    """
    return make_text_udf(
        partial(fingerprints, shingle_words=shingle_words), "long", SMALL_SLICE_BYTES
    )(text)


def link_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints, with the same connectivity as all matching pairs.

    ``max_bucket`` affects only the execution plan: larger buckets are split without losing any match.
    """
    ring = SegmentRing(max_distance)
    keys = (
        F.struct(F.lit(start).alias("start"), _mask_literal(mask).alias("mask"))
        for start, mask in ring.key_masks
    )
    entries = distinct_fingerprints.select("fingerprint", F.inline(F.array(*keys)))
    buckets = []
    must_split = (F.col("size") > max_bucket) & (F.bit_count("varying") > max_distance)
    while True:
        candidates = materialize(_with_bucket_stats(entries).where("size > 1"))
        final_entries = candidates.where(~must_split)
        buckets.append(
            final_entries.groupBy(*_BUCKET_COLUMNS).agg(
                F.collect_list("fingerprint").alias("members")
            )
        )
        if candidates.where(must_split).isEmpty():
            break
        entries = _split_oversized_buckets(candidates.where(must_split), max_distance)
    find_edges = partial(
        bucket_links,
        chains=ring.chains,
        budgets=ring.budgets,
        max_distance=max_distance,
    )
    return (
        union_all(buckets)
        .select("start", "members")
        .mapInArrow(find_edges, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns one row per document: the ``DOCUMENT_KEY`` columns, ``n_rows``, ``fingerprint``, ``component_id`` (the
    group's smallest id), ``group_size`` and ``kept``, which is true for one document with that id. Texts
    without words have fingerprint zero and are matched like any other. Duplicate rows are reported once, but
    all count toward ``group_size``. ``component_id`` is null only if every id in the group is null. Every shingle
    of a long text is hashed, which takes about thirty times the text's size in memory.
    """
    doc_fingerprints = materialize(
        select_texts(docs)
        .select(
            *DOCUMENT_KEY, simhash(F.col("text"), shingle_words).alias("fingerprint")
        )
        .groupBy(*DOCUMENT_KEY, "fingerprint")
        .agg(F.count("*").alias("n_rows"))
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.select("fingerprint").distinct()
    )
    components = with_connected_component(
        distinct_fingerprints,
        "fingerprint",
        link_fingerprints(distinct_fingerprints, max_distance, max_bucket),
    )
    sort_key = F.struct(F.isnull("doc_id").alias("has_no_id"), *DOCUMENT_KEY)
    groups = with_group_totals(
        materialize(
            salted_join(
                doc_fingerprints, components, ["fingerprint"], spread_by=DOCUMENT_KEY
            )
        ),
        ["component"],
        spread_by=DOCUMENT_KEY,
        first=(F.min, sort_key),
        group_size=(F.sum, "n_rows"),
    )
    component_id = F.col("first.doc_id").alias("component_id")
    is_kept = (sort_key == F.col("first")).alias("kept")
    return groups.select(
        *DOCUMENT_KEY, "n_rows", "fingerprint", component_id, "group_size", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row of ``docs`` per near-duplicate group, preserving all columns."""
    return apply_dedup_decisions(
        docs, near_duplicates(docs, shingle_words, max_distance)
    )


def _with_bucket_stats(entries: DataFrame) -> DataFrame:
    """Add each entry's bucket ``key``, the bucket's ``size``, and a mask of the bits ``varying`` within it."""
    stats = with_group_totals(
        entries.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask"))),
        _BUCKET_COLUMNS,
        spread_by=["fingerprint"],
        size=(F.sum, F.lit(1)),
        in_any=(F.bit_or, "fingerprint"),
        in_all=(F.bit_and, "fingerprint"),
    )
    return stats.select(
        *_BUCKET_COLUMNS,
        "fingerprint",
        "size",
        F.col("in_any").bitwiseXOR(F.col("in_all")).alias("varying"),
    )


def _split_oversized_buckets(oversized: DataFrame, max_distance: int) -> DataFrame:
    """Assign entries to sub-buckets. Matches agree on one of ``max_distance`` + 1 segments of the varying bits."""
    varying = F.col("varying")
    n_segments = max_distance + 1
    varying_bits = F.filter(
        F.array(*(_mask_literal(1 << position) for position in range(64))),
        lambda bit: varying.bitwiseAND(bit) != 0,
    )

    def build_sub_bucket_mask(segment: int) -> Column:
        segment_bits = F.filter(
            varying_bits, lambda _, index: index % n_segments == segment
        )
        return F.aggregate(
            segment_bits, F.bitwise_not(varying), lambda mask, bit: mask.bitwiseOR(bit)
        )

    masks = (
        oversized.select("varying")
        .distinct()
        .withColumn("masks", F.array(*map(build_sub_bucket_mask, range(n_segments))))
    )
    entries = salted_join(oversized, masks, ["varying"], spread_by=["fingerprint"])
    return entries.select(
        "fingerprint", "start", F.explode("masks").alias("mask")
    ).distinct()


def _mask_literal(mask: int) -> Column:
    return F.lit(mask - 2**64 * (mask >> 63)).cast("long")
