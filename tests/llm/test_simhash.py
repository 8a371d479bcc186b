"""Tests for SimHash fingerprints against a reference implementation, and pigeonring clusters against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.comparison import assert_same_rows, records, sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    frame,
    generate_text,
    read_text_rows,
    split_words,
)
from tripledger.frames import local_frame
from tripledger.llm import queries
from tripledger.llm.kernels.fingerprints import filter_within_budgets
from tripledger.llm.simhash import (
    SegmentRing,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicates,
)


def reference_simhash(text):
    words = split_words(text, lower=True)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def cluster_by_hamming_distance(fingerprints, max_distance):
    return reference_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (a ^ b).bit_count() <= max_distance
        ),
    )


def expected_components(rows):
    fingerprints = {
        (doc_id, text or ""): reference_simhash(text) for doc_id, text in rows
    }
    components = cluster_by_hamming_distance(set(fingerprints.values()), 3)
    for (doc_id, _), fingerprint in fingerprints.items():
        member_ids = (
            other_id
            for (other_id, _), other_fingerprint in fingerprints.items()
            if other_fingerprint in components[fingerprint] and other_id is not None
        )
        yield doc_id, fingerprint, min(member_ids, default=None)


def test_query_matches_brute_force(spark, small_dir):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected_components(
            read_text_rows(small_dir)
        )
    ]
    assert_same_rows(
        sorted_rows(
            queries.simhash_dedup(spark, small_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        ),
        expected,
    )


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_every_bit_difference_has_matching_key_and_viable_chain(max_distance):
    ring = SegmentRing(max_distance)
    differences = np.array(
        [
            sum(1 << bit for bit in bits)
            for bits in combinations(range(64), max_distance)
        ],
        np.uint64,
    )
    is_found = np.zeros(len(differences), bool)
    for start, mask in ring.key_masks:
        viable = filter_within_budgets(
            differences, np.full(len(differences), start), ring.chains, ring.budgets
        )
        is_found[viable[differences[viable] & np.uint64(mask) == 0]] = True
    assert is_found.all()


def test_chain_filter_prunes_nearly_all_false_positives():
    ring = SegmentRing(3)
    start, mask = ring.key_masks[0]
    differences = np.random.default_rng(1).integers(
        0, 2**64, 100_000, np.uint64
    ) & ~np.uint64(mask)
    assert (
        len(
            filter_within_budgets(
                differences, np.full(100_000, start), ring.chains, ring.budgets
            )
        )
        < 10
    )


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(3, 256), (3, 24), (5, 100), (0, 256)]
)
def test_skewed_buckets_preserve_connected_components(spark, max_distance, max_bucket):
    rng, fingerprints = random.Random(1), set()
    for centre, flippable_bits in (
        (rng.getrandbits(64), range(0, 64, 2)),
        (2**64 - 1, range(40, 64)),
        (0, range(64)),
    ):
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(8)))
            for _ in range(250)
        }
    signed_df = local_frame(
        spark,
        [(fingerprint - 2**64 * (fingerprint >> 63),) for fingerprint in fingerprints],
        "fingerprint long",
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in sorted_rows(link_fingerprints(signed_df, max_distance, max_bucket))
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == cluster_by_hamming_distance(fingerprints, max_distance)


def test_clusters_edge_case_rows_and_keeps_one_row_per_cluster(spark):
    text = generate_text("near", 900)
    variants = [
        text,
        text.upper(),
        text.replace(" ", "\n"),
        *(f"{text} ending {number}" for number in range(9)),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*variants, "two words", "TWO\twords"], 20),
        (20, f"{text} more"),
        (None, text),
    ]
    docs = frame(spark, rows)
    expected = list(expected_components(rows))
    actual = sorted_rows(near_duplicates(docs), "doc_id", "fingerprint", "component_id")
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, component_id)
            for doc_id, fingerprint, component_id in actual
        ],
        expected,
    )

    deduplicated_rows = records(drop_near_duplicates(docs))
    input_rows = records(docs)
    assert all(row in input_rows for row in deduplicated_rows)
    assert Counter(row["doc_id"] for row in deduplicated_rows) == Counter(
        [1, 4, 5, 6, 7, 8, 9, 10, 10, None, -(2**63), 20, 32]
    )
