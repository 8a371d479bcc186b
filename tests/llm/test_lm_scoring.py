"""Test context-tree weighting against its recursive definition, and the unigram baseline against SQL."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.comparison import records
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    run_reference_sql,
    frame,
    generate_text,
    split_words,
)
from tripledger.llm import queries
from tripledger.llm.context_tree import log_kt
from tripledger.llm.lm_scoring import score_documents


def iter_binary_decisions(text, depth):
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:bit_index], data[offset - depth : offset][::-1], bits[bit_index])
            for bit_index in range(8)
        )


def weighted_probability(events, depth):
    """Return the exact weighted probability of a context tree's (context, bit) events."""
    kt_estimate = Fraction(1)
    bit_counts = Counter()
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
        children[context[:1]].append((context[1:], bit))
    if not depth or not events:
        return kt_estimate
    return (
        kt_estimate
        + math.prod(
            weighted_probability(child, depth - 1) for child in children.values()
        )
    ) / 2


def log10_probability(text, train_texts, depth):
    trees = defaultdict(list)
    for prefix, context, bit in (
        decision
        for train_text in train_texts
        for decision in iter_binary_decisions(train_text, depth)
    ):
        trees[prefix].append((context, bit))
    return sum(
        math.log10(
            weighted_probability([*trees[prefix], event], depth)
            / weighted_probability(trees[prefix], depth)
        )
        for prefix, *event in iter_binary_decisions(text, depth)
    )


def sort_by_doc_id(rows):
    return sorted(rows, key=lambda row: row["doc_id"])


def test_unigram_columns_match_reference_sql(spark, small_dir):
    scores = sort_by_doc_id(
        records(queries.lm_scoring(spark, small_dir).drop("score", "bits_per_byte"))
    )
    assert scores == [
        pytest.approx(row, rel=1e-9)
        for row in sort_by_doc_id(run_reference_sql("unigram_scores", small_dir))
    ]


@pytest.mark.parametrize(("depth", "max_broadcast_bytes"), [(3, 300), (0, 0)])
def test_scores_match_reference_regardless_of_broadcast_limit(
    spark, depth, max_broadcast_bytes
):
    train_texts = ["abracadabra Abracadabra", "abab abab abé", "", "cad cad"]
    texts = [*train_texts, "abraca ab", "zü!", None]
    docs = frame(spark, list(enumerate(texts)))
    scores = sort_by_doc_id(
        records(score_documents(docs, F.col("doc_id") >= 4, depth, max_broadcast_bytes))
    )
    for row, text in zip(scores, texts, strict=True):
        assert row["score"] == pytest.approx(
            log10_probability(text, train_texts, depth), rel=1e-8
        )
        n_bytes = len((text or "").encode()) + 1
        assert row["bits_per_byte"] == pytest.approx(
            -row["score"] / math.log10(2) / n_bytes
        )


def test_kt_estimator_is_accurate_for_large_counts(spark):
    pairs = [(0, 0), (1, 0), (3, 9), (10**6, 1), (10**13, 10**12)]
    log_probs_df = frame(spark, pairs, "zeros long, ones long").select(
        log_kt(F.col("zeros"), F.col("ones")).alias("log")
    )
    expected = [
        math.lgamma(a + 0.5)
        + math.lgamma(b + 0.5)
        - math.lgamma(a + b + 1)
        - math.log(math.pi)
        for a, b in pairs
    ]
    assert [row["log"] for row in records(log_probs_df)] == pytest.approx(
        expected, rel=1e-8, abs=1e-9
    )


def test_scores_edge_case_rows_and_noise_has_more_bits_per_byte_than_prose(spark):
    noise = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz ", k=600))
    rows = [*EDGE_CASE_ROWS, (20, generate_text("unseen", 100)), (21, noise)]
    scores = records(
        score_documents(
            frame(spark, rows), F.col("doc_id").isin(20, 21), max_broadcast_bytes=20_000
        )
    )

    counts = Counter(
        token
        for _, text in EDGE_CASE_ROWS
        for token in [*split_words(text, lower=True), None]
    )
    expected = {}
    for doc_id, text in rows:
        token_counts = [
            counts[token] for token in [*split_words(text, lower=True), None]
        ]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        n_known = sum(map(bool, token_counts))
        expected[doc_id, text] = (
            doc_id,
            doc_id in (20, 21),
            len(token_counts),
            n_known,
            counts.total(),
            round(base_score, 4),
        )
    actual = [(*list(row.values())[:5], round(row["base_score"], 4)) for row in scores]
    assert Counter(actual) == Counter(expected.values())
    bits_per_byte = {row["doc_id"]: row["bits_per_byte"] for row in scores}
    assert bits_per_byte[20] < 2 and bits_per_byte[21] > 6


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    (row,) = records(
        score_documents(frame(spark, [(1, "any text")]), F.lit(True), depth=1)
    )
    assert (row["bits_per_byte"], row["base_score"], row["train_tokens"]) == (
        pytest.approx(8),
        0,
        0,
    )
