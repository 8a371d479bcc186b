"""Naive Bayes language identification on hashed character n-grams: per-language counting and scoring."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripledger.llm.kernels.text import (
    SMALL_SLICE_BYTES,
    lowercase_code_points,
    group_sums,
    sizes_to_offsets,
    iter_slices,
)

UNDETERMINED = "und"

# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Added to the log-likelihood ratio, in nats, so that one rare word cannot dominate the fit of a short text.
_FIT_SMOOTHING = 20


def build_ngram_matrices(
    texts: pa.Array, max_order: int, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse matrix with one row per text for each n-gram order from 1, as (hash buckets, row offsets).

    Texts are lowercased, with a single space around each run of letters. A text without letters has no n-grams.
    """
    code_points, offsets = lowercase_code_points(texts)
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = group_sums(is_letter, offsets) > 0
    sizes = group_sums(keep_mask, offsets)
    symbols = (code_points * is_letter)[keep_mask] + np.uint32(1)
    ends = np.cumsum(sizes)

    hashes = np.zeros_like(symbols)
    is_valid_start = np.ones(len(symbols), bool)
    for shift in range(max_order):
        hashes = ((hashes >> 15) ^ hashes ^ np.roll(symbols, -shift)) * _HASH_MULTIPLIER
        if shift:
            is_valid_start[ends[sizes >= shift] - shift] = False
        yield (hashes[is_valid_start] >> (32 - hash_bits)).astype(
            np.intp
        ), sizes_to_offsets(np.maximum(sizes - shift, 0))


def count_ngrams(
    batches: Iterator[pa.RecordBatch],
    languages: list[str],
    max_order: int,
    hash_bits: int,
) -> Iterator[pa.RecordBatch]:
    """Aggregate a task's ``lang`` and ``text`` rows into a ``count`` per ``cell`` of the language-by-bucket matrix."""
    counts = np.zeros((len(languages), 2**hash_bits), np.int64)
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            lang_counts = counts[languages.index(language)]
            for rows in iter_slices(texts, SMALL_SLICE_BYTES):
                for buckets, _ in build_ngram_matrices(
                    texts[rows], max_order, hash_bits
                ):
                    lang_counts += np.bincount(buckets, minlength=len(lang_counts))
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts.ravel()[cells]})


def classify(
    texts: pa.Array,
    languages: list[str],
    log_priors: np.ndarray,
    log_probabilities: np.ndarray,
    max_order: int,
) -> pa.Array:
    """Return each text's most likely language (``lang_pred``), posterior (``score``) and goodness of ``fit``."""
    hash_bits = log_probabilities.shape[1].bit_length() - 1
    log_joint = np.tile(log_priors, (len(texts), 1))
    has_letters = np.zeros(len(texts), bool)
    for buckets, offsets in build_ngram_matrices(texts, max_order, hash_bits):
        has_letters |= np.diff(offsets) > 0
        order_log_likelihood = np.column_stack(
            [
                group_sums(log_probs.take(buckets), offsets)
                for log_probs in log_probabilities
            ]
        )
        log_joint += order_log_likelihood
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    best_index = log_joint.argmax(axis=1)

    # The background model spreads the highest order's share of the probability mass uniformly over all buckets.
    n_highest_order = np.diff(offsets)
    background_log_prob = -np.log(max_order * 2**hash_bits)
    log_likelihood_ratio = (
        order_log_likelihood[np.arange(len(texts)), best_index]
        - n_highest_order * background_log_prob
    )
    fit = 1 / (
        1 + np.exp(-(log_likelihood_ratio + _FIT_SMOOTHING) / (n_highest_order + 1))
    )
    predictions = pa.array([*languages, UNDETERMINED]).take(
        np.where(has_letters, best_index, len(languages))
    )
    return pa.StructArray.from_arrays(
        [predictions, posterior * has_letters, fit * has_letters],
        ["lang_pred", "score", "fit"],
    )
