"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts n-grams in one scan of the labelled texts, with map-side aggregation before the
shuffle. The model is a log-probability matrix whose size depends only on the number of languages
and ``hash_bits``, not on the corpus size. It is broadcast, so scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.frames import literal_columns
from tripledger.llm.corpus import (
    repartition_small_input,
    limit_arrow_batches,
    make_text_udf,
    select_texts,
    text_or_empty,
)
from tripledger.llm.kernels.naive_bayes import UNDETERMINED, classify, count_ngrams
from tripledger.llm.kernels.text import SMALL_SLICE_BYTES

MAX_ORDER = 4
HASH_BITS = 17
SMOOTHING = 0.1
MIN_SCORE = 0.65
MIN_FIT = 0.5
MAX_MODEL_BYTES = 128 * 2**20


@dataclass(frozen=True)
class LanguageClassifier:
    """A trained model: languages in alphabetical order, each with a log prior and a row of log-probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of ``lang_pred``, its posterior ``score``, and ``fit``. Ties go to the first language.

        The posterior only compares the trained languages, so it is near 1 for almost any long text. ``fit``, from
        0 to 1, compares the predicted language with a random-character baseline per n-gram, and exceeds 0.5 if the
        language explains the text better. Texts are never truncated. Null texts and texts without letters return
        ``und`` and zeros, as does every text if the model has no languages.
        """
        if not self.languages:
            return F.struct(
                *literal_columns(lang_pred=UNDETERMINED, score=0.0, fit=0.0)
            )
        limit_arrow_batches(spark)
        broadcast_model = spark.sparkContext.broadcast(vars(self))
        schema = "lang_pred string, score double, fit double"
        predict_udf = make_text_udf(
            lambda texts: classify(texts, **broadcast_model.value),
            schema,
            SMALL_SLICE_BYTES,
        )
        return predict_udf(text_or_empty(text))


def train_classifier(
    docs: DataFrame,
    max_order: int = MAX_ORDER,
    hash_bits: int = HASH_BITS,
    smoothing: float = SMOOTHING,
) -> LanguageClassifier:
    """Train on rows with a non-null ``lang`` and at least one letter in ``text``. Duplicate rows each count.

    Raises ValueError if there are so many languages that the matrix would exceed ``MAX_MODEL_BYTES``.
    """
    labelled = docs.select(
        F.col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    )
    labelled = labelled.where(F.isnotnull("lang") & _has_letter())
    max_languages = MAX_MODEL_BYTES // (4 * 2**hash_bits)
    doc_counts = dict(labelled.groupBy("lang").count().take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {hash_bits} hash bits"
        )
    languages = sorted(doc_counts)

    limit_arrow_batches(docs.sparkSession)
    ngram_counts = (
        repartition_small_input(labelled)
        .mapInArrow(
            lambda batches: count_ngrams(batches, languages, max_order, hash_bits),
            "cell long, count long",
        )
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.full((len(languages), 2**hash_bits), float(smoothing))
    counts.ravel()[ngram_counts["cell"].to_numpy()] += ngram_counts["count"].to_numpy()
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageClassifier(languages, log_priors, log_probabilities, max_order)


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``fit`` for every row, including duplicates, using only its text."""
    prediction = classifier.predict(docs.sparkSession, F.col("text"))
    return (
        select_texts(docs)
        .select("doc_id", prediction.alias("prediction"))
        .select("doc_id", "prediction.*")
    )


def drop_unidentified(
    docs: DataFrame,
    classifier: LanguageClassifier,
    min_score: float = MIN_SCORE,
    min_fit: float = MIN_FIT,
) -> DataFrame:
    """Keep rows whose text has a score above ``min_score`` and a fit above ``min_fit``, preserving all columns.

    This filters out texts that are ambiguous between two trained languages, texts in other scripts, and encoded data.
    If the classifier has no languages, only texts without letters are dropped.
    """
    if not classifier.languages:
        return docs.where(_has_letter())
    prediction = classifier.predict(docs.sparkSession, F.col("text"))
    return repartition_small_input(docs).where(
        (prediction["score"] > min_score) & (prediction["fit"] > min_fit)
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")
