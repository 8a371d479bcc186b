"""Test the Naive Bayes language classifier against pure-Python n-gram counts and on held-out documents."""

import base64
import math
import random
import re
import zlib
from collections import Counter
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, physical_plan, records, sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, frame, generate_text
from tripledger.llm import queries
from tripledger.llm.corpus import is_held_out, read_table
from tripledger.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_classifier,
)

LABELLED_SCHEMA = "lang string, text string"


def extract_ngrams(text):
    padded = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
    return [
        padded[start : start + order]
        for order in (1, 2, 3, 4)
        for start in range(len(padded) - order + 1)
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (lang, generate_text(seed, 200, lang))
        for lang in SYLLABLES
        for seed in range(3)
    ]
    return train_classifier(
        frame(
            spark,
            [*rows, (None, "unlabelled"), ("xx", None), ("yy", "123")],
            LABELLED_SCHEMA,
        )
    )


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    rows = records(
        queries.language_id(spark, medium_dir).join(
            read_table(spark, medium_dir), "doc_id"
        )
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    is_correct = [
        row["lang_pred"] == row["lang"]
        for row in rows
        if row["held_out"] and row["lang_pred"] != "und"
    ]
    assert len(is_correct) > 200 and sum(is_correct) > 0.98 * len(is_correct)


def test_drops_unseen_scripts_and_noise_but_keeps_held_out_prose(spark, medium_dir):
    docs = read_table(spark, medium_dir)
    held_out = is_held_out(4, 2)
    rng = random.Random(1)
    model = train_classifier(docs.where(~held_out))
    unidentifiable_texts = [
        "今天天气很好，我们一起去公园散步，然后在湖边喝茶。",
        "Σήμερα ο καιρός είναι πολύ καλός και πάμε στο πάρκο.",
        "الطقس جميل اليوم وسنذهب معا إلى الحديقة",
        *(base64.b64encode(rng.randbytes(size)).decode() for size in (60, 3000)),
        *(
            " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(size))
            for size in (10, 500)
        ),
    ]
    assert (
        sorted_rows(
            drop_unidentified(
                frame(spark, list(enumerate(unidentifiable_texts))), model
            ),
            "doc_id",
        )
        == []
    )
    docs_with_letters = docs.where(held_out & F.col("text").rlike(r"\p{L}"))
    identified_df = drop_unidentified(docs_with_letters, model)
    assert identified_df.count() >= 0.99 * docs_with_letters.count() > 200
    assert physical_plan(identified_df).count("ArrowEvalPython") == 1


def test_posteriors_match_reference(spark):
    train_rows = [("x", "Abba, ab 12 é"), ("x", "baba"), ("y", "cab-cab ba")]
    texts = ["ab", "BA c", "a", "é...b"]
    counts = {
        lang: Counter(
            ngram
            for label, text in train_rows
            if label == lang
            for ngram in extract_ngrams(text)
        )
        for lang in "xy"
    }
    expected = []
    for doc_id, text in enumerate(texts):
        joint_probs = {
            lang: prior
            * math.prod(
                (counts[lang][ngram] + 2) / (counts[lang].total() + 2**21)
                for ngram in extract_ngrams(text)
            )
            for lang, prior in (("x", 2 / 3), ("y", 1 / 3))
        }
        best_lang = max(joint_probs, key=joint_probs.get)
        expected.append(
            (
                doc_id,
                best_lang,
                pytest.approx(
                    joint_probs[best_lang] / sum(joint_probs.values()), rel=1e-4
                ),
            )
        )
    model = train_classifier(
        frame(spark, train_rows, LABELLED_SCHEMA), hash_bits=20, smoothing=2
    )
    assert (
        sorted_rows(
            identify_languages(frame(spark, list(enumerate(texts))), model).drop("fit")
        )
        == expected
    )


def test_edge_case_rows_get_trained_language_or_undetermined(spark, classifier):
    rows = [
        *EDGE_CASE_ROWS,
        (20, generate_text("new", 4, "ru").upper()),
        (21, generate_text("new", 4, "de")),
    ]
    docs = frame(spark, rows)
    predictions = sorted_rows(identify_languages(docs, classifier).drop("fit"))
    assert classifier.languages == ["de", "en", "ru"] and len(predictions) == len(rows)
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0) for doc_id in (None, 1, 2, 3, 4)
    ]
    assert [lang for doc_id, lang, _ in predictions if doc_id in (7, 9, 20, 21)] == [
        "en",
        "en",
        "en",
        "ru",
        "de",
    ]
    rows_with_letters = [
        row for row in records(docs) if any(map(str.isalpha, row["text"] or ""))
    ]
    assert_same_rows(
        records(drop_unidentified(docs, classifier, min_score=0, min_fit=0)),
        rows_with_letters,
    )


def test_tie_predicts_first_language_and_drops_document(spark):
    model = train_classifier(
        frame(spark, [("b", "same text"), ("a", "same text")], LABELLED_SCHEMA)
    )
    docs = frame(spark, [(1, "same")])
    assert sorted_rows(identify_languages(docs, model).drop("fit")) == [(1, "a", 0.5)]
    assert drop_unidentified(docs, model).isEmpty()


def test_unlabelled_corpus_is_undetermined_and_drops_only_texts_without_letters(spark):
    docs = frame(spark, [(1, "some words"), (2, "42"), (3, None)]).withColumn(
        "lang", F.lit(None)
    )
    model = train_classifier(docs)
    assert sorted_rows(identify_languages(docs, model).drop("fit")) == [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
    ]
    assert sorted_rows(drop_unidentified(docs, model), "doc_id") == [(1,)]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="hash bits"):
        train_classifier(
            frame(spark, [(lang, "text") for lang in "abc"], LABELLED_SCHEMA),
            hash_bits=24,
        )
