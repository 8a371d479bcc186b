"""Test that every query and pipeline stage processes multi-megabyte texts without truncation."""

from hashlib import sha256

import corpus_pipeline
from tests.comparison import records
from tests.llm.corpora import generate_long_text, generate_text, split_words
from tests.llm.test_pipeline import BENCHMARK_TEXT, write_corpus
from tripledger.llm import queries
from tripledger.session import run_in_parallel

# Fake credential for testing.
SECRET = "token=q8Zr3LmX0v"


def test_long_texts_are_not_truncated(spark, tmp_path):
    body = generate_long_text()
    n_suffix_words = len(split_words(BENCHMARK_TEXT)) + 1
    suffixed_text = f"{body} {BENCHMARK_TEXT} {SECRET}"
    n_body_words = len(split_words(body))
    mixed_lang_text = (
        generate_text("start", 20_000, "de")
        + f" {generate_text('rest', 500, 'ru')}" * 400
    )
    documents = [
        (1, body, "en"),
        (2, body, "en"),
        (3, suffixed_text, "en"),
        (4, mixed_lang_text, None),
    ]
    documents += [
        (8, generate_text(8, 900, "ru"), "ru"),
        (6, generate_text("start", 20_000, "de"), "de"),
    ]
    data_dir = write_corpus(tmp_path, documents, [(1, BENCHMARK_TEXT)])
    query_names = "exact_dedup substring_dedup secret_scan lm_scoring sharding decontamination simhash_dedup token_counts"
    jobs = {
        name: getattr(queries, name) for name in (*query_names.split(), "language_id")
    } | {"all": corpus_pipeline.run}
    results = run_in_parallel(
        spark, lambda job: records(job(spark, data_dir)), jobs.values()
    )
    by_id = {
        name: {row["doc_id"]: row for row in rows}
        for name, rows in zip(jobs, results, strict=True)
    }

    assert [by_id["exact_dedup"][doc_id]["keep_id"] for doc_id in (1, 2, 3)] == [
        2,
        2,
        3,
    ]
    assert (
        by_id["exact_dedup"][3]["text_sha256"]
        == sha256(suffixed_text.encode()).hexdigest()
    )
    assert [by_id["substring_dedup"][3][name] for name in ("n_words", "n_removed")] == [
        n_body_words + n_suffix_words,
        n_body_words,
    ]
    assert (
        by_id["secret_scan"][3]["spans"]
        == f"assign:{len(suffixed_text) - len(SECRET)}:{len(suffixed_text)}"
    )
    assert by_id["lm_scoring"][3]["n_tokens"] == n_body_words + n_suffix_words + 1
    assert by_id["lm_scoring"][3]["score"] < by_id["lm_scoring"][2]["score"]
    assert by_id["sharding"][3]["n_bytes"] == len(suffixed_text)
    assert (
        by_id["decontamination"][3]["matches"]
        == f"1:0:{n_body_words + n_suffix_words - 1}"
    )
    assert [
        by_id["simhash_dedup"][doc_id]["component_id"] for doc_id in (2, 3, 4, 6)
    ] == [1, 1, 4, 6]
    assert by_id["token_counts"][3]["n_words"] == n_body_words + n_suffix_words
    assert by_id["language_id"][4]["lang_pred"] == "ru"
    assert sorted(by_id["all"]) == [2, 4, 6, 8]
    assert (
        sum(row["length"] for row in results[-1] if row["doc_id"] == 2)
        == by_id["all"][2]["doc_tokens"]
        > n_body_words
    )
