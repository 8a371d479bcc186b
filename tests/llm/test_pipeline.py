"""End-to-end tests for the corpus pipeline stages, plus empty-corpus checks for the queries."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import records, sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, frame, generate_text
from tripledger.llm import queries
from tripledger.session import run_in_parallel
from tripledger.sources.scratch import materialize

DOCUMENTS_SCHEMA = pa.schema({"doc_id": "int64", "text": "string", "lang": "string"})
BENCHMARK_SCHEMA = pa.schema({"item_id": "int64", "text": "string"})
BENCHMARK_TEXT = generate_text("item", 30)


def write_corpus(folder, documents, benchmark_items):
    for name, schema, rows in (
        ("documents", DOCUMENTS_SCHEMA, documents),
        ("benchmark", BENCHMARK_SCHEMA, benchmark_items),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_drops_expected_rows_and_preserves_the_rest(spark, tmp_path):
    near_duplicate_text = generate_text("near", 900)
    rows = [
        *EDGE_CASE_ROWS,
        (20, near_duplicate_text),
        (21, near_duplicate_text.upper()),
        (22, f"{generate_text('host', 200)} {BENCHMARK_TEXT}"),
    ]
    docs = frame(spark, rows).withColumn("lang", F.when(F.col("doc_id") > 6, "en"))
    folder = write_corpus(tmp_path, [], [(1, BENCHMARK_TEXT)])
    input_rows = records(docs)
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, folder))
        assert filtered_df.columns == docs.columns and all(
            row in input_rows for row in records(filtered_df)
        )
        dropped_ids[name] = [
            doc_id
            for (doc_id,) in Counter(sorted_rows(docs, "doc_id"))
            - Counter(sorted_rows(filtered_df, "doc_id"))
        ]
        docs = filtered_df
    assert dropped_ids == {
        "language_id": [None, 1, 2, 3, 4, 6],
        "exact_dedup": [-(2**63), 9],
        "simhash_near_dedup": [21],
        "decontamination": [22],
    }
    assert sorted_rows(
        corpus_pipeline.pack(spark, docs, folder).where("start = 0"), "doc_id"
    ) == sorted_rows(docs, "doc_id")


def test_pipeline_packs_exactly_the_clean_documents(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(doc_id, 300, lang), lang)
        for doc_id, lang in enumerate(["en", "de", "ru"] * 4, 10)
    ]
    duplicate_rows = [(1, *clean_rows[0][1:]), (30, f" {clean_rows[1][1]}\n", None)]
    dirty_rows = [
        *duplicate_rows,
        (31, f"{BENCHMARK_TEXT} {generate_text(31, 99)}", "en"),
        (32, "7", "en"),
    ]
    pieces = corpus_pipeline.run(
        spark, write_corpus(tmp_path, clean_rows + dirty_rows, [(1, BENCHMARK_TEXT)])
    )
    assert sorted_rows(pieces.where("start = 0"), "doc_id") == [
        row[:1] for row in clean_rows
    ]


def test_empty_corpus_returns_empty_results(spark, tmp_path):
    folder = write_corpus(tmp_path, [], [])
    jobs = [
        queries.exact_dedup,
        queries.substring_dedup,
        queries.secret_scan,
        queries.lm_scoring,
        queries.sharding,
        queries.decontamination,
        queries.simhash_dedup,
        queries.packing,
        queries.token_counts,
        queries.language_id,
        corpus_pipeline.run,
    ]
    results = run_in_parallel(spark, lambda job: job(spark, folder).toArrow(), jobs)
    assert [(result.num_rows, result.column_names[0]) for result in results] == [
        (0, "doc_id")
    ] * len(jobs)
