"""Executor-loss tests for operators that assign row numbers, write files from tasks or broadcast counts."""

import io

from tests.comparison import assert_same_rows, records, sorted_rows
from tests.failures import losing_executors
from tests.llm import test_alignment, test_merkle, test_records
from tests.llm.corpora import frame, generate_text
from tripledger.llm import queries
from tripledger.llm.alignment import (
    align_documents,
    count_pairs,
    load_tokenizers,
    score_alignments,
)
from tripledger.llm.corpus import tokenizer_file
from tripledger.llm.kernels.framing import iter_records
from tripledger.llm.merkle import build_manifest
from tripledger.llm.records import write_records
from tripledger.sources.scratch import materialize

# A third of the rows are exact duplicates, distinguishable only by their assigned row numbers.
ROWS = [
    *((n, generate_text(n, 40)) for n in range(60)),
    *[(30, generate_text("copied", 40))] * 30,
]


def test_merkle_leaf_positions_and_proofs_survive_executor_loss(spark):
    rows = [
        (doc_id, "web", "en" if doc_id % 9 else None, len(text), text)
        for doc_id, text in ROWS
    ]
    with losing_executors(spark):
        manifest = build_manifest(
            frame(spark, rows, test_merkle.SCHEMA), partition_leaves=16
        )
        proofs = test_merkle.collect_proofs(manifest.proofs())
    assert_same_rows(proofs, test_merkle.build_reference_manifest(rows))


def test_records_are_written_exactly_once_and_match_index(spark, tmp_path):
    tokenizer_path = tokenizer_file(queries.PACKING_TOKENIZER_FILE)
    with losing_executors(spark):
        dataset = write_records(
            frame(spark, ROWS),
            str(tmp_path),
            tokenizer_path,
            1,
            lane_bytes=8000,
            file_bytes=2000,
        )
        indexed_records = test_records.decode_sequences(records(dataset.read()))
    assert_same_rows(indexed_records, test_records.tokenize_rows(ROWS, tokenizer_path))
    stored_bytes = b"".join(
        file.read_bytes() for file in sorted(tmp_path.glob("records/*.records"))
    )
    assert [
        (doc_id, tuple(ids.tolist()))
        for doc_id, ids in iter_records(io.BytesIO(stored_bytes))
    ] == indexed_records


def test_pair_counts_include_each_document_exactly_once(spark):
    tokenizers = load_tokenizers(
        *map(tokenizer_file, queries.ALIGNMENT_TOKENIZER_FILES)
    )
    with losing_executors(spark):
        alignments = materialize(
            align_documents(frame(spark, ROWS), tokenizers, as_text=True)
        )
        scored_df = score_alignments(
            alignments, count_pairs(alignments), max_broadcast=50
        )
        actual = sorted_rows(scored_df, *test_alignment.METRIC_COLUMNS, "groups")
    assert_same_rows(actual, list(test_alignment.brute_force_alignments(ROWS)))
