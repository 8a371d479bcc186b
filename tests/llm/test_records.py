"""Tests that record files round-trip token ids on ordered and shuffled reads, and that corruption is detected."""

import io
import struct
import zlib
from itertools import accumulate
from pathlib import Path
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows, records, sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    frame,
    generate_long_text,
    generate_text,
    read_text_rows,
)
from tripledger.llm import queries
from tripledger.llm.corpus import tokenizer_file
from tripledger.llm.kernels import framing
from tripledger.llm.records import write_records


@pytest.fixture(scope="module")
def tokenizer_path():
    return tokenizer_file(queries.PACKING_TOKENIZER_FILE)


def tokenize_rows(rows, tokenizer_path, eos_id=1):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for _, text in rows], False, False
    )
    return [
        (doc_id, (*encoding.ids, eos_id))
        for (doc_id, _), encoding in zip(rows, encodings, strict=True)
    ]


def decode_sequences(rows):
    return [
        (row["doc_id"], tuple(np.frombuffer(row["ids"], "<u4").tolist()))
        for row in rows
    ]


def test_query_reads_back_all_documents_in_id_order(spark, medium_dir, tokenizer_path):
    expected = sorted(tokenize_rows(read_text_rows(medium_dir), tokenizer_path))
    starts = accumulate((len(ids) for _, ids in expected), initial=0)
    assert sorted_rows(queries.token_records(spark, medium_dir)) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for (doc_id, ids), start in zip(expected, starts, strict=False)
    ]


def test_edge_case_rows_round_trip_across_files_ordered_and_shuffled(
    spark, tmp_path, tokenizer_path
):
    rows = [
        *EDGE_CASE_ROWS,
        (11, generate_long_text()),
        *[(12, generate_text("hot", 300))] * 40,
        *((n, generate_text(n, 90)) for n in range(20, 80)),
    ]
    output_dir = tmp_path / "with a space and 100%"
    dataset = write_records(
        frame(spark, rows),
        str(output_dir),
        tokenizer_path,
        70_000,
        2**18,
        file_bytes=8000,
    )

    ordered = records(dataset.read())
    assert_same_rows(
        decode_sequences(ordered), tokenize_rows(rows, tokenizer_path, 70_000)
    )
    doc_ids = [row["doc_id"] for row in ordered]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row["record"] for row in ordered] == list(range(len(rows)))
    assert [row["start"] for row in ordered] == [
        0,
        *accumulate(row["n_tokens"] for row in ordered[:-1]),
    ]

    files = sorted(Path(output_dir, "records").iterdir())
    scanned_records = [
        record
        for file in files
        for record in framing.iter_records(io.BytesIO(file.read_bytes()))
    ]
    assert [
        (doc_id, tuple(ids.tolist())) for doc_id, ids in scanned_records
    ] == decode_sequences(ordered)
    assert (
        len(
            {
                name[:8]
                for (name,) in sorted_rows(dataset.index().where("doc_id = 12"), "file")
            }
        )
        > 1
    )

    shuffled = records(dataset.read_shuffled(seed=1))
    assert (
        shuffled != ordered
        and sorted(shuffled, key=lambda row: row["record"]) == ordered
    )
    assert (
        shuffled
        == records(dataset.read_shuffled(seed=1))
        != records(dataset.read_shuffled(seed=2))
    )
    assert sorted_rows(
        dataset.read(dataset.index().where("doc_id IN (5, 33)")), "doc_id"
    ) == [(5,), (33,)]


def test_record_frame_has_length_prefix_and_two_masked_checksums():
    def masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack(
            "<I", (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32
        )

    payload = struct.pack("<BBq2H", 2, 1, -7, 300, 1)
    length = struct.pack("<Q", 14)
    framed = framing.frame(framing.Record(-7, np.array([300, 1], "<u2")))
    assert framed == length + masked_crc(length) + payload + masked_crc(payload)

    bit_flipped = (
        framed[:i] + bytes([framed[i] ^ 16]) + framed[i + 1 :]
        for i in range(len(framed))
    )
    for corrupted in (
        *bit_flipped,
        *(framed[:size] for size in range(1, len(framed))),
        bytes(len(framed)),
    ):
        with pytest.raises(framing.CorruptRecordError):
            list(framing.iter_records(io.BytesIO(corrupted)))


def test_truncated_file_fails_read_and_existing_output_is_rejected(
    spark, tmp_path, tokenizer_path
):
    docs = frame(spark, [(1, "one"), (2, "two")])
    dataset = write_records(docs, str(tmp_path), tokenizer_path, 1)
    (file,) = Path(tmp_path, "records").iterdir()
    file.write_bytes(file.read_bytes()[: file.stat().st_size // 2])
    with pytest.raises(Exception, match=f"{file.name}, from byte 30"):
        dataset.read().collect()
    with pytest.raises(FileExistsError):
        write_records(docs, str(tmp_path), tokenizer_path, 1)


def test_scan_lists_all_corrupt_records_and_valid_records_stay_readable(
    spark, tmp_path, tokenizer_path
):
    dataset = write_records(
        frame(spark, [(n, "one") for n in range(9)]),
        str(tmp_path),
        tokenizer_path,
        1,
        2**20,
        90,
    )
    assert dataset.damaged().isEmpty()
    # Each file holds three 30-byte records. Inject a different kind of synthetic corruption into each.
    flipped_file, truncated_file, empty_file = sorted(
        Path(tmp_path, "records").iterdir()
    )
    flipped_file.write_bytes(
        bytes(
            byte ^ (offset == 30)
            for offset, byte in enumerate(flipped_file.read_bytes())
        )
    )
    truncated_file.write_bytes(truncated_file.read_bytes()[:-1])
    empty_file.write_bytes(b"")

    assert sorted_rows(dataset.damaged(), "doc_id") == [(1,), (5,), (6,), (7,), (8,)]
    valid_index = dataset.index().join(dataset.damaged(), "record", "left_anti")
    assert decode_sequences(records(dataset.read(valid_index))) == tokenize_rows(
        [(n, "one") for n in (0, 2, 3, 4)], tokenizer_path
    )


def test_shuffled_read_opens_each_file_once_and_missing_files_count_as_corrupt(
    tmp_path, monkeypatch
):
    table = pa.table(
        {
            "lane": [0] * 200,
            "doc_id": range(200),
            "ids": [struct.pack("<H", n) for n in range(200)],
        }
    )
    entries = pa.Table.from_batches(
        framing.write_lanes(table.to_batches(), f"file:{tmp_path}", "<u2", 1400)
    )
    mock_fs = Mock(wraps=LocalFileSystem())
    read_order = Random(1).choices(range(200), k=150)
    monkeypatch.setattr(framing, "_locate", lambda folder: (mock_fs, folder))

    (fetched,) = framing.fetch(entries.take(read_order).to_batches(), str(tmp_path))
    assert decode_sequences(fetched.to_pylist()) == [(n, (n,)) for n in read_order]
    assert mock_fs.open_input_file.call_count == 4
    assert (
        sum(
            map(
                len,
                framing.find_damage(entries.to_batches(), str(tmp_path / "elsewhere")),
            )
        )
        == 200
    )


def test_task_retry_is_idempotent_regardless_of_batch_size(tmp_path):
    table = pa.table(
        {"lane": [3] * 9, "doc_id": range(9), "ids": [bytes(2 * n) for n in range(9)]}
    )

    def run_task(batches):
        entries = pa.Table.from_batches(
            framing.write_lanes(batches, f"file:{tmp_path}", "<u2", 100)
        )
        return entries.to_pylist(), {
            file.name: file.read_bytes() for file in tmp_path.glob("*.records")
        }

    def failing_batches():
        yield from table.slice(0, 6).to_batches()
        raise ConnectionError

    with pytest.raises(ConnectionError):
        run_task(failing_batches())
    entries, files = run_task(table.to_batches(2))
    assert (entries, files) == run_task(table.to_batches(5))
    assert (
        sum(map(len, files.values())) == sum(entry["n_bytes"] for entry in entries)
        and len(files) == 3
    )


def test_empty_input_produces_empty_index(spark, tmp_path, tokenizer_path):
    dataset = write_records(frame(spark, []), str(tmp_path), tokenizer_path, 1)
    assert dataset.index().isEmpty() and dataset.read().isEmpty()
