"""Tests for extendible-hash sharding against a reference implementation that splits one bucket at a time."""

import random
from collections import Counter

import pytest
import xxhash

from tests.comparison import assert_same_rows, records, sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, frame, read_text_rows
from tripledger.llm import queries
from tripledger.llm.sharding import (
    assign_shards,
    build_directory,
    hash_prefix,
    write_shards,
)
from tripledger.settings import MAX_BROADCAST_ROWS


def hash_bits(doc_id, text):
    key = (
        (text or "").encode()
        if doc_id is None
        else doc_id.to_bytes(8, "little", signed=True)
    )
    return f"{xxhash.xxh64_intdigest(key, 42):064b}"


def total_text_bytes(rows):
    return sum(len((text or "").encode()) for _, text in rows)


def split_into_buckets(rows, max_bytes, prefix=""):
    if (
        total_text_bytes(rows) <= max_bytes
        or len({hash_bits(*row) for row in rows}) == 1
    ):
        return {prefix: rows}
    low, high = (
        [row for row in rows if hash_bits(*row).startswith(prefix + bit)]
        for bit in "01"
    )
    return split_into_buckets(low, max_bytes, f"{prefix}0") | split_into_buckets(
        high, max_bytes, f"{prefix}1"
    )


def summarize_buckets(buckets, max_bytes):
    return [
        (
            int(f"1{prefix}", 2),
            len(prefix),
            len(rows),
            total_text_bytes(rows),
            total_text_bytes(rows) > max_bytes,
        )
        for prefix, rows in buckets.items()
    ]


def make_rows(doc_ids):
    return [(doc_id, "é" * random.Random(doc_id).randrange(40)) for doc_id in doc_ids]


@pytest.mark.parametrize("max_broadcast_rows", [0, 10_000])
def test_only_oversized_buckets_split(spark, configure, max_broadcast_rows):
    configure({MAX_BROADCAST_ROWS: max_broadcast_rows})
    rows = EDGE_CASE_ROWS + make_rows(range(100, 3000))
    max_bytes = 2000
    docs = frame(spark, rows)
    buckets = split_into_buckets(rows, max_bytes)
    directory = build_directory(docs, max_bytes)
    assert max(map(len, buckets)) > 10
    assert_same_rows(records(directory), summarize_buckets(buckets, max_bytes))
    assigned_df = assign_shards(docs, directory).select("doc_id", "text", hash_prefix())
    assert_same_rows(
        records(assigned_df),
        [(*row, prefix) for prefix, bucket in buckets.items() for row in bucket],
    )


def test_directory_grows_without_merging_or_moving_other_shards(spark):
    old_rows = make_rows(range(300))
    new_rows = [*make_rows(range(40)), (999, "x" * 990)]
    max_bytes = 1000
    expected = {}
    for prefix in split_into_buckets(old_rows, max_bytes):
        expected |= split_into_buckets(
            [row for row in new_rows if hash_bits(*row).startswith(prefix)],
            max_bytes,
            prefix,
        )
    updated_directory = build_directory(
        frame(spark, new_rows),
        max_bytes,
        build_directory(frame(spark, old_rows), max_bytes),
    )
    assert len(expected) > len(split_into_buckets(old_rows, max_bytes))
    assert_same_rows(records(updated_directory), summarize_buckets(expected, max_bytes))


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, tmp_path):
    docs = frame(spark, EDGE_CASE_ROWS + make_rows(range(100, 200)))
    directory = build_directory(docs, 3000)
    written_df = write_shards(docs, directory, str(tmp_path / "shards"))
    assert_same_rows(
        records(written_df.drop("shard_id")), records(docs.drop("shard_id"))
    )
    expected_partitions = [
        f"shard_id={shard_id}"
        for (shard_id,) in sorted_rows(directory.where("shard_docs > 0"), "shard_id")
    ]
    assert sorted(file.parent.name for file in tmp_path.rglob("*.parquet")) == sorted(
        expected_partitions
    )


def test_query_assigns_small_corpus_to_single_shard(spark, small_dir):
    rows = read_text_rows(small_dir)
    expected = [
        (
            row[0],
            total_text_bytes([row]),
            1,
            "",
            len(rows),
            total_text_bytes(rows),
            False,
        )
        for row in rows
    ]
    assert_same_rows(records(queries.sharding(spark, small_dir)), expected)


def test_query_reads_back_multiple_shards(spark, small_dir):
    rows = read_text_rows(small_dir)
    bytes_by_shard = Counter()
    assignments = records(queries.sharding(spark, small_dir, max_shard_bytes=50_000))
    for row in assignments:
        bytes_by_shard[row["shard_id"]] += row["n_bytes"]
    assert (
        sorted(row["doc_id"] for row in assignments)
        == sorted(doc_id for doc_id, _ in rows)
        and len(bytes_by_shard) > 4
    )
    assert all(
        row["shard_bytes"] == bytes_by_shard[row["shard_id"]] for row in assignments
    )
    assert all(
        row["shard_bytes"] <= 50_000 or row["shard_docs"] == 1 for row in assignments
    )
