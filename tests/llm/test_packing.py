"""Tests that packing round-trips token ids exactly and that each placement follows the sum-of-squares heuristic."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import records
from tests.llm.corpora import EDGE_CASE_ROWS, frame, generate_text, read_text_rows
from tripledger.llm import queries
from tripledger.llm.corpus import tokenizer_file
from tripledger.llm.kernels.encoding import Encoder
from tripledger.llm.kernels.sum_of_squares import Piece, SumOfSquaresPacker, pack
from tripledger.llm.packing import assemble_sequences, pack_documents


@pytest.fixture(scope="module")
def encoder():
    return Encoder(
        Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER_FILE)),
        2,
        "<u4",
        {},
    )


def tokenize_rows(rows, tokenizer_name=queries.PACKING_TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]


def sequences_of(pieces, capacity):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    for sequence in sequences.values():
        *offsets, total = accumulate((piece["length"] for piece in sequence), initial=0)
        assert offsets == [piece["offset"] for piece in sequence] and total <= capacity
    return sequences


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(sizes):
    def sum_of_squares(levels):
        return sum(count**2 for level, count in Counter(levels).items() if level < 12)

    packer, levels = SumOfSquaresPacker(12), []
    for row, size in enumerate(sizes):
        candidates = (
            [*levels[:i], level + size, *levels[i + 1 :]]
            for i, level in enumerate([*levels, 0])
        )
        min_cost = min(
            sum_of_squares(candidate)
            for candidate in candidates
            if max(candidate) <= 12
        )
        packer.place(Piece(row, 0, size))
        levels = [sum(piece.length for piece in window) for window in packer.windows()]
        assert sum_of_squares(levels) == min_cost and max(levels) <= 12


@given(st.lists(st.integers(1, 90), max_size=40), st.sampled_from([None, 1, 5]))
def test_pack_places_each_token_once_with_bounded_gaps(sizes, min_cut):
    windows = pack(sizes, 32, min_cut)
    positions = sorted(
        (row, start + i)
        for window in windows
        for row, start, length in window
        for i in range(length)
    )
    assert positions == [
        (row, i) for row, size in enumerate(sizes) for i in range(size)
    ]
    gaps = [32 - sum(piece.length for piece in window) for window in windows]
    assert all(0 <= gap < 32 for gap in gaps) and all(
        gap < (min_cut or 32) for gap in gaps[:-1]
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("aZéÑßİµЖΣ's.,-1 \n\u0301\xa0")
            | st.characters(codec="utf-8")
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.can_go_by_word() and encoder.by_word(pa.array(texts)).equals(
        encoder.whole(pa.array(texts))
    )


def test_query_covers_all_tokens_with_little_padding(spark, medium_dir):
    pieces = records(queries.packing(spark, medium_dir))
    ids_by_doc = dict(tokenize_rows(read_text_rows(medium_dir)))
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        ids, start = ids_by_doc[piece["doc_id"]], token_counts[piece["doc_id"]]
        checksum = zlib.crc32(
            np.array(ids[start : start + piece["length"]], "<u4").tobytes()
        )
        assert (piece["start"], piece["ids_crc32"], piece["doc_tokens"]) == (
            start,
            checksum,
            len(ids),
        )
        token_counts[piece["doc_id"]] += piece["length"]
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert token_counts.total() > 0.99 * 4096 * len(sequences_of(pieces, 4096))


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_across_partitions(spark, name):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "ΟΔΟΣ \u0301a it 's\u2003x\x85 \u00a0 ﬁ 1²"),
        *((n, generate_text(n, n)) for n in range(21, 60)),
    ]
    rows += [(60, generate_text("resent", 20))] * 400
    pieces = records(
        pack_documents(
            frame(spark, rows), tokenizer_file(name), 2, capacity=256, lane_bytes=50_000
        )
    )
    sequences_of(pieces, 256)
    actual = Counter(
        (piece["doc_id"], piece["doc_tokens"], *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    )
    expected = (
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenize_rows(rows, name)
        for indexed_token in enumerate(ids)
    )
    assert actual == Counter(expected)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    docs = frame(spark, [(1, "a " * 12), (2, "a " * 7), (3, "a " * 14)])
    pieces = pack_documents(
        docs,
        tokenizer_file(queries.PACKING_TOKENIZER_FILE),
        2,
        capacity=16,
        min_cut=None,
    )
    assembled = records(assemble_sequences(pieces, pad_id=7, capacity=16))
    sequences = {row["n_tokens"]: np.frombuffer(row["ids"], "<u4") for row in assembled}
    assert {
        n_tokens: ids[n_tokens - 1 :].tolist() for n_tokens, ids in sequences.items()
    } == {
        13: [2, 7, 7, 7],
        8: [2],
        15: [2, 7],
    }
