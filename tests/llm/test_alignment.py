"""Test token alignment against a reference that encodes each full text and compares token end offsets."""

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tiktoken.load import load_tiktoken_bpe
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows, records, sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, frame, generate_long_text, read_text_rows
from tripledger.llm import queries
from tripledger.llm.alignment import (
    align_documents,
    count_pairs,
    load_tokenizers,
    score_alignments,
)
from tripledger.llm.corpus import tokenizer_file
from tripledger.llm.kernels.token_groups import find_group_terminals
from tripledger.sources.scratch import materialize

METRIC_COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
SPACES = " \n\t\r\x1c\x85\xa0\u2003\u2028\u3000\u180e▁"
FRAGMENTS = [*SPACES, *".,'àéßЯ中😀7²-", "  ", "'s", "the", "<s>", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizers():
    return load_tokenizers(*map(tokenizer_file, queries.ALIGNMENT_TOKENIZER_FILES))


def reference_token_groups(texts):
    """Yield each text's groups as (A ids, B ids). A's token bytes come from its vocabulary's tiktoken rank file."""
    a_path, b_path = map(tokenizer_file, queries.ALIGNMENT_TOKENIZER_FILES)
    a_tokenizer = Tokenizer.from_file(a_path)
    b_tokenizer = SentencePieceProcessor(model_file=b_path)
    a_tokenizer.encode_special_tokens = True
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv("TIKTOKEN_CACHE_DIR", "")
        a_bytes = {
            token_id: raw
            for raw, token_id in load_tiktoken_bpe(
                a_path.replace(".json", ".tiktoken")
            ).items()
        }
    pieces = (
        (token_id, b_tokenizer.id_to_piece(token_id).replace("▁", " "))
        for token_id in range(b_tokenizer.get_piece_size())
    )
    b_bytes = [
        (
            bytes([int(piece[1:5], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.encode()
        )
        for token_id, piece in pieces
    ]

    for text in (text or "" for text in texts):
        encodings = (
            a_tokenizer.encode(f" {text}", add_special_tokens=False).ids,
            a_bytes,
        ), (b_tokenizer.encode(text), b_bytes)
        token_bytes = [
            [vocab[token_id] for token_id in ids] for ids, vocab in encodings
        ]
        if not text or any(
            b"".join(tokens) != f" {text}".encode() for tokens in token_bytes
        ):
            yield []
            continue
        end_offsets = [list(accumulate(map(len, tokens))) for tokens in token_bytes]
        boundaries = sorted(set(end_offsets[0]) & set(end_offsets[1]))
        groups = [([], []) for _ in boundaries]
        for side, (ids, _) in enumerate(encodings):
            for token_id, group in zip(
                ids,
                np.searchsorted(boundaries, end_offsets[side]).tolist(),
                strict=True,
            ):
                groups[group][side].append(token_id)
        yield groups


def brute_force_alignments(rows):
    """Yield the ``METRIC_COLUMNS`` values and serialized token groups for each row."""
    doc_stats = []
    for groups in reference_token_groups(text for _, text in rows):
        links = Counter()
        for (a_ids, b_ids), n in Counter(
            (tuple(a_ids), tuple(b_ids)) for a_ids, b_ids in groups
        ).items():
            links.update(
                {
                    (a, b): n * i * j
                    for a, i in Counter(a_ids).items()
                    for b, j in Counter(b_ids).items()
                }
            )
        sizes = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        doc_stats.append((*sizes, len(groups), links, serialized))
    pair_counts = Counter(pair for *_, links, _ in doc_stats for pair in links)
    max_counts = defaultdict(int)
    for (a, _), n in pair_counts.items():
        max_counts[a] = max(max_counts[a], n)
    for (doc_id, _), (*sizes, links, serialized) in zip(rows, doc_stats, strict=True):
        n_best = sum(
            n for pair, n in links.items() if pair_counts[pair] == max_counts[pair[0]]
        )
        yield doc_id, *sizes, links.total(), n_best, sum(
            n * pair_counts[pair] for pair, n in links.items()
        ), serialized


def test_query_matches_brute_force(spark, small_dir):
    rows = brute_force_alignments(read_text_rows(small_dir))
    expected = [
        (*metrics, groups and sha256(groups.encode()).hexdigest())
        for *metrics, groups in rows
    ]
    assert_same_rows(records(queries.token_alignment(spark, small_dir)), expected)


def test_edge_case_scores_are_independent_of_broadcast_limit(spark, tokenizers):
    rows = [
        *EDGE_CASE_ROWS,
        (11, "a ▁ is no space"),
        (12, " "),
        (13, "er" * 40_000),
        (14, generate_long_text()),
    ]
    expected = list(brute_force_alignments(rows))
    assert [row[1] for row in expected if row[0] in (1, 2, 11)] == [0, 0, 0]
    assert max(row[4] for row in expected) > 10**7

    alignments = materialize(
        align_documents(frame(spark, rows), tokenizers, as_text=True)
    )
    pairs = count_pairs(alignments)
    for max_broadcast in (0, 200, 10**6):
        assert_same_rows(
            sorted_rows(
                score_alignments(alignments, pairs, max_broadcast),
                *METRIC_COLUMNS,
                "groups",
            ),
            expected,
        )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_segmented_encoding_matches_full_text_encoding(tokenizers, texts):
    prefixed_texts = pa.array([f" {text}" for text in texts if text] or [" x"])
    assert tokenizers.bare_b is not None
    assert tokenizers.encode(prefixed_texts) == tokenizers._replace(bare_b=None).encode(
        prefixed_texts
    )


def test_multi_word_token_disables_segmented_encoding(tmp_path):
    a_path, b_path = map(tokenizer_file, queries.ALIGNMENT_TOKENIZER_FILES)
    tokenizer = Tokenizer.from_file(a_path)
    tokenizer.add_tokens(["of the"])
    tokenizer.save(str(tmp_path / "wider.json"))
    assert load_tokenizers(str(tmp_path / "wider.json"), b_path).bare_b is None


@pytest.mark.parametrize("share", [0.02, 0.5])
def test_pointers_converge_to_last_token_of_each_group(share):
    rng = random.Random(share)
    a_ends, b_ends = (
        [end for end in range(1, 5000) if rng.random() < share] + [5000]
        for _ in range(2)
    )
    terminal_indices = [index for index, end in enumerate(a_ends) if end in b_ends]
    actual = find_group_terminals(
        np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
    )
    for ends, labels in zip((a_ends, b_ends), actual, strict=True):
        assert labels.tolist() == [
            next(index for index in terminal_indices if a_ends[index] >= end)
            for end in ends
        ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_tokens_has_no_pairs(spark, tokenizers, rows):
    alignments = materialize(
        align_documents(frame(spark, rows), tokenizers, as_text=True)
    )
    pairs = count_pairs(alignments)
    assert pairs.isEmpty()
    assert sorted_rows(score_alignments(alignments, pairs), *METRIC_COLUMNS) == [
        (doc_id, *[0] * 6) for doc_id, _ in rows
    ]
