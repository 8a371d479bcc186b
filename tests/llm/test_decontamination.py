"""Test pigeonhole-filtered matching against a full edit-distance computation for every text and item."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, records, sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, frame, generate_text, read_text_rows
from tripledger.frames import local_frame
from tripledger.llm import queries
from tripledger.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_benchmark_items,
)
from tripledger.llm.kernels import edit_match
from tripledger.llm.kernels.edit_match import find_items, index_items, myers_search

SENTENCES = st.lists(
    st.lists(st.sampled_from(["a", "B", "ab,", "ba", "-"]), max_size=25).map(" ".join),
    max_size=5,
)


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def find_best_match(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, word in enumerate(text, 1):
        previous, column = column, [0]
        for row, pattern_word in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_word != word),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def find_all_matches(rows, items, max_error_percent):
    for doc_id, text in rows:
        for item_id, item in items:
            distance, end = find_best_match(words(item), words(text))
            if words(item) and distance <= len(words(item)) * max_error_percent // 100:
                yield doc_id, item_id, distance, end


def make_benchmark_df(spark, items):
    return local_frame(spark, items, "item_id long, text string")


@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_myers_search_matches_dynamic_programming(pattern, text):
    assert myers_search(pattern, text) == find_best_match(pattern, text)


@settings(deadline=None)
@given(SENTENCES, SENTENCES, st.sampled_from([0, 10, 20, 50, 90]))
def test_pigeonhole_filter_has_no_false_negatives(texts, items, max_error_percent):
    table = pa.table(
        {"item_id": range(len(items)), "text": pa.array(items, pa.string())}
    )
    matches = find_items(
        pa.array(texts, pa.string()), index_items(table, max_error_percent / 100)
    )
    assert list(matches) == list(
        find_all_matches(enumerate(texts), list(enumerate(items)), max_error_percent)
    )


@settings(deadline=None, max_examples=30)
@given(
    SENTENCES,
    st.lists(
        st.lists(st.sampled_from("abcdef"), max_size=14).map(" ".join),
        min_size=20,
        max_size=25,
    ),
)
def test_pigeonhole_filter_has_no_false_negatives_for_templated_items(
    noise_texts, suffixes
):
    items = [
        f"{suffix[:4 * (n % 2)]} a b a ba ab {suffix}"
        for n, suffix in enumerate(suffixes)
    ]
    texts = [
        f"{items[n].replace('c', 'x', n % 3)} {noise}"
        for n, noise in enumerate(noise_texts)
    ]
    index = index_items(pa.table({"item_id": range(len(items)), "text": items}), 0.2)
    matches = find_items(pa.array(texts, pa.string()), index)
    assert list(matches) == list(
        find_all_matches(enumerate(texts), list(enumerate(items)), 20)
    )


@pytest.mark.parametrize("n_own_words", [20, 4])
def test_common_phrase_does_not_trigger_verification_of_clean_texts(
    monkeypatch, n_own_words
):
    phrase = "Which of the following is true"
    search_calls = []
    items = [
        " ".join([phrase, *(f"w{n}x{position}" for position in range(n_own_words))])
        for n in range(5000)
    ]
    texts = [
        f"{generate_text(n, 150)} {phrase} {generate_text(-n, 150)}" for n in range(20)
    ] + [f"so {items[77]}"]
    monkeypatch.setattr(
        edit_match,
        "myers_search",
        lambda *args: search_calls.append(args) or myers_search(*args),
    )
    index = index_items(pa.table({"item_id": range(len(items)), "text": items}), 0.2)
    assert list(find_items(pa.array(texts), index)) == [(20, 77, 0, 7 + n_own_words)]
    assert len(search_calls) == 1


def test_finds_edited_items_with_and_without_broadcast(spark, tmp_path):
    rng = random.Random(1)
    items = [(item_id, generate_text(item_id, 20 + item_id)) for item_id in range(6)]
    rows = []
    for doc_id in range(40):
        leaked_words = rng.choice(items)[1].upper().split()
        for _ in range(doc_id % 9):
            position = rng.randrange(len(leaked_words))
            leaked_words[position : position + rng.randint(0, 1)] = [
                "changed"
            ] * rng.randint(0, 1)
        rows.append(
            (
                doc_id,
                f"{generate_text(-doc_id - 1, doc_id)} {', '.join(leaked_words)} {generate_text(doc_id + 0.5, doc_id % 3)}",
            )
        )
    matches_df = find_benchmark_items(
        frame(spark, rows), make_benchmark_df(spark, items), block_bytes=500
    )
    expected = list(find_all_matches(rows, items, 20))
    assert 25 < len(expected) < 40
    assert_same_rows(
        sorted_rows(matches_df, "doc_id", "item_id", "distance", "end_word"), expected
    )

    frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    make_benchmark_df(spark, items).write.parquet(str(tmp_path / "benchmark.parquet"))
    reported = sorted_rows(
        queries.decontamination(spark, str(tmp_path)).where("contaminated"),
        "doc_id",
        "matches",
    )
    assert reported == [
        (doc_id, ":".join(map(str, match))) for doc_id, *match in expected
    ]


def test_handles_edge_case_documents_and_items(spark):
    suffix = " ".join(generate_text("long", 30_000).split()[-30:])
    wordless_items = [(1, None), (2, ""), (3, "?!")]
    items = [
        *wordless_items,
        (None, generate_text("no id", 40)),
        (4, suffix),
        (4, suffix),
        (5, generate_text("twice", 30)),
    ]
    rows = [*EDGE_CASE_ROWS, (20, "他说今天天气很好我们去公园散步吧")]
    docs = frame(spark, rows)
    benchmark = make_benchmark_df(spark, [*items, (6, "今天天气真好，我们去公园散步")])
    report = sorted_rows(
        contamination_report(docs, benchmark),
        "doc_id",
        "contaminated",
        "matches.item_id",
    )
    assert len(report) == len(rows)
    flagged = [
        (doc_id, item_ids) for doc_id, contaminated, item_ids in report if contaminated
    ]
    assert flagged == [(None, [None]), (7, [4]), (9, [5]), (9, [5]), (20, [6])]
    clean_rows = [
        row
        for row in records(docs)
        if row["doc_id"] not in (7, 9, 20) and row["text"] != generate_text("no id", 40)
    ]
    assert_same_rows(records(drop_contaminated(docs, benchmark)), clean_rows)
    join_matches_df = find_benchmark_items(docs, benchmark, block_bytes=300)
    assert sorted_rows(join_matches_df) == sorted_rows(
        find_benchmark_items(docs, benchmark)
    )
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == len(rows)


def test_query_flags_exactly_the_documents_containing_an_item(spark, small_dir):
    items = [
        " ".join(words(text)) for _, text in read_text_rows(small_dir, "benchmark")
    ]
    match_counts = [
        (doc_id, sum(item in " ".join(words(text)) for item in items))
        for doc_id, text in read_text_rows(small_dir)
    ]
    result = sorted_rows(
        queries.decontamination(spark, small_dir), "doc_id", "contaminated", "n_items"
    )
    assert result == sorted(
        (doc_id, n_items > 0, n_items) for doc_id, n_items in match_counts
    )
    assert any(n_items for _, n_items in match_counts)


def test_rejects_error_rate_that_matches_everything(spark):
    with pytest.raises(ValueError, match="max_error_rate"):
        find_benchmark_items(
            frame(spark, []), make_benchmark_df(spark, []), max_error_rate=1
        )
