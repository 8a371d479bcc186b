"""Test that hash group assignment preserves every row and balances groups, even with skew from duplicates."""

from collections import Counter

import pytest

from tests.comparison import records
from tests.llm.corpora import EDGE_CASE_ROWS, frame, generate_text
from tripledger.llm.corpus import select_texts
from tripledger.llm.dealing import assign_hash_groups

GROUP_BYTES = 40_000
DISTINCT_ROWS = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(2000)]


def collect_group_assignments(docs):
    assigned_df, n_groups = assign_hash_groups(select_texts(docs), GROUP_BYTES)
    assignments = [
        (row["group"], row["doc_id"], row["text"]) for row in records(assigned_df)
    ]
    assert all(0 <= group < n_groups for group, *_ in assignments)
    return assignments


@pytest.mark.parametrize(
    "hot_row",
    [(7, generate_text("hot", 30)), (None, generate_text("hot", 30)), (None, None)],
)
def test_hot_row_is_spread_across_groups(spark, hot_row):
    rows = [*DISTINCT_ROWS, *[hot_row] * 2000]
    bytes_per_group = Counter()
    assignments = collect_group_assignments(frame(spark, rows))
    for group, _, text in assignments:
        bytes_per_group[group] += len(text) + 64
    assert Counter(row[1:] for row in assignments) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert max(bytes_per_group.values()) < 1.3 * GROUP_BYTES


def test_groups_are_independent_of_row_order_and_partitioning(spark):
    rows = [*EDGE_CASE_ROWS, *EDGE_CASE_ROWS, *[(3, "again")] * 1500]
    assignments = collect_group_assignments(frame(spark, rows))
    assert len(assignments) == len(rows)
    assert Counter(assignments) == Counter(
        collect_group_assignments(frame(spark, rows[::-1]).repartition(5))
    )


def test_empty_table_uses_min_groups(spark):
    assigned_df, n_groups = assign_hash_groups(
        select_texts(frame(spark, [])), GROUP_BYTES, min_groups=3
    )
    assert assigned_df.isEmpty() and n_groups == 3
