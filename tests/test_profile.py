"""Test that column profiles compute exact distinct counts and pack adjacent integers into one shuffle record."""

from tests.samples import trip
from tripledger.operators.profile import profile_columns


def count_shuffled_rows(node) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    name, children = node.nodeName(), node.children()
    if name == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if name.endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


def test_distinct_count_of_adjacent_integers_is_exact_with_few_shuffle_records(
    database,
):
    ids = [*range(-3200, 3200), -(2**63), 2**63 - 1]
    db = database(trips=[trip(n, (None, -1, 63, 64)[n % 4]) for n in ids])
    profile_df = profile_columns({"own": db})
    column_stats = sorted(
        row[2:6] for row in profile_df.collect() if row.table_name == "trips"
    )
    assert column_stats == [("client_id", 6402, 1601, 3), ("trip_id", 6402, 0, 6402)]
    assert (
        0 < count_shuffled_rows(profile_df._jdf.queryExecution().executedPlan()) < 200
    )
