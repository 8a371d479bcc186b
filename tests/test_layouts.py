"""Test that large loads neither shuffle bucketed tables nor rescan tables to build the load summary."""

import pytest
from tests.comparison import physical_plan
from tripledger.operators import admission
from tripledger.plans.loads import load_feeds
from tripledger.settings import MAX_BROADCAST_ROWS
from tripledger.sources.layout import TableLayout
from tripledger.sources.scratch import materialize

BUCKETED_TABLES = ("travellers", "providers", "trips", "bookings")


def find_scanned_and_shuffled_tables(plan: str) -> tuple[set[str], set[str]]:
    """Return the stored tables that a plan scans and the subset that it shuffles before a join."""
    scanned, shuffled, ancestors = set(), set(), {}
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = {
            node_depth: node
            for node_depth, node in ancestors.items()
            if node_depth < depth
        } | {depth: line}
        for name in (name for name in BUCKETED_TABLES if f"/tables/{name}/" in line):
            scanned.add(name)
            if "Exchange" in next(
                node
                for node in reversed(ancestors.values())
                if "Join" in node or "Exchange" in node
            ):
                shuffled.add(name)
    return scanned, shuffled


@pytest.fixture
def screening_plans(configure, monkeypatch):
    """Treat every batch as large and return a list that captures the physical plans of batch validation."""
    configure({MAX_BROADCAST_ROWS: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plans = []
    monkeypatch.setattr(
        admission,
        "materialize",
        lambda df: plans.append(physical_plan(df)) or materialize(df),
    )
    return plans


@pytest.mark.parametrize(
    ("name", "layout"),
    [("hotel_bookings", TableLayout(buckets=4)), ("trips", TableLayout(trip_bands=4))],
)
def test_compact_rejects_layout_unsupported_by_table(
    odd_dir, warehouse_of, name, layout
):
    with pytest.raises(ValueError, match="cannot have"):
        warehouse_of(odd_dir).compact([name], layout)
