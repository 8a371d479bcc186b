"""Compare every exact query with its DuckDB reference SQL on column names, types and all rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql, physical_plan
from tripledger.queries.catalog import QUERIES
from tripledger.queries.sql import list_statement_names
from tripledger.settings import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS, TINY_TABLE_BYTES

DAYLIGHT_SAVING = {"spark.sql.session.timeZone": "America/New_York"}
# Maps each scenario to its data directory fixture and the session settings that force its query plans.
SCENARIOS = {
    "small_batches": ("small_dir", {}),
    "large_batches_and_hot_keys": (
        "odd_dir",
        DAYLIGHT_SAVING | {MAX_GROUP_ROWS: 60, MAX_BROADCAST_ROWS: 0},
    ),
    "tiny_tables": ("odd_dir", {TINY_TABLE_BYTES: 2**22}),
    "no_rows": ("empty_dir", {}),
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module", params=SCENARIOS)
def runs(request, spark):
    """Yield the scenario's data directory and a future for each selected query.

    The queries run concurrently because each is too small to use all cores on its own.
    """
    dir_fixture, settings = SCENARIOS[request.param]
    session = spark.newSession()
    data_dir = request.getfixturevalue(dir_fixture)
    for key, value in settings.items():
        session.conf.set(key, value)

    def run_query(name: str):
        result_df = QUERIES[name](session, data_dir)
        return result_df, result_df.toArrow()

    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    query_names = [case["name"] for case in cases if case["runs"] == request.param]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr("tripledger.scaling.skew._TOLERATED_PARTITIONS", 0)
        yield data_dir, {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_reference_sql(runs, name):
    data_dir, futures = runs
    result_df, arrow_table = futures.pop(name).result()
    assert_matches_sql(arrow_table, name, data_dir)
    plan = physical_plan(result_df)
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
