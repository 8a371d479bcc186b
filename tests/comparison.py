"""Helpers for comparing results as multisets of rows, against each other or the DuckDB reference SQL."""

from __future__ import annotations

from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.row_model import AgencyModel
from tripledger import Database, Warehouse
from tripledger.queries.sql import get_statement
from tripledger.schema import FEEDS, TABLES, quarantine_table_name


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries. Arrow preserves wall-clock timestamps without applying a time zone."""
    return df.toArrow().to_pylist()


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples sorted with nulls first, optionally selecting only ``columns``."""
    rows = [
        tuple(row.values())
        for row in records(df.selectExpr(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def physical_plan(df: DataFrame) -> str:
    """Return the ``explain`` output. After an action on ``df``, this is the final executed plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def total_bytes_read(spark) -> int:
    """Return the total bytes this process has read from files, which in local mode includes the executors."""
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def spy_on_row_counts(monkeypatch, module, name: str) -> list[int]:
    """Patch a module's function and return a list that records the row count of each DataFrame it returns."""
    original, row_counts = getattr(module, name), []

    def spy(*args):
        result = original(*args)
        row_counts.append(result.count())
        return result

    monkeypatch.setattr(module, name, spy)
    return row_counts


def fail_once_after(monkeypatch, method: str) -> None:
    """Simulate a crash by making the next call to a warehouse method raise after it completes."""
    original = getattr(Warehouse, method)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        monkeypatch.setattr(Warehouse, method, original)
        raise RuntimeError("power cut")

    monkeypatch.setattr(Warehouse, method, call_then_raise)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table and feed in ``data_dir``."""
    connection = duckdb.connect()
    for name in (*TABLES, *FEEDS):
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that both lists have the same rows and duplicate counts, in any order. Rows are tuples or dicts."""
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing, such as {list(missing)[:3]}"
    )


def assert_matches_sql(result: DataFrame | pa.Table, name: str, data_dir: str) -> None:
    """Assert that the result has the same column names, types and rows as the query's reference SQL."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = connect_duckdb(data_dir).sql(get_statement(name)).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], actual.schema
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_tables(db: Database, model: AgencyModel) -> None:
    """Assert that all eight tables and the quarantine tables match the row-at-a-time reference model."""
    for name, table in TABLES.items():
        assert_same_rows(
            records(db[name]),
            [tuple(row[c] for c in table.columns) for row in model.tables[name]],
        )
    for name, seqs in model.rejected.items():
        if seqs:
            assert sorted_rows(db[quarantine_table_name(FEEDS[name])], "seq") == [
                (seq,) for seq in sorted(seqs)
            ]


def _to_multiset(rows: list) -> Counter:
    return Counter(
        tuple(row.values()) if isinstance(row, dict) else row for row in rows
    )
