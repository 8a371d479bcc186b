"""Test script parsing and execution against a character-by-character reference model. Invalid scripts are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import script_model
from tests.comparison import assert_same_rows, records, sorted_rows
from tests.samples import booking, client, trip
from tripledger.queries.files import run_insert_script

POSITION_COLUMNS = ("script_id", "position", "line_id")
format_trip_insert = "INSERT INTO trips VALUES ({}, NULL);".format
SCRIPT_FRAGMENTS = (
    *(
        "'",
        "''",
        "--",
        "/*",
        "*/",
        "/",
        "*",
        "-",
        ";",
        ";",
        " ",
        "\t",
        "\r",
        "\x0b",
        "\u2028",
        "\n",
        "\n",
        "\n",
        "x",
    ),
    *(
        "\nprompt ",
        "\n SET",
        "\ncolumns",
        "insert/**/into\nTRIPS values(",
        "1,",
        "'2',",
        "null)",
        "'a;b')",
        "+1.5)",
    ),
    *(format_trip_insert(trip_id) for trip_id in (1, "'2.5'", "'x'", 2**63, -(2**63))),
    "INSERT INTO providers VALUES (3, 'it''s -- /* ;\n(,', 'H');",
)


def make_script_lines(*scripts: str, step: int = 1) -> list[dict]:
    script_lines = (
        (script_id, line)
        for script_id, script in enumerate(scripts)
        for line in script.split("\n")
    )
    return [
        {"line_id": step * (n - 9), "script_id": script_id, "line": line}
        for n, (script_id, line) in enumerate(script_lines)
    ]


def test_generated_script_outcomes_match_reference_model(spark, small_dir):
    _, expected = script_model.run_scripts(
        pq.read_table(f"{small_dir}/insert_scripts.parquet").to_pylist()
    )
    assert_same_rows(
        records(run_insert_script(spark, small_dir)), [row[:-1] for row in expected]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    schema = pa.schema({"line_id": "int64", "script_id": "int64", "line": "string"})
    pq.write_table(schema.empty_table(), tmp_path / "insert_scripts.parquet")
    assert run_insert_script(spark, str(tmp_path)).isEmpty()
