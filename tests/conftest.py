"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from tests import samples
from tripledger import Warehouse, build_session, open_folder
from tripledger.settings import TINY_TABLE_BYTES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Disable small-table optimisations so that test tables exercise the large-table code paths.
            TINY_TABLE_BYTES: "0",
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny jobs, which do not benefit from the C2 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn600m",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark config options for one test and restore them afterwards."""
    previous = {}

    def set_options(options: dict) -> None:
        for name, value in options.items():
            previous.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_options
    for name, value in previous.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def generated_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the data folder {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def write_folder(tmp_path_factory):
    """Return a factory that writes rows, keyed by table name, to a new data directory. Omitted tables are empty."""
    return lambda **tables: samples.write_folder(
        tmp_path_factory.mktemp("data"), tables
    )


@pytest.fixture(scope="session")
def odd_dir(write_folder) -> str:
    return write_folder(**samples.generate_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(write_folder) -> str:
    return write_folder()


@pytest.fixture
def database(spark, write_folder):
    """Return a factory that creates a database from rows keyed by table name."""
    return lambda **tables: open_folder(spark, write_folder(**tables))


@pytest.fixture
def warehouse_of(spark, tmp_path_factory):
    """Return a factory that creates a warehouse initialized from a data directory."""
    return lambda data_dir, **options: Warehouse(
        spark, tmp_path_factory.mktemp("warehouse"), **options
    ).adopt(data_dir)
