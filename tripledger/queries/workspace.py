"""Shared query helpers: input loading, default dates and scratch warehouses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.functions.times import timestamp_ntz_literal
from tripledger.sources.files import open_folder
from tripledger.sources.scratch import new_scratch_path
from tripledger.sources.warehouse import Warehouse

# Default as-of date for tier assessment. Fixed so that results never depend on the system clock.
AS_OF = date(2023, 12, 1)


def open_database(
    spark: SparkSession, data_dir: str, file_format: str = "parquet"
) -> Database:
    """Open the tables and feeds in a data directory. If it is a warehouse, use its current snapshot."""
    return open_folder(spark, data_dir, file_format).with_tables(
        Warehouse(spark, data_dir).snapshot()
    )


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory.

    Its loads are large and it is rarely read, so partitioning by year is not worth the cost.
    """
    return Warehouse(
        spark, new_scratch_path(spark, "warehouse"), by_year=False, in_buckets=True
    )


def create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse seeded with the stored tables in ``data_dir``."""
    return create_empty_warehouse(spark).adopt(data_dir)


def split_by_arrival_time(df: DataFrame, cutoffs: Sequence[date]) -> list[DataFrame]:
    """Split feed rows by ``received_at``: before the first cutoff, between each pair, and from the last onward."""
    boundary_conditions = [
        F.lit(True),
        *(F.col("received_at") >= timestamp_ntz_literal(cutoff) for cutoff in cutoffs),
        F.lit(False),
    ]
    return [
        df.where(reached_start & ~reached_end)
        for reached_start, reached_end in pairwise(boundary_conditions)
    ]
