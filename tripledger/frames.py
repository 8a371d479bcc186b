"""Helpers for building DataFrames."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_columns(**values: object) -> list[Column]:
    """Return a literal column for each keyword argument, e.g. to tag the source of rows in a union."""
    return [F.lit(value).alias(name) for name, value in values.items()]


def stack_rows(column_names: Sequence[str], *rows: Sequence[Column | str]) -> Column:
    """Build a ``select`` expression that unpivots each input row into ``rows``, with the given column names."""
    return F.stack(F.lit(len(rows)), *chain(*rows)).alias(*column_names)


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a local relation from a few literal rows, such as a job log, so that Spark knows its size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def aggregate_each(
    dfs: Mapping[object, DataFrame], key_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate each of a few DataFrames, even an empty one, to a single row with its key in ``key_col``."""
    return union_all(
        df.agg(F.lit(key).alias(key_col), *aggregates) for key, df in dfs.items()
    )


def count_rows(dfs: Mapping[str, DataFrame]) -> Counter[str]:
    """Count the rows of a few named DataFrames in a single query."""
    return Counter(
        dict(aggregate_each(dfs, "name", F.count("*")).collect()) if dfs else {}
    )
