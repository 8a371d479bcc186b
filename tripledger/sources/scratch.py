"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, is read with column pruning, and tells the optimizer its
true size. Jobs use one wherever a result feeds several outputs or a loop.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tripledger.sources.folders import Folder

# Scratch tables are read a few times at most, so write speed matters more than file size.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
# For IDs and short strings, this roughly halves the file size compared with Spark's default codec.
COMPRESSED_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_application_folders: WeakKeyDictionary = WeakKeyDictionary()
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_compression_enabled: ContextVar[bool] = ContextVar("packed_scratch", default=False)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(
        Folder(spark, tempfile.gettempdir()).make_transient("tripledger")
    )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for output that is kept until the application exits."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table to truncate its lineage, and read it back in ``spark`` or its own session.

    The table is deleted when the enclosing ``scratch_scope`` exits or, outside a scope, when the application exits.
    """
    spark = spark or df.sparkSession
    return _stored(df, _get_current_folder(spark), spark)


def materialize_sequentially(
    df: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in order, materializing each result and then deleting the earlier intermediate tables."""
    spark = df.sparkSession
    output_folder = _get_current_folder(spark)
    with ExitStack() as cleanup_stack:
        for step_number, step in enumerate(steps, start=1):
            with cleanup_stack.pop_all(), scratch_scope(spark):
                is_last = step_number == len(steps)
                folder = (
                    output_folder
                    if is_last
                    else cleanup_stack.enter_context(
                        Folder(spark, output_folder).temporary("step")
                    )
                )
                df = _stored(step(df), folder, spark)
    return df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created in this context. Required in long-running processes."""
    with Folder(spark, get_shared_root(spark)).temporary(
        "tripledger/scratch"
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


@contextmanager
def packed_scratch() -> Iterator[None]:
    """Use Zstandard for the tables that ``materialize`` creates in this context. Not worthwhile for long strings."""
    token = _compression_enabled.set(True)
    try:
        yield
    finally:
        _compression_enabled.reset(token)


def _stored(df: DataFrame, folder: str, spark: SparkSession) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.options(
        **_WRITE_OPTIONS,
        **(COMPRESSED_PARQUET_OPTIONS if _compression_enabled.get() else {}),
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _get_application_folder(spark)


def _get_application_folder(spark: SparkSession) -> str:
    folders_by_root = _application_folders.setdefault(spark.sparkContext, {})
    root = get_shared_root(spark)
    if root not in folders_by_root:
        folders_by_root[root] = Folder(spark, root).make_transient("tripledger/scratch")
    return folders_by_root[root]
