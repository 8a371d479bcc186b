"""Shared operator helpers for reading, keying and filtering documents and passing texts to Python workers."""

from __future__ import annotations

import os
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm.kernels.text import LARGE_SLICE_BYTES, iter_slices
from tripledger.scaling.sizes import broadcast_if_small, has_tiny_sources, source_bytes
from tripledger.sources.files import table_path
from tripledger.sources.scratch import materialize

# Composite key that identifies a document in intermediate tables.
DOCUMENT_KEY = ("doc_id", "text_hash")

_MAX_REPARTITION_BYTES = 64 * 2**20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(text, F.lit(""))


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold``, by CRC32 of its id string modulo ``n_folds``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def select_texts(
    docs: DataFrame, *extra_cols: Column, for_python: bool = True
) -> DataFrame:
    """Select only the ``DOCUMENT_KEY`` columns, a non-null ``text`` and ``extra_cols``."""
    if for_python:
        limit_arrow_batches(docs.sparkSession)
    text = text_or_empty()
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return repartition_small_input(
        docs.select(
            doc_id, F.xxhash64(text).alias("text_hash"), text.alias("text"), *extra_cols
        )
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    By default a batch of texts takes tens of megabytes, with several copies held outside the executor heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, LARGE_SLICE_BYTES)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input with few files ahead of expensive work, since each row group uses only one core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        has_tiny_sources(df)
        or source_bytes(df) > _MAX_REPARTITION_BYTES
        or len(df.inputFiles()) >= parallelism
    ):
        return df
    return df.repartition(parallelism)


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, slice_bytes: int
) -> Callable:
    """Wrap a kernel that returns one value per text in an Arrow UDF, calling it on slices of about ``slice_bytes``."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[row_slice]) for row_slice in iter_slices(texts, slice_bytes)]
        )

    return F.arrow_udf(apply, return_type)


def anti_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``DOCUMENT_KEY`` is not in the materialized table ``doc_keys``."""
    return _join_on_document_key(docs, doc_keys, "left_anti")


def semi_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``DOCUMENT_KEY`` is in the materialized table ``doc_keys``."""
    return _join_on_document_key(docs, doc_keys, "left_semi")


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per retained document. ``decisions`` has the ``DOCUMENT_KEY`` columns, ``kept`` and ``n_rows``.

    Only the keys of dropped or duplicated documents are joined to ``docs``, so texts are not shuffled
    as long as there are few of them.
    """
    affected_keys = materialize(
        decisions.where("NOT kept OR n_rows > 1").select(*DOCUMENT_KEY, "kept")
    )
    unaffected_docs = anti_join_documents(docs, affected_keys)
    duplicate_keys = affected_keys.where("kept")
    if duplicate_keys.isEmpty():
        return unaffected_docs
    duplicate_rows = semi_join_documents(docs, duplicate_keys).select(
        F.struct("*").alias("row")
    )
    deduplicated = duplicate_rows.groupBy(
        "row.doc_id", F.xxhash64(text_or_empty("row.text"))
    ).agg(F.any_value("row").alias("row"))
    return unaffected_docs.union(deduplicated.select("row.*"))


def _join_on_document_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    same_id = F.col("docs.doc_id").eqNullSafe(F.col("listed.doc_id"))
    same_text = F.xxhash64(text_or_empty("docs.text")) == F.col("listed.text_hash")
    keys = broadcast_if_small(doc_keys.select(*DOCUMENT_KEY))
    return docs.alias("docs").join(keys.alias("listed"), same_id & same_text, how)
