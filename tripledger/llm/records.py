"""Store token ids in files of length-delimited, checksummed records, with a separate offset index.

::

    records/<lane>-<number>.records    all documents by ascending id, when read in file name order
    index/                             Parquet, one row per record

``kernels.framing`` defines the record format. Texts are shuffled once, into range partitions by id (*lanes*).
Each task tokenizes its partition and streams it to files, so only the small index entries move downstream.
Tasks access the files through Arrow's file systems: a shared mount, HDFS, S3, Google Cloud Storage or Azure.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripledger.llm.corpus import DOCUMENT_KEY, select_texts
from tripledger.llm.dealing import assign_hash_groups
from tripledger.llm.kernels.framing import (
    INDEX_ENTRY_SCHEMA,
    fetch,
    find_damage,
    write_lanes,
)
from tripledger.llm.tokenizing import load_encoder, make_tokenize_step
from tripledger.scaling.ordered import OrderedGroups
from tripledger.settings import shuffle_partitions
from tripledger.sources.folders import Folder
from tripledger.sources.scratch import materialize, scratch_scope

LANE_BYTES = 32 * 2**20
FILE_BYTES = 64 * 2**20

_INDEX_COLUMNS = ("record", "doc_id", "file", "offset", "n_bytes", "start", "n_tokens")


@dataclass(frozen=True)
class RecordFiles:
    """Reader for the record files and index under ``path``."""

    spark: SparkSession
    path: str

    def index(self) -> DataFrame:
        """Return the ``doc_id``, ``file``, ``offset``, ``n_bytes`` and ``n_tokens`` of each zero-based ``record``.

        ``start`` is the total token count of all preceding records.
        """
        return self.spark.read.parquet(f"{self.path}/index")

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the records for the given ``index`` entries (all by default) in file order.

        Returns ``record``, ``doc_id``, ``start``, ``n_tokens`` and ``ids``, encoded as little-endian unsigned
        32-bit integers. The read fails on a checksum mismatch or if a record is not at its indexed location.
        """
        return self._fetch(entries, F.col("record"))

    def read_shuffled(self, seed: int, entries: DataFrame | None = None) -> DataFrame:
        """Like ``read``, in a random order determined by ``seed``. Only the index is shuffled, not the token ids."""
        return self._fetch(entries, F.xxhash64(F.lit(seed), "record"), F.col("record"))

    def damaged(self) -> DataFrame:
        """Return the ``index`` rows of unreadable records, each with its ``problem``. All others remain readable."""
        index = self.index()
        return self._visit(
            index,
            find_damage,
            f"{index.schema.toDDL()}, problem string",
            F.col("record"),
        )

    def _fetch(self, entries: DataFrame | None, *sort_cols: Column) -> DataFrame:
        requested = self.index() if entries is None else entries
        fetched = self._visit(
            requested,
            fetch,
            "record long, start long, doc_id long, ids binary",
            *sort_cols,
        )
        return fetched.selectExpr(
            "record", "doc_id", "start", "octet_length(ids) DIV 4 AS n_tokens", "ids"
        )

    def _visit(
        self, entries: DataFrame, kernel: Callable, schema: str, *sort_cols: Column
    ) -> DataFrame:
        # Each small index entry refers to thousands of bytes, so AQE must not coalesce these partitions.
        ordered = entries.repartitionByRange(
            shuffle_partitions(self.spark), *sort_cols
        ).sortWithinPartitions(*sort_cols)
        return ordered.mapInArrow(
            partial(kernel, folder=Folder(self.spark, self.path).locate("records")),
            schema,
        )


def write_records(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    lane_bytes: int = LANE_BYTES,
    file_bytes: int = FILE_BYTES,
) -> RecordFiles:
    """Write one record per row to the new folder ``path``, by ascending ``doc_id``. The index is written last.

    A record contains the token ids from the ``tokenizers`` file at ``tokenizer_path``, followed by ``end_id``.
    Each task processes about ``lane_bytes`` of text, and rolls over to a new file every ``file_bytes``.

    A null or empty text produces only ``end_id``. Null ids sort first, ties on id are broken by text hash,
    and duplicate rows are all written. Records are never split, so a long text needs about fifty times
    its size in memory. Other columns are ignored, and an empty table produces an empty index.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    if folder.names(""):
        raise FileExistsError(f"{folder.path} is not empty")
    folder.make("records")
    encoder = load_encoder(tokenizer_path, end_id)
    tokenize = make_tokenize_step(spark, encoder)
    write = partial(
        write_lanes,
        folder=folder.locate("records"),
        id_type=encoder.id_type,
        file_bytes=file_bytes,
    )

    with scratch_scope(spark):
        # The group column acts as a salt, so that duplicates of one row can also span several partitions.
        (texts, n_partitions), sort_cols = assign_hash_groups(
            select_texts(docs), lane_bytes
        ), (*DOCUMENT_KEY, "group")
        partitioned = texts.repartitionByRange(
            n_partitions, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        rows = partitioned.select(
            F.spark_partition_id().alias("lane"), "doc_id", "text"
        )
        entries = materialize(
            rows.mapInArrow(
                lambda batches: write(tokenize(batches)),
                from_arrow_schema(INDEX_ENTRY_SCHEMA),
            )
        )
        _to_global_offsets(entries).write.parquet(folder.locate("index"))
    return RecordFiles(spark, folder.path)


def _to_global_offsets(entries: DataFrame) -> DataFrame:
    """Convert ``record`` and ``start`` from per-lane offsets to global offsets."""
    lane_sizes = entries.groupBy(F.lit(0).alias("corpus"), "lane").agg(
        F.count("*").alias("lane_records"), F.sum("n_tokens").alias("lane_tokens")
    )
    lane_offsets = OrderedGroups.of(lane_sizes, "corpus", ["lane"]).earlier(
        earlier_record=(F.sum, "lane_records"), earlier_start=(F.sum, "lane_tokens")
    )
    global_offsets = {
        name: F.col(name) + F.zeroifnull(f"earlier_{name}")
        for name in ("record", "start")
    }
    return (
        entries.join(lane_offsets.rows, "lane")
        .withColumns(global_offsets)
        .select(*_INDEX_COLUMNS)
    )
