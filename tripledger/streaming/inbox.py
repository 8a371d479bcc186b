"""A landing folder for feed deliveries, read as a streaming file source.

A delivery is a subfolder with any number of Parquet files. It is written under a hidden name and
then renamed, so a micro-batch never sees a partial delivery. This preserves ``seq`` order across
batches while still allowing parallel writes and reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.sources.folders import Folder
from tripledger.sources.scratch import COMPRESSED_PARQUET_OPTIONS

# With the default maxFileAge, Spark would skip files more than a week older than the newest it has seen.
_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


class Inbox:
    """A landing folder at ``path`` for deliveries with the schema ``ddl``."""

    def __init__(self, spark: SparkSession, path: str | PathLike, ddl: str):
        self._spark, self._ddl = spark, ddl
        self._folder = Folder(spark, path)
        self._folder.make()

    def stream(self) -> DataFrame:
        """Read existing and future deliveries as a stream with the declared schema."""
        return (
            self._spark.readStream.schema(self._ddl)
            .options(**_STREAM_OPTIONS)
            .parquet(self._folder.path)
        )

    def deliver(self, df: DataFrame, name: str | None = None) -> None:
        """Publish ``df`` as one delivery. ``name`` must be unused and defaults to a random ID."""
        staging_id = uuid.uuid4().hex
        df.write.options(**COMPRESSED_PARQUET_OPTIONS).parquet(
            self._folder.locate(f"_{staging_id}")
        )
        self._folder.rename(f"_{staging_id}", name or staging_id)

    def deliveries(self) -> list[str]:
        """Return the names of all published deliveries in ascending order."""
        return [name for name in self._folder.names("") if not name.startswith("_")]

    def deliver_in_parts(
        self, df: DataFrame, part: Column, n_parts: int
    ) -> Iterator[int]:
        """Partition a backlog by the zero-based ``part`` expression and publish one partition per iteration."""
        staging_id = uuid.uuid4().hex
        writer = df.withColumn("part", part).write.options(**COMPRESSED_PARQUET_OPTIONS)
        writer.partitionBy("part").parquet(self._folder.locate(f"_{staging_id}"))
        for partition_id in range(n_parts):
            if self._folder.exists(f"_{staging_id}/part={partition_id}"):
                self._folder.rename(
                    f"_{staging_id}/part={partition_id}", f"{staging_id}-{partition_id}"
                )
            else:
                self.deliver(df.limit(0))
            yield partition_id


def hash_partition_id(order_column: str, n_parts: int) -> Column:
    """Return a deterministic, hash-based partition ID that is independent of the column's sort order."""
    return F.pmod(F.xxhash64(order_column), n_parts)
