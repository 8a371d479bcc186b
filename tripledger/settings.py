"""Library-specific session settings. They affect query plans but never results."""

from __future__ import annotations

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.tripledger.maxGroupRows"
MAX_BROADCAST_ROWS = "spark.tripledger.maxBroadcastRows"
TINY_TABLE_BYTES = "spark.tripledger.tinyTableBytes"


def max_group_rows(spark: SparkSession) -> int:
    """Return the approximate row count above which a key is split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "250000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum batch size, in rows, for broadcasting its keys in joins with stored tables."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "500000"))


def tiny_table_bytes(spark: SparkSession) -> int:
    """Return the total source table size, in bytes, below which row counts and hot key detection are skipped."""
    return int(spark.conf.get(TINY_TABLE_BYTES, str(8 * 2**20)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
