"""Shard documents by extendible hashing, using only built-in DataFrame functions.

A *directory* lists buckets that together cover the hash space. A bucket of ``depth`` d contains the
documents whose hash starts with its d-bit prefix. A bucket splits on its next bit only when it exceeds
the byte limit, so all other shards stay unchanged as the corpus grows (Fagin, Nievergelt, Pippenger and
Strong, "Extendible hashing", TODS 1979).

A ``shard_id`` is a leading 1 bit followed by the bucket's prefix. The root bucket is therefore 1, and
bucket n splits into 2n and 2n + 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.corpus import text_or_empty
from tripledger.scaling.sizes import is_broadcastable
from tripledger.sources.scratch import materialize

MAX_SHARD_BYTES = 64 * 2**20

_HASH_BITS = 62
# Maximum number of successive splits of a bucket computed in one pass over the documents.
_BITS_PER_PASS = 10


def build_directory(
    docs: DataFrame,
    max_shard_bytes: int = MAX_SHARD_BYTES,
    directory: DataFrame | None = None,
) -> DataFrame:
    """Split buckets until each fits the size limit, starting from an existing ``directory`` or a single bucket.

    Returns ``shard_id``, ``depth``, ``shard_docs``, ``shard_bytes`` and ``oversized`` for every bucket, including
    empty ones. A document's size is the UTF-8 byte length of its text, or zero if null. Rows are hashed
    by ``doc_id``, or by text if the id is null. Rows with the same hash, such as duplicates, cannot be
    separated: if they alone exceed the limit, they get their own bucket, flagged as ``oversized``.
    The same applies to a single text that exceeds the limit.
    """
    entries = materialize(
        docs.select(
            _doc_hash_key().alias("key"),
            F.octet_length(text_or_empty()).alias("n_bytes"),
        )
    )
    if directory is None:
        directory = docs.sparkSession.range(1, 2).select(
            F.col("id").alias("shard_id"), F.lit(0).alias("depth")
        )
    buckets = directory.select("shard_id", "depth")
    too_large = F.col("shard_bytes") > max_shard_bytes
    must_split = too_large & (F.col("lowest_key") < F.col("highest_key"))

    while True:
        assigned = _locate(entries, buckets)
        loads = materialize(_loads(assigned, "shard_id", "depth"))
        if loads.where(must_split).isEmpty():
            bucket_stats = buckets.join(loads, ["shard_id", "depth"], "left").fillna(0)
            return bucket_stats.select(
                "shard_id",
                "depth",
                "shard_docs",
                "shard_bytes",
                too_large.alias("oversized"),
            )
        entries_to_split = assigned.join(
            _match_directory_join_hint(
                buckets, loads.where(must_split).select("shard_id")
            ),
            "shard_id",
            "left_semi",
        )
        buckets = materialize(
            _split_buckets(
                buckets, _compute_descendant_loads(entries_to_split).where(must_split)
            )
        )


def assign_shards(docs: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``shard_id`` to every row of ``docs``, replacing any existing column of that name."""
    rows = docs.drop("shard_id").select(
        F.struct("*").alias("row"), _doc_hash_key().alias("key")
    )
    return _locate(rows, directory).select("row.*", "shard_id")


def write_shards(docs: DataFrame, directory: DataFrame, path: str) -> DataFrame:
    """Write one Parquet file per non-empty shard to ``shard_id=N`` under a new folder, and return the written table."""
    assigned = assign_shards(docs, directory)
    n_partitions = directory.count()
    # Map shards to equal-width hash ranges by where they start. Hashing shard ids would give some tasks several shards.
    range_start = F.col("shard_id") / F.pow(2, F.length(hash_prefix())) - 1
    partition_id = F.floor(range_start * n_partitions).cast("int")
    assigned.repartitionById(n_partitions, partition_id).write.partitionBy(
        "shard_id"
    ).parquet(path)
    return docs.sparkSession.read.schema(assigned.schema).parquet(path)


def hash_prefix(shard_id: Column | str = "shard_id") -> Column:
    """Return the hash prefix shared by a shard's documents, as a string of 0s and 1s."""
    return F.substring(F.bin(shard_id), 2, _HASH_BITS)


def _doc_hash_key() -> Column:
    """Return a document's hash, encoded as a bucket id at the maximum depth."""
    hashed = F.when(F.isnull("doc_id"), F.xxhash64(text_or_empty())).otherwise(
        F.xxhash64(F.col("doc_id").cast("long"))
    )
    return F.shiftrightunsigned(hashed, 64 - _HASH_BITS) + 2**_HASH_BITS


def _bucket_of(key: Column | str, depth: Column) -> Column:
    return F.call_function(
        "shiftright", F.col(key) if isinstance(key, str) else key, _HASH_BITS - depth
    )


def _locate(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``shard_id`` and ``depth`` by looking up each ``key`` in the directory.

    The directory is indexed by a prefix as long as its minimum bucket depth, and each slot lists the few
    buckets sharing that prefix. This keeps a single very deep bucket from repeatedly doubling the index size.
    """
    index_bits = F.lit(directory.agg(F.min("depth")).first()[0])
    slot = F.call_function("shiftright", F.col("shard_id"), F.col("depth") - index_bits)
    index = directory.groupBy(slot.alias("slot")).agg(
        F.collect_list(F.struct("shard_id", "depth")).alias("buckets")
    )
    matching_bucket = F.filter(
        "buckets",
        lambda bucket: bucket["shard_id"] == _bucket_of("key", bucket["depth"]),
    )[0]
    joined = rows.withColumn("slot", _bucket_of("key", index_bits)).join(
        _match_directory_join_hint(directory, index), "slot"
    )
    return joined.select(*rows.columns, matching_bucket.alias("bucket")).select(
        *rows.columns, "bucket.*"
    )


def _match_directory_join_hint(directory: DataFrame, derived: DataFrame) -> DataFrame:
    """Broadcast ``derived``, which is no larger than ``directory``, if the directory is broadcastable.

    A directory too large to broadcast has no hot bucket, so a shuffle join is not skewed.
    """
    return F.broadcast(derived) if is_broadcastable(directory) else derived


def _loads(entries: DataFrame, *group_cols: Column | str) -> DataFrame:
    return entries.groupBy(*group_cols).agg(
        F.count("*").alias("shard_docs"),
        F.sum("n_bytes").alias("shard_bytes"),
        F.min("key").alias("lowest_key"),
        F.max("key").alias("highest_key"),
    )


def _compute_descendant_loads(entries: DataFrame) -> DataFrame:
    """Compute the size and key range of the entries' buckets and of their descendants over the next few splits."""
    max_depth = F.least(F.col("depth") + _BITS_PER_PASS - 1, F.lit(_HASH_BITS))
    leaf_loads = _loads(entries, "depth", _bucket_of("key", max_depth))
    return (
        leaf_loads.select(
            F.explode(F.sequence("depth", max_depth)).alias("depth"),
            "shard_bytes",
            "lowest_key",
            "highest_key",
        )
        .groupBy(_bucket_of("lowest_key", F.col("depth")).alias("shard_id"), "depth")
        .agg(
            F.sum("shard_bytes").alias("shard_bytes"),
            F.min("lowest_key").alias("lowest_key"),
            F.max("highest_key").alias("highest_key"),
        )
    )


def _split_buckets(buckets: DataFrame, buckets_to_split: DataFrame) -> DataFrame:
    child_id = F.explode(F.array(2 * F.col("shard_id"), 2 * F.col("shard_id") + 1))
    children = buckets_to_split.select(
        child_id.alias("shard_id"), (F.col("depth") + 1).alias("depth")
    )
    return buckets.unionByName(children).join(buckets_to_split, "shard_id", "left_anti")
