"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

Texts are tokenized map-side. Their token IDs are shuffled once into size-bounded buckets (*lanes*),
and each lane is packed online, independently of the others. Documents are assigned to lanes and ordered
within them by hash, so sources are mixed and a retried task produces the same sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.corpus import select_texts
from tripledger.llm.dealing import assign_hash_groups
from tripledger.llm.kernels.sum_of_squares import ID_TYPE, pack_lane
from tripledger.llm.tokenizing import load_encoder, make_tokenize_step

CAPACITY = 4096
MIN_CUT = 16
LANE_BYTES = 16 * 2**20

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = CAPACITY,
    min_cut: int | None = MIN_CUT,
    lane_bytes: int = LANE_BYTES,
) -> DataFrame:
    """Assign every token of every row to exactly one sequence of at most ``capacity`` tokens.

    Each document is encoded with the ``tokenizers`` file at ``tokenizer_path``, which executors need not be able to
    read, and terminated with ``end_id``. Documents longer than a sequence are split. At the end of a lane, the least
    full open sequences are also split to fill other gaps of at least ``min_cut`` tokens; None leaves those gaps unfilled.

    Returns one row per piece: ``doc_id``, ``start`` within its document, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` within the sequence, and ``ids`` as little-endian unsigned 32-bit integers.
    A null or empty text yields only ``end_id``. Duplicate rows are each packed. Ties between fill levels go to
    the highest. Long texts are tokenized in one call, which takes roughly 50 times their size in memory.
    """
    if capacity < 1 or (min_cut is not None and min_cut < 1):
        raise ValueError("capacity and min_cut must be positive")
    encoder = load_encoder(tokenizer_path, end_id)
    tokenize = make_tokenize_step(docs.sparkSession, encoder)
    id_type = encoder.id_type
    texts, n_lanes = assign_hash_groups(select_texts(docs), lane_bytes)
    sort_key = F.xxhash64("text_hash", "doc_id").alias("arrival")
    bucketed = texts.select(F.col("group").alias("lane"), sort_key, "doc_id", "text")
    lanes = bucketed.mapInArrow(
        tokenize, "lane long, arrival long, doc_id long, ids binary"
    ).groupBy("lane")
    return lanes.applyInArrow(
        lambda lane: pack_lane(lane, id_type, n_lanes, capacity, min_cut),
        _PIECES_SCHEMA,
    )


def padded_length(n_tokens: Column, capacity: int = CAPACITY) -> Column:
    """Return a sequence's training length: ``n_tokens`` if it is a power of two, otherwise ``capacity``."""
    return F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, its pieces' ``offsets`` and its padded ``ids``."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    n_bytes = (ID_TYPE.itemsize * padded_length(F.col("n_tokens"), capacity)).cast(
        "int"
    )
    padded_ids = F.rpad(
        concatenated_ids, n_bytes, F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )
