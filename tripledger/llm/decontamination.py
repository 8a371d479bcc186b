"""Benchmark contamination detection using approximate string matching with a pigeonhole filter.

A match for an item of m words may have up to k = floor(m * ``max_error_rate``) word insertions, deletions
or substitutions. If the item is split into k + 1 pieces, any match contains at least one of them exactly.
Each text is searched for exact piece hits, and only the region around a hit is verified with Myers'
bit-parallel edit distance. Words are alphanumeric runs, so case, punctuation and layout never count as errors.

The items are broadcast to avoid shuffling the texts. If the benchmark's measured size is too large to
broadcast, a fixed-size bitmap filter is broadcast instead, and the hits that pass it are joined to the pieces.
Both plans scan the corpus once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripledger.llm.corpus import (
    DOCUMENT_KEY,
    select_texts,
    text_or_empty,
    anti_join_documents,
)
from tripledger.llm.dealing import compute_num_groups
from tripledger.llm.kernels.edit_match import (
    to_match_batches,
    find_items,
    index_items,
    piece_keys,
    find_candidate_keys,
)
from tripledger.llm.kernels.text import SMALL_SLICE_BYTES, iter_slices
from tripledger.scaling.keyed import join_on_key
from tripledger.scaling.salting import salted_join
from tripledger.sources.scratch import materialize

MAX_ERROR_RATE = 0.2
BLOCK_BYTES = 8 * 2**20
# Number of 64-bit words in the bitmap (32 MiB in total).
_BITMAP_SIZE = 2**22


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    max_error_rate: float = MAX_ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row for each pair of a ``docs`` row and a ``benchmark`` row (``item_id``, ``text``) that it contains.

    The output has the ``DOCUMENT_KEY`` columns, ``item_id``, the minimum edit ``distance`` in words, and
    ``end_word``, the number of words up to the end of that match. Ties go to the earliest match. Documents
    and items with null text or no words never match. Long texts are searched whole, using about 50 times
    their size in memory. ``block_bytes`` is the broadcast threshold and affects only the plan, not the result.
    """
    if not 0 <= max_error_rate < 1:
        raise ValueError("max_error_rate must be at least 0 and below 1")
    texts = select_texts(docs)
    items = benchmark.select("item_id", text_or_empty().alias("text"))
    item_id_type = dict(items.dtypes)["item_id"]
    n_blocks = compute_num_groups(items, block_bytes)
    schema = StructType.fromDDL(
        f"doc_id long, text_hash long, item_id {item_id_type}, distance long, end_word long"
    )
    if n_blocks == 1:
        return _search_by_broadcast(texts, items.distinct(), max_error_rate, schema)
    return _search_by_join(texts, items.distinct(), max_error_rate, schema, n_blocks)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, max_error_rate: float = MAX_ERROR_RATE
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``matches`` (item_id, distance, end_word) per row, including duplicates."""
    matches = find_benchmark_items(docs, benchmark, max_error_rate)
    matches_agg = F.sort_array(
        F.collect_set(F.struct("item_id", "distance", "end_word"))
    ).alias("matches")
    joined = join_on_key(
        select_texts(docs).select(*DOCUMENT_KEY),
        matches.groupBy(*DOCUMENT_KEY).agg(matches_agg),
        DOCUMENT_KEY,
        "left",
    )
    return joined.select(
        "doc_id",
        F.isnotnull("matches").alias("contaminated"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, max_error_rate: float = MAX_ERROR_RATE
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns. Duplicate rows are kept or dropped together."""
    return anti_join_documents(
        docs, find_benchmark_items(docs, benchmark, max_error_rate)
    )


def _search_by_broadcast(
    texts: DataFrame, items: DataFrame, max_error_rate: float, schema: StructType
) -> DataFrame:
    """Find and materialize matches by broadcasting an index of the items, which must fit in one block."""
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        index_items(items.toArrow(), max_error_rate)
    )
    arrow_schema = to_arrow_schema(schema)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], SMALL_SLICE_BYTES)
        ):
            yield from to_match_batches(
                rows.select(DOCUMENT_KEY),
                list(find_items(rows["text"], broadcast_index.value)),
                arrow_schema,
            )

    matches = materialize(texts.mapInArrow(search_batches, schema))
    broadcast_index.destroy()
    return matches


def _search_by_join(
    texts: DataFrame,
    items: DataFrame,
    max_error_rate: float,
    schema: StructType,
    n_blocks: int,
) -> DataFrame:
    """Find and materialize matches for any number of items, joining each text only to items it shares a piece with."""
    items = materialize(items.withColumn("serial", F.monotonically_increasing_id()))
    extract_piece_keys = partial(piece_keys, max_error_rate=max_error_rate)
    pieces = materialize(
        items.mapInArrow(extract_piece_keys, "serial long, key long, length long")
    )
    candidate_texts = materialize(
        _with_candidate_keys(texts, pieces).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    hits = salted_join(
        candidate_texts.select("row", F.explode("keys").alias("key")),
        pieces,
        ["key"],
        spread_by=["row"],
    )
    candidate_pairs = salted_join(
        materialize(hits.select("row", "serial").distinct()),
        items,
        ["serial"],
        spread_by=["row"],
    )
    # Limit each row to one block of items, even if a text contains the entire benchmark.
    blocks = candidate_pairs.groupBy("row", F.pmod(F.xxhash64("serial"), n_blocks))
    texts_with_items = candidate_texts.join(
        blocks.agg(F.collect_list(F.struct("item_id", "text")).alias("items")), "row"
    )
    arrow_schema = to_arrow_schema(schema)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = []
            for row, candidate_items in enumerate(batch["items"]):
                index = index_items(
                    pa.Table.from_struct_array(candidate_items.values),
                    max_error_rate,
                    filter_bits=0,
                )
                matches += [
                    (row, *match[1:])
                    for match in find_items(batch["text"][row : row + 1], index)
                ]
            yield from to_match_batches(
                batch.select(DOCUMENT_KEY), matches, arrow_schema
            )

    return materialize(
        texts_with_items.select(*DOCUMENT_KEY, "text", "items").mapInArrow(
            verify_candidates, schema
        )
    )


def _with_candidate_keys(texts: DataFrame, pieces: DataFrame) -> DataFrame:
    """Keep the texts that may contain a piece and add their candidate ``keys``, which can include false positives."""
    bit_mask = F.expr("shiftleft(1L, int(key & 63))")
    bitmap_entries = (
        pieces.groupBy(F.pmod(F.shiftright("key", 6), _BITMAP_SIZE))
        .agg(F.bit_or(bit_mask))
        .toArrow()
    )
    bitmap = np.zeros(_BITMAP_SIZE, np.uint64)
    bitmap[bitmap_entries[0].to_numpy()] = bitmap_entries[1].to_numpy().view(np.uint64)
    key_lengths = {row.length for row in pieces.select("length").distinct().collect()}
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], SMALL_SLICE_BYTES)
        ):
            keys = find_candidate_keys(
                rows["text"], key_lengths, broadcast_bitmap.value
            )
            yield rows.append_column("keys", keys).filter(
                keys.value_lengths().to_numpy() > 0
            )

    return texts.mapInArrow(filter_batches, f"{texts.schema.toDDL()}, keys array<long>")
