"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the
last only filter ``docs``, preserving any extra columns. Null text is treated as empty, a null id is
treated as a regular id, and empty input produces empty output. Each text, regardless of length, is
processed by a single task, which needs up to roughly 50x the text's size in memory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripledger.llm.corpus import read_table
from tripledger.llm.decontamination import drop_contaminated
from tripledger.llm.exact_dedup import drop_exact_duplicates
from tripledger.llm.language_id import drop_unidentified, train_classifier
from tripledger.llm.queries import packed_pieces
from tripledger.llm.simhash import drop_near_duplicates
from tripledger.sources.scratch import materialize_sequentially


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled rows and drop documents it cannot confidently classify.

    Documents with a tie between two languages are dropped. Duplicate rows each count in training and are
    kept or dropped together.
    """
    return drop_unidentified(docs, train_classifier(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, including fully duplicate rows, keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per SimHash cluster (3-word shingles, Hamming distance at most 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or approximate match of an item in the ``benchmark`` table.

    Any match is enough, regardless of which item matches best. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its ids and its position in a sequence of at most 4096 tokens.

    Duplicate rows are packed separately. See ``pack_documents`` for how placement ties are broken.
    """
    return packed_pieces(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return materialize_sequentially(read_table(spark, sf_dir), steps)
