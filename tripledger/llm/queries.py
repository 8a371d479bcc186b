"""Corpus operators exposed as ``query(spark, data_dir)`` functions over the full ``documents`` table.

The queries use production parameters and return digests instead of long texts and token id lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm.alignment import (
    align_documents,
    count_pairs,
    load_tokenizers,
    score_alignments,
)
from tripledger.llm.corpus import is_held_out, read_table, tokenizer_file, text_or_empty
from tripledger.llm.decontamination import contamination_report
from tripledger.llm.exact_dedup import find_exact_duplicates
from tripledger.llm.language_id import identify_languages, train_classifier
from tripledger.llm.lm_scoring import score_documents
from tripledger.llm.packing import pack_documents
from tripledger.llm.records import write_records
from tripledger.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from tripledger.llm.sharding import (
    MAX_SHARD_BYTES,
    build_directory,
    hash_prefix,
    write_shards,
)
from tripledger.llm.simhash import near_duplicates
from tripledger.llm.substring_dedup import remove_repeated_passages
from tripledger.llm.token_counts import count_tokens, read_vocabulary
from tripledger.scaling.sizes import broadcast_if_small
from tripledger.sources.scratch import materialize, new_scratch_path

PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
COUNTING_VOCABULARY_FILE = "piece_bpe_32k.model"
END_OF_RECORD_ID = 1
ALIGNMENT_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the id retained for its text, its duplicate group size and its text's SHA-256."""
    groups = find_exact_duplicates(read_table(spark, data_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows, and return per-document word counts and the remaining text's SHA-256."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document secret counts, a SHA-256 of the pattern-matched spans, and all spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    pattern_spans = filter_spans(*(pattern.kind for pattern in SECRET_PATTERNS))
    return scan_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(pattern.kind)).cast("long").alias(f"n_{pattern.kind}")
            for pattern in SECRET_PATTERNS
        ),
        F.sha2(_format_struct_array(pattern_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_struct_array(F.col("spans"), "kind", "start", "end").alias("spans"),
        (F.size("spans") - F.size(pattern_spans)).cast("long").alias("n_entropy"),
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with context-tree weighting and a unigram model, holding out one of seven folds."""
    return score_documents(read_table(spark, data_dir), is_held_out(n_folds=7, fold=2))


def sharding(
    spark: SparkSession, data_dir: str, max_shard_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write the documents as shards (at most 64 MiB by default), and read back each document's shard assignment."""
    docs = read_table(spark, data_dir)
    directory = build_directory(docs, max_shard_bytes)
    written = write_shards(docs, directory, new_scratch_path(spark, "shards"))
    assignments = written.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "shard_id",
    )
    return assignments.join(broadcast_if_small(directory), "shard_id").select(
        *assignments.columns,
        hash_prefix().alias("hash_prefix"),
        "shard_docs",
        "shard_bytes",
        "oversized",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain ``benchmark`` items, and list the matches as item:distance:end, in words."""
    report = contamination_report(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        _format_struct_array(F.col("matches"), "item_id", "distance", "end_word").alias(
            "matches"
        ),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its component, at Hamming distance <= 3."""
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    groups = near_duplicates(read_table(spark, data_dir))
    return groups.select("doc_id", fingerprint, "component_id", "group_size", "kept")


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in a sequence of at most 4096 tokens, and the CRC-32 of its token ids."""
    return packed_pieces(read_table(spark, data_dir)).drop("ids")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` with the production tokenizer, and return each chunk with its ``ids`` and their checksum."""
    chunks = pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    return count_tokens(
        read_table(spark, data_dir),
        read_vocabulary(tokenizer_file(COUNTING_VOCABULARY_FILE)),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, holding out one of four folds from training."""
    docs = read_table(spark, data_dir)
    held_out = is_held_out(n_folds=4, fold=2)
    predictions = identify_languages(docs, train_classifier(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "fit"
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to record files, and read back each record's token offset, token count and CRC-32 of its ids."""
    output_dir = new_scratch_path(spark, "records")
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER_FILE)
    record_files = write_records(
        read_table(spark, data_dir), output_dir, tokenizer_path, END_OF_RECORD_ID
    )
    return record_files.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document, and return counts, link frequency scores and the groups' SHA-256."""
    tokenizers = load_tokenizers(*map(tokenizer_file, ALIGNMENT_TOKENIZER_FILES))
    aligned = align_documents(read_table(spark, data_dir), tokenizers, as_text=True)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    alignments = materialize(aligned.withColumn("groups_sha256", digest).drop("groups"))
    scored = score_alignments(alignments, count_pairs(alignments))
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def _format_struct_array(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a string, separating fields with colons and elements with commas."""
    return F.array_join(
        F.transform(
            structs, lambda item: F.concat_ws(":", *(item[field] for field in fields))
        ),
        ",",
    )
