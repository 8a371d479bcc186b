"""Exact deduplication with content-defined chunking, using only built-in DataFrame functions.

Texts are split at content-defined boundaries. The chunks are shuffled once, to deduplicate them and
assign identifiers. Each document is then represented by its *recipe*, the ordered list of its chunk
identifiers, which is about 1% of its size.

A chunk identifier consists of the chunk's digest and its *variant*, its rank among the distinct chunks
with that digest. Colliding chunks are compared byte by byte, so two recipes are equal if and only if
the texts are equal, even with a weak digest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.arrays import bind
from tripledger.llm.corpus import DOCUMENT_KEY, apply_dedup_decisions, select_texts
from tripledger.scaling.salting import salted_join, with_group_totals
from tripledger.scaling.sizes import has_tiny_sources
from tripledger.sources.scratch import materialize

# An atom is 16 to 256 bytes long and ends before the first sentence terminator or newline in that range.
_ATOM_PATTERN = r"(?s).{1,16}[^.!?\n]{0,240}"
# Maps each byte to one character, so a regex can split arbitrary bytes losslessly.
_BINARY_CHARSET = "ISO-8859-1"
_MEAN_ATOMS_PER_CHUNK = 16
_MAX_ATOMS_PER_CHUNK = 64

DigestFunction = Callable[[Column], Column]


def content_defined_chunks(text: Column) -> Column:
    """Split a text into an array of binary chunks of at most 16 KiB, typically about 1 KiB each.

    Chunk boundaries are determined by atom hashes, so an edit changes only nearby chunks.
    """

    def chunk_atoms(atoms: Column) -> Column:
        def boundary_or_null(atom: Column, index: Column) -> Column:
            return F.when(
                (index == 0) | (F.pmod(F.xxhash64(atom), _MEAN_ATOMS_PER_CHUNK) == 0),
                index + 1,
            )

        def split_segment(boundary: Column, next_boundary: Column) -> Column:
            stop = F.coalesce(next_boundary, F.size(atoms) + 1)

            def build_chunk(start: Column) -> Column:
                atom_slice = F.slice(
                    atoms, start, F.least(stop - start, F.lit(_MAX_ATOMS_PER_CHUNK))
                )
                return F.encode(F.array_join(atom_slice, ""), _BINARY_CHARSET)

            return F.transform(
                F.sequence(boundary, stop - 1, F.lit(_MAX_ATOMS_PER_CHUNK)), build_chunk
            )

        return bind(
            F.array_compact(F.transform(atoms, boundary_or_null)),
            lambda boundaries: F.flatten(
                F.zip_with(
                    boundaries,
                    F.slice(boundaries, 2, F.size(boundaries)),
                    split_segment,
                )
            ),
        )

    return bind(
        F.regexp_extract_all(
            F.decode(text.cast("binary"), _BINARY_CHARSET), F.lit(_ATOM_PATTERN), 0
        ),
        chunk_atoms,
    )


def build_chunk_recipes(
    docs: DataFrame, digest: DigestFunction = F.xxhash64
) -> DataFrame:
    """Return one row per document with the ``DOCUMENT_KEY`` columns, ``text_sha256``, ``n_rows`` and ``recipe``.

    ``recipe`` lists the (position, digest, variant) of each chunk and is empty for a null or empty text.
    ``n_rows`` is the number of times the row occurs in the input.
    """
    texts = select_texts(docs, for_python=False).withColumn(
        "text_sha256", F.sha2("text", 256)
    )
    chunks = texts.select(
        *DOCUMENT_KEY,
        "text_sha256",
        F.posexplode_outer(content_defined_chunks(F.col("text"))).alias(
            "position", "chunk"
        ),
    ).withColumn("digest", digest(F.col("chunk")))

    variants = materialize(_find_digest_collisions(chunks))
    join_keys = ["digest", "chunk"]
    if has_tiny_sources(variants):
        chunks_with_variants = chunks.join(F.broadcast(variants), join_keys, "left")
    else:
        chunks_with_variants = salted_join(
            chunks, variants, join_keys, spread_by=["doc_id", "position"], how="left"
        )

    recipe_entry = F.struct(
        "position", "digest", F.coalesce("variant", F.lit(0)).alias("variant")
    )
    return chunks_with_variants.groupBy(*DOCUMENT_KEY, "text_sha256").agg(
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("n_rows"),
        F.sort_array(
            F.collect_set(F.when(F.isnotnull("position"), recipe_entry))
        ).alias("recipe"),
    )


def find_exact_duplicates(
    docs: DataFrame, digest: DigestFunction = F.xxhash64
) -> DataFrame:
    """Group identical texts and mark the document with the largest ``doc_id`` in each group as kept.

    Returns one row per document with the ``DOCUMENT_KEY`` columns, ``n_rows``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. Null and empty texts form one group. Duplicate rows are reported
    once, but each counts towards ``group_size``. A null id is kept only if its group has no other id.
    Long texts are chunked map-side, so only their chunks are shuffled.
    """
    groups = with_group_totals(
        materialize(build_chunk_recipes(docs, digest)),
        ["recipe"],
        spread_by=["doc_id"],
        keep_id=(F.max, "doc_id"),
        group_size=(F.sum, "n_rows"),
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return groups.select(
        *DOCUMENT_KEY, "n_rows", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return exactly one row of ``docs`` per distinct text, preserving all columns."""
    return apply_dedup_decisions(docs, find_exact_duplicates(docs))


def _find_digest_collisions(chunks: DataFrame) -> DataFrame:
    """Return chunks that share a digest with a lower-sorting chunk, numbered from 1. Empty for a strong digest.

    Partial aggregation deduplicates chunks within each task, so a chunk present in every document is not a hot key.
    """
    chunks_by_digest = chunks.groupBy("digest").agg(
        F.sort_array(F.collect_set("chunk")).alias("chunks")
    )
    collisions = chunks_by_digest.where(F.size("chunks") > 1)
    return collisions.select(
        "digest", F.posexplode("chunks").alias("variant", "chunk")
    ).where("variant > 0")
