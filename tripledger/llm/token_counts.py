"""Count greedy WordPiece tokens with a linear-time longest-match automaton, in one scan and without a shuffle.

The automaton's size depends only on the vocabulary, at 32 bytes per distinct piece prefix.
"""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripledger.llm.corpus import make_text_udf, select_texts
from tripledger.llm.kernels.automaton import (
    WORD_START,
    build_automaton,
    count_text_pieces,
)
from tripledger.llm.kernels.text import LARGE_SLICE_BYTES


def word_piece_vocabulary(entries: Iterable[str]) -> list[bytes]:
    """Encode WordPiece vocabulary entries as bytes. A ``##`` prefix marks a continuation piece."""
    return [
        entry[2:].encode() if entry.startswith("##") else WORD_START + entry.encode()
        for entry in entries
        if entry
    ]


def read_vocabulary(path: str) -> list[bytes]:
    """Read the pieces from a SentencePiece ``.model`` file, or from a text file with one WordPiece entry per line."""
    if not path.endswith(".model"):
        return word_piece_vocabulary(Path(path).read_text(encoding="utf-8").split("\n"))
    model = SentencePieceProcessor(model_file=path)

    def piece_to_bytes(piece_id: int) -> bytes:
        piece = model.id_to_piece(piece_id)
        # Byte pieces have the form <0x41>, and U+2581 represents the space before a word.
        return (
            bytes.fromhex(piece[3:5])
            if model.is_byte(piece_id)
            else piece.encode().replace("▁".encode(), WORD_START)
        )

    piece_ids = range(model.get_piece_size())
    return [
        piece_to_bytes(piece_id)
        for piece_id in piece_ids
        if not (model.is_control(piece_id) or model.is_unknown(piece_id))
    ]


def count_tokens(docs: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for every row.

    Words are split on ASCII whitespace and have no length limit. Each is tokenized left to right by greedy
    longest match. A word that cannot be fully tokenized this way is unknown and counts as one token.
    A null or empty text has no tokens, and duplicate rows are all reported. A long text is processed in full by
    a single task.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(build_automaton(vocabulary))
    counts_schema = "n_words long, n_tokens long, n_unknown long"
    count_udf = make_text_udf(
        lambda texts: count_text_pieces(texts, automaton.value),
        counts_schema,
        LARGE_SLICE_BYTES,
    )
    return (
        select_texts(docs)
        .select("doc_id", count_udf(F.col("text")).alias("counts"))
        .select("doc_id", "counts.*")
    )
