"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.frames import local_frame
from tripledger.llm.sql import get_statement

SYLLABLES = {
    "en": ("th", "ing", "er", "ou", "wh", "ly", "ea", "sh"),
    "de": ("sch", "ung", "ü", "keit", "pf", "ß", "ein", "tz"),
    "ru": ("ст", "но", "ов", "ра", "ли", "щи", "ка", "ен"),
}
# Names that collide with the operators' output and intermediate columns, plus one containing a dot.
CLASHING_COLUMNS = """text_hash kept n_rows row salt chunk digest position recipe block bucket key slot depth shard_id
    n_bytes token held_out score lang_pred spans fingerprint component matches item_id lane ids counts docs listed
    a.b""".split()


def generate_text(seed: object, n_words: int, lang: str = "en") -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(f"{seed} {lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices((" ", ". ", ".\n"), (12, 2, 1))[0] for word in words
    ).rstrip()


def generate_long_text() -> str:
    """Generate a single text larger than 2 MB."""
    return " ".join([generate_text("very long", 6_000)] * 60)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "12345 ... !!!"),
    (5, "One"),
    (6, "naïve\u00a0CAFÉ İ 😀😀 中文\x00\x1c <|endoftext|> e\u0301"),
    (7, generate_text("long", 30_000)),
    (8, "x" * 20_000),
    (9, generate_text("twice", 60)),
    (9, generate_text("twice", 60)),
    (10, generate_text("one id", 50)),
    (10, generate_text("other text", 50)),
    (None, generate_text("no id", 40)),
    (None, None),
    (-(2**63), generate_text("tie", 70)),
    (2**63 - 1, generate_text("tie", 70)),
]


def frame(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a two-partition DataFrame from the rows, with extra columns to expose name collisions."""
    extra_columns = [F.lit(f"own {name}").alias(name) for name in CLASHING_COLUMNS]
    return local_frame(spark, rows, schema).coalesce(2).select("*", *extra_columns)


def read_text_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    """Read the first two columns of a generated table as (id, text) tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(table[0].to_pylist(), table[1].to_pylist(), strict=True))


def run_reference_sql(name: str, data_dir: str) -> list[dict]:
    """Run the named reference SQL statement in DuckDB against the documents in ``data_dir``."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    return connection.sql(get_statement(name)).to_arrow_table().to_pylist()


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split on ASCII whitespace, optionally lowercasing ASCII letters only."""
    encoded = (text or "").encode()
    return [word.decode() for word in (encoded.lower() if lower else encoded).split()]
