"""Read delivered feed files, isolating corrupt records instead of failing the whole delivery.

In PERMISSIVE mode, Spark keeps the raw text of a record that has too few or too many fields, is invalid
JSON, or has a type mismatch. A record missing ``seq`` or ``received_at`` is also treated as corrupt.
CSV values may span lines, so an unclosed quote also consumes the text up to the next quote.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.frames import literal_columns, union_all
from tripledger.schema import FEEDS, Feed
from tripledger.session import run_in_parallel
from tripledger.sources.files import FORMATS, create_reader, table_path
from tripledger.sources.folders import Folder
from tripledger.sources.scratch import materialize, packed_scratch

# Extracts seq from a corrupt record's raw text: either the first CSV field or the "seq" JSON field.
_SEQ_PATTERN = r'(?:\A"?|"seq"\s*:\s*)(-?[0-9]+)"?\s*(?:[,}]|\z)'


@dataclass(frozen=True)
class Delivery:
    """All ``records`` by feed name, with their ``file`` and ``file_format``. Corrupt records have ``raw_text`` set."""

    records: Mapping[str, DataFrame]

    @property
    def feeds(self) -> dict[str, DataFrame]:
        """The well-formed records, by feed name."""
        is_well_formed = F.isnull("raw_text")
        return {
            name: df.where(is_well_formed).select(*FEEDS[name].columns)
            for name, df in self.records.items()
        }

    def broken(self) -> DataFrame:
        """Return the corrupt records: ``feed``, ``file``, ``file_format``, ``seq`` if recoverable, and ``raw_text``."""
        return union_all(
            df.where(F.isnotnull("raw_text")).select(
                *literal_columns(feed=name), "file", "file_format", "seq", "raw_text"
            )
            for name, df in self.records.items()
        )


def read_delivery(
    spark: SparkSession,
    folder: str,
    formats: Sequence[str] = FORMATS,
    feeds: Iterable[Feed] = tuple(FEEDS.values()),
    csv_header: bool = True,
) -> Delivery:
    """Read the ``feeds`` present in a data directory. A feed may be delivered in several ``formats`` at once."""
    data_dir = Folder(spark, folder)

    def read_feed(feed: Feed) -> dict[str, DataFrame]:
        paths = {fmt: table_path(data_dir.path, feed.name, fmt) for fmt in formats}
        dfs = [
            _read_feed_records(spark, feed, path, fmt, csv_header)
            for fmt, path in paths.items()
            if data_dir.exists(path)
        ]
        return {feed.name: union_all(dfs)} if dfs else {}

    return Delivery(
        {
            name: df
            for result in run_in_parallel(spark, read_feed, feeds)
            for name, df in result.items()
        }
    )


def _read_feed_records(
    spark: SparkSession, feed: Feed, path: str, file_format: str, csv_header: bool
) -> DataFrame:
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "raw_text",
        "header": csv_header,
    }
    parsed_df = (
        create_reader(spark, file_format)
        .options(**options)
        .schema(f"{feed.ddl}, raw_text string")
        .load(path)
    )
    records_df = parsed_df.select(
        "*",
        F.col("_metadata.file_path").alias("file"),
        *literal_columns(file_format=file_format),
    )
    if file_format != "parquet":
        # With column pruning, the parser validates only the selected columns, so parse them all once and materialize.
        with packed_scratch():
            records_df = materialize(records_df)
    incomplete_record_json = F.when(
        F.isnull("seq") | F.isnull("received_at"), F.to_json(F.struct(*feed.columns))
    )
    recovered_seq = F.regexp_extract("raw_text", _SEQ_PATTERN, 1).try_cast("bigint")
    return records_df.withColumns(
        {
            "seq": F.coalesce("seq", recovered_seq),
            "raw_text": F.coalesce("raw_text", incomplete_record_json),
        }
    )
