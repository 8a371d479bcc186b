"""Multiplex several feeds into one log, so that a single stream preserves row order across feeds."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.frames import literal_columns, union_all
from tripledger.schema import FEEDS, INSERT_FEEDS, Feed


@dataclass(frozen=True)
class FeedLog(Feed):
    """A feed with the combined columns of all ``feeds``, plus a ``feed`` column identifying each row's source."""

    feeds: tuple[Feed, ...] = ()

    @classmethod
    def of(cls, name: str, feeds: Iterable[Feed]) -> FeedLog:
        feeds = tuple(feeds)
        return cls(
            name,
            (
                "feed",
                *dict.fromkeys(column for feed in feeds for column in feed.payload),
            ),
            feeds=feeds,
        )

    def merge(self, feed_rows: Mapping[str, DataFrame]) -> DataFrame:
        """Union the DataFrames in ``feed_rows``, keyed by feed name, into the log schema."""
        tagged_dfs = (
            feed_rows[feed.name].select("*", *literal_columns(feed=feed.name))
            for feed in self.feeds
        )
        return union_all(tagged_dfs).select(*self.columns)

    def split(self, log_df: DataFrame) -> dict[str, DataFrame]:
        """Split the log into DataFrames keyed by feed name, each with its feed's schema."""
        return {
            feed.name: log_df.where(F.col("feed") == feed.name).select(*feed.columns)
            for feed in self.feeds
        }


INSERT_LOG = FeedLog.of("insert_log", INSERT_FEEDS)
CHANGE_LOG = FeedLog.of("change_log", FEEDS.values())
