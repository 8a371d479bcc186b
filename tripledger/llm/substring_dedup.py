"""Remove repeated passages by doubling the window length level by level.

A window can be repeated only if both its halves are. All short windows are therefore counted first, and
each subsequent level extends only the repeated ones to twice their length. A block of documents is
pruned as soon as it has no candidates left.

Documents are partitioned once into blocks of bounded size, and windows are counted in hash buckets.
Each level is one request/response round trip between blocks and buckets. A block sends each distinct window
once, so a passage in a third of all documents costs one entry per block. Positions are never shuffled, because
responses are returned in request order. The first level therefore shuffles about four bytes per word.

If each of n blocks wrote to each of n buckets, a huge corpus would end up with one message per word.
Above ``max_fan_out`` blocks, requests are therefore routed through n relays, each of which merges the
requests of sqrt(n) blocks for sqrt(n) buckets. Even at 100 TB, a task then sends under 4,000 messages.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tripledger.frames import local_frame
from tripledger.llm.corpus import select_texts
from tripledger.llm.dealing import assign_hash_groups
from tripledger.llm.kernels.repeats import (
    WindowLevel,
    RoutingConfig,
    build_bucket_responses,
    build_lookup_requests,
    cut,
    build_relay_responses,
    forward_relay_requests,
)
from tripledger.settings import shuffle_partitions
from tripledger.sources.scratch import materialize

WINDOW = 35
# Nearly all shorter windows repeat in a large corpus, so counting them would prune nothing.
SHORTEST_LEVEL = 8
BLOCK_BYTES = 8 * 2**20
MAX_FAN_OUT = 4096

_MESSAGE_SCHEMA = "block long, bucket long, payload binary"
_RESULT_SCHEMA = """doc_id long, n_words long, n_removed long, kept_text string,
    removed_spans array<struct<start: long, end: long>>"""


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW,
    shortest_level: int = SHORTEST_LEVEL,
    block_bytes: int = BLOCK_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace. Repeats are detected on the original input, and every occurrence is
    removed, including those within one document. Doubling stops at ``window``, since longer repeats cover no
    additional words. ``shortest_level``, ``block_bytes`` and ``max_fan_out`` affect only the execution plan.

    Returns for every row ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the remaining words, joined
    by spaces) and ``removed_spans`` (zero-based word positions, end exclusive). A null or empty text has
    no words. Duplicate rows count as repeats of each other, and all are reported. A long text stays in one
    block, which needs about twenty times its size in memory.
    """
    blocks = _DocumentBlocks.of(docs, block_bytes, max_fan_out)
    repeats = None
    for length in level_lengths(window, shortest_level):
        repeats = blocks.count(WindowLevel(length, final=length == window), repeats)
    return blocks.cut(repeats)


def repeat_profile(
    docs: DataFrame,
    shortest_level: int = SHORTEST_LEVEL,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Report how much each ``window`` length would remove, doubling it until no repeats remain.

    Returns ``window``, ``n_docs`` and ``n_removed`` for each length that has repeats.
    """
    blocks = _DocumentBlocks.of(docs, block_bytes)
    repeats = None
    profile = []
    for doublings in count():
        level, responses = blocks.count(
            WindowLevel(shortest_level << doublings, final=True), repeats
        )
        repeats = level, materialize(responses)
        n_docs, n_removed = (
            blocks.cut(repeats)
            .where("n_removed > 0")
            .agg(F.count("*"), F.sum("n_removed"))
            .first()
        )
        if not n_docs:
            return local_frame(
                docs.sparkSession, profile, "window long, n_docs long, n_removed long"
            )
        profile.append((level.length, n_docs, n_removed))


def level_lengths(window: int, shortest_level: int = SHORTEST_LEVEL) -> list[int]:
    """Return lengths that double up to ``window``, such as 9, 18, 35. Halves of an odd length overlap by one word."""
    if window < 1:
        raise ValueError("a window has at least one word")
    half = (window + 1) // 2
    return (
        [*level_lengths(half, shortest_level), window]
        if shortest_level <= half < window
        else [window]
    )


@dataclass(frozen=True)
class _DocumentBlocks:
    """Documents grouped by block. All levels of a query reuse the same shuffle output."""

    docs: GroupedData
    routes: RoutingConfig

    @classmethod
    def of(
        cls, docs: DataFrame, block_bytes: int, max_fan_out: int = MAX_FAN_OUT
    ) -> _DocumentBlocks:
        n_partitions = shuffle_partitions(docs.sparkSession)
        texts, n_blocks = assign_hash_groups(
            select_texts(docs), block_bytes, min_groups=n_partitions
        )
        assigned = texts.select(F.col("group").alias("block"), "doc_id", "text")
        relay_width = math.ceil(math.sqrt(n_blocks)) if n_blocks > max_fan_out else None
        return cls(
            assigned.repartition(n_partitions, "block").groupBy("block"),
            RoutingConfig(n_blocks, relay_width),
        )

    def count(
        self, level: WindowLevel, repeats: tuple[WindowLevel, DataFrame] | None
    ) -> tuple[WindowLevel, DataFrame]:
        """Count the windows whose halves were both repeated at the previous level, or all at the first level."""
        routes = self.routes
        if repeats is None:
            requests = self.docs.applyInArrow(
                lambda docs: build_lookup_requests(docs, None, None, level, routes),
                _MESSAGE_SCHEMA,
            )
        else:
            previous_level, previous_responses = repeats
            requests = self.docs.cogroup(
                previous_responses.groupBy("block")
            ).applyInArrow(
                lambda docs, responses: build_lookup_requests(
                    docs, responses, previous_level, level, routes
                ),
                _MESSAGE_SCHEMA,
            )
        return level, (
            _resolve_via_relays(requests, level)
            if routes.relay_width
            else _resolve_in_buckets(requests, level)
        )

    def cut(self, repeats: tuple[WindowLevel, DataFrame]) -> DataFrame:
        """Return the documents with the repeated windows of a final level removed."""
        (level, final_responses), n_buckets = repeats, self.routes.n_buckets
        return self.docs.cogroup(final_responses.groupBy("block")).applyInArrow(
            lambda docs, responses: cut(docs, responses, level, n_buckets),
            _RESULT_SCHEMA,
        )


def _resolve_in_buckets(requests: DataFrame, level: WindowLevel) -> DataFrame:
    """Return the responses to requests addressed to buckets."""
    return requests.groupBy("bucket").applyInArrow(
        lambda bucket_requests: build_bucket_responses(bucket_requests, level),
        _MESSAGE_SCHEMA,
    )


def _resolve_via_relays(requests: DataFrame, level: WindowLevel) -> DataFrame:
    """Return the responses to requests addressed to relays. Both directions reuse the same shuffle of the requests."""
    relays = requests.repartition(
        shuffle_partitions(requests.sparkSession), "bucket"
    ).groupBy("bucket")
    merged_requests = relays.applyInArrow(
        lambda relay_requests: forward_relay_requests(relay_requests, level),
        _MESSAGE_SCHEMA,
    )
    return relays.cogroup(
        _resolve_in_buckets(merged_requests, level).groupBy("block")
    ).applyInArrow(
        lambda relay_requests, responses: build_relay_responses(
            relay_requests, responses, level
        ),
        _MESSAGE_SCHEMA,
    )
