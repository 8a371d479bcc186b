"""Defer provider reassignments so that the cost of loading detail rows is proportional to the batch size.

Reassigning a booking rewrites the file that contains it. A load can instead append to a table of *pending
reassignments*, and *settling* later applies many batches at once. Unlike credits, reassignments affect the
outcome of later rows, so any validation of detail rows in the meantime must take them into account.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.database import Changes, Database
from tripledger.plans.credits import (
    after_settling,
    append_pending_credits,
    settle_credits,
)
from tripledger.plans.loads import LoadResult
from tripledger.scaling.keyed import prune_to_batch_keys
from tripledger.scaling.sizes import broadcast_if_small
from tripledger.schema import BOOKINGS, DETAIL_TABLES
from tripledger.sources.scratch import materialize

# One row per reassignment: ``batch``, ``seq``, ``booking_id``, ``provider_before`` and ``provider_after``.
PENDING_REASSIGNMENTS = "pending_moves"

_ORIGINAL_PROVIDER_KEY = ["booking_id", "provider_id"]


def append_pending_reassignments(screened_df: DataFrame, version: int) -> Changes:
    """Append pending reassignments for detail rows that were screened against the given warehouse ``version``."""
    reassignments = screened_df.where("provider_after <> provider_before").withColumn(
        "batch", F.lit(version)
    )
    columns = ("seq", "booking_id", "provider_before", "provider_after", "batch")
    return Changes().append(PENDING_REASSIGNMENTS, reassignments.select(*columns))


def defer_side_effects(load_result: LoadResult, version: int) -> Changes:
    """Convert an insert load to append-only changes, recording its credits and reassignments as pending."""
    changes = Changes(change for change in load_result if change.mode == "append")
    if booking_screening := load_result.screenings.get(BOOKINGS):
        changes += append_pending_credits(booking_screening)
    if detail_screening := next(
        filter(None, map(load_result.screenings.get, DETAIL_TABLES)), None
    ):
        changes += append_pending_reassignments(detail_screening.effects, version)
    return changes


def with_pending_reassignments(db: Database) -> Database:
    """Apply pending reassignments on read. No key lookup is performed, and predicate pushdown still works."""
    if not _has_pending_reassignments(db):
        return db
    bookings = db[BOOKINGS.name].join(
        broadcast_if_small(materialize(_get_net_reassignments(db))),
        _ORIGINAL_PROVIDER_KEY,
        "left",
    )
    reassigned_df = bookings.withColumn(
        "provider_id", F.coalesce("reached", "provider_id")
    )
    return db.with_tables({BOOKINGS.name: reassigned_df.select(*BOOKINGS.columns)})


def settle_moves(db: Database) -> Changes:
    """Write pending reassignments to the bookings, skipping any whose provider another job has since changed."""
    if not _has_pending_reassignments(db):
        return Changes()
    reassignments = _get_net_reassignments(db)
    valid_df = reassignments.join(
        prune_to_batch_keys(db[BOOKINGS.name], reassignments, ["booking_id"]),
        _ORIGINAL_PROVIDER_KEY,
    )
    updates_df = materialize(
        valid_df.selectExpr("booking_id", "reached AS provider_id")
    )
    return (
        Changes()
        .update(BOOKINGS.name, updates_df)
        .replace(PENDING_REASSIGNMENTS, db[PENDING_REASSIGNMENTS].limit(0))
    )


def settle_all(db: Database) -> Changes:
    """Apply all pending credits and reassignments."""
    return settle_credits(db) + settle_moves(db)


def after_moving(job: Callable[..., LoadResult]) -> Callable[..., LoadResult]:
    """Wrap a job so that it reads bookings with pending reassignments applied and writes them in the same commit."""
    return after_settling(job, settle_moves)


def _has_pending_reassignments(db: Database) -> bool:
    return PENDING_REASSIGNMENTS in db and not db[PENDING_REASSIGNMENTS].isEmpty()


def _get_net_reassignments(db: Database) -> DataFrame:
    """Collapse each booking's pending reassignments to its original (``provider_id``) and final (``reached``) provider."""
    order_key = F.struct("batch", "seq")
    agg_exprs = F.min_by("provider_before", order_key).alias("provider_id"), F.max_by(
        "provider_after", order_key
    ).alias("reached")
    return db[PENDING_REASSIGNMENTS].groupBy("booking_id").agg(*agg_exprs)
