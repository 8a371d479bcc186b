"""Insert loads that combine accepted rows, their side effects and quarantined rows into one set of changes.

An accepted booking credits its owner's wallet. An accepted detail row may reassign its booking to
another provider. A rejected row is stored raw in its feed's quarantine table and has no other effect.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.database import TableChange, Changes, Database
from tripledger.functions.logic import select_by_name
from tripledger.operators.admission import (
    ScreeningResult,
    is_accepted,
    screen_bookings,
    screen_details,
    screen_master,
    reject_unrouted_rows,
    screen_details_split,
)
from tripledger.operators.consolidation import final_providers
from tripledger.operators.lookups import SINCE
from tripledger.operators.loyalty import closing_wallets
from tripledger.operators.validation import filter_by_target
from tripledger.scaling.sizes import is_broadcastable, find_large_groups
from tripledger.schema import (
    BOOKING_FEED,
    BOOKINGS,
    CLIENTS,
    DETAIL_FEED,
    DETAIL_LOAD_ORDER,
    DETAIL_TABLES,
    MASTER_FEED,
    MASTER_TABLES,
    PLANS,
    PROVIDERS,
    TRIPS,
    Feed,
    Table,
    quarantine_table_name,
)
from tripledger.session import run_in_parallel
from tripledger.sources.deliveries import Delivery
from tripledger.sources.scratch import materialize
from tripledger.sources.warehouse import Warehouse

QUARANTINED_RECORDS = "quarantine_records"
# Tables within a stage are independent and are screened in parallel.
_MASTER_LOAD_STAGES = ((PLANS, PROVIDERS), (CLIENTS,), (TRIPS,))
# Rejection reasons that late-arriving parent rows or updates can resolve.
RETRYABLE_REASONS = {
    BOOKING_FEED: ("unknown_provider", "no_owner"),
    DETAIL_FEED: ("no_booking", "no_provider"),
}


class LoadResult(Changes):
    """Table changes from a load, with screening results keyed by target table (None for unrouted rows)."""

    def __init__(
        self,
        changes: Iterable[TableChange] = (),
        screenings: Mapping[Table | None, ScreeningResult] | None = None,
    ):
        super().__init__(changes)
        self.screenings = dict(screenings or {})

    def then(self, other: LoadResult) -> LoadResult:
        """Return a combined result that applies this load followed by ``other``."""
        return LoadResult(self + other, self.screenings | other.screenings)


FeedJob = Callable[[Database, Mapping[str, DataFrame]], LoadResult]


def build_append_load(
    screening: ScreeningResult,
    tables: Sequence[Table],
    side_effects: Iterable[TableChange] = (),
) -> LoadResult:
    """Build a load that appends accepted rows to ``tables`` and rejected rows to the quarantine table."""
    changes = Changes().append(
        quarantine_table_name(screening.feed), screening.rejected()
    )
    for table in tables:
        changes = changes.append(table.name, screening.accepted(table))
    return LoadResult(
        changes + side_effects, dict.fromkeys(tables or [None], screening)
    )


def append_rows(db: Database, table: Table, feed_rows: DataFrame) -> LoadResult:
    """Load the feed rows that target ``table``, including that table's side effects."""
    if table is BOOKINGS:
        return ingest_bookings(db, feed_rows)
    if table in DETAIL_TABLES:
        return ingest_details(db, filter_by_target(feed_rows, table), tables=[table])
    return build_append_load(
        screen_master(
            db,
            feed_rows,
            table,
            small=is_broadcastable(filter_by_target(feed_rows, table)),
        ),
        [table],
    )


def ingest_bookings(db: Database, feed_rows: DataFrame) -> LoadResult:
    """Append accepted bookings and credit their cashback at each owner's current tier."""
    return build_booking_load(screen_bookings(db, feed_rows))


def build_booking_load(screening: ScreeningResult) -> LoadResult:
    """Build the table changes for screened bookings, including wallet credits."""
    wallets = closing_wallets(screening.rows.where(is_accepted()))
    return build_append_load(
        screening, [BOOKINGS], side_effects=Changes().update(CLIENTS.name, wallets)
    )


def ingest_details(
    db: Database,
    feed_rows: DataFrame,
    *,
    turn: Column | None = None,
    tables: Sequence[Table] = DETAIL_TABLES,
) -> LoadResult:
    """Append accepted activity, hotel and transport rows and consolidate their trips."""
    return build_detail_load(screen_details(db, feed_rows, turn), tables)


def build_detail_load(
    screening: ScreeningResult, tables: Sequence[Table] = DETAIL_TABLES
) -> LoadResult:
    """Build the table changes for screened detail rows, including provider reassignments."""
    providers = final_providers(screening.effects).select("booking_id", "provider_id")
    return build_append_load(
        screening, tables, side_effects=Changes().update(BOOKINGS.name, providers)
    )


def load_feeds(db: Database, feeds: Mapping[str, DataFrame]) -> LoadResult:
    """Load a delivery of any of the three insert feeds table by table, parent tables first."""
    phase = select_by_name(
        F.col("kind"),
        {table.tag: F.lit(index) for index, table in enumerate(DETAIL_LOAD_ORDER)},
    )
    return _load_feeds_in_dependency_order(
        db,
        feeds,
        stamps=[],
        detail_turn=F.struct(F.zeroifnull(phase).alias("phase"), "seq"),
    )


def replay_log(db: Database, feeds: Mapping[str, DataFrame]) -> LoadResult:
    """Replay the insert feeds as a single log, screening each row against only those before it in ``seq`` order.

    Tables are still screened sequentially. Each accepted row is tagged with its ``seq`` and
    hidden from child rows with a lower one, which is equivalent to interleaving the feeds.
    """
    return _load_feeds_in_dependency_order(
        db, feeds, stamps=[F.col("seq").alias(SINCE)], detail_turn=None
    )


def load_delivery(
    db: Database, delivery: Delivery, job: FeedJob = load_feeds
) -> LoadResult:
    """Run ``job`` on a delivery's well-formed records and quarantine the malformed ones in the same commit."""
    return job(db, delivery.feeds).then(
        LoadResult(Changes().append(QUARANTINED_RECORDS, delivery.broken()))
    )


def apply_replay_step(db: Database, step: LoadResult) -> Database:
    """Return ``db`` with the accepted rows of ``step`` appended and tagged with ``seq``, for replaying later feeds."""
    return _with_appended_rows(db, step, [F.col("seq").alias(SINCE)])


def load_booking_batches(
    warehouse: Warehouse, batches: Mapping[str, DataFrame]
) -> dict[str, LoadResult | None]:
    """Commit labelled booking batches in order and return the load result for each label.

    A batch whose label is already committed is skipped and maps to None, so repeating the call
    after an interruption resumes from the first uncommitted batch.
    """
    return {
        label: warehouse.run(partial(ingest_bookings, feed_rows=rows), label)
        for label, rows in batches.items()
    }


def retry_rejected_bookings(db: Database) -> LoadResult:
    """Retry bookings quarantined for a missing parent row. Only those rejected again stay in quarantine."""
    return _retry_quarantined_rows(db, BOOKING_FEED, ingest_bookings)


def retry_rejected_details(db: Database) -> LoadResult:
    """Retry detail rows quarantined for a missing booking or provider. Only those rejected again stay in quarantine.

    Rows are processed in ``seq`` order across all kinds. Rows from separate script runs can share a ``seq``,
    so ``received_at`` breaks ties.
    """
    return _retry_quarantined_rows(
        db, DETAIL_FEED, partial(ingest_details, turn=F.struct("seq", "received_at"))
    )


def has_retryable_rows(db: Database, feed: Feed) -> bool:
    """Return whether the quarantine table of the booking or detail feed has any retryable rows."""
    return (
        quarantine_table_name(feed) in db
        and not db[quarantine_table_name(feed)].where(_is_retryable(feed)).isEmpty()
    )


def _is_retryable(feed: Feed) -> Column:
    return F.col("reason").isin(*RETRYABLE_REASONS[feed])


def _retry_quarantined_rows(
    db: Database, feed: Feed, ingest: Callable[[Database, DataFrame], LoadResult]
) -> LoadResult:
    table_name = quarantine_table_name(feed)
    is_retryable = _is_retryable(feed)
    if table_name not in db:
        return LoadResult()
    retry_load = ingest(
        db,
        materialize(
            db[table_name].where(is_retryable).select(*feed.columns).distinct()
        ),
    )
    return LoadResult(
        Changes().replace(table_name, db[table_name].where(~is_retryable))
    ).then(retry_load)


def _append_master(
    db: Database, feed_rows: DataFrame, large_tags: set[str], table: Table
) -> LoadResult:
    return build_append_load(
        screen_master(db, feed_rows, table, small=table.tag not in large_tags), [table]
    )


def _load_feeds_in_dependency_order(
    db: Database,
    feeds: Mapping[str, DataFrame],
    stamps: list[Column],
    detail_turn: Column | None,
) -> LoadResult:
    result = LoadResult()
    if MASTER_FEED.name in feeds:
        master_rows = feeds[MASTER_FEED.name]
        has_target = F.col(MASTER_FEED.selector).isin(
            *(table.tag for table in MASTER_TABLES)
        )
        result = build_append_load(
            reject_unrouted_rows(MASTER_FEED, master_rows, has_target), tables=[]
        )
        large_tags = find_large_groups(
            master_rows.where(has_target), MASTER_FEED.selector
        )
        for stage in _MASTER_LOAD_STAGES:
            for step in run_in_parallel(
                db.spark, partial(_append_master, db, master_rows, large_tags), stage
            ):
                db = _with_appended_rows(db, step, stamps)
                result = result.then(step)
    if BOOKING_FEED.name in feeds:
        step = ingest_bookings(db, feeds[BOOKING_FEED.name])
        db = _with_appended_rows(db, step, stamps)
        result = result.then(step)
    if DETAIL_FEED.name in feeds:
        result = result.then(
            build_detail_load(
                screen_details_split(db, feeds[DETAIL_FEED.name], detail_turn)
            )
        )
    return result


def _with_appended_rows(
    db: Database, step: LoadResult, stamps: list[Column]
) -> Database:
    """Return ``db`` with the accepted rows of ``step``. Credits are skipped because later steps do not read wallets."""
    for table in filter(None, step.screenings):
        db = db.with_rows(table.name, step.screenings[table].accepted(table, *stamps))
    return db
