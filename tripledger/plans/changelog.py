"""Replay of the inserts and updates from all four feeds as a single changelog.

Rows take effect in ``seq`` order, with ties broken by feed: master rows, then bookings, details and updates.
No row-by-row processing is needed, because the dependencies are acyclic::

    master rows -> client updates -> bookings -> provider updates -> detail rows

Each step is a single screening in which rows from earlier steps are visible only from their ``seq`` onward.
Wallets do not affect screening, so they are computed last, by a scan that resets at each balance correction.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.database import TableChange, Database
from tripledger.frames import literal_columns, local_frame, union_all
from tripledger.functions.logic import select_by_name, is_true
from tripledger.operators import updates
from tripledger.operators.admission import (
    ACCEPTED,
    ScreeningResult,
    is_accepted,
    screen_bookings,
    screen_details_split,
)
from tripledger.operators.loyalty import ledger_with_updates
from tripledger.operators.updates import CLIENT_UPDATE_COLUMNS
from tripledger.plans import amendments
from tripledger.plans.credits import settle_credits
from tripledger.plans.loads import (
    LoadResult,
    build_append_load,
    apply_replay_step,
    replay_log,
)
from tripledger.scaling.joins import join_lookup
from tripledger.scaling.keyed import anti_join_by_key
from tripledger.schema import (
    BOOKING_FEED,
    BOOKINGS,
    CLIENTS,
    DETAIL_FEED,
    DETAIL_TABLES,
    FEEDS,
    MASTER_FEED,
    UPDATE_FEED,
    quarantine_table_name,
)
from tripledger.session import run_in_parallel
from tripledger.sources.scratch import materialize

_SCREENED_UPDATE_COLUMNS = (*UPDATE_FEED.columns, "target", "faults", "outcome")


class ReplayResult(LoadResult):
    """Table changes from a changelog replay, with the traces needed to report each row's effect."""

    def __init__(
        self,
        changes: Iterable[TableChange],
        screenings: Mapping,
        traces: Sequence[DataFrame],
    ):
        super().__init__(changes, screenings)
        self._traces = traces

    def effects(self) -> DataFrame:
        """Return the ``outcome`` and resulting ``wallet``, ``tier`` or ``provider_id`` per ``feed`` and ``seq``.

        Updates that an earlier run already applied, superseded or rejected are excluded.
        """
        effects = [
            trace.withColumn("outcome", F.lit(ACCEPTED)) for trace in self._traces
        ]
        for screening in dict.fromkeys(self.screenings.values()):
            untraced = (
                screening.effects
                if screening.feed is MASTER_FEED
                else screening.effects.where(~is_accepted())
            )
            effects.append(
                untraced.select(
                    *literal_columns(feed=screening.feed.name), "seq", "outcome"
                )
            )
        outcome_columns = ("feed", "seq", "outcome", is_accepted().alias("accepted"))
        return union_all(effects).select(
            *outcome_columns, "wallet", "tier", "provider_id"
        )


def replay_changes(db: Database, feeds: Mapping[str, DataFrame]) -> ReplayResult:
    """Replay any of the four feeds so that each wallet, tier or provider update applies to subsequent rows.

    An update that precedes its client or booking is permanently rejected. An update that is not newer than
    the version stored by an earlier run is ignored, so a redelivered balance cannot overwrite later credits.
    """
    rows = {
        name: feeds[name] if name in feeds else local_frame(db.spark, [], feed.ddl)
        for name, feed in FEEDS.items()
    }
    settlement = settle_credits(db)
    master_load = replay_log(db, {MASTER_FEED.name: rows[MASTER_FEED.name]})
    db, update_rows = (
        apply_replay_step(db.apply(settlement), master_load),
        rows[UPDATE_FEED.name],
    )
    if quarantine_table_name(UPDATE_FEED) in db:
        update_rows = materialize(
            anti_join_by_key(
                update_rows, db[quarantine_table_name(UPDATE_FEED)], ["seq"]
            )
        )

    client_screening = updates.screen_client_updates(db, update_rows)
    client_updates = materialize(_new_client_updates(db, client_screening))
    tier_updates = client_updates.where("column_name = 'tier'").selectExpr(
        "client_id", "seq", "new_tier AS tier"
    )
    booking_load = build_append_load(
        screen_bookings(db, rows[BOOKING_FEED.name], tier_updates), [BOOKINGS]
    )
    db, credits = apply_replay_step(db, booking_load), booking_load.screenings[
        BOOKINGS
    ].rows.where(is_accepted())

    def screen_provider_updates_and_details() -> (
        tuple[ScreeningResult, DataFrame, ScreeningResult]
    ):
        screening = updates.screen_provider_updates(db, update_rows)
        new_updates = materialize(_new_provider_updates(db, screening))
        return (
            screening,
            new_updates,
            screen_details_split(
                db, rows[DETAIL_FEED.name], provider_updates=new_updates
            ),
        )

    steps = (
        screen_provider_updates_and_details,
        lambda: materialize(ledger_with_updates(credits, client_updates)),
    )
    (provider_screening, provider_updates, detail_screening), ledger = run_in_parallel(
        db.spark, lambda step: step(), steps
    )
    assignments = _provider_assignments(detail_screening, provider_updates)

    update_screenings = (
        client_screening,
        provider_screening,
        updates.reject_unrouted_updates(update_rows),
    )
    all_updates = ScreeningResult(
        UPDATE_FEED,
        union_all(
            result.rows.select(*_SCREENED_UPDATE_COLUMNS)
            for result in update_screenings
        ),
    )
    inserts = master_load.then(booking_load).then(
        build_append_load(detail_screening, DETAIL_TABLES)
    )
    booking_versions = provider_updates.groupBy("booking_id").agg(
        F.max("seq").alias("winning_seq")
    )
    changes = (
        inserts.append(quarantine_table_name(UPDATE_FEED), all_updates.rejected())
        .update(
            CLIENTS.name,
            _get_latest_values(ledger, "client_id", *CLIENT_UPDATE_COLUMNS),
        )
        .update(
            BOOKINGS.name,
            _get_latest_values(
                assignments.where("may_change"), "booking_id", "provider_id"
            ),
        )
        .upsert(
            amendments.CLIENT_VERSIONS, _client_versions(client_updates), ["client_id"]
        )
        .upsert(amendments.BOOKING_VERSIONS, booking_versions, ["booking_id"])
    )
    traces = [
        trace.withColumn(
            "feed", F.when(F.col("is_update"), UPDATE_FEED.name).otherwise(feed.name)
        )
        for trace, feed in ((ledger, BOOKING_FEED), (assignments, DETAIL_FEED))
    ]
    return ReplayResult(
        settlement + changes, inserts.screenings | {UPDATE_FEED: all_updates}, traces
    )


def _new_client_updates(db: Database, screening: ScreeningResult) -> DataFrame:
    """Return accepted updates newer than their column's stored version, with client versions and opening values."""
    rows = screening.rows.where(is_accepted()).select(
        "client_id", "seq", "column_name", "new_wallet", "new_tier"
    )
    opening_values = db[CLIENTS.name].selectExpr(
        "client_id", "wallet AS opening_wallet", "tier"
    )
    for lookup in (amendments.client_versions(db), opening_values):
        rows = join_lookup(rows, lookup, "client_id", spread_by="seq", how="left")
    stored_seq = select_by_name(
        F.col("column_name"),
        {column: F.col(f"{column}_seq") for column in CLIENT_UPDATE_COLUMNS},
    )
    return rows.where(~is_true(F.col("seq") <= stored_seq))


def _new_provider_updates(db: Database, screening: ScreeningResult) -> DataFrame:
    rows = screening.rows.where(is_accepted()).select(
        "booking_id", "seq", "provider_id"
    )
    versioned = join_lookup(
        rows, amendments.booking_versions(db), "booking_id", spread_by="seq", how="left"
    )
    return versioned.where(~is_true(F.col("seq") <= F.col("winning_seq"))).drop(
        "winning_seq"
    )


def _client_versions(client_updates: DataFrame) -> DataFrame:
    def max_seq(column: str) -> Column:
        return F.max(
            F.when(F.col("column_name") == column, F.col("seq")).otherwise(
                F.col(f"{column}_seq")
            )
        )

    return client_updates.groupBy("client_id").agg(
        *(max_seq(column).alias(f"{column}_seq") for column in CLIENT_UPDATE_COLUMNS)
    )


def _provider_assignments(
    detail_screening: ScreeningResult, provider_updates: DataFrame
) -> DataFrame:
    """Return the booking's ``provider_id`` after each accepted detail row and each provider update.

    Only rows flagged ``may_change`` affect the booking's final provider.
    """
    detail_assignments = detail_screening.effects.where(is_accepted()).selectExpr(
        "booking_id",
        "seq",
        "provider_after AS provider_id",
        "provider_after <> provider_before AS may_change",
    )
    update_assignments = provider_updates.select(
        "*", *literal_columns(may_change=True, is_update=True)
    )
    return union_all(
        [detail_assignments.withColumn("is_update", F.lit(False)), update_assignments]
    )


def _get_latest_values(trace: DataFrame, key: str, *columns: str) -> DataFrame:
    latest = F.max(F.struct("seq", "is_update", *columns)).alias("last")
    return (
        trace.groupBy(key)
        .agg(latest)
        .select(key, *(f"last.{column}" for column in columns))
    )
