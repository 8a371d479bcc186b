"""Idempotent jobs that modify stored rows through keyed updates and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripledger.database import Changes, Database
from tripledger.operators import updates
from tripledger.operators.admission import ScreeningResult
from tripledger.plans.credits import after_settling
from tripledger.plans.loads import LoadResult
from tripledger.plans.moves import after_moving
from tripledger.schema import BOOKINGS, CLIENTS, quarantine_table_name
from tripledger.session import run_in_parallel
from tripledger.sources.scratch import materialize

# Tracks the seq of the last update applied to each client's wallet and tier.
CLIENT_VERSIONS = "client_versions"
# Tracks the seq of the last update applied to each booking's provider.
BOOKING_VERSIONS = "booking_versions"


def apply_updates(db: Database, update_rows: DataFrame) -> LoadResult:
    """Apply a full delivery of the update feed. Rows that do not target a supported column are quarantined."""
    jobs = (update_clients, update_booking_providers)
    client_load, booking_load = run_in_parallel(
        db.spark, lambda job: job(db, update_rows), jobs
    )
    unrouted = updates.reject_unrouted_updates(update_rows)
    return client_load.then(booking_load).then(
        LoadResult(_quarantine_once(db, unrouted), {None: unrouted})
    )


@after_settling
def update_clients(db: Database, update_rows: DataFrame) -> LoadResult:
    """Apply wallet and tier updates, ignoring any older than the stored version of the client's column."""
    screening = updates.screen_client_updates(db, update_rows)
    versions = client_versions(db)
    merged = materialize(
        updates.merge_client_updates(db["travellers"], versions, screening)
    )
    changes = (
        _quarantine_once(db, screening)
        .update(
            CLIENTS.name, merged.select("client_id", *updates.CLIENT_UPDATE_COLUMNS)
        )
        .upsert(CLIENT_VERSIONS, merged.select(*versions.columns), ["client_id"])
    )
    return LoadResult(changes, {CLIENTS: screening})


@after_moving
def update_booking_providers(db: Database, update_rows: DataFrame) -> LoadResult:
    """Apply booking provider updates, ignoring any older than the booking's stored version."""
    screening = updates.screen_provider_updates(db, update_rows)
    versions = booking_versions(db)
    latest_updates = materialize(
        updates.get_latest_provider_updates(versions, screening)
    )
    changes = (
        _quarantine_once(db, screening)
        .update(BOOKINGS.name, latest_updates.select("booking_id", "provider_id"))
        .upsert(
            BOOKING_VERSIONS, latest_updates.select(*versions.columns), ["booking_id"]
        )
    )
    return LoadResult(changes, {BOOKINGS: screening})


def provider_changes(before: Database, after: Database) -> DataFrame:
    """Return each booking's ``old_provider_id`` and ``provider_id``, plus ``winning_seq`` if it has been updated."""
    return (
        before["bookings"]
        .selectExpr("booking_id", "provider_id AS old_provider_id")
        .join(after["bookings"].select("booking_id", "provider_id"), "booking_id")
        .join(booking_versions(after), "booking_id", "left")
    )


@after_settling
def upsert_clients(db: Database, master_rows: DataFrame) -> LoadResult:
    """Upsert a delivery of full client rows, replacing existing keys and inserting new ones."""
    screening = updates.screen_client_upserts(db, master_rows)
    changes = _quarantine_once(db, screening).upsert(
        CLIENTS.name, updates.get_latest_clients(screening), ["client_id"]
    )
    return LoadResult(changes, {CLIENTS: screening})


def client_versions(db: Database) -> DataFrame:
    """Return ``wallet_seq`` and ``tier_seq`` for each updated client."""
    return db.or_empty(
        CLIENT_VERSIONS, "client_id bigint, wallet_seq bigint, tier_seq bigint"
    )


def booking_versions(db: Database) -> DataFrame:
    """Return ``winning_seq`` for each updated booking."""
    return db.or_empty(BOOKING_VERSIONS, "booking_id bigint, winning_seq bigint")


def _quarantine_once(db: Database, screening: ScreeningResult) -> Changes:
    """Quarantine the rejected rows, skipping those already quarantined by an earlier run."""
    table_name = quarantine_table_name(screening.feed)
    rejected = screening.rejected()
    return Changes().append(
        table_name,
        (
            rejected.join(db[table_name], "seq", "left_anti")
            if table_name in db
            else rejected
        ),
    )
