"""Keyed updates to stored clients and bookings. The highest ``seq`` wins, even if it sets the value to null."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.frames import literal_columns
from tripledger.functions.conversion import converted, feed_violations
from tripledger.functions.logic import concat_true_names
from tripledger.operators.admission import (
    ScreeningResult,
    is_accepted,
    resolve_outcome,
    reject_unrouted_rows,
)
from tripledger.operators.lookups import found, look_up, get_lookup_tables
from tripledger.operators.validation import filter_by_target, validate
from tripledger.scaling.keyed import prune_to_batch_keys
from tripledger.schema import (
    BOOKINGS,
    CLIENTS,
    MASTER_FEED,
    PLANS,
    PROVIDERS,
    UPDATE_FEED,
)
from tripledger.sources.scratch import materialize

# Columns that an update may target.
CLIENT_UPDATE_COLUMNS = ("wallet", "tier")
BOOKING_UPDATE_COLUMN = "provider_id"


def screen_client_updates(db: Database, update_rows: DataFrame) -> ScreeningResult:
    """Deduplicate and screen wallet and tier updates, adding ``new_wallet`` and ``new_tier``."""
    target_column = F.col("column_name")
    updates = update_rows.where(target_column.isin(*CLIENT_UPDATE_COLUMNS))
    lookup_tables = get_lookup_tables(db, updates)
    wallet_rules = feed_violations(CLIENTS["wallet"], "new_wallet")
    wallet_faults = concat_true_names(
        {f"{rule}:wallet": is_violated for rule, is_violated in wallet_rules.items()}
    )
    rows = (
        updates.distinct()
        .withColumns(
            {f"new_{name}": converted(CLIENTS[name]) for name in CLIENT_UPDATE_COLUMNS}
        )
        .withColumn(
            "faults", F.when(target_column == "wallet", wallet_faults).otherwise("")
        )
    )
    outcome = resolve_outcome(
        {
            "unknown_client": ~found(CLIENTS),
            "invalid": F.col("faults") != "",
            "unknown_tier": (target_column == "tier")
            & F.isnotnull("new_tier")
            & ~found(PLANS),
        }
    )
    rows = look_up(look_up(rows, lookup_tables, PLANS), lookup_tables, CLIENTS)
    screened = rows.select(
        "*", outcome.alias("outcome"), *literal_columns(target=CLIENTS.name)
    )
    return ScreeningResult(UPDATE_FEED, materialize(screened))


def merge_client_updates(
    clients: DataFrame, versions: DataFrame, screening: ScreeningResult
) -> DataFrame:
    """Return the merged ``wallet``, ``tier``, ``wallet_seq`` and ``tier_seq`` of clients with accepted updates.

    ``versions`` holds the ``wallet_seq`` and ``tier_seq`` of the last applied updates. Updates that are
    not newer are ignored, so the merge is idempotent and tolerates out-of-order delivery.
    """
    latest_aggs, merged_columns = [], []
    for column in CLIENT_UPDATE_COLUMNS:
        seq = F.when(F.col("column_name") == column, F.col("seq"))
        latest_aggs += [
            F.max_by(f"new_{column}", seq).alias(f"new_{column}"),
            F.max(seq).alias(f"new_{column}_seq"),
        ]
        latest_seq = F.greatest(f"new_{column}_seq", f"{column}_seq")
        value = F.when(
            F.equal_null(latest_seq, f"{column}_seq"), F.col(column)
        ).otherwise(F.col(f"new_{column}"))
        merged_columns += [value.alias(column), latest_seq.alias(f"{column}_seq")]
    accepted = screening.rows.where(is_accepted())
    return (
        accepted.groupBy("client_id")
        .agg(*latest_aggs)
        .join(prune_to_batch_keys(clients, accepted, ["client_id"]), "client_id")
        .join(
            prune_to_batch_keys(versions, accepted, ["client_id"]), "client_id", "left"
        )
        .select("client_id", *merged_columns)
    )


def screen_provider_updates(db: Database, update_rows: DataFrame) -> ScreeningResult:
    """Deduplicate and screen booking provider updates. Provider capabilities are not checked."""
    updates = update_rows.where(F.col("column_name") == BOOKING_UPDATE_COLUMN)
    lookup_tables = get_lookup_tables(db, updates)
    outcome = resolve_outcome(
        {
            "unknown_booking": ~found(BOOKINGS),
            "unknown_provider": F.isnotnull("provider_id") & ~found(PROVIDERS),
        }
    )
    rows = look_up(
        look_up(updates.distinct(), lookup_tables, BOOKINGS), lookup_tables, PROVIDERS
    )
    screened = rows.select(
        "*", outcome.alias("outcome"), *literal_columns(target=BOOKINGS.name, faults="")
    )
    return ScreeningResult(UPDATE_FEED, materialize(screened))


def get_latest_provider_updates(
    versions: DataFrame, screening: ScreeningResult
) -> DataFrame:
    """Return the latest ``provider_id`` and ``winning_seq`` of each booking with an update newer than ``versions``."""
    accepted = screening.rows.where(is_accepted())
    stored_versions = prune_to_batch_keys(
        versions, accepted, ["booking_id"]
    ).withColumnRenamed("winning_seq", "earlier_seq")
    return (
        accepted.groupBy("booking_id")
        .agg(
            F.max_by("provider_id", "seq").alias("provider_id"),
            F.max("seq").alias("winning_seq"),
        )
        .join(stored_versions, "booking_id", "left")
        .where("earlier_seq IS NULL OR earlier_seq < winning_seq")
        .drop("earlier_seq")
    )


def reject_unrouted_updates(update_rows: DataFrame) -> ScreeningResult:
    """Deduplicate and reject updates that do not target a supported column."""
    return reject_unrouted_rows(
        UPDATE_FEED,
        update_rows.distinct(),
        F.col("column_name").isin(*CLIENT_UPDATE_COLUMNS, BOOKING_UPDATE_COLUMN),
    )


def screen_client_upserts(db: Database, master_rows: DataFrame) -> ScreeningResult:
    """Screen full client rows for an upsert. An existing key is not a reason for rejection."""
    outcome = resolve_outcome(
        {
            "invalid": F.col("faults") != "",
            "unknown_tier": converted(CLIENTS["tier"]).isNotNull() & ~found(PLANS),
        }
    )
    rows = look_up(validate(filter_by_target(master_rows, CLIENTS), CLIENTS), db, PLANS)
    return ScreeningResult(
        MASTER_FEED, materialize(rows.withColumn("outcome", outcome))
    )


def get_latest_clients(screening: ScreeningResult) -> DataFrame:
    """Return the latest accepted row for each client. Spark also applies this limit map-side, before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("client_id").orderBy(F.desc("seq"))
    )
    return (
        screening.accepted(CLIENTS, "seq")
        .withColumn("age", row_number)
        .where("age = 1")
        .drop("seq", "age")
    )
