"""A stored revenue summary per provider and year, updated incrementally by loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.database import Changes, Database
from tripledger.operators.totals import merge_totals, revenue_totals
from tripledger.plans.loads import ingest_bookings
from tripledger.scaling.keyed import join_on_key
from tripledger.schema import BOOKINGS
from tripledger.sources.scratch import materialize

REVENUE_SUMMARY = "revenue_summary"
# The groups inserted or updated by the latest merge, for downstream change consumers.
LAST_REVENUE_MERGE = "last_revenue_merge"
_SUMMARY_KEY = ("provider_id", "year")


def summarise_revenue(db: Database) -> Changes:
    """Fully recompute the summary from all stored bookings."""
    return Changes().replace(REVENUE_SUMMARY, _aggregate_revenue(db["bookings"]))


def ingest_and_merge_revenue(db: Database, feed_rows: DataFrame) -> Changes:
    """Load bookings and merge the accepted ones into the summary by provider and booking year.

    The bookings and the summary are updated in one commit. Redelivered rows are rejected as duplicates,
    so they cannot be double-counted.
    """
    load_result = ingest_bookings(db, feed_rows)
    increment_df = _aggregate_revenue(
        load_result.screenings[BOOKINGS].accepted(BOOKINGS)
    )
    merged_df = materialize(
        merge_totals(db[REVENUE_SUMMARY], increment_df, _SUMMARY_KEY)
    )
    return load_result.upsert(
        REVENUE_SUMMARY, merged_df.drop("action"), _SUMMARY_KEY
    ).replace(LAST_REVENUE_MERGE, merged_df)


def get_summary_with_merge_actions(db: Database) -> DataFrame:
    """Return the summary with each group's action in the latest merge: 'inserted', 'updated' or 'kept'."""
    actions = db[LAST_REVENUE_MERGE].select(*_SUMMARY_KEY, "action")
    return join_on_key(db[REVENUE_SUMMARY], actions, _SUMMARY_KEY, "left").fillna(
        {"action": "kept"}
    )


def _aggregate_revenue(bookings: DataFrame) -> DataFrame:
    return revenue_totals(bookings, "provider_id", F.year("booked_at").alias("year"))
