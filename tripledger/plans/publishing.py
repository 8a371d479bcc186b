"""Publish the eight standard reports from a single snapshot of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.database import Changes, Database
from tripledger.frames import aggregate_each
from tripledger.functions.money import AMOUNT_TYPE
from tripledger.operators import reports
from tripledger.sources.scratch import materialize
from tripledger.sources.warehouse import Warehouse

REPORT_MANIFEST = "report_manifest"
# The column summed for each report's control total. Not every report has one.
CONTROL_TOTAL_COLUMNS = {
    "clients_per_tier": "n_clients",
    "revenue_by_year": "revenue",
    "provider_revenue": "revenue",
    "top_wallet_clients": "wallet",
    "client_spend_ranking": "total_spent",
}


def build_standard_reports(db: Database) -> dict[str, DataFrame]:
    """Return the eight reports by name. The three that aggregate bookings per client share a single scan."""
    purchases = materialize(reports.client_purchases(db))
    return {
        "clients_per_tier": reports.clients_per_tier(db),
        "clients_with_all_kinds": reports.clients_with_all_kinds(db, purchases),
        "clients_with_every_activity": reports.clients_with_every_activity(
            db, purchases
        ).where("qualifies"),
        "revenue_by_year": reports.revenue_by_year(db),
        "provider_revenue": reports.provider_revenue(db),
        "top_wallet_clients": reports.top_wallet_clients(db),
        "activity_listing": reports.activity_listing(db),
        "client_spend_ranking": reports.client_spend_ranking(db, purchases),
    }


def publish_reports(
    db: Database, output: Warehouse, label: str | None = None
) -> DataFrame:
    """Overwrite the reports and their manifest in ``output`` in a single commit, and return the manifest.

    If a commit with this ``label`` already exists, nothing is written and that commit's manifest is returned.
    """
    base_manifest = output.manifest()
    if label in base_manifest.done:
        return output.snapshot_after(label)[REPORT_MANIFEST]
    staged_reports = output.stage(
        Changes.replacing(build_standard_reports(db)), base_manifest
    )
    manifest_changes = Changes().replace(
        REPORT_MANIFEST, build_report_manifest(output.read(staged_reports))
    )
    output.commit(
        base_manifest,
        staged_reports | output.stage(manifest_changes, base_manifest),
        label,
    )
    return output.snapshot()[REPORT_MANIFEST]


def build_report_manifest(report_db: Database) -> DataFrame:
    """Return the row count and control total of each written report, including empty reports."""
    control_values = {
        name: df.selectExpr(f"{CONTROL_TOTAL_COLUMNS.get(name, 'NULL')} AS term")
        for name, df in report_db.items()
    }
    total = F.sum(F.col("term").cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE)
    return aggregate_each(
        control_values, "report", F.count("*").alias("n_rows"), total.alias("total")
    )
