"""Period close: apply updates, load inserts, refresh tiers and publish reports in one resumable run."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.frames import literal_columns
from tripledger.operators.spend import owned_bookings
from tripledger.plans.amendments import apply_updates
from tripledger.plans.credits import settle_credits
from tripledger.plans.loads import load_feeds
from tripledger.plans.loyalty import LAST_TIER_REFRESH, run_tier_refresh
from tripledger.plans.publishing import publish_reports
from tripledger.schema import UPDATE_FEED
from tripledger.sources.warehouse import Warehouse


def close_period(
    warehouse: Warehouse, feeds: Mapping[str, DataFrame], output: Warehouse, as_of: date
) -> DataFrame:
    """Apply updates, load inserts, refresh tiers, publish to ``output`` and return the report manifest.

    Stage order takes precedence over ``seq``: cashback uses the updated tiers and is credited to the updated wallets.
    Each stage is one commit labelled with ``as_of``. Stages that are already committed are skipped.
    """
    update_rows = feeds.get(UPDATE_FEED.name)
    update_job = (
        settle_credits
        if update_rows is None
        else partial(apply_updates, update_rows=update_rows)
    )
    warehouse.run(update_job, _build_commit_label(as_of, "updates"))
    warehouse.run(
        partial(load_feeds, feeds=feeds), _build_commit_label(as_of, "inserts")
    )
    run_tier_refresh(warehouse, as_of, _build_commit_label(as_of, "tiers"))
    closing_version = warehouse.version_of(_build_commit_label(as_of, "tiers"))
    return publish_reports(
        warehouse.snapshot(closing_version),
        output,
        _build_commit_label(as_of, f"reports of version {closing_version}"),
    )


def build_closing_statement(
    warehouse: Warehouse, output: Warehouse, as_of: date
) -> DataFrame:
    """Summarize each client's state at period close from the committed tables and published reports."""
    opening_db, closing_db = (
        warehouse.snapshot_after(_build_commit_label(as_of, stage))
        for stage in ("updates", "tiers")
    )
    reports = output.snapshot()
    n_providers = F.count_distinct("provider_id").alias("n_providers")
    metric_dfs = (
        closing_db["travellers"].select("client_id", "wallet"),
        reports["client_spend_ranking"].select("client_id", "total_spent", "position"),
        reports["clients_with_all_kinds"].select(
            "client_id", *literal_columns(has_all_kinds=True)
        ),
        owned_bookings(closing_db).groupBy("client_id").agg(n_providers),
    )
    existing_clients = opening_db["travellers"].select(
        "client_id", *literal_columns(is_new=False)
    )
    clients = existing_clients.join(
        closing_db[LAST_TIER_REFRESH].drop("spend"), "client_id", "right"
    )
    for metric_df in metric_dfs:
        clients = clients.join(metric_df, "client_id", "left")
    return clients.fillna({"is_new": True, "has_all_kinds": False, "n_providers": 0})


def _build_commit_label(as_of: date, stage: str) -> str:
    return f"close {as_of}: {stage}"
