"""Group likely duplicate clients and substitutable providers using connected components."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.frames import union_all
from tripledger.functions.money import to_report_amount
from tripledger.functions.text import normalize_email
from tripledger.operators.spend import qualifying_spend
from tripledger.scaling.components import build_star_edges, with_connected_component
from tripledger.scaling.joins import join_lookup
from tripledger.scaling.salting import salted_join
from tripledger.schema import KINDS
from tripledger.sources.scratch import materialize


def duplicate_client_groups(db: Database, as_of: date) -> DataFrame:
    """Return each client's duplicate account group, with its size and total tier-qualifying spend.

    Accounts match on email address, ignoring surrounding spaces and ASCII case, or on name and a
    non-null date of birth. Matches are transitive.
    """
    clients = db["travellers"]
    email_edges = build_star_edges(
        clients.withColumn("mailbox", normalize_email("email")),
        ["mailbox"],
        "client_id",
    )
    identity_edges = build_star_edges(
        clients, ["last_name", "first_name", "birth_date"], "client_id"
    )
    accounts = clients.select("client_id").join(
        qualifying_spend(db, as_of), "client_id", "left"
    )
    members = with_connected_component(
        accounts, "client_id", union_all([email_edges, identity_edges])
    )
    enriched = _with_group_aggregates(
        members, "client_id", to_report_amount(F.sum("spend")).alias("group_spend")
    )
    return enriched.select("client_id", "group_id", "group_size", "group_spend")


def provider_substitution_groups(db: Database) -> DataFrame:
    """Return the groups of providers connected by shared trips, per service kind.

    All kinds are processed as one graph, where a node id is the kind's letter followed by a provider id.
    """
    provider_kinds = (
        db["providers"]
        .withColumn("kind", F.explode(F.lit(list(KINDS))))
        .where(F.contains("services", "kind"))
        .select("kind", "provider_id")
    )
    bookings = join_lookup(
        db["bookings"], provider_kinds, "provider_id", spread_by="booking_id"
    )
    provider_edges = build_star_edges(bookings, ["trip_id", "kind"], "provider_id")
    edges = provider_edges.select(
        *(F.concat("kind", endpoint).alias(endpoint) for endpoint in "ab")
    )
    members = with_connected_component(
        provider_kinds.withColumn("seller", F.concat("kind", "provider_id")),
        "seller",
        edges,
    )
    return _with_group_aggregates(members, "provider_id").select(
        "kind", "provider_id", "group_id", "group_size"
    )


def _with_group_aggregates(
    members: DataFrame, id_col: str, *extra_aggs: Column
) -> DataFrame:
    """Add each component's lowest id as ``group_id``, its ``group_size`` and any extra aggregates."""
    members = materialize(members)
    base_aggs = (F.min(id_col).alias("group_id"), F.count("*").alias("group_size"))
    groups = members.groupBy("component").agg(*base_aggs, *extra_aggs)
    return salted_join(members, groups, ["component"], spread_by=[id_col])
