"""Recommendations of providers that a client has not booked yet.

Clients tend to revisit destinations, and most providers serve only one. The tables do not record
destinations, so they are inferred by label propagation between providers and their trips. Every
booking is used, at a cost linear in the number of bookings. A provider's score for a client is the
probability that it serves the client's next trip, estimated as the larger of

* its share of all trips, which favours providers that serve every destination, and
* its share of its destination's trips, times the client's affinity for that destination.

Both rankings are shared by all clients. If a client has booked ``m`` providers in a ranking, their
best ``n`` new providers are among its first ``m + n`` entries, so the top ``n`` is exact without a
cross join of clients and providers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.functions.times import booked_before
from tripledger.operators.spend import owned_bookings
from tripledger.scaling.joins import join_lookup
from tripledger.scaling.keyed import update_by_key
from tripledger.scaling.ordered import OrderedGroups
from tripledger.scaling.salting import salted_join, with_group_totals
from tripledger.scaling.sizes import is_broadcastable
from tripledger.sources.scratch import materialize

# Minimum lift (frequency within a trip relative to overall frequency) for a label to be preferred on that trip.
MIN_LIFT = 9.0
N_PROPAGATIONS = 2

# Key of the ranking of all providers, stored alongside the per-destination rankings.
_GLOBAL_RANKING = "all"
# Candidate ranks are split into pages of this size, spreading clients with very many providers across tasks.
_PAGE_SIZE = 10_000


def recommend_providers(
    db: Database,
    train_before: date,
    n: int = 5,
    min_lift: float = MIN_LIFT,
    n_propagations: int = N_PROPAGATIONS,
) -> DataFrame:
    """Return the top ``n`` new providers, ranked by ``position``, per client with bookings before ``train_before``."""
    interactions = materialize(
        owned_bookings(db)
        .where(F.isnotnull("provider_id") & booked_before(train_before))
        .select("client_id", "trip_id", "provider_id")
        .distinct()
    )
    rankings = _rank_providers(
        cluster_destinations(interactions, min_lift, n_propagations)
    )
    max_rank = F.col("n_known") + n
    page_start = F.col("page_start")
    score_window = Window.partitionBy("client_id").orderBy(
        F.desc("score"), "provider_id"
    )
    candidate_ranks = (
        materialize(_compute_client_affinities(interactions, rankings))
        .withColumn(
            "page_start", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_PAGE_SIZE)))
        )
        .repartition("client_id", "ranking", "page_start")
        .withColumn(
            "place",
            F.explode(
                F.sequence(page_start, F.least(page_start + _PAGE_SIZE - 1, max_rank))
            ),
        )
    )
    return (
        _join_skewed_rankings(candidate_ranks, rankings, ["ranking", "place"])
        .groupBy("client_id", "provider_id")
        .agg(F.max(F.col("weight") * F.col("n_trips")).alias("score"))
        .join(interactions, ["client_id", "provider_id"], "left_anti")
        .select(
            "client_id",
            F.row_number().over(score_window).alias("position"),
            "provider_id",
        )
        .where(F.col("position") <= n)
    )


def cluster_destinations(
    interactions: DataFrame,
    min_lift: float = MIN_LIFT,
    n_propagations: int = N_PROPAGATIONS,
) -> DataFrame:
    """Compute each provider's ``n_trips`` and destination ``label`` from distinct (trip, provider) pairs.

    Each provider's label is initialised to its id. A trip takes its most frequent label, preferring those
    that reach ``min_lift``, which labels of providers serving every destination do not. Ties go to the more
    widely used label. A provider then takes the label whose count among its trips most exceeds chance.
    """
    n_trips = F.count("*").alias("n_trips")
    provider_labels = materialize(
        interactions.groupBy("provider_id").agg(
            n_trips, F.col("provider_id").alias("label")
        )
    )
    trip_degrees = (
        interactions.groupBy("trip_id")
        .agg(F.count("*").alias("width"))
        .where("width > 1")
    )
    edges = materialize(
        join_lookup(
            interactions.select("trip_id", "provider_id"),
            trip_degrees,
            "trip_id",
            spread_by="provider_id",
        )
    )
    n_interactions = interactions.count()
    n_votes = F.col("count")
    share = F.col("share")
    for _ in range(n_propagations):
        label_totals = with_group_totals(
            provider_labels,
            ["label"],
            spread_by=["provider_id"],
            label_uses=(F.sum, "n_trips"),
        )
        label_shares = label_totals.select(
            "provider_id",
            "label",
            F.try_divide("label_uses", F.lit(n_interactions)).alias("share"),
        )
        meets_min_lift = n_votes >= min_lift * F.col("width") * share
        trip_labels = (
            join_lookup(edges, label_shares, "provider_id", spread_by="trip_id")
            .groupBy("trip_id", "width", "label", "share")
            .count()
            .groupBy("trip_id")
            .agg(
                F.max(F.struct(meets_min_lift, n_votes, "share", "label")).alias("best")
            )
            .select("trip_id", "best.label", "best.share")
        )
        label_updates = (
            join_lookup(edges, trip_labels, "trip_id", spread_by="provider_id")
            .groupBy("provider_id", "label", "share")
            .count()
            .join(provider_labels.drop("label"), "provider_id")
            .groupBy("provider_id")
            .agg(
                F.max(F.struct(n_votes - F.col("n_trips") * share, "label"))[
                    "label"
                ].alias("label")
            )
        )
        provider_labels = materialize(
            update_by_key(provider_labels, label_updates, ["provider_id"])
        )
    return provider_labels


def _rank_providers(providers: DataFrame) -> DataFrame:
    """Rank providers by ``n_trips``, giving each a ``place`` in the global ``ranking`` and in its destination's."""
    ranking_entries = providers.select(
        F.explode(F.array(F.col("label").cast("string"), F.lit(_GLOBAL_RANKING))).alias(
            "ranking"
        ),
        (-F.col("n_trips")).alias("fewer_trips"),
        "provider_id",
        "n_trips",
    )
    ordered_groups = OrderedGroups.of(
        materialize(ranking_entries), "ranking", ["fewer_trips", "provider_id"]
    )
    return materialize(
        ordered_groups.so_far(place=(F.sum, F.lit(1))).rows.drop("fewer_trips")
    )


def _join_skewed_rankings(
    df: DataFrame, rankings: DataFrame, key: list[str]
) -> DataFrame:
    """Join client rows to ranking data with a broadcast or salted join, since the top entries are hot keys."""
    if is_broadcastable(rankings):
        return df.join(F.broadcast(rankings), key)
    return salted_join(df, rankings, key, spread_by=["client_id"])


def _compute_client_affinities(
    interactions: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Per client and ranking, count booked providers (``n_known``) and compute the per-trip score ``weight``."""
    interaction_counts = materialize(
        join_lookup(interactions, rankings, "provider_id", spread_by="trip_id")
        .groupBy("client_id", "ranking")
        .agg(
            F.count("*").alias("n_uses"),
            F.count_distinct("provider_id").alias("n_known"),
        )
    )
    client_totals = interaction_counts.where(
        F.col("ranking") == _GLOBAL_RANKING
    ).select("client_id", F.col("n_uses").alias("client_uses"))
    weight = F.col("n_uses") / F.col("client_uses") / F.col("ranking_uses")
    return (
        _join_skewed_rankings(
            interaction_counts,
            rankings.groupBy("ranking").agg(F.sum("n_trips").alias("ranking_uses")),
            ["ranking"],
        )
        .join(client_totals, "client_id")
        .select("client_id", "ranking", "n_known", weight.alias("weight"))
    )
