"""Exact frequent itemset mining for pairs and triples of providers that serve the same trip.

As in Apriori, only frequent itemsets are extended, one provider at a time. A triple combines two
frequent pairs with the same first provider (the ``stem``), so one pairing step handles both sizes.

Pair generation is quadratic in basket width, so it is done directly only up to ``MAX_BASKET_WIDTH``
items. Wider baskets use a prefix filter: a pair that occurs ``min_trips`` times still occurs after
any ``min_trips - 1`` baskets are excluded. Each item is therefore excluded from candidate generation
in its widest baskets, which are only probed for the candidates that other baskets generate.

Candidate pairs are aggregated as they are generated and are never materialized. Trips are looked up
again only for the frequent pairs, in order to build triples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.frames import union_all
from tripledger.scaling.joins import join_lookup
from tripledger.scaling.skew import aggregate_for_skew_join
from tripledger.sources.scratch import materialize

MAX_BASKET_WIDTH = 32


def provider_bundles(db: Database, min_trips: int = 5) -> DataFrame:
    """Return the provider pairs and triples, ids ascending, that occur in at least ``min_trips`` trips."""
    items = (
        db["bookings"].select("trip_id", F.col("provider_id").alias("item")).dropna()
    )
    # Prefilter on booking count, which is an upper bound on trip count and does not need a distinct.
    candidate_items = (
        _count_support(items, ["item"])
        .where(F.col("n_trips") >= min_trips)
        .select("item")
    )
    items = materialize(
        join_lookup(items, candidate_items, "item", spread_by="trip_id").distinct()
    )

    wide_baskets = _find_wide_baskets(items, [])
    pairs = materialize(_find_frequent_pairs(items, [], wide_baskets, min_trips))
    stem_items = materialize(
        _find_pair_occurrences(pairs, items, wide_baskets).withColumnsRenamed(
            {"low": "stem", "high": "item"}
        )
    )
    triples = _find_frequent_pairs(
        stem_items, ["stem"], _find_wide_baskets(stem_items, ["stem"]), min_trips
    )
    return union_all(
        [
            triples.withColumnsRenamed(
                {"stem": "provider_1", "low": "provider_2", "high": "provider_3"}
            ),
            pairs.withColumnsRenamed({"low": "provider_1", "high": "provider_2"}),
        ]
    )


def _count_support(df: DataFrame, itemset_cols: list[str]) -> DataFrame:
    return aggregate_for_skew_join(df, itemset_cols, F.count("*").alias("n_trips"))


def _find_wide_baskets(items: DataFrame, stem: list[str]) -> DataFrame:
    """Return baskets, keyed by ``trip_id`` and the ``stem`` columns, with more than ``MAX_BASKET_WIDTH`` items."""
    widths = items.groupBy("trip_id", *stem).agg(F.count("*").alias("width"))
    return materialize(widths.where(F.col("width") > MAX_BASKET_WIDTH))


def _find_frequent_pairs(
    items: DataFrame, stem: list[str], wide_baskets: DataFrame, min_trips: int
) -> DataFrame:
    """Return ``stem``, ``low``, ``high`` and ``n_trips`` for item pairs in at least ``min_trips`` baskets."""
    basket_cols = ["trip_id", *stem]
    pair_cols = [*stem, "low", "high"]
    is_frequent = F.col("n_trips") >= min_trips
    if wide_baskets.isEmpty():
        return _count_support(
            _generate_item_pairs(items, basket_cols), pair_cols
        ).where(is_frequent)

    width_rank = F.row_number().over(
        Window.partitionBy(*stem, "item").orderBy(F.desc("width"), "trip_id")
    )
    widest = (
        items.join(wide_baskets, basket_cols)
        .withColumn("place", width_rank)
        .where(F.col("place") < min_trips)
    )
    excluded = materialize(widest.select(*items.columns))
    retained = materialize(items.join(excluded, items.columns, "left_anti"))
    candidates = _count_support(
        _pairs_in_slices(retained, basket_cols, wide_baskets), pair_cols
    )

    excluded_trips = aggregate_for_skew_join(
        excluded, [*stem, "item"], F.collect_list("trip_id").alias("aside")
    )
    for side in ("low", "high"):
        candidates = candidates.join(
            _rename_item(excluded_trips, side), [*stem, side], "left"
        )
        candidates = candidates.withColumn(
            f"{side}_aside", F.coalesce("aside", F.array())
        ).drop("aside")
    # A basket excluded for one item adds to the pair's support if it also contains the other item.
    other_item = F.when(
        F.array_contains("low_aside", F.col("trip_id")), F.col("high")
    ).otherwise(F.col("low"))
    probed = (
        candidates.withColumn(
            "trip_id", F.explode_outer(F.array_union("low_aside", "high_aside"))
        )
        .withColumn("item", other_item)
        .join(items.join(wide_baskets, basket_cols), [*basket_cols, "item"], "left")
    )
    return (
        probed.groupBy(*pair_cols)
        .agg((F.max("n_trips") + F.count("width")).alias("n_trips"))
        .where(is_frequent)
    )


def _find_pair_occurrences(
    pairs: DataFrame, items: DataFrame, wide_baskets: DataFrame
) -> DataFrame:
    """Return ``trip_id``, ``low`` and ``high`` for each occurrence of the given pairs in a trip.

    Pairs are regenerated for narrow baskets. For wide baskets, each pair probes only those that
    contain its less frequent item.
    """
    narrow_matches = _generate_item_pairs(
        items.join(wide_baskets, "trip_id", "left_anti"), ["trip_id"]
    ).join(pairs, ["low", "high"], "left_semi")
    wide_items = items.join(wide_baskets, "trip_id", "left_semi")
    wide_support = _count_support(wide_items, ["item"])
    low_is_rarer = F.col("n_low") <= F.col("n_high")
    wide_matches = (
        pairs.join(wide_support.toDF("low", "n_low"), "low")
        .join(wide_support.toDF("high", "n_high"), "high")
        .withColumn("item", F.when(low_is_rarer, F.col("low")).otherwise(F.col("high")))
        .join(wide_items, "item")
        .withColumn("item", F.when(low_is_rarer, F.col("high")).otherwise(F.col("low")))
        .join(wide_items, ["trip_id", "item"], "left_semi")
    )
    return union_all(
        df.select("trip_id", "low", "high") for df in (narrow_matches, wide_matches)
    )


def _generate_item_pairs(items: DataFrame, basket_cols: list[str]) -> DataFrame:
    return (
        _rename_item(items, "low")
        .join(_rename_item(items, "high"), basket_cols)
        .where("low < high")
    )


def _pairs_in_slices(
    items: DataFrame, basket_cols: list[str], wide_baskets: DataFrame
) -> DataFrame:
    """Generate item pairs per basket, salting baskets that are still wide to spread them across tasks."""
    slice_counts = aggregate_for_skew_join(
        items.join(wide_baskets, basket_cols, "left_semi"),
        basket_cols,
        F.ceil(F.count("*") / MAX_BASKET_WIDTH).alias("n_slices"),
    )
    sliced = items.join(slice_counts, basket_cols, "left").fillna({"n_slices": 1})
    low_items = _rename_item(sliced, "low").withColumn(
        "slice", F.pmod(F.xxhash64("low"), "n_slices")
    )
    high_items = _rename_item(sliced, "high").withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1))
    )
    return (
        low_items.join(high_items, [*basket_cols, "slice"])
        .where("low < high")
        .select(*basket_cols, "low", "high")
    )


def _rename_item(df: DataFrame, name: str) -> DataFrame:
    return df.withColumnRenamed("item", name)
