"""Connected components by randomised contraction.

Each node is contracted into the neighbour with the lowest hash, and the edges are rewritten between
those representatives. Each level removes a constant fraction of the nodes regardless of graph topology,
so long chains and large stars both need only a logarithmic number of levels (Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020). Once the remaining edge count is small enough,
a single task finishes the labelling with union-find.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.kernels.union_find import label_nodes
from tripledger.scaling.salting import salted_join, with_group_totals
from tripledger.settings import max_group_rows
from tripledger.sources.scratch import materialize


def build_star_edges(
    members_df: DataFrame, group_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Build edges (``a``, ``b``) that connect each group member to the group's minimum node.

    Members with a null in any of ``group_cols`` are excluded.
    """
    distinct_members_df = (
        members_df.select(*group_cols, F.col(node_col).alias("a")).dropna().distinct()
    )
    return with_group_totals(
        distinct_members_df, group_cols, spread_by=["a"], b=(F.min, "a")
    ).where("a <> b")


def with_connected_component(
    df: DataFrame, node_col: str, edges_df: DataFrame
) -> DataFrame:
    """Add a ``component`` id that rows share if and only if their ``node_col`` values are connected."""
    labels_df = _compute_component_labels(edges_df, level=0).withColumnRenamed(
        "node", node_col
    )
    return df.join(labels_df, node_col, "left").select(
        *df.columns, F.coalesce("label", node_col).alias("component")
    )


def _compute_component_labels(edges_df: DataFrame, level: int) -> DataFrame:
    """Return a ``label`` for each ``node`` that has an edge. The label is always a node in the same component."""
    undirected_df = edges_df.where("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    edges_df = materialize(undirected_df.distinct())
    if edges_df.count() <= max_group_rows(edges_df.sparkSession):
        node_type = dict(edges_df.dtypes)["a"]
        return edges_df.coalesce(1).mapInArrow(
            label_nodes, f"node {node_type}, label {node_type}"
        )

    ranked_endpoints = (
        F.struct(
            F.xxhash64(F.lit(level), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in "ab"
    )
    representatives_df = materialize(
        edges_df.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*ranked_endpoints).alias("best"),
        )
        .groupBy("node")
        .agg(F.min_by("best.node", "best.rank").alias("pick"))
    )
    half_contracted_df = salted_join(
        edges_df, representatives_df.toDF("a", "pick_a"), ["a"], spread_by=["b"]
    )
    contracted_df = salted_join(
        half_contracted_df,
        representatives_df.toDF("b", "pick_b"),
        ["b"],
        spread_by=["a"],
    )
    next_labels_df = _compute_component_labels(
        contracted_df.select("pick_a", "pick_b").toDF("a", "b"), level + 1
    ).withColumnRenamed("node", "pick")
    labelled_df = salted_join(
        representatives_df, next_labels_df, ["pick"], spread_by=["node"], how="left"
    )
    return materialize(
        labelled_df.select("node", F.coalesce("label", "pick").alias("label"))
    )
