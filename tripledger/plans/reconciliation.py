"""Compare two databases by content, such as a restored copy and its original, or the results of two load strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.database import Changes, Database
from tripledger.frames import literal_columns, union_all
from tripledger.functions.logic import concat_true_names
from tripledger.schema import TABLES, Table
from tripledger.sources.warehouse import Snapshot, Warehouse

RECONCILIATION = "reconciliation"


def diff_table_name(table: Table) -> str:
    """Return the name of the table that stores the row-level diff for ``table``."""
    return f"differing_{table.name}"


def reconcile(left: Database, right: Database, output: Warehouse) -> DataFrame:
    """Write the ``diff_rows`` result for all eight tables and a summary to ``output``, and return the summary.

    Data files are immutable, so folders shared by both snapshots cannot differ and are skipped.
    """
    if isinstance(left, Snapshot) and isinstance(right, Snapshot):
        left, right = left.apart_from(right), right.apart_from(left)
    base_manifest = output.manifest()
    diffs = {
        diff_table_name(table): diff_rows(left[name], right[name])
        for name, table in TABLES.items()
    }
    staged = output.stage(Changes.replacing(diffs), base_manifest)
    diff_db = output.read(staged)
    summary = union_all(
        summarise_diff(table, diff_db[diff_table_name(table)])
        for table in TABLES.values()
    )
    output.commit(
        base_manifest,
        staged
        | output.stage(Changes().replace(RECONCILIATION, summary), base_manifest),
    )
    return output.snapshot()[RECONCILIATION]


def diff_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows that occur ``n_rows`` more times on one ``side`` than the other, using null-safe equality.

    Uses a single aggregation instead of a join, so heavily duplicated rows are pre-aggregated map-side.
    Identically bucketed inputs are not shuffled.
    """
    # Spark only recognises that the two tables are co-partitioned if their columns are aliased.
    aliases = {name: f"compared_{name}" for name in left.columns}
    signed_dfs = (
        df.withColumnsRenamed(aliases).withColumn("sign", F.lit(sign))
        for df, sign in ((left, 1), (right, -1))
    )
    net_counts = (
        DataFrame.unionByName(*signed_dfs).groupBy(*aliases.values()).agg(F.sum("sign"))
    )
    unmatched_df = net_counts.toDF(*left.columns, "surplus").where("surplus <> 0")
    side = F.when(F.col("surplus") > 0, "left").otherwise("right")
    return unmatched_df.select(
        *left.columns, side.alias("side"), F.abs("surplus").alias("n_rows")
    )


def summarise_diff(table: Table, diff_df: DataFrame) -> DataFrame:
    """Count unmatched rows as ``n_left`` and ``n_right`` per key, or per booking for a detail table.

    For keys present on both sides, ``changed`` lists the columns that differ, in alphabetical order.
    """
    key = table.key or "booking_id"
    compare_columns = sorted(table.columns) if table.key else []
    agg_exprs = []
    for side in ("left", "right"):
        matches_side = F.col("side") == side
        agg_exprs.append(
            F.sum(F.when(matches_side, F.col("n_rows")).otherwise(0)).alias(f"n_{side}")
        )
        agg_exprs += [
            F.max(F.when(matches_side, F.col(name))).alias(f"{side}_{name}")
            for name in compare_columns
        ]
    changed_names = concat_true_names(
        {
            name: ~F.equal_null(f"left_{name}", f"right_{name}")
            for name in compare_columns
        }
    )
    changed = F.when(
        (F.least("n_left", "n_right") > 0) & (changed_names != ""), changed_names
    ).alias("changed")
    id_columns = (
        *literal_columns(table_name=table.name),
        F.col(key).cast("string").alias("row_key"),
    )
    return (
        diff_df.groupBy(key)
        .agg(*agg_exprs)
        .select(*id_columns, "n_left", "n_right", changed)
    )
