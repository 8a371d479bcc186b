"""Merkle manifests for datasets: one root hash over all rows, and an inclusion proof for each row.

A tree's leaves are split into aligned *partitions*, each a complete subtree that fits in one row. The
upper levels are computed with a butterfly exchange. In round r, partitions whose indices differ only in digit r
exchange their subtree roots, and each computes the common ancestor's hash independently. After the last round
every partition holds the root and its own upper proof, so no top-down pass is needed.

A *path* is an array with one step per level, holding the concatenated ``left`` and ``right`` sibling digests.
Digests are lowercase hex SHA-256 and are hashed as hex strings. Everything runs in the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.frames import literal_columns, union_all
from tripledger.llm.arrays import bind
from tripledger.scaling.ordered import OrderedGroups
from tripledger.scaling.salting import salted_join, with_group_totals
from tripledger.settings import shuffle_partitions
from tripledger.sources.folders import Folder
from tripledger.sources.scratch import materialize

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PARTITION_LEAVES = 1024

_PARTITION = ("tree", "partition")
_HEADER = "manifest.json"


@dataclass(frozen=True)
class TreeShape:
    """The number of children per node (``fanout``) and the number of tree ``levels`` within a partition."""

    fanout: int
    levels: int


@dataclass(frozen=True)
class Manifest:
    """Materialized ``leaves`` with their positions, plus each partition's ``upper`` path, ``subroot`` and ``root``.

    Full proofs are many times larger, so they are built only in the final stage and never shuffled.
    """

    leaves: DataFrame
    upper: DataFrame
    columns: Sequence[str]
    shape: TreeShape

    def root(self) -> str | None:
        """Return the dataset's root hash, or None if it has no rows."""
        return self.upper.agg(F.any_value("root")).first()[0]

    def save(self, path: str) -> None:
        """Write the manifest to a new folder for ``load_manifest``. The header, which holds the root, is written last."""
        folder = Folder(self.leaves.sparkSession, path)
        if folder.names(""):
            raise FileExistsError(f"{folder.path} is not empty")
        self.leaves.write.parquet(folder.locate("leaves"))
        self.upper.write.parquet(folder.locate("upper"))
        header = {
            "root": self.root(),
            "columns": list(self.columns),
            "shape": asdict(self.shape),
        }
        folder.create_text(_HEADER, json.dumps(header, indent=1))

    def proofs(self, requested: DataFrame | None = None) -> DataFrame:
        """Return each row's proof: ``doc_id``, ``leaf``, its group's ``subroot``, ``root`` and the leaf-to-root ``path``.

        If ``requested`` is given, only its non-null ``doc_id`` values get proofs, and only their partitions are hashed.
        """
        leaves = self.leaves.drop("id")
        if requested is None:
            return _with_proof_paths(leaves, self.upper, self.shape).drop("tree")
        ids = requested.select("doc_id")
        partitioned = leaves.withColumn("partition", _partition_index(self.shape))
        partition_keys = (
            partitioned.join(ids, "doc_id", "left_semi").select(*_PARTITION).distinct()
        )
        pruned_leaves = partitioned.join(
            partition_keys, list(_PARTITION), "left_semi"
        ).select(*leaves.columns)
        return (
            _with_proof_paths(pruned_leaves, self.upper, self.shape)
            .drop("tree")
            .join(ids, "doc_id", "left_semi")
        )

    def differences(self, docs: DataFrame) -> DataFrame:
        """Return each (``doc_id``, ``leaf``) whose row count differs: ``n_listed`` in the manifest, ``n_found`` in ``docs``.

        Unlike ``audit``, this also detects added rows and missing duplicates. A changed row appears with both its leaves.
        """
        sides = {"n_listed": self.leaves, "n_found": _build_leaves(docs, self.columns)}
        tagged = union_all(
            df.select("doc_id", "leaf", *literal_columns(side=name))
            for name, df in sides.items()
        )
        counts = (F.count_if(F.col("side") == name).alias(name) for name in sides)
        return (
            tagged.groupBy("doc_id", "leaf").agg(*counts).where("n_listed <> n_found")
        )

    def audit(self, docs: DataFrame) -> DataFrame:
        """Return ``proofs`` with ``folded_root``, recomputed from the matching row in ``docs``, and a ``verified`` flag.

        Each leaf is checked against a row with the same hash, falling back to the lowest-hash row with the same
        ``doc_id``. If the ID is missing from ``docs``, ``folded_root`` is null and the leaf is not verified.
        """
        current = materialize(
            _build_leaves(docs, self.columns).select("id", "leaf").distinct()
        )
        missing = materialize(
            self.leaves.select("id", "leaf")
            .distinct()
            .join(current, ["id", "leaf"], "left_anti")
        )
        fallbacks = current.groupBy("id").agg(F.min("leaf").alias("successor"))
        changes = salted_join(
            missing, fallbacks, ["id"], spread_by=["leaf"], how="left"
        ).withColumn("lost", F.lit(True))
        flagged = salted_join(
            self.leaves.drop("id"),
            changes.drop("id"),
            ["leaf"],
            spread_by=["place"],
            how="left",
        )
        actual_leaf = F.when(F.col("lost"), F.col("successor")).otherwise(F.col("leaf"))
        return (
            _with_proof_paths(
                flagged.withColumn("found", actual_leaf).drop("lost", "successor"),
                self.upper,
                self.shape,
            )
            .withColumn("folded_root", compute_root(F.col("found"), F.col("path")))
            .withColumn("verified", F.equal_null("folded_root", "root"))
            .drop("tree", "found")
        )


def build_manifest(
    docs: DataFrame,
    columns: Sequence[str] = LEAF_COLUMNS,
    group_by: str = "lang",
    fanout: int = 2,
    partition_leaves: int = PARTITION_LEAVES,
) -> Manifest:
    """Hash each row's ``columns`` into a leaf, then build a tree per ``group_by`` value and a top tree over their roots.

    Leaves are sorted by ``doc_id`` and subroots by group key bytes, both nulls first. Until one node remains, each run
    of ``fanout`` nodes is hashed into a parent, even a final run of one. ``partition_leaves`` does not affect any digest.

    Null and the empty string are distinct in every column. Ties on ``doc_id`` are broken by leaf hash, and duplicate
    rows each get a leaf. Texts of any length are hashed map-side and never shuffled. Other
    columns are ignored, and an empty table has no proofs.
    """
    if not 2 <= fanout <= partition_leaves:
        raise ValueError("fanout must be at least 2 and at most partition_leaves")
    shape = TreeShape(fanout, len(_powers_up_to(partition_leaves, fanout)) - 1)
    # The "=" prefix keeps the null group distinct from, and sorted before, the empty-string group.
    tree_key = F.coalesce(
        F.concat(F.lit("="), F.col(group_by).cast("string")), F.lit("")
    )
    leaves = _assign_leaf_positions(
        _build_leaves(docs, columns, tree_key.alias("tree")), ["doc_id", "leaf"]
    )
    group_paths = _compute_upper_paths(leaves, shape)

    subroots = group_paths.where("partition = 0").selectExpr(
        "'' AS tree", "tree AS subtree", "root AS leaf"
    )
    subroots = _assign_leaf_positions(subroots, ["subtree"])
    subroot_proofs = _with_proof_paths(
        subroots, _compute_upper_paths(subroots, shape), shape
    )
    top_paths = subroot_proofs.selectExpr(
        "subtree AS tree", "leaf AS subroot", "root", "path AS above"
    )
    upper = salted_join(
        group_paths.drop("root"), top_paths, ["tree"], spread_by=["partition"]
    )
    upper = upper.withColumn("path", F.concat("path", "above")).drop("above")
    return Manifest(leaves, materialize(upper), columns, shape)


def load_manifest(
    spark: SparkSession, path: str, trusted_root: str | None = None
) -> Manifest:
    """Load a saved manifest and check that its root matches ``trusted_root``, which defaults to the root in its header.

    Anyone who can tamper with a dataset may be able to replace its manifest too, so pass a root published elsewhere.
    ``audit`` then verifies only rows that actually hash to that root.
    """
    folder = Folder(spark, path)
    header = json.loads(folder.read_text(_HEADER))
    leaves, upper = (
        spark.read.parquet(folder.locate(name)) for name in ("leaves", "upper")
    )
    root = trusted_root or header["root"]
    if set(upper.agg(F.min("root"), F.max("root")).first()) != {root}:
        raise ValueError(f"the manifest in {folder.path} does not have the root {root}")
    return Manifest(leaves, upper, header["columns"], TreeShape(**header["shape"]))


def leaf_digest(columns: Sequence[str]) -> Column:
    """Hash a row, encoding each value as ``-`` if null and as ``<byte length>:<string value>`` otherwise."""
    texts = (F.col(name).cast("string") for name in columns)
    length_prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return _hash(
        F.concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed))
    )


def compute_root(leaf: Column, path: Column) -> Column:
    """Compute the root hash from a leaf and its proof path."""
    return F.aggregate(
        path,
        leaf,
        lambda node, step: _hash(F.concat(step["left"], node, step["right"])),
    )


def concat_siblings(path: Column) -> Column:
    """Concatenate a path's sibling digests into one string, level by level and left to right."""
    return F.array_join(
        F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""
    )


def _build_leaves(
    docs: DataFrame, columns: Sequence[str], *extra_columns: Column
) -> DataFrame:
    """Select ``doc_id``, a non-null join key ``id`` derived from it, the ``leaf`` hash and ``extra_columns``."""
    doc_id = F.col("doc_id").cast("long")
    join_key = F.coalesce(doc_id.cast("string"), F.lit(""))
    return docs.select(
        doc_id.alias("doc_id"),
        join_key.alias("id"),
        leaf_digest(columns).alias("leaf"),
        *extra_columns,
    )


def _assign_leaf_positions(leaves: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each leaf's zero-based position (``place``) within its ``tree`` and materialize the result."""
    numbered = OrderedGroups.of(
        leaves, "tree", order_by, has_ties=True, hot_keys=True
    ).so_far(place=(F.sum, F.lit(1)))
    return materialize(numbered.rows.withColumn("place", F.col("place") - 1))


def _partition_index(shape: TreeShape) -> Column:
    return _div(F.col("place"), shape.fanout**shape.levels)


def _group_by_partition(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    """Return one row per ``tree`` and ``partition``, with its sorted leaves collected in ``members``."""
    member = F.struct("place", *leaves.drop("tree", "place").columns)
    return (
        leaves.withColumn("partition", _partition_index(shape))
        # Rows are small but expensive to hash, so fix the partition count to prevent AQE from coalescing.
        .repartition(shuffle_partitions(leaves.sparkSession), *_PARTITION)
        .groupBy(*_PARTITION)
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
    )


def _compute_upper_paths(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    """Materialize one row per partition with its tree's ``root`` and the ``path`` from the partition to that root."""
    partition_root = bind(
        _build_levels(F.col("members.leaf"), shape),
        lambda levels: F.struct(
            F.element_at(levels, -1)[0].alias("root"),
            (F.size(levels) - 1).alias("height"),
        ),
    )
    partition_roots = materialize(
        _group_by_partition(leaves, shape).select(
            *_PARTITION, F.inline(F.array(partition_root))
        )
    )
    strides = _powers_up_to(
        partition_roots.agg(F.max("partition")).first()[0] or 0, shape.fanout
    )

    # The last of several partitions may be incomplete, so rehash its root without siblings up to the full height.
    last_partition = F.col("last")
    n_padding_steps = F.when(
        last_partition > 0, shape.levels - F.col("height")
    ).otherwise(0)
    padding_steps = F.array_repeat(_step(F.lit(""), F.lit("")), n_padding_steps)
    partitions = (
        with_group_totals(
            partition_roots,
            ["tree"],
            spread_by=["partition"],
            last=(F.max, "partition"),
        )
        .select(
            *_PARTITION,
            "last",
            compute_root(F.col("root"), padding_steps).alias("root"),
            padding_steps.alias("path"),
        )
        .transform(_pad_partitions, strides, shape.fanout)
    )
    for stride in strides:
        partitions = _exchange_roots(partitions, stride, shape.fanout)
    return materialize(
        partitions.where(F.col("partition") <= last_partition).drop("last")
    )


def _pad_partitions(
    parties: DataFrame, strides: Sequence[int], fanout: int
) -> DataFrame:
    """Pad each tree's partition count to a power of ``fanout``. New partitions start with a null root and only relay."""
    partition = F.col("partition")
    last_partition = F.col("last")
    padded_count = F.coalesce(
        *(
            F.when(last_partition >= stride, stride * fanout)
            for stride in reversed(strides)
        ),
        F.lit(1),
    )
    indices = F.explode(
        F.sequence(partition, padded_count - 1, last_partition + 1)
    ).alias("number")
    masked_columns = (
        F.when(F.col("number") == partition, F.col(name)).alias(name)
        for name in ("root", "path")
    )
    return parties.select("*", indices).select(
        "tree", F.col("number").alias("partition"), "last", *masked_columns
    )


def _exchange_roots(parties: DataFrame, stride: int, fanout: int) -> DataFrame:
    """Run one butterfly round, exchanging roots within aligned groups of ``fanout`` partitions spaced ``stride`` apart."""
    partition = F.col("partition")
    window = Window.partitionBy(
        "tree", _div(partition, stride * fanout), partition % stride
    )
    peers = F.sort_array(F.collect_list(F.struct("partition", "root")).over(window))
    roots = F.col("offers.root")
    is_active = F.col("last") >= stride
    ancestor = F.when(roots[0].isNotNull(), _hash(F.array_join(roots, "")))
    extended_path = F.array_append(
        "path", _proof_step(roots, (_div(partition, stride) % fanout).cast("int"))
    )
    updates = {"root": ancestor, "path": extended_path}
    return (
        parties.withColumn("offers", peers)
        .withColumns(
            {
                name: F.when(is_active, value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )
        .drop("offers")
    )


def _with_proof_paths(
    leaves: DataFrame, upper: DataFrame, shape: TreeShape
) -> DataFrame:
    """Join each leaf to its partition's row in ``upper`` and extend ``path`` so that it starts at the leaf."""
    leaves_per_node = F.lit([shape.fanout**level for level in range(shape.levels)])

    def build_level_steps(nodes: Column) -> Column:
        def build_step(_: Column, index: Column) -> Column:
            position = index % shape.fanout
            return _proof_step(
                F.slice(nodes, index - position + 1, shape.fanout), position
            )

        return F.transform(nodes, build_step)

    def attach_paths(steps_by_level: Column) -> Column:
        def attach_path(member: Column, index: Column) -> Column:
            path = F.transform(
                steps_by_level,
                lambda steps, level: steps[
                    _div(index, leaves_per_node[level]).cast("int")
                ],
            )
            return F.struct(member.alias("member"), path.alias("below"))

        return F.transform("members", attach_path)

    non_root_levels = F.filter(
        _build_levels(F.col("members.leaf"), shape), lambda nodes: F.size(nodes) > 1
    )
    shared_columns = upper.drop("partition", "path").columns
    return (
        _group_by_partition(leaves, shape)
        .join(upper.hint("merge"), list(_PARTITION))
        .select(
            *shared_columns,
            "path",
            F.inline(
                bind(F.transform(non_root_levels, build_level_steps), attach_paths)
            ),
        )
        .select("member.*", *shared_columns, F.concat("below", "path").alias("path"))
        .drop("place")
    )


def _build_levels(leaves: Column, shape: TreeShape) -> Column:
    """Build a partition's subtree as an array of levels, from its leaves up to its root."""

    def hash_parents(nodes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(nodes), F.lit(shape.fanout))
        return F.transform(
            starts,
            lambda start: _hash(F.array_join(F.slice(nodes, start, shape.fanout), "")),
        )

    def append_level(levels: Column, _: Column) -> Column:
        top_level = F.element_at(levels, -1)
        return F.when(
            F.size(top_level) > 1, F.array_append(levels, hash_parents(top_level))
        ).otherwise(levels)

    return F.aggregate(
        F.array_repeat(F.lit(0), shape.levels), F.array(leaves), append_level
    )


def _proof_step(siblings: Column, position: Column) -> Column:
    """Build the proof step for the node at zero-based ``position`` in ``siblings``. Null entries are skipped."""
    left = F.slice(siblings, 1, position)
    right = F.slice(siblings, position + 2, F.size(siblings))
    return _step(F.array_join(left, ""), F.array_join(right, ""))


def _step(left: Column, right: Column) -> Column:
    return F.struct(left.alias("left"), right.alias("right"))


def _hash(text: Column) -> Column:
    return F.sha2(text, 256)


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _powers_up_to(limit: int, base: int) -> list[int]:
    return list(
        takewhile(
            lambda power: power <= limit, (base**exponent for exponent in count())
        )
    )
