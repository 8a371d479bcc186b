"""Byte-level context-tree weighting (CTW), computed one tree level at a time with aggregations and joins.

Each byte is decomposed into eight binary decisions. Each *prefix* (a leading 1 followed by the bits
decided so far) has its own tree, whose nodes at depth d are the contexts of the d preceding bytes.
A node assigns the Krichevsky-Trofimov probability Pe to its training bits and computes the weighted probability

    Pw = Pe / 2 + (the product of its children's Pw) / 2,

with Pw = Pe at the maximum depth (Willems, Shtarkov and Tjalkens, "The context-tree weighting
method", 1995). Pe depends only on counts, so training is order-independent. The probability of the
next bit is a mixture of the estimates along its context path, in which each node receives the fraction
Pe / (2 Pw) of the weight remaining after the shallower nodes.

A node has at most 256 children, so none of the joins in this module has a hot key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.sources.scratch import materialize

# A byte and its context must fit in one signed 64-bit integer.
MAX_DEPTH = 6

_NODE_KEY = ["context", "prefix"]
_COUNT_COLUMNS = ("zeros", "ones")


def compute_code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Return ``token``, ``n_all`` and ``bits``, the code length of each byte in its context under the trained model.

    ``counts`` has the columns ``token``, ``n_train`` and ``n_all``. A token packs a byte into its low bits,
    below ``depth`` bytes of context. Tokens unseen in training have ``n_train`` 0 and are scored like any other.
    """
    decisions = _explode_binary_decisions(counts)
    mixtures = _mix_probabilities_top_down(_compute_weights_bottom_up(decisions, depth))
    probability = F.when(F.col("bit") == 1, F.col("p_ones")).otherwise(F.col("p_zeros"))
    return (
        decisions.join(mixtures, _NODE_KEY)
        .groupBy("token", "n_all")
        .agg(F.sum(-F.log2(probability)).alias("bits"))
    )


def log_kt(zeros: Column, ones: Column) -> Column:
    """Return the natural log of the Krichevsky-Trofimov probability of a sequence with the given bit counts."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _explode_binary_decisions(counts: DataFrame) -> DataFrame:
    sentinel_byte = F.col("token") % 256 + 256
    decisions = (
        F.struct(
            F.shiftright(sentinel_byte, shift + 1).alias("prefix"),
            (F.shiftright(sentinel_byte, shift) % 2).alias("bit"),
        )
        for shift in range(8)
    )
    return counts.select(
        "*", F.shiftright("token", 8).alias("context"), F.inline(F.array(*decisions))
    )


def _compute_weights_bottom_up(decisions: DataFrame, depth: int) -> list[DataFrame]:
    """Return one DataFrame of nodes per depth, root first, with their counts and mixture ``share``."""
    log_pe = log_kt(F.col("zeros"), F.col("ones"))
    leaves = decisions.groupBy(*_NODE_KEY).agg(
        F.sum(F.col("n_train") * (1 - F.col("bit"))).alias("zeros"),
        F.sum(F.col("n_train") * F.col("bit")).alias("ones"),
    )
    levels = [materialize(leaves).withColumns({"log_pw": log_pe, "share": F.lit(1.0)})]
    for parent_depth in reversed(range(depth)):
        parents = (
            levels[0]
            .groupBy(_truncate_context(parent_depth).alias("context"), "prefix")
            .agg(
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
                F.sum("log_pw").alias("log_children"),
            )
            .withColumn("log_pe", log_pe)
        )
        log_diff = F.abs(F.col("log_pe") - F.col("log_children"))
        log_sum = F.greatest("log_pe", "log_children") + F.log1p(F.exp(-log_diff))
        share = F.exp(F.col("log_pe") - log_sum)
        log_pw = log_sum - math.log(2)
        levels.insert(
            0,
            materialize(
                parents.select(
                    *_NODE_KEY,
                    *_COUNT_COLUMNS,
                    log_pw.alias("log_pw"),
                    share.alias("share"),
                )
            ),
        )
    return levels


def _mix_probabilities_top_down(levels: list[DataFrame]) -> DataFrame:
    """Return the next-bit mixture probabilities ``p_zeros`` and ``p_ones`` for each leaf node."""

    def add_level_estimates(nodes: DataFrame) -> DataFrame:
        weight = F.col("unspent") * F.col("share")
        estimates = {
            name: (F.col(name) + 0.5) / (F.col("zeros") + F.col("ones") + 1)
            for name in _COUNT_COLUMNS
        }
        probabilities = (
            (F.col(f"p_{name}") + weight * estimates[name]).alias(f"p_{name}")
            for name in _COUNT_COLUMNS
        )
        return nodes.select(
            *_NODE_KEY, *probabilities, (F.col("unspent") - weight).alias("unspent")
        )

    mixtures = add_level_estimates(
        levels[0].withColumns(
            {"p_zeros": F.lit(0.0), "p_ones": F.lit(0.0), "unspent": F.lit(1.0)}
        )
    )
    for parent_depth, nodes in enumerate(levels[1:]):
        parents = mixtures.withColumnRenamed("context", "parent")
        mixtures = add_level_estimates(
            nodes.withColumn("parent", _truncate_context(parent_depth)).join(
                parents, ["parent", "prefix"]
            )
        )
    return mixtures


def _truncate_context(depth: int) -> Column:
    return F.col("context") % 256**depth


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series after eight recurrence steps. Accurate to about 1e-10 for x >= 0.5."""
    y = x + 8
    series = (1 / 12 - (1 / 360 - 1 / 1260 / (y * y)) / (y * y)) / y
    rising_factorial = math.prod((x + step for step in range(1, 8)), start=x)
    return (
        (y - 0.5) * F.log(y)
        - y
        + math.log(2 * math.pi) / 2
        + series
        - F.log(rising_factorial)
    )
