"""Connected components of an undirected graph given as a table of edges.

Alternating star contraction: "large star" hangs every larger neighbour of a node on the node's
smallest neighbour, "small star" does the same with the smaller neighbours. Both keep the
components and turn them into stars around their smallest node within a few passes (the logarithm
of the longest path). Edges only ever meet one row per node, so a node with very many neighbours is
a skewed join side that adaptive execution splits, never a group held in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("u").alias("n")).agg(F.min("v").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = _smallest(both).select("n", F.least("n", "low").alias("low"))
    return (both.join(low, F.col("u") == F.col("n")).where("v > u")
            .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    low = _smallest(edges)
    hung = edges.join(low, F.col("u") == F.col("n")).where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return hung.unionByName(low.select(F.col("n").alias("u"), F.col("low").alias("v"))).distinct()


def _state(edges: DataFrame) -> tuple:
    mark = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mark)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a`` and ``b``, never null).

    ``component`` is the smallest node that can be reached. Loops and repeated edges are allowed; a
    node whose only edges are loops is not returned. An empty table gives an empty result.
    """
    stars = (edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    before = _state(stars)
    while before[0]:
        stars = _small_star(_large_star(stars)).checkpoint()
        after = _state(stars)
        if after == before:
            break
        before = after
    return (stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
