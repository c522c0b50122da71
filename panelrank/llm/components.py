"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.llm.common import store_observed


def _closer_to_smallest(edges: DataFrame) -> DataFrame:
    """One contraction of (a, b) edges with a > b: every node moves to the smallest node it can see.

    Both joins shuffle. Broadcasts of many passes would pile up in the driver's memory.
    """
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    large = (
        both.join(least.hint("merge"), "a")
        .where("b > a")
        .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        .distinct()
    )
    below = large.groupBy("a").agg(F.min("b").alias("low"))
    moved = large.join(below.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(below.select("a", F.col("low").alias("b"))).where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) of every node of the (a, b) ``edges``; ``root`` is the smallest node of its component.

    Each pass writes its edges to the shared work folder, so a lost executor costs one pass at most. No
    node's neighbours are ever gathered in one row; a node with very many is a skewed join like any other.
    """
    state = {"n": F.count(F.lit(1)), "mix": F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))}
    tidy = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, seen = store_observed(tidy, "component-edges", **state)
    while seen["n"]:
        current, now = store_observed(_closer_to_smallest(current), "component-edges", **state)
        if now == seen:
            break
        seen = now
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
