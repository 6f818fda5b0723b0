"""Connected components of a graph that no single task can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .texts import saved


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node a, and a itself, to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    linked = edges.join(least, "a")
    if larger_only:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
    return (linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """node and root for every node of ``edges`` (a, b) but the roots: the smallest node that it
    is connected to. Loops and repeated edges don't matter.

    Stars are rewired in turn around larger and smaller neighbours until every component is one
    star. A hub's edges are aggregated before they are shuffled, and joined with one row, so
    that adaptive execution can split them. Each turn cuts the lineage.
    """
    star = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, larger_only=True).distinct()
        # A star forest: no node is both a leaf and a root, and no leaf has two roots.
        star = saved(_to_smallest(large, larger_only=False))
        leaves = star.groupBy("a").agg(F.count("*").alias("roots"))
        tangled = leaves.where("roots > 1").select("a").unionByName(
            star.join(star.select(F.col("b").alias("root")), F.col("a") == F.col("root"), "left_semi").select("a"))
        if tangled.isEmpty():
            return star.select(F.col("a").alias("node"), F.col("b").alias("root"))
