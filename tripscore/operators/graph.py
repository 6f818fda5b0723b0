"""Route-network algorithms as iterated DataFrame joins.

The graph is the set of distinct routes, so its size follows the network (airports and routes),
not the number of flights. Each step is a join of the current frontier or ranks with the edges
and a grouped sum; long iterations cut their lineage by writing the state to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscore.session import materialize


def airport_nodes(flights: DataFrame) -> DataFrame:
    """Every code appearing as an origin or a destination of any flight row, as ``node``."""
    return (flights.select(F.col("origin_airport").alias("node"))
            .unionByName(flights.select(F.col("destination_airport").alias("node"))).distinct())


def route_edges(flights: DataFrame, weighted: bool = False) -> DataFrame:
    """Directed edges (src, dst) of flown routes (cancelled = 0); with ``weighted``, a ``w`` count."""
    rows = flights.where(F.col("cancelled") == 0).select(
        F.col("origin_airport").alias("src"), F.col("destination_airport").alias("dst"))
    if weighted:
        return rows.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))
    return rows.distinct()


def reachable(edges: DataFrame, origin: str, max_legs: int) -> DataFrame:
    """(node, legs): nodes other than ``origin`` reachable in at most ``max_legs`` edges, with
    the fewest edges needed (breadth-first search, one join per leg)."""
    seen = edges.sparkSession.createDataFrame([(origin, 0)], "node string, legs int")
    frontier = seen.select("node")
    for leg in range(1, max_legs + 1):
        step = (frontier.join(edges, frontier["node"] == edges["src"])
                .select(F.col("dst").alias("node")).distinct()
                .join(seen.select("node"), "node", "left_anti"))
        step = materialize(step, "reachable_frontier")
        seen = seen.unionByName(step.withColumn("legs", F.lit(leg)))
        frontier = step
    return seen.where(F.col("legs") > 0)


# Key of the virtual node that collects the rank of nodes without outgoing routes; it cannot be
# an airport code.
SINK_COLLECTOR = "\u0000sinks"


def pagerank(weighted_edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9,
             max_iterations: int = 1000, check_every: int = 20, nodes: DataFrame | None = None) -> DataFrame:
    """(node, rank): the weighted PageRank fixed point.

    ``r(b) = (1 - d) / N + d * (sum_a r(a) * w(a, b) / W(a) + dangling / N)``, where ``W(a)`` is
    a's outgoing weight and ``dangling`` the total rank of nodes without outgoing weight; ranks
    sum to 1. ``nodes`` (a ``node`` column) adds nodes without edges; by default the nodes are
    the edges' ends.

    Each step is one join of the ranks with the moves and one grouped sum, reading the ranks
    once. Dangling rank travels through a virtual collector node: sinks send their rank to it,
    and it spreads what it holds evenly over all nodes on the next step. At the fixed point the
    collector holds exactly the dangling rank, so the equation above holds. Every
    ``check_every`` steps the ranks are written out (cutting the lineage) and the L1 change is
    compared with ``tolerance``.
    """
    ends = (weighted_edges.select(F.col("src").alias("node"))
            .unionByName(weighted_edges.select(F.col("dst").alias("node"))))
    if nodes is not None:
        ends = ends.unionByName(nodes.select("node"))
    nodes = materialize(ends.distinct(), "pagerank_nodes")
    n = nodes.count()
    out_weight = weighted_edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    sinks = nodes.join(out_weight.select(F.col("src").alias("node")), "node", "left_anti")
    collector = F.lit(SINK_COLLECTOR)
    moves = (weighted_edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
             .unionByName(sinks.select(F.col("node").alias("src"), collector.alias("dst"), F.lit(1.0).alias("p")))
             .unionByName(nodes.select(collector.alias("src"), F.col("node").alias("dst"), F.lit(1.0 / n).alias("p")))
             .unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p")))
             .unionByName(nodes.limit(1).select(collector.alias("src"), collector.alias("dst"), F.lit(0.0).alias("p"))))
    moves = materialize(moves, "pagerank_moves")
    n_sinks = sinks.count()
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).unionByName(
        nodes.limit(1).select(collector.alias("node"), F.lit(n_sinks / n).alias("rank")))
    ranks = materialize(ranks, "pagerank_ranks")
    for _ in range(0, max_iterations, check_every):
        previous = ranks
        for _ in range(check_every):
            inflow = (ranks.join(moves, ranks["node"] == moves["src"])
                      .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
            ranks = inflow.select("node", F.when(F.col("node") == collector, F.col("inflow"))
                                  .otherwise(F.lit((1 - damping) / n) + F.lit(damping) * F.col("inflow")).alias("rank"))
        ranks = materialize(ranks, "pagerank_ranks")
        change = (ranks.alias("x").join(previous.alias("y"), "node")
                  .agg(F.sum(F.abs(F.col("x.rank") - F.col("y.rank")))).first()[0])
        if change is None or change < tolerance:
            return ranks.where(F.col("node") != collector)
    raise RuntimeError(f"ranks still change by {change} after {max_iterations} steps")
