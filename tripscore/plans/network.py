"""Route-network jobs: reachable destinations, airport importance, connections worth asking for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscore.operators.graph import airport_nodes, pagerank, reachable, route_edges
from tripscore.plans.recommend import most_frequent_origin
from tripscore.session import materialize


def reachable_destinations(flights: DataFrame, origin: str | None = None, max_legs: int = 3) -> DataFrame:
    """Airports reachable from ``origin`` (default: the busiest origin) in at most ``max_legs``."""
    origin = origin or most_frequent_origin(flights)
    found = reachable(materialize(route_edges(flights), "routes"), origin, max_legs)
    return found.select(F.col("node").alias("destination_airport"), F.col("legs").cast("int"))


def airport_hub_rank(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of airports over routes weighted by flown (not cancelled) flights; airports seen
    only on cancelled flights are nodes without routes."""
    routes = materialize(route_edges(flights, weighted=True), "weighted_routes")
    ranks = pagerank(routes, damping, nodes=airport_nodes(flights))
    return ranks.select(F.col("node").alias("airport"), "rank")


def default_connection(flights: DataFrame, origin: str) -> str | None:
    """The airport not served directly from ``origin`` with the most same-day one-stop
    connections from it (ties: smallest code)."""
    flown = flights.where((F.col("cancelled") == 0) & F.col("month").isNotNull() & F.col("day").isNotNull())
    direct = flown.where(F.col("origin_airport") == origin).select(
        F.col("destination_airport").alias("via_airport"), "month", "day").distinct()
    onward = flown.select(F.col("origin_airport").alias("via_airport"), "month", "day",
                          F.col("destination_airport").alias("target")).distinct()
    served = direct.select(F.col("via_airport").alias("target")).distinct()
    counts = (direct.join(onward, ["via_airport", "month", "day"])
              .where(F.col("target") != origin)
              .join(served, "target", "left_anti")
              .groupBy("target").count())
    best = counts.orderBy(F.desc("count"), "target").limit(1).collect()
    return best[0]["target"] if best else None
