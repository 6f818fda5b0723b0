"""Route-network jobs against plain-Python brute force on graphs built here."""

from __future__ import annotations

from tripscore.operators.graph import pagerank, reachable


def _power_iteration(edges, damping=0.85, steps=500, extra=()):
    nodes = sorted({a for a, _b, _w in edges} | {b for _a, b, _w in edges} | set(extra))
    n = len(nodes)
    out = {}
    for a, b, w in edges:
        out[a] = out.get(a, 0) + w
    r = {v: 1.0 / n for v in nodes}
    for _ in range(steps):
        dangling = sum(r[v] for v in nodes if v not in out)
        nxt = {v: (1 - damping) / n + damping * dangling / n for v in nodes}
        for a, b, w in edges:
            nxt[b] += damping * r[a] * w / out[a]
        r = nxt
    return r


def test_pagerank_matches_power_iteration(spark):
    # made-up weighted routes with a sink (E) and a node only reached (F)
    edges = [("A", "B", 5), ("B", "A", 2), ("B", "C", 1), ("C", "A", 1), ("A", "D", 3), ("D", "E", 1),
             ("C", "F", 2), ("F", "B", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, w long")
    got = {r["node"]: r["rank"] for r in pagerank(df, tolerance=1e-13).collect()}
    expected = _power_iteration(edges)
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node, value in expected.items():
        assert abs(got[node] - value) < 1e-9


def test_hub_rank_keeps_airports_seen_only_on_cancelled_flights(spark):
    from tripscore.plans.network import airport_hub_rank
    from tripscore.sources.tables import FLIGHTS_SCHEMA
    # made-up flights: Q appears only on a cancelled flight, so it is a node without routes
    legs = [("A", "B", 0), ("A", "B", 0), ("B", "A", 0), ("B", "C", 0), ("C", "Q", 1)]
    rows = [(2015, 1, 1, 4, "AA", 1, None, o, d, 900, 0, 0, 100, 0, c, None, None, None, None, None, None, None)
            for o, d, c in legs]
    got = {r["airport"]: r["rank"] for r in airport_hub_rank(spark.createDataFrame(rows, FLIGHTS_SCHEMA)).collect()}
    expected = _power_iteration([("A", "B", 2), ("B", "A", 1), ("B", "C", 1)], extra=("Q",))
    assert set(got) == {"A", "B", "C", "Q"}
    for node, value in expected.items():
        assert abs(got[node] - value) < 1e-8


def test_reachable_breadth_first(spark):
    edges = [("A", "B"), ("B", "C"), ("C", "D"), ("D", "E"), ("A", "C"), ("E", "A"), ("b", "Z")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["legs"] for r in reachable(df, "A", 3).collect()}
    assert got == {"B": 1, "C": 1, "D": 2, "E": 3}
