"""Approximate answers against exact brute force on rows built here, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tripscore import jobs
from tripscore.operators.sketches import approx_quantiles, heavy_hitters


def test_heavy_hitters_bounds(spark):
    rng = random.Random(7)
    rows = [("HUB", "A")] * 3000 + [("HUB", "B")] * 400 + [("X", "Y")] * 150 + [(None, "Z")] * 120
    rows += [(f"o{rng.randint(0, 900)}", f"d{rng.randint(0, 50)}") for _ in range(6000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "origin_airport string, destination_airport string").repartition(7)
    n = len(rows)
    exact = {}
    for o, d in rows:
        key = (o, d)
        exact[key] = exact.get(key, 0) + 1
    got = {(r[0], r[1]): r[2] for r in heavy_hitters(df, ["origin_airport", "destination_airport"], 0.01).collect()}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= 0.005 * n
        assert abs(exact[key] - est) <= 0.005 * n


def test_top_routes_on_tables(spark, sf001, data_dir):
    flights = spark.read.parquet(f"{sf001}/flights.parquet")
    n = flights.count()
    exact = {(r[0], r[1]): r[2] for r in flights.groupBy("origin_airport", "destination_airport").count().collect()}
    got = jobs.approx_top_routes(spark, sf001).collect()
    for r in got:
        assert exact[(r[0], r[1])] >= 0.005 * n
        assert abs(exact[(r[0], r[1])] - r[2]) <= 0.005 * n
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= {(r[0], r[1]) for r in got}


def test_quantile_rank_error(spark, sf001):
    got = jobs.approx_daily_delay_quantiles(spark, sf001).collect()
    flights = (spark.read.parquet(f"{sf001}/flights.parquet")
               .where("cancelled = 0 AND departure_delay IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL"))
    values = {}
    for r in flights.select("month", "day", "departure_delay").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    for r in got:
        vs = sorted(values[(r["month"], r["day"])])
        n = len(vs)
        assert r["n_flights"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo, hi = vs.index(v) + 1, n - vs[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_distinct_estimates_within_five_percent(spark, sf001):
    flights = spark.read.parquet(f"{sf001}/flights.parquet")
    exact = {r[0]: r[1] for r in flights.groupBy("airline").agg(
        F.count_distinct("origin_airport", "destination_airport")).collect()}
    for r in jobs.approx_distinct_routes_per_airline(spark, sf001).collect():
        assert abs(r["n_routes"] - exact[r["airline"]]) <= 0.05 * exact[r["airline"]]
    exact_tails = {r[0]: r[1] for r in flights.where("tail_number IS NOT NULL").groupBy("origin_airport").agg(
        F.count_distinct("tail_number")).collect()}
    for r in jobs.approx_distinct_tails_per_origin(spark, sf001).collect():
        assert abs(r["n_tails"] - exact_tails[r["origin_airport"]]) <= 0.05 * exact_tails[r["origin_airport"]]


def test_approx_quantiles_small(spark):
    df = spark.createDataFrame([(1, v) for v in range(1, 101)] + [(2, 5)], "g int, v int")
    got = {r["g"]: (r["p50"], r["p90"]) for r in approx_quantiles(df, ["g"], "v", [0.5, 0.9]).collect()}
    assert abs(got[1][0] - 50) <= 1 and abs(got[1][1] - 90) <= 1
    assert got[2] == (5, 5)
