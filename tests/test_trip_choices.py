"""Days worth considering, corrected names and delay chains against brute force."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np
from pyspark.sql import functions as F

from tripscore import jobs
from tripscore.functions.calendar import ring_day, ring_distance
from tripscore.functions.scoring import score_hundredths
from tripscore.operators.dimensions import normalize_dimension
from tripscore.operators.spelling import close_texts, deletions
from tripscore.plans.aircraft import aircraft_delay_chains
from tripscore.plans.connections import connecting_days
from tripscore.plans.corrections import request_name_corrections
from tripscore.plans.fairness import fair_airline_ranking
from tripscore.plans.recommend import resolve_one
from tripscore.plans.shifts import best_periods, route_score_shifts
from tripscore.plans.tradeoffs import undominated
from tripscore.session import materialize
from tripscore.sources import tables
from tripscore.sources.tables import conform
from tests.conftest import assert_same_rows
from tests.fixture import count_summed_flights, frames, request_rows


def _edits(a, b, anywhere=False):
    """Edit distance by the textbook table; ``anywhere`` lets ``a`` stand for any part of ``b``."""
    row = [0] * (len(b) + 1) if anywhere else list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return min(row) if anywhere else row[-1]


def test_close_texts_equal_brute_force(spark):
    rng = random.Random(1)
    text = lambda: "".join(rng.choice("abÉ ") for _ in range(rng.randint(0, 7)))
    typed, known = {text() for _ in range(150)} | {"a" * 500}, {text() for _ in range(60)}
    for most in (0, 1, 2):
        got = close_texts(spark.createDataFrame([(t,) for t in typed], "typed_name string"),
                          spark.createDataFrame([(k,) for k in known], "known_name string"), most).collect()
        expected = [(t, k, _edits(t, k)) for t in typed for k in known if _edits(t, k) <= most]
        assert_same_rows(got, expected)
    one = spark.range(1).select(deletions(F.lit("abcb"), 1).alias("d")).first()["d"]
    assert sorted(one) == ["abb", "abc", "abcb", "acb", "bcb"]


def test_corrections_of_typed_names(spark):
    _, airports_u, airlines_u = frames(spark)
    requests = request_rows(spark, [  # made-up typing errors
        {"origin_city": "Chcago", "origin_state": "IL"}, {"origin_city": "chcago ", "origin_state": "IL", "destination_city": "CHCAGO", "destination_state": "il"},
        {"origin_city": "Portland", "origin_state": "OE"}, {"origin_city": "Buffalo", "origin_state": "NY"},
        {"origin_city": "Nowhere", "origin_state": "IL"}, {"airline_name": "Amrican"}, {"airline_name": "zz"}, {"airline_name": ""}])
    got = request_name_corrections(requests, airports_u, airlines_u).collect()
    assert_same_rows(got, [
        ("place", "CHCAGO", "IL", "CHICAGO", "IL", 1, 2),
        ("place", "PORTLAND", "OE", "PORTLAND", "ME", 1, 1), ("place", "PORTLAND", "OE", "PORTLAND", "OR", 1, 1),
        ("airline", "AMRICAN", "", "AMERICAN AIRLINES", "", 1, 1), ("airline", "AMRICAN", "", "AMERICAN EAGLE", "", 1, 1)])


def test_corrections_equal_brute_force(spark, sf001):
    requests = tables.trip_requests(spark, sf001)
    airports_u, airlines_u = (normalize_dimension(t(spark, sf001)) for t in (tables.airports, tables.airlines))
    clean = lambda t: (t or "").upper().strip(" ")
    places = {(r["city"], r["state"]) for r in airports_u.collect()}
    names = {r["airline"] for r in airlines_u.collect()}
    unmatched = defaultdict(set)
    for r in requests.distinct().collect():
        for side in ("origin", "destination"):
            city, state = r[f"{side}_city"], r[f"{side}_state"]
            if city is not None and (city.upper(), state.upper() if state else None) not in places:
                unmatched["place", clean(city), clean(state)].add(r["request_id"])
        if r["airline_name"] is not None and not any(r["airline_name"].upper() in n for n in names):
            unmatched["airline", clean(r["airline_name"]), ""].add(r["request_id"])
    expected = []
    for (kind, name, state), ids in unmatched.items():
        if kind == "place":
            found = {(clean(c), clean(s)): _edits(name, clean(c)) + _edits(state, clean(s)) for c, s in places}
        else:
            found = {(clean(n), ""): _edits(name, clean(n), anywhere=True) for n in names}
        least = min(found.values())
        if least <= 2 and 2 * least < len(name):
            expected += [(kind, name, state, *to, least, len(ids)) for to, n in found.items() if n == least]
    assert expected
    assert_same_rows(jobs.request_name_corrections(spark, sf001).collect(), expected)


def test_undominated_rows_equal_all_pairs(spark):
    rng = random.Random(2)
    rows = [(g, rng.randrange(4), rng.randrange(6), rng.randrange(6), i) for g in range(30) for i in range(rng.randint(1, 25))]
    beats = lambda x, y: all(a <= b for a, b in zip(x[1:4], y[1:4])) and x[1:4] != y[1:4]
    expected = [r for r in rows if not any(o[0] == r[0] and beats(o, r) for o in rows)]
    table = spark.createDataFrame(rows, "g int, a int, b int, c int, id int")
    assert_same_rows(undominated(table, "g", ("a", "b", "c"), 4).collect(), expected)


def test_tradeoff_days_equal_all_pairs(spark, sf0001):
    got = jobs.tradeoff_days_per_request(spark, sf0001).collect()
    flights = [r.asDict() for r in tables.flights(spark, sf0001).where("month is not null and day is not null").collect()]
    resolved = {r["request_id"]: r for r in jobs.resolve_trip_requests(spark, sf0001).where("status = 'ok'").collect()}
    distance = {(r["request_id"], r["month"], r["day"]): r["distance"] for r in jobs.request_days(spark, sf0001).collect()}
    causes = {"weather_delay": 130, "late_aircraft_delay": 30, "airline_delay": 70, "security_delay": 55, "air_system_delay": 95}
    expected = []
    for i, r in resolved.items():
        days = defaultdict(list)
        for f in flights:
            if ((r["mode"] == "any" or (i, f["month"], f["day"]) in distance)
                    and all(not r[c] or f[k] in r[c] for c, k in (("origin_codes", "origin_airport"), (
                        "destination_codes", "destination_airport"), ("airline_codes", "airline")))):
                days[f["month"], f["day"]].append(f)
        points = []
        for day, kept in days.items():
            flown = [f for f in kept if not f["cancelled"]]
            if flown:
                total = sum(100 * (f["departure_delay"] or 0) + sum((f[c] or 0) * w for c, w in causes.items()) for f in flown)
                points.append((day, distance.get((i, *day)), Fraction(total, 100 * len(flown)),
                               Fraction(len(kept) - len(flown), len(kept)), len(kept)))
        measures = [(d or 0, m, s) for _, d, m, s, _ in points]
        for (day, d, m, s, n), own in zip(points, measures):
            if not any(o != own and all(a <= b for a, b in zip(o, own)) for o in measures):
                expected.append((i, *day, d, float(m), float(s), n))
    assert expected
    assert_same_rows(got, expected)


def test_delay_chains_equal_a_walk_through_each_day(spark, sf0001):
    flights = tables.flights(spark, sf0001)
    # Few aircraft and days, so that each flies several legs; some rows come twice.
    dense = flights.withColumns({"tail_number": F.concat(F.lit("N"), F.crc32("tail_number") % 5), "day": F.col("day") % 3 + 1})
    dense = dense.unionByName(dense.where("flight_number % 10 = 0"))
    low = lambda v: (v is not None, v if v is not None else 0)
    legs = sorted({tuple(r) for r in dense.where("cancelled = 0 and tail_number is not null and month is not null and day is not null").collect()},
                  key=lambda r: [low(v) for v in (r[6], *r[:3], r[9], r[5], r[7], r[8], r[10])])
    expected = []
    for key, group in groupby(legs, key=lambda r: (r[6], *r[:3])):
        day, chain = list(group), 0
        for late, run in groupby(enumerate(day), key=lambda x: x[1][10] is not None and x[1][10] >= 15):
            if late:
                run, chain = list(run), chain + 1
                first, last = run[0][1], run[-1][1]
                expected.append((*key, chain, first[7], first[9], first[10], last[10], len(run),
                                 sum(r[19] or 0 for _, r in run), run[-1][0] + 1 < len(day)))
    assert max(r[9] for r in expected) > 1
    assert_same_rows(aircraft_delay_chains(dense).collect(), expected)


def test_fair_ranking_solves_the_equations_by_flight(spark, sf0001):
    flights = tables.flights(spark, sf0001).where("month is not null and flight_number % 4 = 0")
    rows = flights.select("airline", "origin_airport", "destination_airport", "month",
                          F.floor(F.col("scheduled_departure") / 100), score_hundredths() / 100).collect()
    values = sorted({(i, r[i]) for r in rows for i in range(5)})
    place = {v: i for i, v in enumerate(values)}
    table = np.zeros((len(rows), len(values) + 1))
    table[:, -1] = 1
    for i, r in enumerate(rows):
        table[i, [place[k, r[k]] for k in range(5)]] = 1
    scores = np.array([float(r[5]) for r in rows])
    penalty = np.eye(len(values) + 1)
    penalty[-1, -1] = 0
    best = np.linalg.solve(table.T @ table + penalty, table.T @ scores)
    expected = []
    for airline in {r[0] for r in rows}:
        mine = table[:, place[0, airline]] == 1
        others = table.copy()
        others[:, [i for v, i in place.items() if v[0] == 0]] = 0
        others[:, place[0, airline]] = 1
        expected.append((airline, int(mine.sum()), scores[mine].mean(), (others @ best).mean()))
    assert_same_rows(fair_airline_ranking(flights).collect(), expected, rel=1e-7)


def test_periods_equal_all_divisions():
    rng = random.Random(4)
    for _ in range(60):
        months = []
        for m in range(rng.randint(2, 9)):
            values = [rng.randint(0, 9) + (20 if m > 4 else 0) for _ in range(rng.randint(1, 6))]
            months.append((len(values), sum(values), sum(v * v for v in values)))

        def spread(a, b):
            n, total, squares = (sum(m[k] for m in months[a:b]) for k in range(3))
            return Fraction(n * squares - total * total, n)

        n = sum(m[0] for m in months)
        price = 1.5 * math.log(n) * float(spread(0, len(months))) / n
        divisions = []
        for size in range(len(months)):
            for inner in combinations(range(1, len(months)), size):
                ends = [*inner, len(months)]
                starts = [0, *inner]
                if all(b - a >= 2 for a, b in zip(starts, ends)):
                    divisions.append((float(sum(spread(a, b) for a, b in zip(starts, ends))) + price * size, size, starts))
        found = best_periods(months, 2, 1.5)
        cost = next(c for c, _, starts in divisions if starts == found)
        assert cost <= min(divisions)[0] + 1e-6


def test_planted_shift_is_found(spark):
    # Made-up flights: one route gets an hour later for good in March 2015, the other never changes.
    rows = [(2014 + m // 12, m % 12 + 1, d, o, delay + d % 5) for m in range(30) for d in range(1, 13)
            for o, delay in (("AAA", 60 if m >= 14 else 0), ("BBB", 10))]
    flights = conform(spark.createDataFrame(rows, "year int, month int, day int, origin_airport string, departure_delay int")
                      .withColumns({f.name: F.lit(None).cast(f.dataType) for f in tables.FLIGHTS_SCHEMA
                                    if f.name not in ("year", "month", "day", "origin_airport", "departure_delay")})
                      .withColumns({"destination_airport": F.lit("CCC"), "cancelled": F.lit(0)}), tables.FLIGHTS_SCHEMA)
    mean = sum(d % 5 for d in range(1, 13)) / 12
    assert_same_rows(route_score_shifts(flights).collect(), [("AAA", "CCC", 2015, 3, 14 * 12, mean, 16 * 12, 60 + mean)])


def test_connections_equal_a_nested_loop(spark, sf0001):
    airports_u, airlines_u = (normalize_dimension(t(spark, sf0001)) for t in (tables.airports, tables.airlines))
    flights = tables.flights(spark, sf0001)
    # Few airports and days, so that flights connect.
    some = [r["iata_code"] for r in airports_u.where("longitude is not null").orderBy("iata_code").limit(5).collect()]
    code = lambda c: F.element_at(F.array(*map(F.lit, some)), (F.crc32(c) % 5 + 1).cast("int"))
    dense = flights.withColumns({"origin_airport": code("origin_airport"), "destination_airport": code("destination_airport"),
                                 "month": F.lit(9), "day": F.col("day") % 4 + 12}).where("origin_airport <> destination_airport")
    dense = materialize(dense, "dense")
    longitude = {r["iata_code"]: r["longitude"] for r in airports_u.collect()}
    minute = lambda t: t // 100 * 60 + t % 100
    for dates in ("0914", "0912,0916", None):
        resolved = resolve_one(spark, {"origin_codes": some[0], "destination_codes": some[1], "dates": dates}, airports_u, airlines_u)
        distance = ring_distance(ring_day(F.col("month"), F.col("day")), F.lit(resolved["anchor"])) if dates == "0914" else None
        rows = dense.where("day is not null").withColumn("s", score_hundredths(distance)).collect()
        groups = defaultdict(lambda: [0, 0])
        for a in rows:
            if a["origin_airport"] != some[0] or a["destination_airport"] == some[1]:
                continue
            east = (longitude[a["destination_airport"]] - longitude[some[0]] + 180) % 360 - 180
            flown = 30 + a["distance"] / 8 + 4 * east
            arrival = minute(a["scheduled_departure"]) + int(math.copysign(math.floor(abs(flown) + 0.5), flown))
            for b in rows:
                if (b["origin_airport"] == a["destination_airport"] and b["destination_airport"] == some[1] and b["day"] == a["day"]
                        and 45 <= minute(b["scheduled_departure"]) - arrival <= 300):
                    group = groups[9, a["day"], a["destination_airport"]]
                    group[0] += 1
                    group[1] += a["s"] + b["s"]
        least = min(Fraction(t, n) for n, t in groups.values())
        expected = [(*k, n, t / (100 * n)) for k, (n, t) in groups.items() if Fraction(t, n) == least]
        assert_same_rows(connecting_days(dense, airports_u, resolved).collect(), expected)
    assert jobs.two_leg_best_day(spark, sf0001, {"origin_city": "no such city"}).count() == 0


def test_tradeoffs_sum_each_flight_once(spark, sf0001, monkeypatch):
    counts = count_summed_flights(monkeypatch)
    assert not jobs.tradeoff_days_per_request(spark, sf0001).isEmpty()
    assert sum(counts) == tables.flights(spark, sf0001).count()
