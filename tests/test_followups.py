"""Back-tests, changed answers, round trips and nearby origins against plain Python over all rows."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timezone
from fractions import Fraction

import pytest

from tests.conftest import assert_same_rows
from tests.fixture import count_summed_flights
from tripscore import jobs
from tripscore.functions.calendar import DAYS_BEFORE_MONTH, days_of_request, ring_position_date
from tripscore.functions.scoring import score_hundredths
from tripscore.operators.dimensions import normalize_dimension
from tripscore.plans.requests import resolve_requests
from tripscore.sources import tables


@pytest.fixture(scope="module")
def world(spark, sf0001):
    """Folder, resolved requests and scored flights with a month and a day."""
    folder = sf0001
    dims = [normalize_dimension(t(spark, folder)) for t in (tables.airports, tables.airlines)]
    requests = resolve_requests(tables.trip_requests(spark, folder), *dims).collect()
    flights = tables.flights(spark, folder).withColumn("score", score_hundredths()).collect()
    return folder, requests, [f for f in flights if f["month"] is not None and f["day"] is not None]


def fits(codes, value):
    return not codes or value in codes


def day_sums(request, flights, reverse=False):
    """{(month, day): [total, count]} by the request's ranking scores; backwards: plain, any day."""
    covered = {(m, d): off or 0 for m, d, off in days_of_request(
        request["mode"], request["anchor"], request["start_day"], request["end_day"], 10)}
    ends = ("destination_codes", "origin_codes") if reverse else ("origin_codes", "destination_codes")
    sums = defaultdict(lambda: [0, 0])
    for f in flights:
        day = f["month"], f["day"]
        if (fits(request[ends[0]], f["origin_airport"]) and fits(request[ends[1]], f["destination_airport"])
                and fits(request["airline_codes"], f["airline"])
                and (reverse or request["mode"] == "any" or day in covered)):
            off = 0 if reverse else covered.get(day, 0)
            late = 0 if f["cancelled"] == 1 else ((f["departure_delay"] or 0) + 50) * 30 * off
            sums[day][0] += f["score"] + late
            sums[day][1] += 1
    return sums


def best(sums):
    least = min((Fraction(*s) for s in sums.values()), default=None)
    return {day for day, s in sums.items() if Fraction(*s) == least}


def test_backtest(spark, world):
    folder, requests, flights = world
    last = max(f["year"] for f in flights)
    expected = []
    for r in (r for r in requests if r["status"] == "ok"):
        chosen = best(day_sums(r, [f for f in flights if f["year"] < last]))
        if chosen:
            tested = [f for f in flights if f["year"] == last]
            plain = day_sums({**r.asDict(), "origin_codes": r["destination_codes"],
                              "destination_codes": r["origin_codes"]}, tested, reverse=True)
            days = {d: plain[d] for d in day_sums(r, tested)}
            row = [r["request_id"], len(chosen)]
            for part in ([s for d, s in days.items() if d in chosen], list(days.values())):
                n = sum(s[1] for s in part)
                row += [n, sum(s[0] for s in part) / n / 100 if n else None]
            expected.append(row)
    assert expected
    assert_same_rows(jobs.backtest_best_days(spark, folder).collect(), expected)


def test_changed_answers(spark, world):
    folder, requests, flights = world
    since = datetime(2016, 6, 1, tzinfo=timezone.utc)
    early = [f for f in flights if f["reported_at"].astimezone(timezone.utc) < since]
    expected = []
    for r in requests:
        answers = []
        for rows in (early, flights):
            days = best(day_sums(r, rows)) if r["status"] == "ok" else None
            answers.append((r["status"] if days is None or days else "no_flights",
                            tuple(sorted(f"{m:02}{d:02}" for m, d in days)) if days else None))
        if answers[0] != answers[1]:
            expected.append((r["request_id"], answers[0][0], answers[1][0], answers[0][1], answers[1][1]))
    assert expected
    assert_same_rows(jobs.changed_recommendations(spark, folder, since).collect(), expected)
    assert jobs.changed_recommendations(spark, folder, datetime(2100, 1, 1, tzinfo=timezone.utc)).isEmpty()


@pytest.mark.parametrize("stay", [7, 200])
def test_round_trips(spark, world, stay):
    folder, requests, flights = world
    expected = []
    for r in (r for r in requests if r["status"] == "ok" and r["origin_codes"] and r["destination_codes"]):
        out, back, sums = day_sums(r, flights), day_sums(r, flights, reverse=True), {}
        for (m, d), (total, n) in out.items():
            if (m, d) != (2, 29):
                then = ring_position_date((DAYS_BEFORE_MONTH[m - 1] + d - 1 + stay) % 365 + 1)
                if (then.month, then.day) in back:
                    sums[m, d] = total, n, *back[then.month, then.day], then.month, then.day
        mean = {day: Fraction(s[0], s[1]) + Fraction(s[2], s[3]) for day, s in sums.items()}
        expected += [(r["request_id"], *day, s[4], s[5], s[1], s[3], float(mean[day]) / 100)
                     for day, s in sums.items() if mean[day] == min(mean.values())]
    assert_same_rows(jobs.round_trip_best_days(spark, folder, stay).collect(), expected)


def test_nearby_origins(spark, world):
    folder, _, flights = world
    airports = defaultdict(list)
    for a in tables.airports(spark, folder).collect():
        airports[a["iata_code"].upper()].append((a["latitude"], a["longitude"]))
    placed = {c: tuple(map(math.radians, p[0])) for c, p in airports.items() if len(p) == 1 and None not in p[0]}
    sums = defaultdict(lambda: [0, 0])
    for f in flights:
        route = sums[f["origin_airport"], f["destination_airport"]]
        route[0] += f["score"]
        route[1] += 1
    expected = []
    for (a, to), mine in sums.items():
        for b in placed.keys() - {a} if a in placed else ():
            (la, oa), (lb, ob) = placed[a], placed[b]
            cos = math.sin(la) * math.sin(lb) + math.cos(la) * math.cos(lb) * math.cos(oa - ob)
            km, theirs = 6371 * math.acos(max(-1.0, min(1.0, cos))), sums.get((b, to))
            if km <= 400 and theirs and Fraction(*theirs) < Fraction(*mine):
                expected.append((a, to, b, km, mine[0] / mine[1] / 100, theirs[0] / theirs[1] / 100))
    assert expected
    assert_same_rows(jobs.better_nearby_origins(spark, folder, 400).collect(), expected, rel=1e-7)


def test_changed_answers_sum_each_flight_once(spark, sf0001, monkeypatch):
    counts = count_summed_flights(monkeypatch)
    assert not jobs.changed_recommendations(spark, sf0001).isEmpty()
    assert sum(counts) == tables.flights(spark, sf0001).count()
