"""Best-day answers: hand-computed cases, one trip versus many, and lookups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripscore import jobs
from tripscore.operators.ranking import lowest_mean
from tripscore.plans import as_written, recommend
from tripscore.plans.requests import resolve_trip_requests
from tests.fixture import frames, request_rows

# request fields, expected best days as (month, day, mean score); empty means no answer
CASES = [
    ({"origin_codes": "ORD"}, [(9, 26, -20.0)]),
    ({"origin_codes": "ORD", "dates": "0915"}, [(9, 15, 10.0)]),
    ({"origin_codes": "ORD", "dates": "0915,0925"}, [(9, 16, 0.0)]),
    ({"origin_codes": "ORD", "dates": "0917,0917"}, [(9, 17, 259.5)]),
    ({"origin_codes": "MDW", "dates": "0228,0303"}, [(3, 2, 5.0)]),
    ({"origin_codes": "MDW"}, [(2, 29, -30.0)]),
    ({"origin_codes": "BUF", "dates": "1228"}, [(1, 3, 90.0)]),
    ({"origin_codes": "BUF", "dates": "1227,0103"}, [(12, 28, 100.0)]),
    ({"origin_codes": "PDX"}, [(6, 1, 3.0), (6, 2, 3.0)]),
    ({"origin_codes": "PWM"}, []),
]


@pytest.fixture(scope="module")
def tables(spark):
    return frames(spark)


def _single(spark, tables, request, keys=("month", "day")):
    flights, airports_u, airlines_u = tables
    resolved = recommend.resolve_one(spark, request, airports_u, airlines_u)
    answer = recommend.best_groups_for_trip(flights, resolved, list(keys))
    return sorted(tuple(r) for r in answer.collect()) if answer is not None else []


@pytest.mark.parametrize("request_fields,expected", CASES)
def test_one_trip(spark, tables, request_fields, expected):
    got = [(m, d, s) for m, d, _n, s in _single(spark, tables, request_fields)]
    assert got == sorted(expected)


def test_many_trips_match_one_trip(spark, tables):
    flights, airports_u, airlines_u = tables
    trips = request_rows(spark, [c[0] for c in CASES])
    inputs = recommend.BatchInputs.build(trips, airports_u, airlines_u, recommend.ScoreSums(flights))
    answers = recommend.batch_answers(inputs).collect()
    by_id = {}
    for row in answers:
        by_id.setdefault(row["request_id"], []).append(row)
    for i, (_fields, expected) in enumerate(CASES, start=1):
        rows = by_id[i]
        if not expected:
            assert [r["status"] for r in rows] == ["no_flights"]
            assert rows[0]["month"] is None
        else:
            assert all(r["status"] == "ok" for r in rows)
            assert sorted((r["month"], r["day"], r["mean_score"]) for r in rows) == sorted(expected)


def test_best_airline_and_destination(spark, tables):
    assert [(a, s) for a, _n, s in _single(spark, tables, {"origin_codes": "PDX"}, ("airline",))] == [("WN", 2.0)]
    assert [(d, s) for d, _n, s in _single(spark, tables, {"origin_codes": "PDX"}, ("destination_airport",))] == [
        ("ORD", 2.0)]
    flights, airports_u, airlines_u = tables
    inputs = recommend.BatchInputs.build(request_rows(spark, [{"origin_codes": "pdx"}]), airports_u, airlines_u,
                                         recommend.ScoreSums(flights))
    assert [(r["airline"], r["mean_score"]) for r in recommend.batch_answers(inputs, "airline").collect()] == [
        ("WN", 2.0)]
    assert [(r["destination_airport"], r["mean_score"])
            for r in recommend.batch_answers(inputs, "destination").collect()] == [("ORD", 2.0)]


def test_legacy_scoring(spark, tables):
    flights, airports_u, airlines_u = tables
    expected = {("ORD", "0915"): (9, 25, -5.0), ("MDW", "0228,0303"): (3, 1, 0.0), ("BUF", "1228"): (1, 3, 0.0)}
    for (origin, dates), (m, d, score) in expected.items():
        resolved = recommend.resolve_one(spark, {"origin_codes": origin, "dates": dates}, airports_u, airlines_u)
        rows = as_written.recommend_best_day_as_written(flights, resolved).collect()
        assert [(r["month"], r["day"], r["mean_score"]) for r in rows] == [(m, d, score)]


# request fields, expected status and code arrays
LOOKUPS = [
    ({"origin_city": "chicago", "origin_state": "il"}, "ok", ["MDW", "ORD"], None),
    ({"origin_city": "Portland", "origin_state": "ME"}, "ok", ["PWM"], None),
    ({"origin_city": "Buffalo", "origin_state": "IL"}, "unknown_origin", None, None),
    ({"origin_city": "Buffalo ", "origin_state": "NY"}, "unknown_origin", None, None),
    ({"airline_name": "american"}, "ok", [], ["AA", "MQ"]),
    ({"airline_name": ""}, "ok", [], ["AA", "MQ", "WN"]),
    ({"airline_name": "%"}, "unknown_airline", [], None),
    ({"origin_codes": "ord, mdw"}, "ok", ["MDW", "ORD"], None),
    ({"origin_codes": "ORD, MWD"}, "unknown_origin", None, None),
    ({"origin_codes": "ORD,"}, "unknown_origin", None, None),
    ({"origin_codes": "   "}, "unknown_origin", None, None),
    ({"airline_codes": "wn, Aa,aa"}, "ok", [], ["AA", "WN"]),
    ({"dates": "0229"}, "invalid_dates", [], []),
    ({"dates": "0431"}, "invalid_dates", [], []),
    ({"dates": "ab12"}, "invalid_dates", [], []),
    ({"dates": "0915,"}, "invalid_dates", [], []),
    ({"dates": " 0915 , 0920 "}, "ok", [], []),
    ({"origin_codes": "XXX", "dates": "0229"}, "unknown_origin", None, []),
]


def test_request_resolution(spark, tables):
    _flights, airports_u, airlines_u = tables
    resolved = {r["request_id"]: r for r in resolve_trip_requests(
        request_rows(spark, [c[0] for c in LOOKUPS]), airports_u, airlines_u).collect()}
    for i, (_fields, status, origins, carriers) in enumerate(LOOKUPS, start=1):
        row = resolved[i]
        assert row["status"] == status, (i, row)
        assert row["origin_codes"] == origins, (i, row)
        if carriers is not None:
            assert row["airline_codes"] == carriers, (i, row)


def test_batch_answers_equal_single_answers(spark, sf001):
    """On the sf0.01 tables, the batch plan answers like the one-trip plan (sample of requests)."""
    batch = jobs.recommend_best_day_batch(spark, sf001)
    requests = spark.read.parquet(f"{sf001}/trip_requests.parquet")
    sample = [r.asDict() for r in requests.orderBy("request_id").limit(8).collect()]
    by_id = {}
    for row in batch.where(F.col("request_id").isin([s["request_id"] for s in sample])).collect():
        by_id.setdefault(row["request_id"], []).append(row)
    for req in sample:
        single = jobs.recommend_best_day(spark, sf001, req).collect()
        rows = by_id[req["request_id"]]
        if rows[0]["status"] != "ok":
            assert single == []
        else:
            assert sorted((r["month"], r["day"], r["n_flights"], r["mean_score"]) for r in rows) == sorted(
                (r["month"], r["day"], r["n_flights"], r["mean_score"]) for r in single)


def test_days_of_a_request_are_moved_once(spark):
    """Days travel as arrays: once unfolded, they are summed and ranked where they are."""
    flights, airports_u, airlines_u = frames(spark)
    trips = request_rows(spark, [{"origin_city": "Chicago", "origin_state": "IL", "dates": "0915"}])
    inputs = recommend.BatchInputs.build(trips, airports_u, airlines_u, recommend.ScoreSums(flights))
    best = lowest_mean(recommend.day_totals(inputs), ["request_id"])
    plan = best._jdf.queryExecution().executedPlan().toString()
    unfolded = plan.index("Generate inline")
    assert "Exchange" not in plan[:unfolded]
    assert [(r["month"], r["day"]) for r in best.collect()] == [(9, 15)]


def test_flights_move_once_for_all_sums_that_name_their_origin(spark):
    """Sums by month equal those rolled up day by day, and one shuffle by origin and month serves four of them."""
    flights, _airports_u, _airlines_u = frames(spark)
    sums = recommend.monthly_sums(flights)
    plan = sums._jdf.queryExecution().executedPlan().toString()
    by_origin = plan[:plan.index("Exchange")]
    assert by_origin.count("Generate inline") == 1 and by_origin.count("HashAggregate") >= 2
    assert plan.count("Exchange") == 3
    keys = [*recommend.ROLE_COLUMNS.values(), "open_mask", "month"]
    days = sums.select(*keys, F.inline("days"))
    expected = recommend.rollups(recommend.score_terms(flights)).select(days.columns)
    assert sorted(map(tuple, days.collect())) == sorted(map(tuple, expected.collect()))


def test_sums_of_a_request_and_destination_move_once(spark):
    """They are added up and ranked where all rows of the request are."""
    flights, airports_u, airlines_u = frames(spark)
    trips = request_rows(spark, [{"origin_codes": "pdx"}])
    inputs = recommend.BatchInputs.build(trips, airports_u, airlines_u, recommend.ScoreSums(flights))
    best = lowest_mean(recommend._group_totals(inputs, "destination"), ["request_id"])
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Exchange hashpartitioning(request_id")]
    assert plan[:plan.index("Union")].count("Exchange") == 1
    assert [r["destination_airport"] for r in best.collect()] == ["ORD"]


def test_days_of_a_month_are_arrays_of_numbers(spark):
    """They take little room, and months that an interval covers entirely still leave out impossible dates."""
    flights, airports_u, airlines_u = frames(spark)
    impossible = flights.where("month = 6 and day = 2").withColumn("day", F.lit(31))
    sums = recommend.ScoreSums(flights.unionByName(impossible))
    nested = [t for _name, t in sums.months.dtypes if t.startswith("array")]
    assert len(nested) == 4 and not any("struct" in t for t in nested)
    trips = request_rows(spark, [{"origin_codes": "PDX", "dates": "0520,0710"}, {"origin_codes": "PDX"}])
    inputs = recommend.BatchInputs.build(trips, airports_u, airlines_u, sums)
    counts = {r["request_id"]: r["n_flights"] for r in recommend.request_flight_counts(inputs).collect()}
    assert counts == {1: 3, 2: 4}


def test_only_sums_that_requests_ask_for_are_used(spark):
    flights, _, _ = frames(spark)
    keys = [("ORD", "BUF", "AA", 0), ("", "", "WN", 6), ("PDX", "", "", 3), ("XXX", "", "", 3)]
    asked = spark.createDataFrame(keys, "origin_airport string, destination_airport string, airline string, open_mask int")
    everything = recommend.ScoreSums(flights)
    expected = [r.asDict() for r in everything.months.collect() if tuple(r[c] for c in recommend.SUM_KEYS) in keys]
    assert len(expected) == 5 < everything.months.count()
    for sums in (everything, recommend.ScoreSums(flights, single_use=True)):
        found = [r.asDict() for r in sums.asked_months(asked).collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)


def written_tables(monkeypatch) -> list[str]:
    """A list that gets the name of every intermediate table written for batch answers from then on."""
    names, write = [], recommend.materialize
    monkeypatch.setattr(recommend, "materialize", lambda df, name: names.append(name) or write(df, name))
    return names


@pytest.mark.parametrize("job", ["backtest_best_days", "round_trip_best_days", "request_flight_counts"])
def test_sums_for_one_answer_are_not_written(spark, sf0001, monkeypatch, job):
    names = written_tables(monkeypatch)
    assert getattr(jobs, job)(spark, sf0001).count() > 0
    assert names == ["resolved_requests"]


def test_group_answers_gather_only_sums_asked_for(spark, monkeypatch):
    flights, airports_u, airlines_u = frames(spark)
    trips = request_rows(spark, [{"origin_codes": "ORD"}, {"origin_codes": "MDW", "airline_codes": "WN"}])
    inputs = recommend.BatchInputs.build(trips, airports_u, airlines_u, recommend.ScoreSums(flights))
    gathered, gather = [], recommend._yearly
    monkeypatch.setattr(recommend, "_yearly", lambda months: gathered.append(months) or gather(months))
    answers = {(r["request_id"], r["airline"]) for r in recommend.batch_answers(inputs, "airline").collect()}
    assert answers == {(1, "AA"), (2, "WN")}
    assert {r["origin_airport"] for months in gathered for r in months.collect()} == {"ORD", "MDW"}
