"""The 365-day ring: every anchor window and every interval against Python's datetime."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripscore.functions.calendar import days_of_request, mmdd_ring_day
from tripscore.plans.requests import covered_days, date_fields

DAYS = [dt.date(2015, 1, 1) + dt.timedelta(days=i) for i in range(365)]


def _brute_window(anchor: int, radius: int = 10):
    """Days of the non-leap year within ``radius`` of day index ``anchor``, wrapping."""
    return {(DAYS[(anchor + off) % 365].month, DAYS[(anchor + off) % 365].day, abs(off))
            for off in range(-radius, radius + 1)}


def _brute_interval(start: int, end: int):
    n = (end - start) % 365 or 1
    return {(DAYS[(start + i) % 365].month, DAYS[(start + i) % 365].day) for i in range(n)}


def test_windows_for_every_anchor(spark):
    rows = [(i + 1, f"{d.month:02d}{d.day:02d}") for i, d in enumerate(DAYS)]
    requests = spark.createDataFrame(rows, "request_id long, dates string")
    resolved = requests.select("request_id", *[e.alias(n) for n, e in date_fields(F.col("dates")).items()])
    got = {}
    for r in covered_days(resolved).collect():
        got.setdefault(r["request_id"], set()).add((r["month"], r["day"], r["distance"]))
    for i, d in enumerate(DAYS):
        assert got[i + 1] == _brute_window(i), d
        assert set(days_of_request("around", i + 1, None, None, 10)) == _brute_window(i)


def test_intervals_sampled_exhaustively_by_start(spark):
    # every start day against a spread of end days, including equal ends and wrap-around
    pairs = [(s, e) for s in range(0, 365) for e in (s, (s + 1) % 365, (s + 37) % 365, (s + 200) % 365, (s - 1) % 365)]
    rows = [(i + 1, f"{DAYS[s].month:02d}{DAYS[s].day:02d},{DAYS[e].month:02d}{DAYS[e].day:02d}")
            for i, (s, e) in enumerate(pairs)]
    requests = spark.createDataFrame(rows, "request_id long, dates string")
    resolved = requests.select("request_id", *[e.alias(n) for n, e in date_fields(F.col("dates")).items()])
    got = {}
    for r in covered_days(resolved).collect():
        got.setdefault(r["request_id"], set()).add((r["month"], r["day"]))
    for i, (s, e) in enumerate(pairs):
        expected = _brute_interval(s, e)
        assert got[i + 1] == expected, (DAYS[s], DAYS[e])
        assert {(m, d) for m, d, _ in days_of_request("interval", None, s + 1, e + 1, 10)} == expected


def test_date_validation(spark):
    texts = ["0229", "0431", "1301", "0100", "915", "ab12", "0915", "1231", "0101", "0228", "09-15", "00915"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", mmdd_ring_day(F.col("t")).alias("r"))
    got = {r["t"]: r["r"] for r in df.collect()}
    assert got == {"0229": None, "0431": None, "1301": None, "0100": None, "915": None, "ab12": None,
                   "0915": 258, "1231": 365, "0101": 1, "0228": 59, "09-15": None, "00915": None}
