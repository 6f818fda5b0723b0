"""Alerts on open requests against every answer worked out anew, over feeds in pieces and a restart."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tripscore import jobs
from tripscore.functions.calendar import days_of_request
from tripscore.operators.dimensions import normalize_dimension
from tripscore.plans.requests import resolve_requests
from tripscore.sources import tables
from tests.conftest import assert_same_rows

WEIGHTS = {"weather_delay": 130, "late_aircraft_delay": 30, "airline_delay": 70, "security_delay": 55,
           "air_system_delay": 95}


def _best_days(flights, distances):
    """The days with the lowest mean score, as sorted MMDD texts; None without flights."""
    scores = {}
    for f in flights:
        distance = distances.get((f.month, f.day)) or 0
        score = 400_000 if f.cancelled == 1 else (
            ((f.departure_delay or 0) + 50) * (100 + 30 * distance) - 5000
            + sum(weight * (f[cause] or 0) for cause, weight in WEIGHTS.items()))
        scores.setdefault(f"{f.month:02d}{f.day:02d}", []).append(score)
    means = {day: Fraction(sum(values), len(values)) for day, values in scores.items()}
    return sorted(day for day, mean in means.items() if mean == min(means.values())) or None


def _expected(flights, requests, airports_u, airlines_u, open_days):
    sent = {r.request_id: r.sent for r in requests.select("request_id", F.unix_micros("submitted_at").alias("sent")).collect()}
    rows = flights.where("month is not null and day is not null").withColumn("at", F.unix_micros("reported_at")).collect()
    alerts = []
    for r in resolve_requests(requests, airports_u, airlines_u).where("status = 'ok'").collect():
        covered = days_of_request(r["mode"], r.anchor, r.start_day, r.end_day, 10)
        distances = {(m, d): distance for m, d, distance in covered} if r["mode"] != "any" else {}
        kept = [f for f in rows if (not r.origin_codes or f.origin_airport in r.origin_codes)
                and (not r.destination_codes or f.destination_airport in r.destination_codes)
                and (not r.airline_codes or f.airline in r.airline_codes)
                and (r["mode"] == "any" or (f.month, f.day) in distances)]
        time = sent[r.request_id]
        answer = _best_days([f for f in kept if f.at < time], distances)
        for day in range(1, open_days + 1):
            earlier, time = time, (sent[r.request_id] // 86_400_000_000 + day) * 86_400_000_000
            if any(earlier <= f.at < time for f in kept):
                now = _best_days([f for f in kept if f.at < time], distances)
                if now != answer:
                    alerts.append((r.request_id, datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=time), "ok", now))
                answer = now
    return alerts


def _utc(rows):
    """Collected timestamps are in the machine's zone."""
    return [(r.request_id, r.alert_at.astimezone(timezone.utc), r.status, r.best_days) for r in rows]


@pytest.fixture(scope="module")
def dims(spark, sf0001):
    return normalize_dimension(tables.airports(spark, sf0001)), normalize_dimension(tables.airlines(spark, sf0001))


def test_job_over_tables(spark, sf0001, dims):
    expected = _expected(tables.flights(spark, sf0001), tables.trip_requests(spark, sf0001), *dims, 30)
    assert_same_rows(_utc(jobs.stream_answer_alerts(spark, sf0001).collect()), expected)
