"""Airports given as numbers are recognised by the distances of their routes."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tripscore import jobs
from tripscore.plans.airport_numbers import airport_number_codes, with_airport_codes
from tripscore.sources import tables

COLUMNS = "origin_airport string, destination_airport string, distance int, flight_number int"


def test_planted_numbers_are_found(spark):
    # Airports, their places and their numbers are made up for the test.
    rng = random.Random(5)
    places = {f"Q{a}{b}": (rng.uniform(0, 3000), rng.uniform(0, 1500)) for a in "ABCDE" for b in "ABCDEFGH"}
    numbers = {code: str(10000 + 7 * i) for i, code in enumerate(places)}
    codes = sorted(places)
    miles = lambda a, b: round(math.dist(places[a], places[b]))
    rows, neighbours = [], {}
    for a in codes:
        for b in codes:
            if a != b and rng.random() < 0.7:
                rows += [(a.lower(), b, miles(a, b), 1)]
            if a < b and rng.random() < 0.5 and "QEH" not in (a, b):
                rows += [(numbers[a], numbers[b], miles(a, b), 2)] * 2
                neighbours.setdefault(a, set()).add(b)
                neighbours.setdefault(b, set()).add(a)
    # One number has a single route, one only flies to itself, and six digits are no number.
    rows += [(numbers["QEH"], numbers["QAA"], miles("QEH", "QAA"), 3), ("99999", "99999", 0, 4), ("123456", "QAA", 9, 5)]
    flights = spark.createDataFrame(rows, COLUMNS)
    airports = spark.createDataFrame([(c,) for c in codes], "iata_code string")
    found = airport_number_codes(flights, airports)
    result = {r["airport_number"]: (r["iata_code"], r["n_flights"]) for r in found.collect()}
    for code, others in neighbours.items():
        extra = 1 if code == "QAA" else 0
        assert result.pop(numbers[code]) == (code, 2 * len(others) + extra)
    assert result == {numbers["QEH"]: (None, 1), "99999": (None, 1)}

    restored = with_airport_codes(flights, found)
    assert restored.columns == flights.columns and restored.count() == len(rows)
    assert restored.where("flight_number = 2").where(F.col("origin_airport").rlike("[0-9]")).count() == 0
    assert restored.where("flight_number = 3").first()[:2] == (numbers["QEH"], "QAA")


def test_no_flights(spark):
    airports = spark.createDataFrame([("QAA",)], "iata_code string")
    assert airport_number_codes(spark.createDataFrame([], COLUMNS), airports).count() == 0


def test_every_well_connected_number_is_decided(spark, sf001):
    codes = {r["airport_number"]: r["iata_code"] for r in jobs.restore_numeric_airports(spark, sf001).collect()}
    routes = {(r[0].upper(), r[1].upper()): r[2] for r in tables.flights(spark, sf001).select(
        "origin_airport", "destination_airport", "distance").distinct().collect()}
    neighbours: dict[str, set] = {}
    gaps = []
    for (a, b), miles in routes.items():
        if a in codes and b in codes:
            neighbours.setdefault(a, set()).add(b)
            neighbours.setdefault(b, set()).add(a)
            by_code = routes.get((codes[a], codes[b]))
            if by_code is not None:
                gaps.append(abs(miles - by_code))
    assert all(codes[n] for n, others in neighbours.items() if len(others) >= 10)
    given = [c for c in codes.values() if c]
    assert len(given) == len(set(given)) >= 50
    assert gaps and sum(g <= 1 for g in gaps) >= 0.99 * len(gaps)
