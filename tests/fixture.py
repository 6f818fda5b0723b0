"""A hand-sized set of airports, airlines and flights with hand-computed answers.

All rows are made up for the tests. Dimension text is mixed-case on purpose.
"""

from __future__ import annotations

from tripscore.operators.dimensions import normalize_dimension
from tripscore.plans import recommend
from tripscore.sources.tables import AIRLINES_SCHEMA, AIRPORTS_SCHEMA, FLIGHTS_SCHEMA, TRIP_REQUESTS_SCHEMA

AIRPORTS = [("ord", "O'Hare", "Chicago", "il"), ("MDW", "Midway", "Chicago", "IL"),
            ("BUF", "Buffalo", "Buffalo", "NY"), ("PDX", "Portland Intl", "Portland", "OR"),
            ("PWM", "Portland Jetport", "Portland", "ME")]
AIRLINES = [("AA", "American Airlines"), ("MQ", "American Eagle"), ("wn", "Southwest Airlines")]
# month, day, airline, origin, destination, cancelled, departure delay, five causes
# (weather, late aircraft, airline, security, air system)
FLIGHTS = [
    (9, 15, "AA", "ORD", "BUF", 0, 10, None, None, None, None, None),
    (9, 16, "AA", "ORD", "BUF", 0, 0, None, None, None, None, None),
    (9, 17, "AA", "ORD", "BUF", 0, 150, 10, 20, 30, 40, 50),
    (9, 25, "AA", "ORD", "BUF", 0, -5, None, None, None, None, None),
    (9, 26, "AA", "ORD", "BUF", 0, -20, None, None, None, None, None),
    (3, 1, "WN", "MDW", "PDX", 1, None, None, None, None, None, None),
    (3, 2, "WN", "MDW", "PDX", 0, 5, None, None, None, None, None),
    (2, 29, "WN", "MDW", "PDX", 0, -30, None, None, None, None, None),
    (12, 28, "MQ", "BUF", "PWM", 0, 100, None, None, None, None, None),
    (1, 3, "MQ", "BUF", "PWM", 0, 0, None, None, None, None, None),
    (6, 1, "WN", "PDX", "ORD", 0, 2, None, None, None, None, None),
    (6, 1, "AA", "PDX", "MDW", 0, 4, None, None, None, None, None),
    (6, 2, "AA", "PDX", "MDW", 0, 3, None, None, None, None, None),
]


def frames(spark):
    airports = spark.createDataFrame([(c, n, city, st, "USA", 1.0, 1.0) for c, n, city, st in AIRPORTS],
                                     AIRPORTS_SCHEMA)
    airlines = spark.createDataFrame(AIRLINES, AIRLINES_SCHEMA)
    rows = []
    for i, (m, d, al, o, t, c, dep, w, la, ad, sd, asd) in enumerate(FLIGHTS):
        year = 2016 if (m, d) == (2, 29) else 2015
        rows.append((year, m, d, 1, al, 100 + i, "N1", o, t, 900, dep, dep, 500, 0, c,
                     "A" if c else None, asd, sd, ad, la, w, None))
    flights = spark.createDataFrame(rows, FLIGHTS_SCHEMA)
    return flights, normalize_dimension(airports), normalize_dimension(airlines)


def request_rows(spark, requests: list[dict]):
    names = [f.name for f in TRIP_REQUESTS_SCHEMA.fields]
    rows = []
    for i, req in enumerate(requests):
        row = {n: req.get(n) for n in names}
        row["request_id"] = i + 1
        rows.append(tuple(row[n] for n in names))
    return spark.createDataFrame(rows, TRIP_REQUESTS_SCHEMA)


def count_summed_flights(monkeypatch) -> list[int]:
    """A list that gets the number of flights of every set of sums made from then on."""
    counts, make = [], recommend.ScoreSums.__init__

    def counting(self, flights, *args):
        counts.append(flights.count())
        make(self, flights, *args)

    monkeypatch.setattr(recommend.ScoreSums, "__init__", counting)
    return counts
