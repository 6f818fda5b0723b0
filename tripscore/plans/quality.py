"""Data-quality checks on the flight feed and the airport list.

Checks of single rows are one pass without a shuffle of rows: the airport and airline lists are
small enough to be joined by broadcast. Repeated rows are found by 128-bit digests of their values,
so that whole rows are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscore.functions.calendar import is_calendar_date
from tripscore.operators.dimensions import airline_codes, airport_codes
from tripscore.sources.tables import FLIGHTS_SCHEMA

FLIGHT_COLUMNS = [f.name for f in FLIGHTS_SCHEMA.fields]
CODE_FIELDS = (("origin_airport", "airport"), ("destination_airport", "airport"), ("airline", "airline"))
CAUSE_COLUMNS = ("weather_delay", "late_aircraft_delay", "airline_delay", "security_delay", "air_system_delay")


def _digest(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes that together tell rows apart by these columns."""
    # A hash passes over nulls, so their places go in as well.
    nulls = [F.col(c).isNull() for c in columns]
    return [F.xxhash64(F.lit(seed), *columns, *nulls).alias(f"_digest{seed}") for seed in (1, 2)]


def duplicate_flight_records(flights: DataFrame) -> DataFrame:
    """Distinct flight rows occurring more than once (all 22 columns equal, nulls equal)."""
    shown = ["year", "month", "day", "airline", "flight_number", "origin_airport", "destination_airport", "reported_at"]
    counts = (flights.groupBy(*shown, *_digest([c for c in FLIGHT_COLUMNS if c not in shown]))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    return counts.where(F.col("n_rows") > 1).select(*shown, "n_rows")


def _known_codes(airports_u: DataFrame, airlines_u: DataFrame) -> DataFrame:
    return (airport_codes(airports_u).select(F.lit("airport").alias("kind"), "code")
            .unionByName(airline_codes(airlines_u).select(F.lit("airline").alias("kind"), "code")))


def flight_code_orphans(flights: DataFrame, airports_u: DataFrame, airlines_u: DataFrame) -> DataFrame:
    """(field, code, n_rows) for flight codes matching no upper-cased code of their list."""
    fields = F.array(*[F.struct(F.lit(name).alias("field"), F.lit(kind).alias("kind"), F.col(name).alias("code"))
                       for name, kind in CODE_FIELDS])
    counts = (flights.select(F.inline(fields)).groupBy("field", "kind", "code")
              .agg(F.count(F.lit(1)).alias("n_rows")))
    known = _known_codes(airports_u, airlines_u)
    return counts.join(known, ["kind", "code"], "left_anti").select("field", "code", "n_rows")


def flight_quality_report(flights: DataFrame, airports_u: DataFrame, airlines_u: DataFrame) -> DataFrame:
    """Rows failing each of the eight checks; every check is reported, possibly with 0."""
    rows = flights
    known_airports = airport_codes(airports_u)
    known_airlines = airline_codes(airlines_u)
    for column, table in (("origin_airport", known_airports), ("destination_airport", known_airports),
                          ("airline", known_airlines)):
        flag = table.select(F.col("code").alias(column), F.lit(True).alias(f"_known_{column}"))
        rows = rows.join(flag, column, "left")
    dated = F.col("month").isNotNull() & F.col("day").isNotNull()
    cause_sum = sum((F.coalesce(F.col(c), F.lit(0)) for c in CAUSE_COLUMNS), F.lit(0))
    checks = {
        "missing_date": ~dated,
        "bad_date": dated & ~is_calendar_date(F.col("year"), F.col("month"), F.col("day")),
        "unknown_airline": F.col("_known_airline").isNull(),
        "unknown_origin": F.col("_known_origin_airport").isNull(),
        "unknown_destination": F.col("_known_destination_airport").isNull(),
        "delay_missing": (F.col("cancelled") == 0) & F.col("departure_delay").isNull(),
        "causes_mismatch": F.col("weather_delay").isNotNull() & ~cause_sum.eqNullSafe(F.col("arrival_delay")),
    }
    totals = rows.agg(*(F.count_if(cond).alias(name) for name, cond in checks.items()))
    pairs = ", ".join(f"'{name}', `{name}`" for name in checks)
    repeated = (flights.groupBy(*_digest(FLIGHT_COLUMNS)).agg((F.count(F.lit(1)) - 1).alias("n"))
                .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows")))
    return totals.selectExpr(f"stack({len(checks)}, {pairs}) as (check, n_rows)").unionByName(
        repeated.select(F.lit("repeated").alias("check"), "n_rows"))


def airport_dimension_issues(airports: DataFrame) -> DataFrame:
    """(iata_code, issue) for airport rows whose text would break exact lookups."""
    untrimmed = lambda c: F.coalesce(F.col(c).rlike(r"^\s|\s$"), F.lit(False))
    clash = F.count(F.lit(1)).over(Window.partitionBy(F.upper("iata_code"))) > 1
    issues = F.array(
        F.when(F.col("iata_code") != F.upper("iata_code"), F.lit("lower_case")),
        F.when(untrimmed("city") | untrimmed("state"), F.lit("untrimmed")),
        F.when(F.col("_clash"), F.lit("code_clash")),
        F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("no_position")),
    )
    return (airports.withColumn("_clash", clash)
            .select("iata_code", F.explode(issues).alias("issue"))
            .where(F.col("issue").isNotNull()).distinct())
