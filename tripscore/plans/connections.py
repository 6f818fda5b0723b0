"""Trips with one change of plane, for requests typed as any other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscore.functions.calendar import ring_day, ring_distance
from tripscore.functions.scoring import score_hundredths
from tripscore.operators.filters import filter_flights
from tripscore.operators.ranking import lowest_mean, with_mean_score

DAY = ["via_airport", "month", "day"]
EMPTY = "month int, day int, via_airport string, n_connections long, mean_score double"


def minute_of_day(hhmm: Column) -> Column:
    return F.floor(hhmm / 100).cast("int") * 60 + hhmm % 100


def arrival_minute(airports_u: DataFrame, legs: DataFrame) -> DataFrame:
    """``legs`` with ``at``, the local minute of day at which each should arrive.

    The feed gives no scheduled arrival, so half an hour plus the distance at 480 miles an hour is
    added to the departure, and four minutes for each degree of longitude eastwards. An airport of
    unknown position counts as being in the other one's time.
    """
    place = lambda name: airports_u.select(F.col("iata_code").alias(name), F.col("longitude").alias(f"_{name}")).where(
        F.col("longitude").isNotNull()).dropDuplicates([name])
    placed = legs.join(place("origin_airport"), "origin_airport", "left").join(
        place("destination_airport"), "destination_airport", "left")
    east = F.coalesce(F.col("_destination_airport") - F.col("_origin_airport"), F.lit(0.0))
    east = F.pmod(east + 180, F.lit(360.0)) - 180  # the shorter way round the earth
    flown = 30 + F.coalesce("distance", F.lit(0)) / 8 + 4 * east
    return placed.withColumn("at", minute_of_day(F.col("scheduled_departure")) + F.round(flown).cast("int")).drop(
        "_origin_airport", "_destination_airport")


def pair_up(arrivals: DataFrame, departures: DataFrame, least: int, most: int) -> DataFrame:
    """Per connecting airport and day, the flights that connect: ``n_connections`` and ``total``,
    the summed scores of both legs over all pairs.

    Both sides have one row for each minute (``at``), with ``n`` flights and their summed ``score``. A
    departure fits ``least`` to ``most`` minutes after an arrival. Every arrival looks only into the
    hours in which such departures lie.
    """
    first = arrivals.select(*DAY, F.col("at").alias("arrival"), F.col("n").alias("n1"), F.col("score").alias("s1"),
                            F.explode(F.sequence(F.floor((F.col("at") + least) / 60), F.floor((F.col("at") + most) / 60))).alias("hour"))
    second = departures.select(*DAY, "at", "n", "score", F.floor(F.col("at") / 60).alias("hour"))
    wait = F.col("at") - F.col("arrival")
    wide = lambda name: F.col(name).cast("decimal(19,0)")  # products may not fit 64 bits
    return (first.join(second, [*DAY, "hour"]).where((wait >= least) & (wait <= most)).groupBy(*DAY)
            .agg(F.sum(wide("n1") * wide("n")).cast("decimal(38,0)").alias("n_connections"),
                 F.sum(wide("s1") * wide("n") + wide("score") * wide("n1")).cast("decimal(38,0)").alias("total")))


def connecting_days(flights: DataFrame, airports_u: DataFrame, resolved: dict, least: int = 45,
                    most: int = 300) -> DataFrame | None:
    """The day and connecting airport with the lowest mean score of both legs together, ties kept;
    None if the request was rejected.

    ``resolved`` is a request as ``recommend.resolve_one`` returns it: its codes, airlines and days
    hold for both legs, and days far from an asked date score worse on each. Years are pooled, as for
    any trip: flights connect that leave on the same calendar day, ``least`` to ``most`` minutes
    after the other's arrival. Flights are summed up by minute before they meet.
    """
    if resolved["status"] != "ok":
        return None
    days = None if resolved["mode"] == "any" else resolved["days"]
    dated = flights.where(F.col("month").isNotNull() & F.col("day").isNotNull())
    distance = None
    if resolved["mode"] == "around":
        distance = ring_distance(ring_day(F.col("month"), F.col("day")), F.lit(resolved["anchor"]))
    ends = (resolved["origin_codes"], resolved["destination_codes"])

    def legs(origins, destinations, via: str, never: list[str]) -> DataFrame:
        kept = filter_flights(dated, origins, destinations, resolved["airline_codes"], days)
        if never:
            kept = kept.where(~F.col(via).isin(never))  # no change at either end of the trip
        return kept.withColumn("score", score_hundredths(distance)).withColumn("via_airport", F.col(via))

    def by_minute(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*DAY, "at").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("score"))

    never = sorted({*ends[0], *ends[1]})
    arrivals = by_minute(arrival_minute(airports_u, legs(ends[0], [], "destination_airport", never)))
    departures = by_minute(legs([], ends[1], "origin_airport", never).withColumn("at", minute_of_day(F.col("scheduled_departure"))))
    best = lowest_mean(pair_up(arrivals, departures, least, most), [], count="n_connections")
    return with_mean_score(best, count="n_connections").select(
        "month", "day", "via_airport", F.col("n_connections").cast("long").alias("n_connections"), "mean_score")
