"""Which airport each five-digit number in the flight history stands for.

Some deliveries name airports by number. Flights between two numbers have the same distances as
flights between the two airports they stand for, so a number is recognised by its routes: an
airport may stand for it if airports that may stand for its neighbours lie at the right distances.
Each round counts those neighbours for every pair of number and airport and drops the airports
that fit far fewer than the best one, which in turn narrows the neighbours' choice.

All of this works on routes, one row for each pair of airports however long the history is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscore.session import materialize

ENDS = ["origin_airport", "destination_airport"]


def is_airport_number(code: Column) -> Column:
    return code.rlike("^[0-9]{5}\\z")


def route_distances(flights: DataFrame) -> DataFrame:
    """Each route's flights and its usual distance, the larger one if two are as usual."""
    lengths = flights.groupBy(*[F.upper(end).alias(end) for end in ENDS], "distance").agg(
        F.count(F.lit(1)).alias("rows"))
    usual = F.struct(F.col("distance").isNotNull(), "rows", "distance")
    return lengths.groupBy(*ENDS).agg(F.sum("rows").alias("n_flights"), F.max_by("distance", usual).alias("miles"))


def _neighbours(routes: DataFrame, place: str, other: str) -> DataFrame:
    """Both directions of every route between two different places."""
    there = routes.where("origin_airport <> destination_airport and miles is not null")
    back = there.select(F.col("destination_airport").alias(place), F.col("origin_airport").alias(other), "miles")
    return there.select(F.col("origin_airport").alias(place), F.col("destination_airport").alias(other),
                        "miles").union(back).distinct()


def airports_of_numbers(routes: DataFrame, airports_u: DataFrame, tolerance: int = 1, min_neighbours: int = 3,
                        rounds: int = 4) -> DataFrame:
    """(airport_number, iata_code) of the numbers that the routes decide.

    A number is decided if one airport is left and fits at least ``min_neighbours`` of its
    neighbours within ``tolerance`` miles. If two numbers are left with the same airport, the one
    with more such neighbours has it, and neither if they have as many.
    """
    numbered = is_airport_number(F.col("origin_airport")), is_airport_number(F.col("destination_airport"))
    coded = routes.where(~numbered[0] & ~numbered[1])
    for end in ENDS:
        coded = coded.join(airports_u.select(F.col("iata_code").alias(end)), end, "left_semi")
    near = F.explode(F.sequence(F.col("miles") - tolerance, F.col("miles") + tolerance))
    fits = materialize(
        _neighbours(routes.where(numbered[0] & numbered[1]), "number", "next_number").withColumn("miles", near)
        .join(_neighbours(coded, "code", "next_code"), "miles").drop("miles").distinct(), "airport_number_fits")

    left = None
    for _ in range(rounds):
        open_fits = fits
        if left is not None:
            choice = left.select("number", "code")
            open_fits = fits.join(choice, ["number", "code"], "left_semi").join(
                choice.toDF("next_number", "next_code"), ["next_number", "next_code"], "left_semi")
        support = open_fits.groupBy("number", "code").agg(F.count_distinct("next_number").alias("support"))
        best = F.max("support").over(Window.partitionBy("number"))
        left = materialize(support.withColumn("best", best).where("2 * support > best").drop("best"),
                           "airport_number_choices")

    decided = left.groupBy("number").agg(F.count(F.lit(1)).alias("choices"), F.first("code").alias("code"),
                                         F.first("support").alias("support"))
    decided = decided.where((F.col("choices") == 1) & (F.col("support") >= min_neighbours))
    rivals = Window.partitionBy("code")
    return (decided.withColumn("most", F.max("support").over(rivals)).where("support = most")
            .withColumn("equals", F.count(F.lit(1)).over(rivals)).where("equals = 1")
            .select(F.col("number").alias("airport_number"), F.col("code").alias("iata_code")))


def airport_number_codes(flights: DataFrame, airports_u: DataFrame) -> DataFrame:
    """Every five-digit number with its airport, null if undecided, and the flights naming it."""
    routes = materialize(route_distances(flights), "route_distances")
    named = routes.select(F.explode(F.array_distinct(F.array(*ENDS))).alias("airport_number"), "n_flights")
    counts = (named.where(is_airport_number(F.col("airport_number")))
              .groupBy("airport_number").agg(F.sum("n_flights").alias("n_flights")))
    return counts.join(airports_of_numbers(routes, airports_u), "airport_number", "left").select(
        "airport_number", "iata_code", "n_flights")


def with_airport_codes(flights: DataFrame, codes: DataFrame) -> DataFrame:
    """The flights with airport codes in place of the numbers that ``codes`` decides."""
    found = codes.where("iata_code is not null")
    columns = flights.columns
    for end in ENDS:
        # Five digits make at most 100,000 numbers, few enough for every executor.
        names = F.broadcast(found.select(F.col("airport_number").alias(end), F.col("iata_code").alias("_code")))
        flights = flights.join(names, end, "left").withColumn(end, F.coalesce("_code", end)).drop("_code")
    return flights.select(*columns)
