"""Suggestions for typed cities and airline names that match nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscore.operators.dimensions import airline_name_substrings, airlines_by_name, airports_by_city_state
from tripscore.operators.spelling import close_texts
from tripscore.plans.requests import distinct_requests, place_rows
from tripscore.session import materialize

KEYS = ["kind", "typed_name", "typed_state"]


def _clean(text: Column) -> Column:
    return F.coalesce(F.trim(F.upper(text)), F.lit(""))


def unmatched_names(trip_requests: DataFrame, airports_u: DataFrame, airlines_u: DataFrame) -> DataFrame:
    """Each typed city with its state, and each airline keyword, that finds nothing: kind,
    typed_name and typed_state in capitals without outer spaces, and how many requests have it."""
    requests = distinct_requests(trip_requests)
    places = place_rows(requests)
    found = airports_by_city_state(places, airports_u).select("request_id", "role").distinct()
    cities = places.join(found, ["request_id", "role"], "left_anti").select(
        "request_id", F.lit("place").alias("kind"), _clean(F.col("city")).alias("typed_name"),
        _clean(F.col("state")).alias("typed_state"))
    keywords = requests.where(F.col("airline_name").isNotNull()).select(
        "request_id", F.upper("airline_name").alias("keyword"))
    named = airlines_by_name(keywords, airlines_u).select("request_id").distinct()
    airlines = keywords.join(named, "request_id", "left_anti").select(
        "request_id", F.lit("airline").alias("kind"), _clean(F.col("keyword")).alias("typed_name"),
        F.lit("").alias("typed_state"))
    return (cities.unionByName(airlines).groupBy(*KEYS)
            .agg(F.count_distinct("request_id").alias("n_requests")))


def known_names(airports_u: DataFrame, airlines_u: DataFrame) -> DataFrame:
    """What a typed text may have meant: every airport's city and state, and for every part of an
    airline's name the whole name."""
    cities = airports_u.select(F.lit("place").alias("kind"), _clean(F.col("city")).alias("known_name"),
                               _clean(F.col("city")).alias("suggested_name"), _clean(F.col("state")).alias("suggested_state"))
    trimmed = airlines_u.select(_clean(F.col("airline")).alias("iata_code"), _clean(F.col("airline")).alias("airline"))
    parts = airline_name_substrings(trimmed.where(F.col("airline") != "")).select(
        F.lit("airline").alias("kind"), F.col("keyword").alias("known_name"), F.col("code").alias("suggested_name"),
        F.lit("").alias("suggested_state"))
    return cities.unionByName(parts).distinct()


def request_name_corrections(trip_requests: DataFrame, airports_u: DataFrame, airlines_u: DataFrame,
                             max_edits: int = 2) -> DataFrame:
    """For each typed text that matches nothing, the known cities or airlines that the fewest
    single-character edits lead to; ties are all kept.

    At most ``max_edits`` edits, and fewer than half the typed name's characters, are accepted. An
    airline keyword may stand for any part of a name. Equal texts are corrected once, however many
    requests have them.
    """
    typed = materialize(unmatched_names(trip_requests, airports_u, airlines_u), "unmatched_names")
    known = materialize(known_names(airports_u, airlines_u), "known_names").withColumnRenamed("kind", "known_kind")
    close = close_texts(typed, known, max_edits).where(F.col("kind") == F.col("known_kind"))
    close = close.withColumn("n_edits", F.col("n_edits") + F.levenshtein("typed_state", "suggested_state"))
    close = close.where((F.col("n_edits") <= max_edits) & (2 * F.col("n_edits") < F.length("typed_name")))
    least = F.rank().over(Window.partitionBy(*KEYS).orderBy("n_edits"))
    return (close.withColumn("place", least).where("place = 1")
            .select(*KEYS, "suggested_name", "suggested_state", "n_edits", "n_requests").distinct())
