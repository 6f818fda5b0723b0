"""Airport and airline lists: normalisation, lookups by city, by name and by code.

Lookups compare upper-cased text exactly; nothing is trimmed, so a trailing space prevents a
match. How the lists are joined is left to the planner, which knows their sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def normalize_dimension(df: DataFrame) -> DataFrame:
    """Upper-case every text column; other columns and nulls are left as they are."""
    return df.select(*[
        F.upper(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def airport_codes(airports_u: DataFrame) -> DataFrame:
    """Distinct upper-cased airport codes, as ``code``."""
    return airports_u.select(F.col("iata_code").alias("code")).where(F.col("code").isNotNull()).distinct()


def airline_codes(airlines_u: DataFrame) -> DataFrame:
    """Distinct upper-cased airline codes, as ``code``."""
    return airlines_u.select(F.col("iata_code").alias("code")).where(F.col("code").isNotNull()).distinct()


def airline_name_substrings(airlines_u: DataFrame) -> DataFrame:
    """Every substring of every upper-cased airline name, the empty one included, with its code.

    A keyword is contained in a name exactly when it equals one of the name's substrings, so a
    keyword lookup becomes an equi-join on ``keyword``. Names are short (tens of characters), so
    the table has at most a few hundred rows per airline.
    """
    named = airlines_u.where(F.col("airline").isNotNull()).select(
        F.col("iata_code").alias("code"), F.col("airline").alias("name"))
    starts = named.select("code", "name", F.explode(F.sequence(F.lit(1), F.length("name") + 1)).alias("start"))
    pieces = starts.select(
        "code", "name", "start",
        F.explode(F.sequence(F.lit(0), F.length("name") - F.col("start") + 1)).alias("size"))
    return (pieces
            .select("code", F.substring(F.col("name"), F.col("start"), F.col("size")).alias("keyword"))
            .distinct())


def known_codes(airports_u: DataFrame, airlines_u: DataFrame) -> DataFrame:
    """(kind, code) for every upper-cased airport ('airport') and airline ('airline') code."""
    return (airport_codes(airports_u).select(F.lit("airport").alias("kind"), "code")
            .unionByName(airline_codes(airlines_u).select(F.lit("airline").alias("kind"), "code")))


def airlines_by_name(keywords: DataFrame, airlines_u: DataFrame, keyword_col: str = "keyword") -> DataFrame:
    """Join each keyword row to the codes of all airlines whose upper-cased name contains it."""
    table = airline_name_substrings(airlines_u)
    return keywords.join(table, keywords[keyword_col] == table["keyword"], "inner").drop(table["keyword"])


def airports_by_city_state(places: DataFrame, airports_u: DataFrame, city_col: str = "city",
                           state_col: str = "state") -> DataFrame:
    """Join each (city, state) row to the codes of airports with exactly that city and state.

    The place columns must already be upper-cased. A null state matches nothing.
    """
    table = airports_u.select(
        F.col("iata_code").alias("code"), F.col("city").alias("_city"), F.col("state").alias("_state"))
    cond = (places[city_col] == table["_city"]) & (places[state_col] == table["_state"])
    return places.join(table, cond, "inner").drop("_city", "_state")
