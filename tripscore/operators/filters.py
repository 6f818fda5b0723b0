"""Flight filters for one trip, written so that Parquet can use them.

Every predicate compares a bare column with literals (``IN`` lists, ``=``), so the scan pushes
it down and skips row groups. An empty code list or day set means "any" and adds no predicate.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_codes(column: str, codes: list[str]) -> Column:
    """``column IN codes``, or true for an empty list."""
    return F.lit(True) if not codes else F.col(column).isin(codes)


def on_days(days: Iterable[tuple[int, int]]) -> Column:
    """(month, day) membership as an OR over months of ``month = m AND day IN (...)``."""
    by_month: dict[int, set[int]] = {}
    for month, day in days:
        by_month.setdefault(month, set()).add(day)
    pred = F.lit(False)
    for month in sorted(by_month):
        pred = pred | ((F.col("month") == month) & F.col("day").isin(sorted(by_month[month])))
    return pred


def filter_origin(flights: DataFrame, codes: list[str]) -> DataFrame:
    return flights.where(in_codes("origin_airport", codes))


def filter_destination(flights: DataFrame, codes: list[str]) -> DataFrame:
    return flights.where(in_codes("destination_airport", codes))


def filter_airline(flights: DataFrame, codes: list[str]) -> DataFrame:
    return flights.where(in_codes("airline", codes))


def filter_calendar_days(flights: DataFrame, days: list[tuple[int, int]] | None) -> DataFrame:
    """Rows whose (month, day) is in ``days``; ``None`` keeps every dated row. Repeated days do
    not repeat rows."""
    dated = flights.where(F.col("month").isNotNull() & F.col("day").isNotNull())
    return dated if days is None else dated.where(on_days(days))


def filter_flights(flights: DataFrame, origins: list[str], destinations: list[str], airlines: list[str],
                   days: list[tuple[int, int]] | None) -> DataFrame:
    """All four filters as one predicate over the flight columns."""
    return filter_calendar_days(
        filter_airline(filter_destination(filter_origin(flights, origins), destinations), airlines), days)


def fill_numeric_nulls(df: DataFrame, value: int = 0) -> DataFrame:
    """Replace nulls with ``value`` in numeric columns only."""
    return df.na.fill(value)
