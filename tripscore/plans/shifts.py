"""Months in which a route's delays changed level for good."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscore.functions.scoring import score_hundredths

ROUTE = ["origin_airport", "destination_airport"]


def best_periods(months: list[tuple[int, int, int]], min_months: int, penalty: float) -> list[int]:
    """Where the periods of one series begin, the first at 0.

    ``months`` has each month's number of values, their sum and the sum of their squares, as whole
    numbers. The division has the least summed squared differences from the periods' means, plus
    ``penalty`` * ln(n) * variance for each period after the first; on equal sums it has fewer.
    Every end is reached in the best way from all earlier ones, so no division is left out.
    """
    totals = [(0, 0, 0)]
    for month in months:
        totals.append(tuple(a + b for a, b in zip(totals[-1], month)))

    def spread(start: int, end: int) -> float:
        n, total, squares = (b - a for a, b in zip(totals[start], totals[end]))
        return (n * squares - total * total) / n  # one rounding: the numbers are whole

    n = totals[-1][0]
    price = penalty * math.log(n) * spread(0, len(months)) / n
    best: dict[int, tuple[float, int, int]] = {0: (0.0, 0, 0)}  # end -> costs, periods, start of the last
    for end in range(min_months, len(months) + 1):
        best[end] = min((best[start][0] + spread(start, end) + (price if start else 0.0), best[start][1] + 1, start)
                        for start in (0, *range(min_months, end - min_months + 1)))
    starts, end = [], len(months)
    while end:
        end = best[end][2]
        starts.append(end)
    return starts[::-1]


def route_score_shifts(flights: DataFrame, min_months: int = 12, penalty: float = 3.0) -> DataFrame:
    """One row for each period after a route's first: its first month, and the flights and mean
    score of the period before and of its own.

    A period has at least ``min_months`` months with flights. Flights are summed up by month before
    they are shuffled, so a route of any size comes to one row with a few numbers for each month.
    Routes too short for two periods, or with equal scores throughout, are left out beforehand.
    """
    score = score_hundredths()
    monthly = (flights.where(F.col("month").isNotNull()).groupBy(*ROUTE, "year", "month")
               .agg(F.count(F.lit(1)).alias("n"), F.sum(score).alias("total"),
                    F.sum((score * score).cast("decimal(38,0)")).alias("squares"),
                    F.min(score).alias("least"), F.max(score).alias("most")))
    series = (monthly.groupBy(*ROUTE)
              .agg(F.array_sort(F.collect_list(F.struct("year", "month", "n", "total", F.col("squares").cast("string").alias("squares")))).alias("months"),
                   F.min("least").alias("least"), F.max("most").alias("most"))
              .where((F.size("months") >= 2 * min_months) & (F.col("least") < F.col("most"))).drop("least", "most"))

    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for origin, destination, months in batch.itertuples(index=False):
                starts = best_periods([(m["n"], m["total"], int(m["squares"])) for m in months], min_months, penalty)
                ends = [*starts[1:], len(months)]
                periods = [(sum(m["n"] for m in months[a:b]), sum(m["total"] for m in months[a:b])) for a, b in zip(starts, ends)]
                for start, (n, total), (n_next, total_next) in zip(starts[1:], periods, periods[1:]):
                    rows.append((origin, destination, months[start]["year"], months[start]["month"],
                                 n, total / (100 * n), n_next, total_next / (100 * n_next)))
            yield pd.DataFrame(rows, columns=[*ROUTE, "year", "month", "n_before", "mean_before", "n_after", "mean_after"])

    return series.mapInPandas(divide, "origin_airport string, destination_airport string, year int, month int, "
                                      "n_before long, mean_before double, n_after long, mean_after double")
