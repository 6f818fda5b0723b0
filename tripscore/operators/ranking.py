"""Exact ranking of mean scores within groups.

Means are compared as exact fractions of a hundredths sum and a count (see
``functions.scoring.exact_mean_order``). The inputs here are already aggregated, so a group holds
at most a few hundred rows (calendar days, airlines or destinations), whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscore.functions.scoring import exact_mean_order, mean_score

# Means whose doubles differ by no more than this part may be equal fractions.
ROUNDING = 1e-12


def rank_by_mean(df: DataFrame, partition_by: Sequence[str], total: str = "total",
                 count: str = "n_flights", rank_col: str = "rank") -> DataFrame:
    """Add ``rank``: 1 plus the number of rows in the partition with a strictly lower mean."""
    window = Window.orderBy(*exact_mean_order(total, count))
    if partition_by:
        window = Window.partitionBy(*partition_by).orderBy(*exact_mean_order(total, count))
    return df.withColumn(rank_col, F.rank().over(window).cast("int"))


def near_lowest_mean(partition_by: Sequence[str], total: str, count: str) -> F.Column:
    """Whether a row's rounded mean comes so near the lowest of its partition that only an exact comparison
    can tell them apart. False for rows without a mean."""
    mean = F.col(total).cast("double") / F.col(count).cast("double")
    lowest = F.min(mean).over(Window.partitionBy(*partition_by))
    return F.coalesce(mean <= lowest + F.abs(lowest) * ROUNDING, F.lit(False))


def lowest_mean(df: DataFrame, partition_by: Sequence[str], total: str = "total",
                count: str = "n_flights") -> DataFrame:
    """Rows whose mean ``total / count`` is the lowest of their partition; ties all kept.

    Only rows whose rounded mean comes near the lowest one are compared exactly.
    """
    if partition_by:
        mean = F.col(total).cast("double") / F.col(count).cast("double")
        lowest = F.min("_mean").over(Window.partitionBy(*partition_by))
        beaten = F.col("_mean") > F.col("_lowest") + F.abs("_lowest") * ROUNDING
        df = (df.withColumn("_mean", mean).withColumn("_lowest", lowest)
              .where(~F.coalesce(beaten, F.lit(False))).drop("_mean", "_lowest"))
    ranked = rank_by_mean(df, partition_by, total, count, "_rank")
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def with_mean_score(df: DataFrame, total: str = "total", count: str = "n_flights") -> DataFrame:
    """Add ``mean_score`` (DOUBLE) from a hundredths sum and a count."""
    return df.withColumn("mean_score", mean_score(total, count))
