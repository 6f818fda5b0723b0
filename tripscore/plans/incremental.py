"""Keeping the route-day aggregates current from newly reported flight rows.

Each run reads only the rows reported after the previous run's cutoff and up to its own (the
``reported_at`` range is pushed to the Parquet scan) and appends their sums. Then it records its
cutoff in a table of runs. The aggregates are the sums over all recorded runs, so late rows land on
their own flight day, and what a failed run left behind never counts. No run reads or rewrites
earlier sums.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscore.plans.recommend import ROUTE_DAY_KEYS, route_day_aggregates
from tripscore.sources.changes import create_if_missing

SUMS = ["n_flights", "sum_departure_delay", "sum_cause_hundredths"]
SUMS_SCHEMA = ("origin_airport string, destination_airport string, airline string, month int, day int, cancelled int, "
               "n_flights long, sum_departure_delay long, sum_cause_hundredths long, run string")
RUNS = "run string, cutoff long"


def _runs(spark: SparkSession, table_path: str) -> DataFrame:
    create_if_missing(spark, f"{table_path}/runs", RUNS)
    return spark.read.schema(RUNS).parquet(f"{table_path}/runs")


def refresh_route_day_aggregates(spark: SparkSession, flights: DataFrame, table_path: str,
                                 cutoff: int) -> bool:
    """Add the sums of the rows reported in (previous cutoff, ``cutoff``]; False if a no-op.

    Cutoffs are microseconds since 1970 in UTC, so no time zone takes part."""
    previous = _runs(spark, table_path).agg(F.max("cutoff")).first()[0]
    if previous is not None and previous >= cutoff:
        return False
    rows = flights.where(F.col("reported_at") <= F.timestamp_micros(F.lit(cutoff)))
    if previous is not None:
        rows = rows.where(F.col("reported_at") > F.timestamp_micros(F.lit(previous)))
    run = uuid.uuid4().hex
    route_day_aggregates(rows).withColumn("run", F.lit(run)).write.mode("append").parquet(f"{table_path}/sums")
    spark.createDataFrame([(run, cutoff)], RUNS).coalesce(1).write.mode("append").parquet(f"{table_path}/runs")
    return True


def read_route_day_aggregates(spark: SparkSession, table_path: str) -> DataFrame:
    """The aggregates over all recorded runs; empty before the first."""
    create_if_missing(spark, f"{table_path}/sums", SUMS_SCHEMA)
    sums = spark.read.schema(SUMS_SCHEMA).parquet(f"{table_path}/sums")
    recorded = sums.join(_runs(spark, table_path), "run", "left_semi")
    return recorded.groupBy(*ROUTE_DAY_KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])

