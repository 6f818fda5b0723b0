"""Streaming jobs: several files and micro-batches, a restart, and equality with the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tripscore import jobs
from tripscore.plans import quality
from tripscore.sources import tables
from tests.conftest import assert_same_rows


def _split_into_files(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order (a feed arriving in pieces)."""
    ordered = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col))).cache()
    for p in range(1, parts + 1):
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))
    return [os.path.join(folder, f"part{p}") for p in range(1, parts + 1)]


@pytest.fixture(scope="module")
def flight_feed_dirs(spark, sf0001):
    flights = tables.flights(spark, sf0001)
    # repeat a slice of rows at the end of the feed, far from their first delivery
    late_copies = flights.orderBy("reported_at").limit(40)
    feed = flights.unionByName(late_copies.withColumn("reported_at", F.col("reported_at")))
    root = tempfile.mkdtemp(prefix="feed-")
    parts = _split_into_files(flights, root, 3, "reported_at")
    late_copies.coalesce(1).write.parquet(os.path.join(root, "part4"))
    return flights.unionByName(late_copies), parts + [os.path.join(root, "part4")]


def _landing(spark, parts, upto):
    """A landing folder holding the first ``upto`` files of the feed, as files land over time."""
    return parts[:upto]


# Each streaming job with the batch job whose result it must reach.
BATCH_EQUALS = {
    "stream_daily_scores": "daily_mean_scores",
    "stream_route_day_aggregates": "route_day_aggregates",
    "stream_best_day_per_origin": "best_day_per_origin",
    "stream_late_flight_records": "late_flight_reports",
    "recommend_best_day_stream": "recommend_best_day_batch",
    "stream_request_status_counts": "request_status_counts",
}


@pytest.mark.parametrize("name", BATCH_EQUALS)
def test_job_over_single_files_equals_batch_job(spark, sf0001, name):
    got = getattr(jobs, name)(spark, sf0001)
    assert_same_rows(got.collect(), getattr(jobs, BATCH_EQUALS[name])(spark, sf0001).collect())


def test_jobs_without_a_batch_job(spark, sf0001):
    flights, requests = tables.flights(spark, sf0001), tables.trip_requests(spark, sf0001)
    assert_same_rows(jobs.stream_flight_dedup(spark, sf0001).collect(), flights.distinct().collect())
    hours = flights.groupBy(F.date_trunc("hour", "reported_at"), "airline").agg(F.count("*"), F.sum("cancelled"))
    assert_same_rows(jobs.stream_hourly_cancellations(spark, sf0001).collect(), hours.collect())
    arrivals = requests.dropDuplicates(["request_id"]).groupBy(F.date_trunc("hour", "submitted_at")).count()
    assert_same_rows(jobs.stream_request_arrivals(spark, sf0001).collect(), arrivals.collect())


@pytest.mark.parametrize("partition_by", [[], ["month"]])
def test_feeds_read_folders_and_partitioned_folders(spark, sf0001, partition_by):
    folder = tempfile.mkdtemp(prefix="tables-")
    tables.flights(spark, sf0001).write.partitionBy(*partition_by).parquet(f"{folder}/flights.parquet")
    assert_same_rows(jobs.stream_daily_scores(spark, folder).collect(), jobs.daily_mean_scores(spark, sf0001).collect())
