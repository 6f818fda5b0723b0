"""Cases in which jobs once came out short or stale: folders, empty feeds, replaced lists, zones."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tripscore import jobs
from tripscore.operators.ranking import rank_by_mean
from tripscore.plans import recommend
from tripscore.sources import tables
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def folder_tables(spark, sf0001):
    """The small tables with flights as a folder of part files."""
    root = tempfile.mkdtemp(prefix="tables-")
    for name in ("flights", "airports", "airlines", "trip_requests"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_streams_read_tables_that_are_folders(spark, folder_tables):
    flights = tables.flights(spark, folder_tables)
    assert jobs.stream_flight_dedup(spark, folder_tables).count() == flights.distinct().count()
    assert_same_rows(jobs.stream_daily_scores(spark, folder_tables).collect(),
                     jobs.daily_mean_scores(spark, folder_tables).collect())


def test_replaced_airport_list_is_seen(spark, folder_tables):
    before = jobs.unknown_airport_codes(spark, folder_tables).count()
    airports = spark.read.parquet(f"{folder_tables}/airports.parquet").limit(20).toPandas()
    spark.createDataFrame(airports).write.mode("overwrite").parquet(f"{folder_tables}/airports.parquet")
    assert jobs.unknown_airport_codes(spark, folder_tables).count() > before


def test_request_without_any_field_searches_all_flights(spark, sf0001):
    dated = tables.flights(spark, sf0001).where("month is not null and day is not null")
    assert jobs.flights_for_trip(spark, sf0001, {}).count() == dated.count()
    assert_same_rows(jobs.recommend_best_day(spark, sf0001, {}).select("month", "day").collect(),
                     jobs.best_days_overall(spark, sf0001).select("month", "day").collect())


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_refresh_does_not_depend_on_the_local_zone(spark, sf0001, zone, monkeypatch):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        got = jobs.refresh_route_day_aggregates(spark, sf0001).collect()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert_same_rows(got, recommend.route_day_aggregates(tables.flights(spark, sf0001)).collect())


def test_means_of_huge_groups_rank_exactly(spark):
    n = 10 ** 12
    rows = spark.createDataFrame([("a", 3 * n + 1, n), ("b", 3 * n, n), ("c", 6 * n, 2 * n), ("d", -n, n)],
                                 "name string, total long, n_flights long")
    ranks = {r["name"]: r["rank"] for r in rank_by_mean(rows, []).collect()}
    assert ranks == {"d": 1, "b": 2, "c": 2, "a": 4}


def test_csv_files_to_answers(spark, sf0001):
    root = tempfile.mkdtemp(prefix="csv-")
    paths = [os.path.join(root, name) for name in ("flights", "airports", "airlines")]
    for path in paths:
        table = spark.read.parquet(f"{sf0001}/{os.path.basename(path)}.parquet")
        table.select(*(F.col(c).cast("string") for c in table.columns)).write.option("escape", '"').csv(path, header=True)
    got = jobs.answer_requests_from_csv(spark, tables.trip_requests(spark, sf0001), *paths)
    # The files hold the tables' rows, and these tables have no row that ingestion rejects but
    # those without a day, which no answer counts.
    assert_same_rows(got.collect(), jobs.recommend_best_day_batch(spark, sf0001).collect())


def test_models_and_samples(spark, sf0001):
    flights = tables.flights(spark, sf0001)
    latest = flights.agg(F.max("year")).first()[0]
    risk = jobs.cancellation_risk_model(spark, sf0001)
    assert risk.count() == flights.where(F.col("year") == latest).count()
    assert risk.where("p_cancel between 0 and 1").count() == risk.count()
    forecast = jobs.expected_day_score_forecast(spark, sf0001)
    assert forecast.where("month = 2 and day = 29").count() == 0 and forecast.count() > 0
    sampled = jobs.sampled_daily_mean_scores(spark, sf0001)
    assert sampled.where("n_sampled = 1 and ci95 is not null").count() == 0


def test_trip_report_joins_the_three_answers(spark, sf0001):
    report = {r["request_id"]: r for r in jobs.trip_report(spark, sf0001).collect()}
    airlines: dict = {}
    for r in jobs.best_airline_batch(spark, sf0001).where("status = 'ok'").collect():
        airlines.setdefault(r["request_id"], set()).add(r["airline"])
    assert airlines and all(set(report[i]["best_airlines"]) == found for i, found in airlines.items())
