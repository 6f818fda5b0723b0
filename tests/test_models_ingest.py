"""Models against held-out accuracy, ingestion round trips, and oracles on the odd tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tripscore import jobs
from tripscore.oracles import load_all
from tripscore.plans import ingest, models
from tripscore.sources import tables
from tests.conftest import assert_same_rows
from tests.duck import query


def _mse(df, p, label):
    return df.select(F.avg((F.col(p) - F.col(label)) ** 2)).first()[0]


def test_delay_model_beats_base_rate(spark, sf001):
    flights = spark.read.parquet(f"{sf001}/flights.parquet")
    scored = jobs.delay_risk_model(spark, sf001)
    held_out = flights.where("year = 2016 AND cancelled = 0 AND departure_delay IS NOT NULL")
    assert scored.count() == held_out.count()
    base = (flights.where("year BETWEEN 2013 AND 2015 AND cancelled = 0 AND departure_delay IS NOT NULL")
            .select(F.avg((F.col("departure_delay") >= 15).cast("double"))).first()[0])
    labels = held_out.select((F.col("departure_delay") >= 15).cast("double").alias("y"))
    base_mse = labels.select(F.avg((F.lit(base) - F.col("y")) ** 2)).first()[0]
    keys = ["year", "month", "day", "airline", "flight_number", "origin_airport", "destination_airport",
            "scheduled_departure"]
    truth = held_out.groupBy(*keys).agg(F.avg((F.col("departure_delay") >= 15).cast("double")).alias("y"),
                                        F.count(F.lit(1)).alias("c"))
    joined = scored.groupBy(*keys).agg(F.avg("p_delay").alias("p")).join(truth, keys)
    model_mse = (joined.select(F.sum(F.col("c") * (F.col("p") - F.col("y")) ** 2) / F.sum("c")).first()[0])
    assert scored.where("p_delay < 0 OR p_delay > 1").count() == 0
    assert model_mse <= 0.98 * base_mse


def test_ingest_csv_by_header_with_quarantine(spark):
    folder = tempfile.mkdtemp(prefix="ingest-")
    source = os.path.join(folder, "flights.csv")
    # made-up delivered rows: columns out of order, an extra column, a fractional delay, a bad date
    with open(source, "w") as out:
        out.write("MONTH,DAY,YEAR,AIRLINE,EXTRA,ORIGIN_AIRPORT,DESTINATION_AIRPORT,CANCELLED,DEPARTURE_DELAY,"
                  "REPORTED_AT\n")
        out.write("9,15,2015,AA,x,ORD,BUF,0,10,2015-09-15 10:00:00\n")
        out.write("2,29,2016,wn,x,MDW,PDX,0,-3,2016-03-01 00:00:00\n")
        out.write("2,29,2015,WN,x,MDW,PDX,0,5,2015-03-01 00:00:00\n")
        out.write(",3,2015,WN,x,MDW,PDX,0,5,2015-03-04 00:00:00\n")
        out.write("9,16,2015,AA,x,ORD,BUF,0,12.5,2015-09-16 10:00:00\n")
    spark.conf.set("spark.sql.caseSensitive", "false")
    accepted = ingest.ingest_flights(spark, source, os.path.join(folder, "out"), os.path.join(folder, "bad"))
    rows = sorted((r["month"], r["day"], r["airline"], r["departure_delay"]) for r in accepted.collect())
    assert rows == [(2, 29, "wn", -3), (9, 15, "AA", 10)]
    bad = {(r["month"], r["day"], r["reason"]) for r in spark.read.parquet(os.path.join(folder, "bad")).collect()}
    assert bad == {(2, 29, "bad_date"), (None, 3, "missing_date"), (9, 16, "bad_value:departure_delay")}
    assert os.path.isdir(os.path.join(folder, "out", "month=9"))


ORACLES = load_all()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_oracles_on_odd_tables(spark, data_dir, name):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    assert_same_rows(getattr(jobs, name)(spark, odd).collect(), query(odd, ORACLES[name]))


def test_csv_keeps_quoted_empty_text(spark):
    source = os.path.join(tempfile.mkdtemp(prefix="csv-"), "made_up.csv")
    with open(source, "w") as out:
        out.write('IATA_CODE,AIRLINE\nAA,""\nWN,\n"",\n"B,B"," two\nlines ""quoted"" "\n')
    got = tables.read_csv_text(spark, source).collect()
    assert [tuple(r) for r in got] == [("AA", ""), ("WN", None), ("", None), ("B,B", ' two\nlines "quoted" ')]


@pytest.mark.parametrize("condition", ["year = 2015", "false"])
def test_models_without_earlier_years(spark, sf0001, condition):
    flights = tables.flights(spark, sf0001).where(condition)
    for model, column in [(models.delay_risk_model, "p_delay"), (models.cancellation_risk_model, "p_cancel")]:
        scored = model(flights)
        assert scored.columns[-1] == column and scored.count() == 0
    days = flights.where("month is not null and day is not null and not (month = 2 and day = 29)")
    keys = ["origin_airport", "destination_airport", "month", "day"]
    assert models.expected_day_score_forecast(flights, 2017).count() == days.select(*keys).distinct().count()


def test_jobs_over_no_flights(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="tables-")
    tables.flights(spark, sf0001).limit(0).write.parquet(f"{folder}/flights.parquet")
    for job in (jobs.refresh_route_day_aggregates, jobs.delay_risk_model, jobs.expected_day_score_forecast):
        assert job(spark, folder).count() == 0
