"""Loading delivered files into typed tables.

Production feeds arrive as CSV with a header: columns are found by name in any order, extra
columns are ignored, values are cast to declared types, and a value that does not convert (such
as ``12.5`` in an integer column) fails its row instead of being truncated. Parquet deliveries
are read by name with the same declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscore.functions.calendar import is_calendar_date
from tripscore.operators.dimensions import normalize_dimension
from tripscore.sources.tables import (AIRLINES_SCHEMA, AIRPORTS_SCHEMA, FLIGHTS_SCHEMA, cast_checked,
                                      conform, read_csv_text)
from tripscore.sources.writers import few_partitions, write_and_read, write_table


def read_delivered(spark: SparkSession, path: str, schema, fmt: str = "csv") -> DataFrame:
    """Delivered rows with declared types and a ``bad_columns`` array of failed conversions."""
    if fmt == "csv":
        return cast_checked(read_csv_text(spark, path), schema)
    return conform(spark.read.format(fmt).load(path), schema).withColumn(
        "bad_columns", F.array().cast("array<string>"))


def ingest_airports(spark: SparkSession, source: str, out_path: str, fmt: str = "csv") -> DataFrame:
    """Airport list with every text column upper-cased (nothing trimmed), written to ``out_path``."""
    table = normalize_dimension(read_delivered(spark, source, AIRPORTS_SCHEMA, fmt).drop("bad_columns"))
    return write_and_read(spark, table, out_path)


def ingest_airlines(spark: SparkSession, source: str, out_path: str, fmt: str = "csv") -> DataFrame:
    """Airline list, code and name upper-cased; read as text so codes stay strings."""
    if fmt == "csv":
        raw = read_csv_text(spark, source)
        table = raw.select(*[F.col(f.name).cast("string").alias(f.name) for f in AIRLINES_SCHEMA.fields])
    else:
        table = conform(spark.read.format(fmt).load(source), AIRLINES_SCHEMA)
    return write_and_read(spark, normalize_dimension(table), out_path)


def quarantine_reason() -> F.Column:
    """Why a delivered flight row is rejected, or null when it is accepted."""
    dated = F.col("month").isNotNull() & F.col("day").isNotNull()
    return (F.when(F.size("bad_columns") > 0, F.concat(F.lit("bad_value:"), F.array_join("bad_columns", ","))
                   ).when(~dated, F.lit("missing_date"))
            .when(~is_calendar_date(F.col("year"), F.col("month"), F.col("day")), F.lit("bad_date")))


def ingest_flights(spark: SparkSession, source: str, out_path: str, quarantine_path: str,
                   fmt: str = "csv") -> DataFrame:
    """Accepted flight rows, written partitioned by month; rejected rows go to quarantine.

    Both outputs come from one read of the source: the checked rows are written once as a
    staging table partitioned by outcome, and the two tables are written from it.
    """
    delivered = read_delivered(spark, source, FLIGHTS_SCHEMA, fmt).withColumn("reason", quarantine_reason())
    columns = [f.name for f in FLIGHTS_SCHEMA.fields]
    staged_path = f"{out_path.rstrip('/')}_staged"
    with few_partitions(spark, 2):
        write_table(delivered.withColumn("accepted", F.col("reason").isNull()), staged_path, ["accepted"])
    staged_schema = delivered.schema.add("accepted", "boolean")
    staged = spark.read.schema(staged_schema).parquet(staged_path)
    write_table(staged.where(~F.col("accepted")).select(*columns, "reason"), quarantine_path)
    with few_partitions(spark, 12):
        write_table(staged.where(F.col("accepted")).select(*columns), out_path, ["month"])
    return spark.read.schema(FLIGHTS_SCHEMA).parquet(out_path).select(*columns)
