"""Declared schemas and loaders for the four tables the jobs read.

Tables live in one folder as ``<name>.parquet``; every loader takes that folder as an argument.
Columns are selected by name, so extra columns in the files are ignored and Parquet column
pruning still applies to whatever a job selects afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FLIGHTS_SCHEMA = _schema(
    ("year", IntegerType()), ("month", IntegerType()), ("day", IntegerType()),
    ("day_of_week", IntegerType()), ("airline", StringType()), ("flight_number", IntegerType()),
    ("tail_number", StringType()), ("origin_airport", StringType()),
    ("destination_airport", StringType()), ("scheduled_departure", IntegerType()),
    ("departure_delay", IntegerType()), ("arrival_delay", IntegerType()),
    ("distance", IntegerType()), ("diverted", IntegerType()), ("cancelled", IntegerType()),
    ("cancellation_reason", StringType()), ("air_system_delay", IntegerType()),
    ("security_delay", IntegerType()), ("airline_delay", IntegerType()),
    ("late_aircraft_delay", IntegerType()), ("weather_delay", IntegerType()),
    ("reported_at", TimestampType()),
)

AIRPORTS_SCHEMA = _schema(
    ("iata_code", StringType()), ("airport", StringType()), ("city", StringType()),
    ("state", StringType()), ("country", StringType()), ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

AIRLINES_SCHEMA = _schema(("iata_code", StringType()), ("airline", StringType()))

TRIP_REQUESTS_SCHEMA = _schema(
    ("request_id", LongType()), ("submitted_at", TimestampType()),
    ("origin_codes", StringType()), ("origin_city", StringType()), ("origin_state", StringType()),
    ("destination_codes", StringType()), ("destination_city", StringType()),
    ("destination_state", StringType()), ("airline_codes", StringType()),
    ("airline_name", StringType()), ("dates", StringType()),
)

SCHEMAS = {
    "flights": FLIGHTS_SCHEMA,
    "airports": AIRPORTS_SCHEMA,
    "airlines": AIRLINES_SCHEMA,
    "trip_requests": TRIP_REQUESTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name (ignoring case) and cast them to its types."""
    present = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(f"`{present.get(f.name.lower(), f.name)}`").cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared column names and types."""
    return conform(spark.read.parquet(table_path(folder, name)), SCHEMAS[name])


def flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flights")


def airports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airports")


def airlines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airlines")


def trip_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trip_requests")


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, every column as text (no type inference, nothing trimmed).

    Quoted fields may hold commas, doubled quotes and line breaks. An unquoted empty field is null,
    a quoted one is empty text."""
    # The null mark is a character that no text holds, so that only unquoted empty fields get it.
    return spark.read.options(header=True, inferSchema=False, mode="PERMISSIVE", multiLine=True,
                              escape='"', nullValue="\uffff", emptyValue="").csv(path)


def cast_checked(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast text columns to ``schema`` by name and add ``bad_columns``.

    Header names match the schema ignoring case. ``bad_columns`` lists the columns whose
    non-empty text did not convert cleanly, for example ``12.5`` in an integer column; such rows
    are failed rows, never truncated values. Missing columns become nulls. Extra columns are
    dropped. Text columns are taken as they stand.
    """
    present = {c.lower(): c for c in df.columns}
    casts, checks = [], []
    for field in schema.fields:
        if field.name.lower() not in present:
            casts.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = F.col(f"`{present[field.name.lower()]}`")
        if isinstance(field.dataType, StringType):
            casts.append(text.alias(field.name))
            continue
        text = F.trim(text)
        text = F.when(text == "", None).otherwise(text)
        if isinstance(field.dataType, TimestampType):
            value = F.try_to_timestamp(text)
        else:
            value = text.try_cast(field.dataType)
        casts.append(value.alias(field.name))
        checks.append(F.when(text.isNotNull() & value.isNull(), F.lit(field.name)))
    bad = F.filter(F.array(*checks), lambda c: c.isNotNull()) if checks else F.array()
    return df.select(*casts, bad.alias("bad_columns"))
