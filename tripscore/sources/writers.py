"""Writing job outputs as Parquet tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def few_partitions(spark: SparkSession, at_most: int) -> Iterator[None]:
    """Writes started within keep a file open for each partition value, up to ``at_most`` a task, so that
    rows needn't be sorted by it. Beyond that number Spark sorts the rest."""
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, at_most)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at a new ``path`` (fails if it exists)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table, columns in ``df``'s order."""
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
