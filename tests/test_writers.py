"""Partitioned tables with few values are written without sorting, and hold every row."""

from __future__ import annotations

from tripscore.sources.writers import OPEN_FILES, few_partitions, write_table


def test_few_partitions_keep_files_open(spark, tmp_path):
    before = spark.conf.get(OPEN_FILES)
    rows = spark.range(100).selectExpr("id", "id % 5 AS part")
    with few_partitions(spark, 3):
        assert spark.conf.get(OPEN_FILES) == "3"
        write_table(rows, f"{tmp_path}/table", ["part"])
    assert spark.conf.get(OPEN_FILES) == before
    written = spark.read.parquet(f"{tmp_path}/table").select("id", "part").collect()
    assert sorted((r["id"], r["part"]) for r in written) == [(i, i % 5) for i in range(100)]
