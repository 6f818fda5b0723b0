"""DuckDB over the same Parquet tables, registered as views under their names."""

from __future__ import annotations

import os

import duckdb

TABLES = ("flights", "airports", "airlines", "trip_requests")


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def query(folder: str, sql: str) -> list[tuple]:
    con = connect(folder)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()
