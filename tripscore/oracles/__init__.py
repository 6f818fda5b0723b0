"""DuckDB SQL that states, independently of Spark, what some jobs return.

Each ``<job>.sql`` file reads the tables as views named after them (``flights``, ``airports``,
``airlines``, ``trip_requests``). Tests run the SQL in DuckDB and compare it with the job.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
