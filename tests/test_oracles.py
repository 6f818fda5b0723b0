"""Every job with a DuckDB statement of its result matches it on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tripscore import jobs
from tripscore.oracles import load_all
from tests.conftest import assert_same_rows
from tests.duck import query

ORACLES = load_all()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, sf001, name):
    job = getattr(jobs, name)
    actual = job(spark, sf001).collect()
    expected = query(sf001, ORACLES[name])
    assert_same_rows(actual, expected)
