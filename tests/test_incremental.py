"""Incremental refresh: any split into runs gives the full aggregate; reruns change nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tripscore.plans import incremental, recommend
from tripscore.sources import tables
from tests.conftest import assert_same_rows


def test_refresh_runs_add_up_and_reruns_are_noops(spark, sf0001):
    flights = tables.flights(spark, sf0001)
    low, high = flights.agg(F.min(F.unix_micros("reported_at")), F.max(F.unix_micros("reported_at"))).first()
    path = tempfile.mkdtemp(prefix="refresh-") + "/table"
    cutoffs = [int(low + (high - low) * f) for f in (0.1, 0.35, 0.36, 0.8)] + [high]
    for cutoff in cutoffs[:3]:
        assert incremental.refresh_route_day_aggregates(spark, flights, path, cutoff)
    assert not incremental.refresh_route_day_aggregates(spark, flights, path, cutoffs[1])
    for cutoff in cutoffs[3:]:
        assert incremental.refresh_route_day_aggregates(spark, flights, path, cutoff)
    assert not incremental.refresh_route_day_aggregates(spark, flights, path, high)
    got = incremental.read_route_day_aggregates(spark, path)
    assert_same_rows(got.collect(), recommend.route_day_aggregates(flights).collect())
