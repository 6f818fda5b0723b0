"""The best day under the legacy scoring rules, quirks included.

Legacy scoring decided two details once per search instead of per flight: a cancelled flight
never received the 4000 penalty (it was scored by its delays, read as 0 when null), and in a
search around one date every flight used the date distance of the first matching row. From a
December date, that distance was too long for January days (3 January is 56 days after
28 December, and 28 December 6 days before 3 January). This job reproduces legacy answers
for comparison with the per-flight scoring of ``recommend``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscore.functions.calendar import ring_day, ring_distance
from tripscore.functions.scoring import ScoreOptions, score_hundredths
from tripscore.operators.filters import fill_numeric_nulls
from tripscore.operators.ranking import lowest_mean, with_mean_score
from tripscore.plans.recommend import kept_flights


def legacy_distance(anchor_month: int, anchor_day: int) -> Column:
    """Days from the anchor to a flight's date within the search window, as legacy scoring had
    them: the usual distance, but from December to January the days left in December are added
    to the anchor's day of the month."""
    usual = ring_distance(ring_day(F.lit(anchor_month), F.lit(anchor_day)), ring_day(F.col("month"), F.col("day")))
    if anchor_month != 12:
        return usual
    return F.when(F.col("month") == 1, F.lit(anchor_day + 31) - F.col("day")).otherwise(usual)


def recommend_best_day_as_written(flights: DataFrame, resolved: dict) -> DataFrame | None:
    """Best days with no cancellation penalty and one distance for all rows (around mode).

    The "first matching row" is the kept row reported earliest (ties broken by its other
    columns), so the result does not depend on file layout.
    """
    kept = kept_flights(flights, resolved)
    if kept is None:
        return None
    # legacy scoring read every null number as 0 before scoring
    kept = fill_numeric_nulls(kept)
    options = ScoreOptions(cancel_penalty=None)
    distance = None
    if resolved["mode"] == "around":
        first = kept.agg(F.min_by(
            legacy_distance(resolved["anchor_month"], resolved["anchor_day"]),
            F.struct("reported_at", "airline", "flight_number", "origin_airport", "destination_airport",
                     "scheduled_departure"))).scalar()
        distance = first
    scored = kept.withColumn("score_h", score_hundredths(distance, options))
    grouped = scored.groupBy("month", "day").agg(F.sum("score_h").alias("total"),
                                                 F.count(F.lit(1)).alias("n_flights"))
    return with_mean_score(lowest_mean(grouped, [])).select("month", "day", "n_flights", "mean_score")
