"""Questions that build on best-day answers: do they hold up, did they change, what about the way
back, and is a neighbouring airport the better start?

All four work on aggregated score terms, never on raw flights for each request.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscore.functions.calendar import mmdd, ring_day, ring_dayofmonth, ring_month, ring_shift
from tripscore.functions.scoring import WINDOW_RADIUS, mean_score
from tripscore.operators.ranking import lowest_mean, near_lowest_mean, with_mean_score
from tripscore.plans.recommend import (BatchInputs, ScoreSums, answers_from_totals, covered_days_by_month, day_totals,
                                       one_row_per_day)
from tripscore.plans.reports import dated, grouped_scores
from tripscore.session import materialize

EARTH_RADIUS_KM = 6371.0


def latest_year(flights: DataFrame) -> int | None:
    return flights.agg(F.max("year")).first()[0]


def backtest_best_days(trip_requests: DataFrame, airports_u: DataFrame, airlines_u: DataFrame, flights: DataFrame,
                       test_year: int | None = None) -> DataFrame:
    """How each request's best days, chosen from the years before ``test_year`` (default: the
    latest), scored in that year, beside all the days that the request covers.

    One row for each ok request with a kept flight in the earlier years. Scores of the test year
    are plain ones, without the date distance. Means are over flights, null without any.
    """
    year = F.lit(latest_year(flights) if test_year is None else test_year)
    earlier = BatchInputs.build(trip_requests, airports_u, airlines_u,
                                ScoreSums(flights.where(F.col("year") < year), single_use=True))
    tested = ScoreSums(flights.where(F.col("year") == year), single_use=True)
    best = lowest_mean(day_totals(earlier), ["request_id"]).groupBy("request_id").agg(
        F.collect_list(F.struct("month", "day")).alias("best"))
    # Each request takes its few best days along, so that the test year's days are summed where they are found.
    asked = materialize(earlier.ok().join(best, "request_id"), "requests_with_best_days")
    scored = covered_days_by_month(asked, tested)
    is_best = lambda d: F.array_contains("best", F.struct(F.col("month"), d["day"].alias("day")))
    zero = F.lit(0).cast("long")
    summed = lambda days, name: F.aggregate(days, zero, lambda s, d: s + d[name])
    days = scored.withColumn("all_days", F.arrays_zip("day", "plain_total", "n_flights")).withColumn(
        "best_days", F.filter("all_days", is_best))
    sums = days.groupBy("request_id").agg(
        F.sum(summed("best_days", "n_flights")).alias("n_flights"), F.sum(summed("best_days", "plain_total")).alias("total"),
        F.sum(summed("all_days", "n_flights")).alias("n_flights_all"),
        F.sum(summed("all_days", "plain_total")).alias("total_all"))
    measured = asked.select("request_id", F.size("best").cast("long").alias("n_best_days")).join(sums, "request_id", "left")
    flown = {c: F.coalesce(F.col(c), zero).alias(c) for c in ("n_flights", "n_flights_all")}
    measured = measured.select(
        F.col("request_id").alias("problem_id"), "n_best_days",
        flown["n_flights"], F.when(F.col("n_flights") > 0, mean_score("total", "n_flights")).alias("mean_score"),
        flown["n_flights_all"], F.when(F.col("n_flights_all") > 0, mean_score("total_all", "n_flights_all"))
        .alias("mean_score_all"))
    return earlier.ok_requests().join(measured, "problem_id").drop("problem_id")


def changed_recommendations(trip_requests: DataFrame, airports_u: DataFrame, airlines_u: DataFrame, flights: DataFrame,
                            since: datetime | None = None) -> DataFrame:
    """Requests whose status or best days differ between the flights reported before ``since``
    (with a time zone; default: 1 December, 00:00 UTC, of the latest year) and all flights.

    Days are sorted 'MMDD' lists, null unless the status is ok. Flights reported before and from then on
    are summed apart, and each request's days move once for both answers.
    """
    if since is None:
        start = F.expr(f"timestamp'{latest_year(flights) or 1970:04d}-12-01 00:00:00Z'")
    else:
        start = F.lit(since)
    known = F.coalesce(F.col("reported_at") < start, F.lit(False))
    inputs = BatchInputs.build(trip_requests, airports_u, airlines_u, ScoreSums(flights.where(known)))
    parts = [covered_days_by_month(inputs.ok(), sums).select("request_id", F.lit(old).alias("old"), "month", "day",
                                                             "total", "n_flights")
             for sums, old in ((inputs.sums, True), (ScoreSums(flights.where(~known)), False))]
    days = one_row_per_day(parts[0].unionByName(parts[1]), "total", "n_flights").groupBy("request_id", "month", "day").agg(
        F.sum(F.when(F.col("old"), F.col("total"))).alias("old_total"),
        F.sum(F.when(F.col("old"), F.col("n_flights"))).alias("old_n"),
        F.sum("total").alias("new_total"), F.sum("n_flights").alias("new_n"))
    # Only the few days near the lowest mean before or after are written and ranked exactly.
    near = [near_lowest_mean(["request_id"], f"{name}_total", f"{name}_n") for name in ("old", "new")]
    days = materialize(days.withColumns({"near_old": near[0], "near_new": near[1]}).where("near_old or near_new"),
                       "days_near_the_best")

    def answers(name: str) -> DataFrame:
        totals = days.where(F.col(f"near_{name}")).select("request_id", "month", "day", F.col(f"{name}_total").alias("total"),
                                                          F.col(f"{name}_n").alias("n_flights"))
        listed = F.array_sort(F.collect_list(mmdd(F.col("month"), F.col("day"))))
        return (answers_from_totals(inputs, totals, ["month", "day"]).groupBy("request_id")
                .agg(F.first("status").alias("status"), listed.alias("days"))
                .select("request_id", F.col("status").alias(f"{name}_status"),
                        F.when(F.col("status") == "ok", F.col("days")).alias(f"{name}_days")))

    both = answers("old").join(answers("new"), "request_id")
    same = F.col("old_status").eqNullSafe(F.col("new_status")) & F.col("old_days").eqNullSafe(F.col("new_days"))
    return both.where(~same).select("request_id", "old_status", "new_status", "old_days", "new_days")


def round_trip_best_days(inputs: BatchInputs, stay_days: int = 7) -> DataFrame:
    """For each ok request that names both ends: the departure day or days with the lowest sum of
    outbound and return mean score, the return being ``stay_days`` later on the 365-day ring.

    Return flights go the other way with the same airlines and plain scores, on any day. A day
    competes if both directions have flights; ties are exact and all kept.
    """
    if not 1 <= stay_days <= 364:
        raise ValueError("stay_days must be from 1 to 364")
    named = inputs.ok().where((F.size("origin_codes") > 0) & (F.size("destination_codes") > 0))
    # The days of the way back are those of the way there, moved on.
    start = F.when(F.col("mode") == "around", F.col("anchor") - WINDOW_RADIUS).otherwise(F.col("start_day"))
    end = F.when(F.col("mode") == "around", F.col("anchor") + WINDOW_RADIUS + 1).otherwise(F.col("end_day"))
    back = named.withColumns({
        "origin_codes": F.col("destination_codes"), "destination_codes": F.col("origin_codes"),
        "mode": F.when(F.col("mode") == "any", "any").otherwise("interval"), "anchor": F.lit(None).cast("int"),
        "start_day": ring_shift(start, F.lit(stay_days)), "end_day": ring_shift(end, F.lit(stay_days))})
    ways = named.withColumn("stay", F.lit(0)).unionByName(back.withColumn("stay", F.lit(stay_days)))
    days = one_row_per_day(covered_days_by_month(ways, inputs.sums).select(
        "request_id", "stay", "month", "day", "total", "n_flights"), "total", "n_flights").withColumn(
        "departure", ring_shift(ring_day(F.col("month"), F.col("day")), -F.col("stay")))
    of = lambda name, returning: F.sum(F.when((F.col("stay") > 0) == returning, F.col(name)))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    pairs = (days.where("departure is not null").groupBy("request_id", "departure").agg(
                 of("total", False).alias("out_total"), of("n_flights", False).alias("n_outbound"),
                 of("total", True).alias("back_total"), of("n_flights", True).alias("n_return"))
             .where("n_outbound > 0 and n_return > 0")
             .withColumn("total", exact("out_total") * exact("n_return") + exact("back_total") * exact("n_outbound"))
             .withColumn("pairs", exact("n_outbound") * exact("n_return")))
    return_ring = ring_shift(F.col("departure"), F.lit(stay_days))
    best = lowest_mean(pairs, ["request_id"], count="pairs").select(
        F.col("request_id").alias("problem_id"), ring_month(F.col("departure")).alias("month"),
        ring_dayofmonth(F.col("departure")).alias("day"), ring_month(return_ring).alias("return_month"),
        ring_dayofmonth(return_ring).alias("return_day"), "n_outbound", "n_return",
        (mean_score("out_total", "n_outbound") + mean_score("back_total", "n_return")).alias("score"))
    return inputs.ok_requests().join(best, "problem_id").drop("problem_id")


def nearby_airports(airports_u: DataFrame, max_km: float) -> DataFrame:
    """(origin_airport, nearby_origin, distance_km) for airports at most ``max_km`` apart.

    Airports without a position, or with a code that another row shares, take no part. Positions
    fall into cubes of ``max_km`` a side, and only neighbouring cubes are compared.
    """
    alone = airports_u.groupBy(F.col("iata_code").alias("code")).agg(
        F.count(F.lit(1)).alias("rows"), F.first("latitude").alias("lat"), F.first("longitude").alias("lon"))
    placed = alone.where("rows = 1 and lat is not null and lon is not null").select(
        "code", F.radians("lat").alias("lat"), F.radians("lon").alias("lon"))
    place = (F.cos("lat") * F.cos("lon"), F.cos("lat") * F.sin("lon"), F.sin("lat"))
    cube = [F.floor(x * EARTH_RADIUS_KM / max_km) for x in place]
    here = placed.select(F.struct("*").alias("a"), *(c.alias(f"cube{i}") for i, c in enumerate(cube)))
    around = placed.select(F.struct("*").alias("b"), *(c.alias(f"cube{i}") for i, c in enumerate(cube)))
    for i in range(3):
        around = around.withColumn(f"cube{i}", F.explode(F.array(*(F.col(f"cube{i}") + step for step in (-1, 0, 1)))))
    half = (F.pow(F.sin((F.col("a.lat") - F.col("b.lat")) / 2), 2)
            + F.cos("a.lat") * F.cos("b.lat") * F.pow(F.sin((F.col("a.lon") - F.col("b.lon")) / 2), 2))
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    return (here.join(around, ["cube0", "cube1", "cube2"]).where("a.code <> b.code")
            .select(F.col("a.code").alias("origin_airport"), F.col("b.code").alias("nearby_origin"),
                    distance.alias("distance_km")).where(F.col("distance_km") <= max_km))


def better_nearby_origins(flights: DataFrame, airports_u: DataFrame, max_km: float = 150) -> DataFrame:
    """For each route, the airports near its origin whose flights to the same destination have a
    strictly lower mean score, compared exactly. Undated flights don't count."""
    routes = materialize(grouped_scores(flights, ["origin_airport", "destination_airport"], dated()), "route_scores")
    scored = with_mean_score(routes)
    nearby = scored.select(F.col("origin_airport").alias("nearby_origin"), "destination_airport",
                           F.col("total").alias("near_total"), F.col("n_flights").alias("near_flights"),
                           F.col("mean_score").alias("nearby_mean_score"))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    return (scored.join(nearby_airports(airports_u, max_km), "origin_airport")
            .join(nearby, ["nearby_origin", "destination_airport"])
            .where(exact("near_total") * exact("n_flights") < exact("total") * exact("near_flights"))
            .select("origin_airport", "destination_airport", "nearby_origin", "distance_km", "mean_score",
                    "nearby_mean_score"))
