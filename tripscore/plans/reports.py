"""Reports over the whole flight history: scores, daily means, best days per group, rankings.

Every report is one aggregation with map-side partial sums, so a hot airport or airline is
reduced inside each task before the shuffle. Rankings run after aggregation, over at most a few
hundred rows per group (days, weekdays, airlines or destinations).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscore.functions.calendar import is_calendar_date, ring_day, ring_distance, mmdd_ring_day
from tripscore.functions.scoring import ScoreOptions, score_hundredths, to_score
from tripscore.operators.ranking import lowest_mean, rank_by_mean, with_mean_score



def dated() -> F.Column:
    """Rows with a month and a day."""
    return F.col("month").isNotNull() & F.col("day").isNotNull()


def flight_scores(flights: DataFrame, options: ScoreOptions = ScoreOptions()) -> DataFrame:
    """Every flight row with its weighted delay score."""
    return flights.select("year", "month", "day", "airline", "flight_number", "origin_airport",
                          "destination_airport", "cancelled",
                          to_score(score_hundredths(None, options)).alias("score"))


def flight_proximity_scores(flights: DataFrame, anchor: str = "0915",
                            options: ScoreOptions = ScoreOptions()) -> DataFrame:
    """Every dated flight (29 February excluded) scored for a trip around ``anchor`` (MMDD)."""
    anchor_day = mmdd_ring_day(F.lit(anchor))
    ring = ring_day(F.col("month"), F.col("day"))
    distance = ring_distance(ring, anchor_day).cast("int")
    return (flights.where(dated() & ring.isNotNull())
            .select("year", "month", "day", "airline", "origin_airport", "destination_airport", "cancelled",
                    distance.alias("distance_days"),
                    to_score(score_hundredths(distance, options)).alias("score")))


def grouped_scores(flights: DataFrame, keys: list[str], where: F.Column | None = None,
                   options: ScoreOptions = ScoreOptions()) -> DataFrame:
    """(keys..., total, n_flights): hundredths score sums and row counts per group."""
    rows = flights if where is None else flights.where(where)
    return rows.groupBy(*keys).agg(F.sum(score_hundredths(None, options)).alias("total"),
                                   F.count(F.lit(1)).alias("n_flights"))


def _means(df: DataFrame, keys: list[str]) -> DataFrame:
    return with_mean_score(df).select(*keys, "n_flights", "mean_score")


def daily_mean_scores(flights: DataFrame) -> DataFrame:
    """Mean score per calendar day, years pooled."""
    return _means(grouped_scores(flights, ["month", "day"], dated()), ["month", "day"])


def min_daily_score(flights: DataFrame) -> DataFrame:
    """The smallest daily mean score (null when no flight is dated)."""
    daily = grouped_scores(flights, ["month", "day"], dated())
    best = with_mean_score(lowest_mean(daily, []))
    return best.agg(F.min("mean_score").alias("minimum"))


def best_days_overall(flights: DataFrame) -> DataFrame:
    """The calendar day or days with the lowest mean score."""
    daily = grouped_scores(flights, ["month", "day"], dated())
    return lowest_mean(daily, []).select("month", "day")


def best_days_by(flights: DataFrame, keys: list[str], min_flights: int | None = None) -> DataFrame:
    """Per group, the calendar day or days with the lowest mean score; ties kept."""
    daily = grouped_scores(flights, [*keys, "month", "day"], dated())
    if min_flights is not None:
        daily = daily.where(F.col("n_flights") >= min_flights)
    return _means(lowest_mean(daily, keys), [*keys, "month", "day"])


def best_day_per_route(flights: DataFrame) -> DataFrame:
    return best_days_by(flights, ["origin_airport", "destination_airport"])


def best_day_per_origin(flights: DataFrame) -> DataFrame:
    return best_days_by(flights, ["origin_airport"])


def best_day_per_airline(flights: DataFrame) -> DataFrame:
    return best_days_by(flights, ["airline"])


def best_day_per_origin_reliable(flights: DataFrame, min_flights: int = 20) -> DataFrame:
    return best_days_by(flights, ["origin_airport"], min_flights)


def best_airline_per_route(flights: DataFrame) -> DataFrame:
    keys = ["origin_airport", "destination_airport", "airline"]
    scores = grouped_scores(flights, keys, dated())
    return _means(lowest_mean(scores, keys[:2]), keys)


def best_destination_per_origin(flights: DataFrame) -> DataFrame:
    keys = ["origin_airport", "destination_airport"]
    scores = grouped_scores(flights, keys, dated())
    return _means(lowest_mean(scores, keys[:1]), keys)


def city_pair_best_day(flights: DataFrame, airports_u: DataFrame) -> DataFrame:
    """Best day per (origin city, state, destination city, state), through exact code matches."""
    places = airports_u.select(F.col("iata_code").alias("code"), "city", "state")
    origin = places.select(F.col("code").alias("origin_airport"), F.col("city").alias("origin_city"),
                           F.col("state").alias("origin_state"))
    dest = places.select(F.col("code").alias("destination_airport"), F.col("city").alias("destination_city"),
                         F.col("state").alias("destination_state"))
    located = flights.where(dated()).join(origin, "origin_airport").join(dest, "destination_airport")
    return best_days_by(located, ["origin_city", "origin_state", "destination_city", "destination_state"])


def yearly_day_scores(flights: DataFrame) -> DataFrame:
    keys = ["year", "month", "day"]
    return _means(grouped_scores(flights, keys, dated()), keys)


def day_of_week_scores(flights: DataFrame) -> DataFrame:
    scores = grouped_scores(flights, ["day_of_week"])
    return with_mean_score(rank_by_mean(scores, [])).select("day_of_week", "n_flights", "mean_score", "rank")


def departure_hour_scores(flights: DataFrame) -> DataFrame:
    hour = F.floor(F.col("scheduled_departure") / 100).cast("int")
    scores = flights.withColumn("hour", hour).transform(lambda df: grouped_scores(df, ["origin_airport", "hour"]))
    return _means(scores, ["origin_airport", "hour"])


def monthly_airline_scores(flights: DataFrame) -> DataFrame:
    keys = ["airline", "year", "month"]
    return _means(grouped_scores(flights, keys, F.col("month").isNotNull()), keys)


def airline_score_ranking(flights: DataFrame) -> DataFrame:
    scores = grouped_scores(flights, ["airline"])
    return with_mean_score(rank_by_mean(scores, [])).select("airline", "n_flights", "mean_score", "rank")


def daily_cancellation_rates(flights: DataFrame) -> DataFrame:
    counts = flights.where(dated()).groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("n_flights"), F.count(F.when(F.col("cancelled") == 1, 1)).alias("n_cancelled"))
    return counts.withColumn("cancel_rate", F.col("n_cancelled") / F.col("n_flights"))


def airline_cause_minutes(flights: DataFrame) -> DataFrame:
    causes = ["weather_delay", "late_aircraft_delay", "airline_delay", "security_delay", "air_system_delay"]
    return flights.groupBy("airline").agg(
        F.count(F.lit(1)).alias("n_flights"), F.count("weather_delay").alias("n_with_causes"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in causes])


def route_delay_summary(flights: DataFrame) -> DataFrame:
    summary = flights.groupBy("origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count(F.when(F.col("cancelled") == 1, 1)).alias("_n_cancelled"),
        F.avg("departure_delay").alias("mean_departure_delay"),
        F.sum(score_hundredths()).alias("total"))
    return with_mean_score(summary).select(
        "origin_airport", "destination_airport", "n_flights",
        (F.col("_n_cancelled") / F.col("n_flights")).alias("cancel_rate"), "mean_departure_delay", "mean_score")


def origin_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile departure delay per origin.

    Delays are whole minutes in a narrow range, so each origin is reduced to a histogram of
    (delay, count) before the shuffle; the percentiles are then read off cumulative counts. A hot
    origin costs one row per distinct delay value, not one per flight.
    """
    rows = flights.where((F.col("cancelled") == 0) & F.col("departure_delay").isNotNull())
    hist = rows.groupBy("origin_airport", "departure_delay").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("origin_airport").orderBy("departure_delay").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("origin_airport")
    cum = hist.withColumn("cum", F.sum("c").over(w)).withColumn("n", F.sum("c").over(total))
    out = cum.groupBy("origin_airport").agg(
        F.first("n").alias("n_flights"),
        F.min(F.when(F.col("cum") >= _ceil_fraction(F.col("n"), 1, 2), F.col("departure_delay"))).alias("p50"),
        F.min(F.when(F.col("cum") >= _ceil_fraction(F.col("n"), 9, 10), F.col("departure_delay"))).alias("p90"))
    return out.select("origin_airport", F.col("n_flights").cast("long"), F.col("p50").cast("int"),
                      F.col("p90").cast("int"))


def _ceil_fraction(n: F.Column, num: int, den: int) -> F.Column:
    """ceil(n * num / den) in integer arithmetic."""
    top = n * num + (den - 1)
    return ((top - F.pmod(top, F.lit(den))) / den).cast("long")


def aircraft_rotation_delays(flights: DataFrame) -> DataFrame:
    rows = flights.where(F.col("tail_number").isNotNull() & dated() & (F.col("cancelled") == 0))
    return rows.groupBy("tail_number", "year", "month", "day").agg(
        F.count(F.lit(1)).alias("n_legs"),
        F.count(F.when(F.col("late_aircraft_delay") > 0, 1)).alias("n_late_legs"),
        F.coalesce(F.sum("late_aircraft_delay"), F.lit(0)).cast("long").alias("late_aircraft_minutes"),
        F.min("scheduled_departure").alias("first_departure"))


def late_flight_reports(flights: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Rows reported more than ``max_lag_days`` days after their flight date (midnight UTC)."""
    valid = dated() & is_calendar_date(F.col("year"), F.col("month"), F.col("day"))
    flight_time = F.try_make_timestamp(F.col("year"), F.col("month"), F.col("day"), F.lit(0), F.lit(0),
                                   F.lit(0), F.lit("UTC"))
    lag_seconds = F.unix_micros(F.col("reported_at")) - F.unix_micros(flight_time)
    rows = flights.where(valid).withColumn("_lag_us", lag_seconds)
    return (rows.where(F.col("_lag_us") > F.lit(max_lag_days * 86_400_000_000))
            .select("year", "month", "day", "airline", "flight_number", "origin_airport", "reported_at",
                    F.floor(F.col("_lag_us") / F.lit(86_400_000_000)).cast("int").alias("lag_days")))


def numeric_airport_code_months(flights: DataFrame) -> DataFrame:
    numeric = (F.col("origin_airport").rlike("^[0-9]+$") | F.col("destination_airport").rlike("^[0-9]+$"))
    counts = flights.where(F.col("month").isNotNull()).groupBy("year", "month").agg(
        F.count(F.when(numeric, 1)).alias("n_rows"), F.count(F.lit(1)).alias("n_flights"))
    return counts.where(F.col("n_rows") > 0)


# ---- approximate reports ------------------------------------------------------------------

def approx_daily_delay_quantiles(flights: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per calendar day, exact count and approximate median and 90th percentile departure delay."""
    from tripscore.operators.sketches import approx_quantiles
    rows = flights.where(dated() & (F.col("cancelled") == 0) & F.col("departure_delay").isNotNull())
    return approx_quantiles(rows, ["month", "day"], "departure_delay", [0.5, 0.9], accuracy)


def approx_distinct_routes_per_airline(flights: DataFrame) -> DataFrame:
    from tripscore.operators.sketches import approx_distinct
    route = F.concat_ws("\u0001", F.col("origin_airport"), F.col("destination_airport"))
    return approx_distinct(flights, ["airline"], route, "n_routes")


def approx_distinct_tails_per_origin(flights: DataFrame) -> DataFrame:
    from tripscore.operators.sketches import approx_distinct
    rows = flights.where(F.col("tail_number").isNotNull())
    return approx_distinct(rows, ["origin_airport"], F.col("tail_number"), "n_tails")


def approx_top_routes(flights: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Routes with at least ``min_share`` of all rows, from bounded per-task summaries."""
    from tripscore.operators.sketches import heavy_hitters
    return heavy_hitters(flights, ["origin_airport", "destination_airport"], min_share)


def sampled_daily_mean_scores(flights: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Daily mean scores estimated from a Bernoulli sample of ``fraction`` of the flights.

    Each day also gets the sample size and a normal-approximation 95% interval half-width, so a
    quick answer says how far it can be trusted; the half-width is null for a single flight.
    """
    sample = flights.where(dated()).sample(withReplacement=False, fraction=fraction, seed=seed)
    score = score_hundredths().cast("double") / 100.0
    return (sample.groupBy("month", "day")
            .agg(F.count(F.lit(1)).alias("n_sampled"), F.avg(score).alias("mean_score"),
                 F.stddev_samp(score).alias("_sd"))
            .select("month", "day", "n_sampled", "mean_score",
                    (F.lit(1.96) * F.col("_sd") / F.sqrt("n_sampled")).alias("ci95")))
