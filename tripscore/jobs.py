"""Ready-to-run jobs over a folder of tables.

Each job takes a SparkSession and the folder holding ``flights.parquet``, ``airports.parquet``,
``airlines.parquet`` and ``trip_requests.parquet`` and returns a DataFrame. Jobs that publish a
table write it under the session's shared folder (``spark.checkpoint.dir``) and return the
written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscore.functions.calendar import mmdd
from tripscore.operators.dimensions import normalize_dimension
from tripscore.plans import (aircraft, airport_numbers, as_written, connections, corrections, fairness, followups,
                             incremental, ingest, models, network, quality, recommend, reports, requests, shifts, tradeoffs)
from tripscore.session import new_output_path
from tripscore.sources import tables
from tripscore.sources.writers import write_and_read, write_table
from tripscore.streaming import alerts, feeds


def _flights(spark: SparkSession, folder: str) -> DataFrame:
    return tables.flights(spark, folder)


def _dims(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return (normalize_dimension(tables.airports(spark, folder)),
            normalize_dimension(tables.airlines(spark, folder)))


# ---- scores and daily means ---------------------------------------------------------------

def flight_scores(spark, folder):
    return reports.flight_scores(_flights(spark, folder))


def flight_proximity_scores(spark, folder, anchor="0915"):
    return reports.flight_proximity_scores(_flights(spark, folder), anchor)


def daily_mean_scores(spark, folder):
    return reports.daily_mean_scores(_flights(spark, folder))


def min_daily_score(spark, folder):
    return reports.min_daily_score(_flights(spark, folder))


def best_days_overall(spark, folder):
    return reports.best_days_overall(_flights(spark, folder))


def yearly_day_scores(spark, folder):
    return reports.yearly_day_scores(_flights(spark, folder))


def day_of_week_scores(spark, folder):
    return reports.day_of_week_scores(_flights(spark, folder))


def departure_hour_scores(spark, folder):
    return reports.departure_hour_scores(_flights(spark, folder))


def monthly_airline_scores(spark, folder):
    return reports.monthly_airline_scores(_flights(spark, folder))


def airline_score_ranking(spark, folder):
    return reports.airline_score_ranking(_flights(spark, folder))


def daily_cancellation_rates(spark, folder):
    return reports.daily_cancellation_rates(_flights(spark, folder))


def airline_cause_minutes(spark, folder):
    return reports.airline_cause_minutes(_flights(spark, folder))


def route_delay_summary(spark, folder):
    return reports.route_delay_summary(_flights(spark, folder))


def origin_delay_percentiles(spark, folder):
    return reports.origin_delay_percentiles(_flights(spark, folder))


def aircraft_rotation_delays(spark, folder):
    return reports.aircraft_rotation_delays(_flights(spark, folder))


def aircraft_delay_chains(spark, folder, late_minutes=15):
    return aircraft.aircraft_delay_chains(_flights(spark, folder), late_minutes)


def fair_airline_ranking(spark, folder):
    return fairness.fair_airline_ranking(_flights(spark, folder))


def route_score_shifts(spark, folder, min_months=12, penalty=3.0):
    return shifts.route_score_shifts(_flights(spark, folder), min_months, penalty)


def late_flight_reports(spark, folder, max_lag_days=7):
    return reports.late_flight_reports(_flights(spark, folder), max_lag_days)


def numeric_airport_code_months(spark, folder):
    return reports.numeric_airport_code_months(_flights(spark, folder))


# ---- best per group -----------------------------------------------------------------------

def best_day_per_route(spark, folder):
    return reports.best_day_per_route(_flights(spark, folder))


def best_day_per_origin(spark, folder):
    return reports.best_day_per_origin(_flights(spark, folder))


def best_day_per_airline(spark, folder):
    return reports.best_day_per_airline(_flights(spark, folder))


def best_day_per_origin_reliable(spark, folder, min_flights=20):
    return reports.best_day_per_origin_reliable(_flights(spark, folder), min_flights)


def best_airline_per_route(spark, folder):
    return reports.best_airline_per_route(_flights(spark, folder))


def best_destination_per_origin(spark, folder):
    return reports.best_destination_per_origin(_flights(spark, folder))


def city_pair_best_day(spark, folder):
    airports_u, _ = _dims(spark, folder)
    return reports.city_pair_best_day(_flights(spark, folder), airports_u)


def route_day_aggregates(spark, folder):
    table = recommend.route_day_aggregates(_flights(spark, folder))
    return write_and_read(spark, table, new_output_path(spark, "route_day_aggregates"), ["month"])


# ---- data quality -------------------------------------------------------------------------

def duplicate_flight_records(spark, folder):
    return quality.duplicate_flight_records(_flights(spark, folder))


def flight_code_orphans(spark, folder):
    airports_u, airlines_u = _dims(spark, folder)
    return quality.flight_code_orphans(_flights(spark, folder), airports_u, airlines_u)


def flight_quality_report(spark, folder):
    airports_u, airlines_u = _dims(spark, folder)
    return quality.flight_quality_report(_flights(spark, folder), airports_u, airlines_u)


def airport_dimension_issues(spark, folder):
    return quality.airport_dimension_issues(tables.airports(spark, folder))


# ---- ingestion ----------------------------------------------------------------------------

def ingest_flights(spark, folder):
    out = new_output_path(spark, "ingest_flights")
    return ingest.ingest_flights(spark, tables.table_path(folder, "flights"), f"{out}/flights",
                                 f"{out}/quarantine", fmt="parquet")


def restore_numeric_airports(spark, folder):
    """Write all flights with the codes of airports given as numbers; return the numbers' codes."""
    out = new_output_path(spark, "restore_numeric_airports")
    flights, airports_u = _flights(spark, folder), _dims(spark, folder)[0]
    codes = write_and_read(spark, airport_numbers.airport_number_codes(flights, airports_u), f"{out}/codes")
    write_table(airport_numbers.with_airport_codes(flights, codes), f"{out}/flights")
    return codes


def ingest_airports(spark, folder):
    return ingest.ingest_airports(spark, tables.table_path(folder, "airports"),
                                  new_output_path(spark, "ingest_airports"), fmt="parquet")


def ingest_airlines(spark, folder):
    return ingest.ingest_airlines(spark, tables.table_path(folder, "airlines"),
                                  new_output_path(spark, "ingest_airlines"), fmt="parquet")


def answer_requests_from_csv(spark, requests_table, flights_csv, airports_csv, airlines_csv):
    """The best days of every trip request, straight from the delivered CSV files.

    Loads the three files (flight rows without a usable date are set aside with the reason),
    answers all rows of ``requests_table`` and returns the written answers."""
    out = new_output_path(spark, "answer_requests_from_csv")
    flights = ingest.ingest_flights(spark, flights_csv, f"{out}/flights", f"{out}/quarantine")
    airports_u = ingest.ingest_airports(spark, airports_csv, f"{out}/airports")
    airlines_u = ingest.ingest_airlines(spark, airlines_csv, f"{out}/airlines")
    inputs = recommend.BatchInputs.build(requests_table, airports_u, airlines_u,
                                         recommend.ScoreSums(flights, single_use=True))
    return write_and_read(spark, recommend.batch_answers(inputs, None), f"{out}/answers")


# ---- trip requests ------------------------------------------------------------------------

def resolve_trip_requests(spark, folder):
    airports_u, airlines_u = _dims(spark, folder)
    return requests.resolve_trip_requests(tables.trip_requests(spark, folder), airports_u, airlines_u)


def request_codes(spark, folder):
    return requests.request_codes(tables.trip_requests(spark, folder))


def request_days(spark, folder):
    return requests.request_days(tables.trip_requests(spark, folder))


def city_state_airports(spark, folder):
    airports_u, _ = _dims(spark, folder)
    return requests.city_state_airports(tables.trip_requests(spark, folder), airports_u)


def airline_name_matches(spark, folder):
    _, airlines_u = _dims(spark, folder)
    return requests.airline_name_matches(tables.trip_requests(spark, folder), airlines_u)


def unknown_airport_codes(spark, folder):
    airports_u, _ = _dims(spark, folder)
    return requests.unknown_airport_codes(tables.trip_requests(spark, folder), airports_u)


def unknown_airline_codes(spark, folder):
    _, airlines_u = _dims(spark, folder)
    return requests.unknown_airline_codes(tables.trip_requests(spark, folder), airlines_u)


def unmatched_request_places(spark, folder):
    airports_u, airlines_u = _dims(spark, folder)
    return requests.unmatched_request_places(tables.trip_requests(spark, folder), airports_u, airlines_u)


def request_name_corrections(spark, folder, max_edits=2):
    return corrections.request_name_corrections(tables.trip_requests(spark, folder), *_dims(spark, folder), max_edits)


def duplicate_trip_requests(spark, folder):
    return requests.duplicate_trip_requests(tables.trip_requests(spark, folder))


def requested_day_demand(spark, folder):
    airports_u, airlines_u = _dims(spark, folder)
    resolved = requests.resolve_requests(tables.trip_requests(spark, folder), airports_u, airlines_u)
    days = requests.covered_days(resolved.where(F.col("status") == "ok"))
    # each request lists a day at most once, so a plain count is a count of requests
    return days.groupBy("month", "day").agg(F.count(F.lit(1)).alias("n_requests"))


def popular_request_origins(spark, folder, top=10):
    airports_u, airlines_u = _dims(spark, folder)
    resolved = requests.resolve_requests(tables.trip_requests(spark, folder), airports_u, airlines_u)
    codes = resolved.where((F.col("status") == "ok") & (F.size("origin_codes") > 0)).select(
        "request_id", F.explode("origin_codes").alias("code"))
    # origin sets hold each code once, so a plain count is a count of requests
    counts = codes.groupBy("code").agg(F.count(F.lit(1)).alias("n_requests"))
    ranked = counts.withColumn("rank", F.rank().over(Window.orderBy(F.desc("n_requests"))).cast("int"))
    return ranked.where(F.col("rank") <= top)


# ---- one trip -----------------------------------------------------------------------------

def _one_trip(spark, folder, request, keys):
    flights = _flights(spark, folder)
    airports_u, airlines_u = _dims(spark, folder)
    if request is None:
        request = recommend.default_request(flights, "0915" if keys == ["month", "day"] else None)
    resolved = recommend.resolve_one(spark, request, airports_u, airlines_u)
    answer = recommend.best_groups_for_trip(flights, resolved, keys)
    if answer is None:
        types = {"month": "INT", "day": "INT"}
        return recommend.empty_answer(spark, [(k, types.get(k, "STRING")) for k in keys])
    return answer


def recommend_best_day(spark, folder, request=None):
    return _one_trip(spark, folder, request, ["month", "day"])


def best_airline(spark, folder, request=None):
    return _one_trip(spark, folder, request, ["airline"])


def best_destination(spark, folder, request=None):
    return _one_trip(spark, folder, request, ["destination_airport"])


def flights_for_trip(spark, folder, request=None):
    flights = _flights(spark, folder)
    airports_u, airlines_u = _dims(spark, folder)
    if request is None:
        request = recommend.default_request(flights)
    resolved = recommend.resolve_one(spark, request, airports_u, airlines_u)
    kept = recommend.kept_flights(flights, resolved)
    return kept if kept is not None else flights.limit(0)


# ---- many trips ---------------------------------------------------------------------------

def _batch_inputs(spark, folder, flights=None, single_use=False):
    """``single_use``: one answer by day is made of them, so that only its sums are needed."""
    sums = recommend.ScoreSums(_flights(spark, folder) if flights is None else flights, recommend.ScoreOptions(), single_use)
    return recommend.BatchInputs.build(tables.trip_requests(spark, folder), *_dims(spark, folder), sums)


def _batch(spark, folder, group, name):
    answers = recommend.batch_answers(_batch_inputs(spark, folder, single_use=group is None), group)
    return write_and_read(spark, answers, new_output_path(spark, name))


def recommend_best_day_batch(spark, folder):
    return _batch(spark, folder, None, "recommend_best_day_batch")


def best_airline_batch(spark, folder):
    return _batch(spark, folder, "airline", "best_airline_batch")


def best_destination_batch(spark, folder):
    return _batch(spark, folder, "destination", "best_destination_batch")


def request_status_counts(spark, folder):
    answers = recommend.batch_answers(_batch_inputs(spark, folder, single_use=True), None)
    return (answers.select("request_id", "status").distinct()
            .groupBy("status").agg(F.count(F.lit(1)).alias("n_requests")))


def top_days_per_request(spark, folder, top=3):
    return recommend.top_days_per_request(_batch_inputs(spark, folder, single_use=True), top)


def tradeoff_days_per_request(spark, folder):
    flights, flew = _flights(spark, folder), F.coalesce(F.col("cancelled") != 1, F.lit(False))
    return tradeoffs.tradeoff_days_per_request(_batch_inputs(spark, folder, flights.where(flew)),
                                               recommend.ScoreSums(flights.where(~flew)))


def request_flight_counts(spark, folder):
    return recommend.request_flight_counts(_batch_inputs(spark, folder, single_use=True))


def trip_report(spark, folder):
    inputs = _batch_inputs(spark, folder)
    days = recommend.batch_answers(inputs, None)
    carriers = recommend.batch_answers(inputs, "airline")
    dests = recommend.batch_answers(inputs, "destination")
    day_lists = days.groupBy("request_id").agg(
        F.first("status").alias("status"),
        F.array_sort(F.collect_set(F.when(F.col("month").isNotNull(), mmdd(F.col("month"), F.col("day"))))).alias("d"))
    carrier_lists = carriers.groupBy("request_id").agg(F.array_sort(F.collect_set("airline")).alias("a"))
    dest_lists = dests.groupBy("request_id").agg(F.array_sort(F.collect_set("destination_airport")).alias("t"))
    ok = F.col("status") == "ok"
    report = (day_lists.join(carrier_lists, "request_id", "left").join(dest_lists, "request_id", "left")
              .select("request_id", "status", F.when(ok, F.col("d")).alias("best_days"),
                      F.when(ok, F.col("a")).alias("best_airlines"),
                      F.when(ok, F.col("t")).alias("best_destinations")))
    return write_and_read(spark, report, new_output_path(spark, "trip_report"))


def backtest_best_days(spark, folder, test_year=None):
    return followups.backtest_best_days(tables.trip_requests(spark, folder), *_dims(spark, folder),
                                        _flights(spark, folder), test_year)


def changed_recommendations(spark, folder, since=None):
    return followups.changed_recommendations(tables.trip_requests(spark, folder), *_dims(spark, folder),
                                             _flights(spark, folder), since)


def round_trip_best_days(spark, folder, stay_days=7):
    return followups.round_trip_best_days(_batch_inputs(spark, folder, single_use=True), stay_days)


def better_nearby_origins(spark, folder, max_km=150):
    return followups.better_nearby_origins(_flights(spark, folder), _dims(spark, folder)[0], max_km)


# ---- approximate answers ------------------------------------------------------------------

def approx_daily_delay_quantiles(spark, folder):
    return reports.approx_daily_delay_quantiles(_flights(spark, folder))


def approx_distinct_routes_per_airline(spark, folder):
    return reports.approx_distinct_routes_per_airline(_flights(spark, folder))


def approx_distinct_tails_per_origin(spark, folder):
    return reports.approx_distinct_tails_per_origin(_flights(spark, folder))


def approx_top_routes(spark, folder):
    return reports.approx_top_routes(_flights(spark, folder))


def sampled_daily_mean_scores(spark, folder, fraction=0.1):
    return reports.sampled_daily_mean_scores(_flights(spark, folder), fraction)


# ---- route network ------------------------------------------------------------------------

def reachable_destinations(spark, folder, origin=None, max_legs=3):
    return network.reachable_destinations(_flights(spark, folder), origin, max_legs)


def airport_hub_rank(spark, folder):
    return network.airport_hub_rank(_flights(spark, folder))


def two_leg_best_day(spark, folder, request=None, min_wait=45, max_wait=300):
    """The best day and connecting airport for a trip with one change of plane. By default it goes
    from the busiest origin to the airport with most connections among those not served directly,
    on any day."""
    flights, (airports_u, airlines_u) = _flights(spark, folder), _dims(spark, folder)
    if request is None:
        request = recommend.default_request(flights, None)
        request["destination_codes"] = network.default_connection(flights, request["origin_codes"])
    resolved = recommend.resolve_one(spark, request, airports_u, airlines_u)
    best = connections.connecting_days(flights, airports_u, resolved, min_wait, max_wait)
    return spark.createDataFrame([], connections.EMPTY) if best is None else best


# ---- models -------------------------------------------------------------------------------

def delay_risk_model(spark, folder):
    return models.delay_risk_model(_flights(spark, folder))


def cancellation_risk_model(spark, folder):
    return models.cancellation_risk_model(_flights(spark, folder))


def expected_day_score_forecast(spark, folder):
    return models.expected_day_score_forecast(_flights(spark, folder))


# ---- legacy scoring -----------------------------------------------------------------------

def recommend_best_day_as_written(spark, folder, request=None):
    flights = _flights(spark, folder)
    airports_u, airlines_u = _dims(spark, folder)
    if request is None:
        request = recommend.default_request(flights)
    resolved = recommend.resolve_one(spark, request, airports_u, airlines_u)
    answer = as_written.recommend_best_day_as_written(flights, resolved)
    return answer if answer is not None else recommend.empty_answer(spark, [("month", "INT"), ("day", "INT")])


# ---- incremental and streaming ------------------------------------------------------------

def refresh_route_day_aggregates(spark, folder, runs=4):
    """Backfill the aggregate table in ``runs`` refreshes with evenly spaced cutoffs, as a
    scheduler would over time, then return the table."""
    flights = _flights(spark, folder)
    reported = F.unix_micros("reported_at")
    low, high = flights.agg(F.min(reported), F.max(reported)).first()
    path = new_output_path(spark, "refresh_route_day_aggregates")
    if high is None:  # no flights yet
        return incremental.read_route_day_aggregates(spark, path)
    step = (high - low) // runs
    for i in range(1, runs + 1):
        cutoff = high if i == runs else low + step * i
        incremental.refresh_route_day_aggregates(spark, flights, path, cutoff)
    return incremental.read_route_day_aggregates(spark, path)


def _paths(spark, name):
    return feeds.StreamPaths(new_output_path(spark, name))


def _flight_feed(spark, folder):
    return feeds.flight_feed(spark, tables.table_path(folder, "flights"))


def _request_feed(spark, folder):
    return feeds.request_feed(spark, tables.table_path(folder, "trip_requests"))


def stream_daily_scores(spark, folder):
    return feeds.stream_daily_scores(spark, _flight_feed(spark, folder), _paths(spark, "stream_daily_scores"))


def stream_route_day_aggregates(spark, folder):
    return feeds.stream_route_day_aggregates(spark, _flight_feed(spark, folder),
                                             _paths(spark, "stream_route_day_aggregates"))


def stream_best_day_per_origin(spark, folder):
    return feeds.stream_best_day_per_origin(spark, _flight_feed(spark, folder),
                                            _paths(spark, "stream_best_day_per_origin"))


def stream_flight_dedup(spark, folder):
    return feeds.stream_flight_dedup(spark, _flight_feed(spark, folder), _paths(spark, "stream_flight_dedup"))


def stream_late_flight_records(spark, folder, max_lag_days=7):
    return feeds.stream_late_flight_records(spark, _flight_feed(spark, folder),
                                            _paths(spark, "stream_late_flight_records"), max_lag_days)


def stream_hourly_cancellations(spark, folder):
    return feeds.stream_hourly_cancellations(spark, _flight_feed(spark, folder),
                                             _paths(spark, "stream_hourly_cancellations"))


def stream_request_arrivals(spark, folder):
    return feeds.stream_request_arrivals(spark, _request_feed(spark, folder), _paths(spark, "stream_request_arrivals"))


def recommend_best_day_stream(spark, folder):
    airports_u, airlines_u = _dims(spark, folder)
    return feeds.recommend_best_day_stream(spark, _request_feed(spark, folder),
                                           _paths(spark, "recommend_best_day_stream"),
                                           airports_u, airlines_u, _flights(spark, folder))


def stream_request_status_counts(spark, folder):
    airports_u, airlines_u = _dims(spark, folder)
    return feeds.stream_request_status_counts(spark, _request_feed(spark, folder),
                                              _paths(spark, "stream_request_status_counts"),
                                              airports_u, airlines_u, _flights(spark, folder))


def stream_answer_alerts(spark, folder, open_days=30):
    airports_u, airlines_u = _dims(spark, folder)
    return alerts.stream_answer_alerts(spark, _flight_feed(spark, folder), _request_feed(spark, folder),
                                       _paths(spark, "stream_answer_alerts"), airports_u, airlines_u, open_days)
