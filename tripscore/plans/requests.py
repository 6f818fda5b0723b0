"""Trip requests: typed fields to code sets, a date mode and a status.

A request names origins and destinations by airport codes or by a city and state, airlines by
codes or by a keyword of the name, and dates as ``MMDD`` (around that day) or ``MMDD,MMDD`` (an
interval that excludes its end). Empty fields mean "any". Requests may be delivered more than
once; copies are identical, so each ``request_id`` is resolved once.

Every lookup is a join against a broadcast dimension; the only shuffle is the one that removes
repeated deliveries, and all later steps keep that partitioning by ``request_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tripscore.functions.calendar import (RING_DAYS, mmdd_ring_day, ring_dayofmonth, ring_distance,
                                          ring_month, ring_shift)
from tripscore.functions.codes import is_blank_field, split_codes
from tripscore.functions.scoring import WINDOW_RADIUS
from tripscore.operators.dimensions import (airline_codes, airlines_by_name, airport_codes,
                                            airports_by_city_state, known_codes)

# Roles of a request and the fields that name them.
PLACE_ROLES = (
    ("origin", "origin_codes", "origin_city", "origin_state"),
    ("destination", "destination_codes", "destination_city", "destination_state"),
)
CODE_FIELDS = (("origin", "origin_codes"), ("destination", "destination_codes"), ("airline", "airline_codes"))
# Status values in the order they are checked; the first that applies wins.
STATUSES = ("unknown_origin", "unknown_destination", "unknown_airline", "invalid_dates", "no_flights", "ok")



def empty_codes() -> F.Column:
    """An empty code array, meaning "any"."""
    return F.array().cast(ArrayType(StringType()))


def distinct_requests(trip_requests: DataFrame) -> DataFrame:
    """One row per ``request_id``.

    Repeated deliveries of a request are identical copies, so whole-row ``distinct`` removes them.
    It runs as a hash aggregation, and since every branch of a plan asks for the same distinct
    rows, Spark shuffles the requests once and reuses that shuffle.
    """
    return trip_requests.distinct()


def place_rows(requests: DataFrame) -> DataFrame:
    """(request_id, role, city, state), upper-cased, for every side named by a city."""
    sides = F.array(*[F.struct(F.lit(role).alias("role"), F.upper(city).alias("city"), F.upper(state).alias("state"))
                      for role, _codes, city, state in PLACE_ROLES])
    return requests.select("request_id", F.inline(sides)).where(F.col("city").isNotNull())


def _code_field_rows(requests: DataFrame) -> DataFrame:
    """(request_id, role, field) for every non-blank code field."""
    fields = F.array(*[F.struct(F.lit(role).alias("role"), F.col(name).alias("field"))
                       for role, name in CODE_FIELDS])
    return (requests.select("request_id", "origin_city", "destination_city", "airline_name",
                            F.inline(fields))
            .where(~is_blank_field(F.col("field"))))


def request_codes(requests: DataFrame) -> DataFrame:
    """One row per distinct normalised code of each typed code list: (request_id, role, code)."""
    rows = _code_field_rows(distinct_requests(requests))
    return rows.select("request_id", "role", F.explode(split_codes(F.col("field"))).alias("code"))


def date_fields(dates: F.Column) -> dict[str, F.Column]:
    """Date mode and ring positions of a typed ``dates`` field.

    Spaces are removed first. Blank means ``any``; one valid ``MMDD`` means ``around`` that
    anchor; two joined by one comma mean ``interval``; anything else is invalid (mode null).
    """
    text = F.translate(dates, " ", "")
    single = F.when(text.rlike("^[0-9]{4}$"), mmdd_ring_day(text))
    pair = text.rlike("^[0-9]{4},[0-9]{4}$")
    start = F.when(pair, mmdd_ring_day(F.substring(text, 1, 4)))
    end = F.when(pair, mmdd_ring_day(F.substring(text, 6, 4)))
    mode = (F.when(text.isNull() | (text == ""), F.lit("any"))
            .when(single.isNotNull(), F.lit("around"))
            .when(start.isNotNull() & end.isNotNull(), F.lit("interval")))
    return {
        "mode": mode,
        "anchor": F.when(mode == "around", single),
        "start_day": F.when(mode == "interval", start),
        "end_day": F.when(mode == "interval", end),
    }


def resolved_code_rows(requests: DataFrame, airports_u: DataFrame, airlines_u: DataFrame) -> DataFrame:
    """(request_id, role, code, known) from whichever field names each role."""
    dims = known_codes(airports_u, airlines_u).withColumn("known", F.lit(True))
    used = (F.when(F.col("role") == "origin", F.col("origin_city").isNull())
            .when(F.col("role") == "destination", F.col("destination_city").isNull())
            .otherwise(F.col("airline_name").isNull()))
    typed = (_code_field_rows(requests).where(used)
             .select("request_id", "role", F.explode(split_codes(F.col("field"))).alias("code"))
             .withColumn("kind", F.when(F.col("role") == "airline", "airline").otherwise("airport")))
    by_code = (typed.join(dims, ["kind", "code"], "left")
               .select("request_id", "role", "code", F.coalesce("known", F.lit(False)).alias("known")))

    places = None
    for role, _codes, city, state in PLACE_ROLES:
        part = requests.where(F.col(city).isNotNull()).select(
            "request_id", F.lit(role).alias("role"), F.upper(city).alias("city"), F.upper(state).alias("state"))
        places = part if places is None else places.unionByName(part)
    by_place = (airports_by_city_state(places, airports_u)
                .select("request_id", "role", "code", F.lit(True).alias("known")))

    keywords = requests.where(F.col("airline_name").isNotNull()).select(
        "request_id", F.upper("airline_name").alias("keyword"))
    by_name = (airlines_by_name(keywords, airlines_u)
               .select("request_id", F.lit("airline").alias("role"), "code", F.lit(True).alias("known")))
    return by_code.unionByName(by_place).unionByName(by_name)


def resolve_requests(trip_requests: DataFrame, airports_u: DataFrame, airlines_u: DataFrame,
                     dedup: bool = True) -> DataFrame:
    """Resolve every distinct request.

    Columns: request_id, status, origin_codes, destination_codes, airline_codes (distinct, sorted;
    empty for "any"; null when that field is rejected), mode, anchor, start_day, end_day (ring
    positions). ``status`` is one of the first five in ``STATUSES`` except ``no_flights``.
    ``dedup=False`` skips removing repeated deliveries, for input known to hold each id once.
    """
    requests = distinct_requests(trip_requests) if dedup else trip_requests
    rows = resolved_code_rows(requests, airports_u, airlines_u)
    aggs = []
    for role in ("origin", "destination", "airline"):
        is_role = F.col("role") == role
        aggs += [
            F.array_sort(F.collect_set(F.when(is_role & F.col("known"), F.col("code")))).alias(f"_{role}_codes"),
            F.count(F.when(is_role & ~F.col("known"), 1)).alias(f"_{role}_unknown"),
            F.count(F.when(is_role & F.col("known"), 1)).alias(f"_{role}_matched"),
        ]
    per_request = rows.groupBy("request_id").agg(*aggs)
    joined = requests.join(per_request, "request_id", "left")

    out = {"request_id": F.col("request_id")}
    rejected = {}
    for role, codes_field, lookup_field in (("origin", "origin_codes", "origin_city"),
                                            ("destination", "destination_codes", "destination_city"),
                                            ("airline", "airline_codes", "airline_name")):
        unknown = F.coalesce(F.col(f"_{role}_unknown"), F.lit(0))
        matched = F.coalesce(F.col(f"_{role}_matched"), F.lit(0))
        by_lookup = F.col(lookup_field).isNotNull()
        blank = is_blank_field(F.col(codes_field))
        rejected[role] = F.when(by_lookup, matched == 0).when(blank, F.lit(False)).otherwise(unknown > 0)
        out[codes_field] = (F.when(rejected[role], F.lit(None).cast(ArrayType(StringType())))
                            .when(~by_lookup & blank, empty_codes())
                            .otherwise(F.coalesce(F.col(f"_{role}_codes"), empty_codes())))
    dates = date_fields(F.col("dates"))
    status = (F.when(rejected["origin"], "unknown_origin")
              .when(rejected["destination"], "unknown_destination")
              .when(rejected["airline"], "unknown_airline")
              .when(dates["mode"].isNull(), "invalid_dates")
              .otherwise("ok"))
    return joined.select(
        out["request_id"], status.alias("status"), out["origin_codes"].alias("origin_codes"),
        out["destination_codes"].alias("destination_codes"), out["airline_codes"].alias("airline_codes"),
        *[expr.alias(name) for name, expr in dates.items()])


def resolve_trip_requests(trip_requests: DataFrame, airports_u: DataFrame, airlines_u: DataFrame) -> DataFrame:
    """Published form of ``resolve_requests``: request_id, status, the three code arrays, mode."""
    return resolve_requests(trip_requests, airports_u, airlines_u).select(
        "request_id", "status", "origin_codes", "destination_codes", "airline_codes", "mode")


def covered_days(resolved: DataFrame, with_any: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """(request_id, month, day, distance, *carry) for every day a request covers.

    ``around``: the days within the window radius of the anchor, wrapping the year end, with the
    distance to the anchor. ``interval``: the days from the start up to but not including the end,
    wrapping; equal ends give that one day; distance is null. With ``with_any``, mode ``any``
    covers all 366 calendar days (29 February included), distance null. ``carry`` names request
    columns copied onto every day row.
    """
    kept = [F.col(c) for c in carry]
    length = F.greatest(F.pmod(F.col("end_day") - F.col("start_day"), F.lit(RING_DAYS)), F.lit(1))
    first = (F.when(F.col("mode") == "around", F.col("anchor") - WINDOW_RADIUS)
             .when(F.col("mode") == "interval", F.col("start_day")))
    count = (F.when(F.col("mode") == "around", F.lit(2 * WINDOW_RADIUS + 1))
             .when(F.col("mode") == "interval", length))
    modes = ["around", "interval"] + (["any"] if with_any else [])
    rows = resolved.where(F.col("mode").isin(modes)).select(
        "request_id", "mode", "anchor", *kept,
        F.explode(F.sequence(F.lit(0), F.coalesce(count, F.lit(366)) - 1)).alias("offset"),
        first.alias("first"))
    ring = ring_shift(F.col("first"), F.col("offset"))
    leap_year_day = F.date_add(F.lit("2016-01-01").cast("date"), F.col("offset"))
    is_any = F.col("mode") == "any"
    return rows.select(
        "request_id",
        F.when(is_any, F.month(leap_year_day)).otherwise(ring_month(ring)).alias("month"),
        F.when(is_any, F.dayofmonth(leap_year_day)).otherwise(ring_dayofmonth(ring)).alias("day"),
        F.when(F.col("mode") == "around", ring_distance(ring, F.col("anchor"))).cast("int").alias("distance"),
        *kept)


def request_days(trip_requests: DataFrame) -> DataFrame:
    """Days covered by each distinct request in mode around or interval, whatever its status."""
    requests = distinct_requests(trip_requests)
    resolved = requests.select("request_id", *[e.alias(n) for n, e in date_fields(F.col("dates")).items()])
    return covered_days(resolved)


def city_state_airports(trip_requests: DataFrame, airports_u: DataFrame) -> DataFrame:
    """(request_id, role, code) for each airport matching a request's city and state."""
    requests = distinct_requests(trip_requests)
    places = None
    for role, _codes, city, state in PLACE_ROLES:
        part = requests.where(F.col(city).isNotNull()).select(
            "request_id", F.lit(role).alias("role"), F.upper(city).alias("city"), F.upper(state).alias("state"))
        places = part if places is None else places.unionByName(part)
    return airports_by_city_state(places, airports_u).select("request_id", "role", "code").distinct()


def airline_name_matches(trip_requests: DataFrame, airlines_u: DataFrame) -> DataFrame:
    """(request_id, code) for each airline whose name contains the request's keyword."""
    keywords = distinct_requests(trip_requests).where(F.col("airline_name").isNotNull()).select(
        "request_id", F.upper("airline_name").alias("keyword"))
    return airlines_by_name(keywords, airlines_u).select("request_id", "code").distinct()


def unknown_airport_codes(trip_requests: DataFrame, airports_u: DataFrame) -> DataFrame:
    """Typed airport codes naming no airport, for sides named by codes rather than by city."""
    requests = distinct_requests(trip_requests)
    rows = (_code_field_rows(requests)
            .where(((F.col("role") == "origin") & F.col("origin_city").isNull())
                   | ((F.col("role") == "destination") & F.col("destination_city").isNull()))
            .select("request_id", "role", F.explode(split_codes(F.col("field"))).alias("code")))
    return rows.join(airport_codes(airports_u), "code", "left_anti").select(
        "request_id", "role", "code")


def unknown_airline_codes(trip_requests: DataFrame, airlines_u: DataFrame) -> DataFrame:
    """Typed airline codes naming no airline, for requests without an airline keyword."""
    requests = distinct_requests(trip_requests)
    rows = (_code_field_rows(requests)
            .where((F.col("role") == "airline") & F.col("airline_name").isNull())
            .select("request_id", F.explode(split_codes(F.col("field"))).alias("code")))
    return rows.join(airline_codes(airlines_u), "code", "left_anti").select(
        "request_id", "code")


def unmatched_request_places(trip_requests: DataFrame, airports_u: DataFrame, airlines_u: DataFrame) -> DataFrame:
    """Typed (city, state) pairs and airline keywords that resolve to nothing, with request counts."""
    requests = distinct_requests(trip_requests)
    places = None
    for role, _codes, city, state in PLACE_ROLES:
        part = requests.where(F.col(city).isNotNull()).select(
            "request_id", F.lit(role).alias("role"), F.upper(city).alias("city"), F.upper(state).alias("state"))
        places = part if places is None else places.unionByName(part)
    matched = airports_by_city_state(places, airports_u).select("request_id", "role").distinct()
    place_misses = (places.join(matched, ["request_id", "role"], "left_anti")
                    .select("request_id", F.lit("place").alias("kind"),
                            F.when(F.col("state").isNull(), F.col("city"))
                            .otherwise(F.concat_ws(",", "city", "state")).alias("value")))
    keywords = requests.where(F.col("airline_name").isNotNull()).select(
        "request_id", F.upper("airline_name").alias("keyword"))
    hits = airlines_by_name(keywords, airlines_u).select("request_id").distinct()
    name_misses = keywords.join(hits, "request_id", "left_anti").select(
        "request_id", F.lit("airline").alias("kind"), F.col("keyword").alias("value"))
    return (place_misses.unionByName(name_misses)
            .groupBy("kind", "value").agg(F.count_distinct("request_id").alias("n_requests")))


def duplicate_trip_requests(trip_requests: DataFrame) -> DataFrame:
    """Requests delivered more than once: n_rows and their (shared) submitted_at."""
    return (trip_requests.groupBy("request_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("submitted_at").alias("submitted_at"))
            .where(F.col("n_rows") > 1))
