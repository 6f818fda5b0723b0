"""Best day, airline and destination for trips, one at a time or a whole table of them.

One trip (``recommend_best_day`` and friends) resolves its request against the dimensions, then
reads flights once with the code sets and days as pushed-down Parquet predicates, scores the
kept rows and ranks the groups.

A table of trips (``*_batch``) never joins requests to raw flights. Flights are first reduced to
per route, airline and day sums (``route_day_aggregates``); a trip's score on a day is linear in
those sums, so each request-day needs one matching aggregate row per code combination. The
aggregates are rolled up with grouping sets for every combination of fields a request may leave
open, and every request joins its own roll-up on an exact key and month. A month's days lie in one
row, so a request's days travel as arrays, not as a row each, and a hot airport spreads over months.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscore.functions.calendar import (DAYS_BEFORE_MONTH, DAYS_IN_MONTH, RING_DAYS, days_before_month, days_in_month,
                                          days_of_request, ring_day, ring_distance, ring_month, ring_position_date,
                                          ring_shift)
from tripscore.functions.scoring import (DELAY_OFFSET, DISTANCE_SLOPE_HUNDREDTHS, ScoreOptions,
                                         WINDOW_RADIUS, causes_hundredths, departure_delay_or_zero,
                                         score_hundredths)
from tripscore.operators.filters import filter_flights
from tripscore.operators.ranking import lowest_mean, rank_by_mean, with_mean_score
from tripscore.plans.requests import date_fields, resolve_requests, resolved_code_rows
from tripscore.session import materialize
from tripscore.sources.tables import TRIP_REQUESTS_SCHEMA

ROLE_COLUMNS = {"origin": "origin_airport", "destination": "destination_airport", "airline": "airline"}
ROLE_ARRAYS = {"origin": "origin_codes", "destination": "destination_codes", "airline": "airline_codes"}
# What a roll-up is summed by besides the day.
SUM_KEYS = [*ROLE_COLUMNS.values(), "open_mask"]
# 64-bit words that mark the sums asked for: 17 million bits.
ASKED_WORDS = 1 << 18
ROUTE_DAY_KEYS = ["origin_airport", "destination_airport", "airline", "month", "day", "cancelled"]


# --------------------------------------------------------------------------------------------
# Route-day aggregates: the sums every trip's scores follow from.

def route_day_aggregates(flights: DataFrame) -> DataFrame:
    """Counts and delay sums per (origin, destination, airline, month, day, cancelled).

    Rows without a month or day are left out; years are pooled; codes stay as written.
    """
    return (flights.where(F.col("month").isNotNull() & F.col("day").isNotNull())
            .groupBy(*ROUTE_DAY_KEYS)
            .agg(F.count(F.lit(1)).alias("n_flights"),
                 F.sum(departure_delay_or_zero()).alias("sum_departure_delay"),
                 F.sum(causes_hundredths()).alias("sum_cause_hundredths")))


def score_terms(flights: DataFrame, options: ScoreOptions = ScoreOptions(), also: tuple[str, ...] = ()) -> DataFrame:
    """Per (origin, destination, airline, month, day) and the columns in ``also``: ``n``, ``a`` and
    ``b`` such that the day's score sum, in hundredths, is ``a * (100 + 30 * distance) + b``.

    The score is linear in a flight's delays, so one aggregation of flights is enough for any
    trip and any anchor distance. Rows without a month or day are left out.
    """
    a, b = _flight_terms(options)
    return (flights.where(F.col("month").isNotNull() & F.col("day").isNotNull())
            .groupBy("origin_airport", "destination_airport", "airline", "month", "day", *also)
            .agg(F.count(F.lit(1)).alias("n"), F.sum(a).alias("a"), F.sum(b).alias("b")))


def _flight_terms(options: ScoreOptions) -> tuple[F.Column, F.Column]:
    """What one flight adds to the terms ``a`` and ``b``."""
    penalised = F.lit(False) if options.cancel_penalty is None else F.col("cancelled") == 1
    a = F.when(penalised, F.lit(0).cast("long")).otherwise(departure_delay_or_zero() + DELAY_OFFSET)
    b = F.when(penalised, F.lit((options.cancel_penalty or 0) * 100).cast("long")).otherwise(
        causes_hundredths() - DELAY_OFFSET * 100)
    return a, b


def day_total(distance: F.Column, terms: F.Column | None = None) -> F.Column:
    """The hundredths sum that columns a and b, or those fields of ``terms``, give at a distance."""
    a, b = (F.col(c) if terms is None else terms[c] for c in "ab")
    factor = F.lit(100) + F.lit(DISTANCE_SLOPE_HUNDREDTHS) * F.coalesce(distance, F.lit(0)).cast("long")
    return a * factor + b


# --------------------------------------------------------------------------------------------
# One trip.

def request_frame(spark: SparkSession, request: dict, request_id: int = 0) -> DataFrame:
    """A one-row trip_requests frame from a dict of its fields (missing fields are null)."""
    row = {f.name: request.get(f.name) for f in TRIP_REQUESTS_SCHEMA.fields}
    row["request_id"] = request_id
    return spark.createDataFrame([tuple(row[f.name] for f in TRIP_REQUESTS_SCHEMA.fields)], TRIP_REQUESTS_SCHEMA)


def most_frequent_origin(flights: DataFrame) -> str | None:
    """The origin_airport value with the most rows (ties: smallest code)."""
    top = (flights.groupBy("origin_airport").count()
           .orderBy(F.desc("count"), F.asc("origin_airport")).limit(1).collect())
    return top[0]["origin_airport"] if top else None


def default_request(flights: DataFrame, dates: str | None = "0915") -> dict:
    """The default trip: from the busiest origin, around 15 September."""
    return {"origin_codes": most_frequent_origin(flights), "dates": dates}


def resolve_one(spark: SparkSession, request: dict, airports_u: DataFrame, airlines_u: DataFrame) -> dict:
    """Resolve one request: status, code lists, mode, anchor and covered (month, day) pairs.

    The lookups run as one Spark job of broadcast joins against the cached dimension tables,
    without a shuffle; it returns at most one row per typed code or matching airport and airline,
    so the list is bounded by the dimensions. The field rules of ``resolve_requests`` are then
    applied to those few rows.
    """
    frame = request_frame(spark, request)
    rows = resolved_code_rows(frame, airports_u, airlines_u).collect()
    dates = frame.select(*[e.alias(n) for n, e in date_fields(F.col("dates")).items()]).first().asDict()
    resolved = {"request_id": 0, **dates}
    fields = {"origin": ("origin_codes", "origin_city"), "destination": ("destination_codes", "destination_city"),
              "airline": ("airline_codes", "airline_name")}
    rejected = {}
    for role, (codes_field, lookup_field) in fields.items():
        mine = [r for r in rows if r["role"] == role]
        known = sorted({r["code"] for r in mine if r["known"]})
        typed = request.get(codes_field)
        if request.get(lookup_field) is not None:
            rejected[role] = not known
        elif typed is None or typed == "":
            rejected[role] = False
        else:
            rejected[role] = any(not r["known"] for r in mine)
        resolved[codes_field] = None if rejected[role] else known
    resolved["status"] = next((f"unknown_{role}" for role in fields if rejected[role]),
                              "invalid_dates" if dates["mode"] is None else "ok")
    covered = days_of_request(dates["mode"], dates["anchor"], dates["start_day"], dates["end_day"], WINDOW_RADIUS)
    resolved["days"] = [(m, d) for m, d, _ in covered]
    if dates["anchor"] is not None:
        anchor = ring_position_date(dates["anchor"])
        resolved["anchor_month"], resolved["anchor_day"] = anchor.month, anchor.day
    return resolved


def kept_flights(flights: DataFrame, resolved: dict) -> DataFrame | None:
    """Flights kept for one resolved request (None when its status is not ok)."""
    if resolved["status"] != "ok":
        return None
    days = None if resolved["mode"] == "any" else resolved["days"]
    return filter_flights(flights, resolved["origin_codes"], resolved["destination_codes"],
                          resolved["airline_codes"], days)


def scored_for_trip(flights: DataFrame, resolved: dict, options: ScoreOptions = ScoreOptions()) -> DataFrame | None:
    """Kept flights with ``score_h``: proximity scores in mode around, plain scores otherwise."""
    kept = kept_flights(flights, resolved)
    if kept is None:
        return None
    distance = None
    if resolved["mode"] == "around":
        distance = ring_distance(ring_day(F.col("month"), F.col("day")), F.lit(resolved["anchor"]))
    return kept.withColumn("score_h", score_hundredths(distance, options))


def best_groups_for_trip(flights: DataFrame, resolved: dict, keys: list[str],
                         options: ScoreOptions = ScoreOptions()) -> DataFrame | None:
    scored = scored_for_trip(flights, resolved, options)
    if scored is None:
        return None
    grouped = scored.groupBy(*keys).agg(F.sum("score_h").alias("total"), F.count(F.lit(1)).alias("n_flights"))
    best = lowest_mean(grouped, [])
    return with_mean_score(best).select(*keys, "n_flights", "mean_score")


def empty_answer(spark: SparkSession, keys: list[tuple[str, str]]) -> DataFrame:
    cols = ", ".join(f"`{name}` {dtype}" for name, dtype in keys)
    return spark.createDataFrame([], f"{cols}, n_flights BIGINT, mean_score DOUBLE")


# --------------------------------------------------------------------------------------------
# Many trips.

def _subsets(roles: list[str]) -> list[tuple[str, ...]]:
    return [c for k in range(len(roles) + 1) for c in combinations(roles, k)]


def rollups(terms: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Score terms summed over every combination of open fields.

    Columns: the three code columns ('' where summed over), month, day, those in ``also``, ``open_mask``
    (bit 4 origin, 2 destination, 1 airline, set when summed over), n, a, b.
    """
    cols = list(ROLE_COLUMNS.values())
    days = ["month", "day", *also]
    # The set with every code is the score-terms table itself.
    sets = [[*days, *kept] for kept in _subsets(cols) if len(kept) < len(cols)]
    rolled = terms.groupingSets([[F.col(c) for c in keys] for keys in sets], *days, *cols).agg(
        F.sum("n").alias("n"), F.sum("a").alias("a"), F.sum("b").alias("b"),
        (F.grouping(cols[0]) * 4 + F.grouping(cols[1]) * 2 + F.grouping(cols[2])).alias("open_mask"))
    codes = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in cols]
    return rolled.select(*codes, *days, "open_mask", "n", "a", "b").unionByName(
        terms.select(*codes, *days, F.lit(0).alias("open_mask"), "n", "a", "b"))


def _covered_months(resolved: DataFrame) -> F.Column:
    """Distinct months a request's days fall in (all twelve for mode any)."""
    length = F.greatest(F.pmod(F.col("end_day") - F.col("start_day"), F.lit(RING_DAYS)), F.lit(1))
    first = F.when(F.col("mode") == "around", ring_shift(F.col("anchor"), F.lit(-WINDOW_RADIUS))).otherwise(
        F.col("start_day"))
    span = F.when(F.col("mode") == "around", F.lit(2 * WINDOW_RADIUS + 1)).otherwise(length)
    last = ring_shift(first, span - 1)
    m0, m1 = ring_month(first), ring_month(last)
    wraps = (first + span - 1) > RING_DAYS
    months = (F.when(F.col("mode") == "any", F.sequence(F.lit(1), F.lit(12)))
              .when(wraps, F.concat(F.sequence(m0, F.lit(12)), F.sequence(F.lit(1), m1)))
              .otherwise(F.sequence(m0, m1)))
    return F.array_distinct(months)


def _whole_months(resolved: DataFrame) -> F.Column:
    """Months whose every calendar day a request covers, so day-level detail is not needed.

    Mode any covers all twelve (29 February included). An interval covers month m wholly when
    m's first and last days lie in it in order; February never counts, since intervals skip
    29 February. Around windows (21 days, weighted by distance) have none.
    """
    length = F.greatest(F.pmod(F.col("end_day") - F.col("start_day"), F.lit(RING_DAYS)), F.lit(1))
    months = F.sequence(F.lit(1), F.lit(12))

    def whole(m):
        start = F.get(F.array(*[F.lit(v + 1) for v in DAYS_BEFORE_MONTH]), m - 1)
        end = start + F.get(F.array(*[F.lit(v) for v in DAYS_IN_MONTH]), m - 1) - 1
        a = F.pmod(start - F.col("start_day"), F.lit(RING_DAYS))
        b = F.pmod(end - F.col("start_day"), F.lit(RING_DAYS))
        return (m != 2) & (a <= b) & (b < length)

    return (F.when(F.col("mode") == "any", months)
            .when(F.col("mode") == "interval", F.filter(months, whole))
            .otherwise(F.array().cast("array<int>")))


def _day_filter_and_distance(df: DataFrame) -> DataFrame:
    """Keep rollup days inside each request's day set and add the anchor ``distance``."""
    ring = ring_day(F.col("month"), F.col("day"))
    length = F.greatest(F.pmod(F.col("end_day") - F.col("start_day"), F.lit(RING_DAYS)), F.lit(1))
    distance = ring_distance(ring, F.col("anchor"))
    inside = ((F.col("mode") == "any")
              | ((F.col("mode") == "around") & (distance <= WINDOW_RADIUS))
              | ((F.col("mode") == "interval") & (F.pmod(ring - F.col("start_day"), F.lit(RING_DAYS)) < length)))
    return df.where(inside).withColumn("distance", F.when(F.col("mode") == "around", distance))


def _request_keys(resolved_ok: DataFrame) -> DataFrame:
    """One row per request, covered month and code combination, with the roll-up key."""
    return _code_keys(resolved_ok.withColumn("month", F.explode(_covered_months(resolved_ok))))


def _code_keys(requests: DataFrame, free: str | None = None) -> DataFrame:
    """One row per request and code combination, with the roll-up key. The codes of the role ``free`` are
    left out, and sums are kept apart by them."""
    bits = {"origin": 4, "destination": 2, "airline": 1}
    mask = F.lit(0)
    for role, array in ROLE_ARRAYS.items():
        if role != free:
            mask = mask + F.when(F.size(F.col(array)) == 0, bits[role]).otherwise(0)
    rows = requests.withColumn("open_mask", mask)
    for role, array in ROLE_ARRAYS.items():
        if role != free:
            codes = F.when(F.size(F.col(array)) == 0, F.array(F.lit(""))).otherwise(F.col(array))
            rows = rows.withColumn(ROLE_COLUMNS[role], F.explode(codes))
    return rows.drop(*ROLE_ARRAYS.values(), "status")


def problem_id() -> F.Column:
    """Identity of a trip question: 16 bytes of a digest of its code sets and its day set."""
    digest = F.sha2(F.to_json(F.struct("origin_codes", "destination_codes", "airline_codes", "mode", "anchor",
                                       "start_day", "end_day")), 256)
    return F.unhex(F.substring(digest, 1, 32))


def only_asked(sums: DataFrame, asked: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``sums`` whose ``keys`` occur in ``asked``, and a few others.

    Each asked key sets one bit of a fixed number of them (a Bloom filter), so what is sent to all tasks
    stays small however many requests there are. The join with the requests drops the others.
    """
    key = F.xxhash64(*keys)
    places = {"word": F.pmod(key, F.lit(ASKED_WORDS)), "bit": F.expr("shiftleft(1L, cast(place as int))")}
    placed = lambda rows: rows.withColumn("place", F.shiftrightunsigned(key, 58)).withColumns(places).drop("place")
    bits = placed(asked).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    return (placed(sums).join(F.broadcast(bits), "word").where(F.col("bits").bitwiseAND(F.col("bit")) != 0)
            .select(*sums.columns))


def monthly_sums(flights: DataFrame, options: ScoreOptions = ScoreOptions(), asked: DataFrame | None = None) -> DataFrame:
    """The score terms of flights over every combination of open fields, as in ``rollups``, with the days
    of each month in one row: their sums in ``days``, those of the month in n, a and b. With ``asked``,
    a table of code columns and ``open_mask``, sums for which nobody asks may be left out.

    A flight moves once for all sums that name its origin: they are made where the origin's flights of a
    month come together. Sums over all origins have few keys, so most of their adding precedes the shuffle.
    """
    a, b = _flight_terms(options)
    codes = list(ROLE_COLUMNS.values())
    flown = flights.where(F.col("month").isNotNull() & F.col("day").isNotNull()).select(
        *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in codes), "month", "day",
        F.lit(1).cast("long").alias("n"), a.alias("a"), b.alias("b"))

    def summed(rows: DataFrame, origin_bit: int) -> DataFrame:
        opened = F.array(*(F.struct((F.lit("") if mask & 2 else F.col(codes[1])).alias(codes[1]),
                                    (F.lit("") if mask & 1 else F.col(codes[2])).alias(codes[2]),
                                    F.lit(mask | origin_bit).alias("open_mask")) for mask in range(4)))
        keys = [*codes, "open_mask", "month"]
        named = rows.select(codes[0], "month", "day", "n", "a", "b", F.inline(opened))
        if asked is not None:
            named = only_asked(named, asked, SUM_KEYS)
        days = named.groupBy(*keys, "day").agg(*(F.sum(c).alias(c) for c in "nab"))
        return days.groupBy(*keys).agg(F.collect_list(F.struct("day", "n", "a", "b")).alias("days"),
                                       *(F.sum(c).alias(c) for c in "nab"))

    # A fixed number keeps the parts small: each flight counts in four sums there.
    parts = int(flights.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return summed(flown.repartition(parts, codes[0], "month"), 0).unionByName(
        summed(flown.withColumn(codes[0], F.lit("")), 4))


class ScoreSums:
    """The score terms of a flight history, rolled up by month. They are written once, so that any number
    of answers and micro-batches share them. With ``single_use`` nothing is written: each call of
    ``asked_months`` adds up just what its requests need.

    The days of a month are arrays of numbers in order of the day, which take far less room than structs
    where they move: ``day``, ``n_flights``, ``plain_total`` (the hundredths sum without a distance) and
    ``slope`` (the term a, which grows with the distance).
    """

    def __init__(self, flights: DataFrame, options: ScoreOptions = ScoreOptions(), single_use: bool = False):
        self.flights, self.options = flights, options
        self.months = None if single_use else materialize(self._by_month(), "monthly_terms")

    def _by_month(self, asked: DataFrame | None = None) -> DataFrame:
        months = monthly_sums(self.flights, self.options, asked).withColumn(
            "days", F.explode(F.array(F.array_sort("days"))))
        return months.select(
            *ROLE_COLUMNS.values(), "open_mask", "month", "n", "a", "b", F.col("days.day").alias("day"),
            F.col("days.n").alias("n_flights"), F.col("days.a").alias("slope"),
            F.transform("days", lambda d: day_total(F.lit(0), d)).alias("plain_total"))

    def asked_months(self, asked: DataFrame) -> DataFrame:
        """The sums by month for the code columns and ``open_mask`` of ``asked``, and a few others."""
        return self._by_month(asked) if self.months is None else only_asked(self.months, asked, SUM_KEYS)


class BatchInputs:
    """Resolved requests, written once, and the sums of the flights that answer them."""

    def __init__(self, resolved: DataFrame, sums: ScoreSums):
        self.resolved = resolved
        self.sums = sums

    @classmethod
    def build(cls, trip_requests: DataFrame, airports_u: DataFrame, airlines_u: DataFrame,
              sums: ScoreSums) -> "BatchInputs":
        resolved = resolve_requests(trip_requests, airports_u, airlines_u).withColumn("problem_id", problem_id())
        return cls(materialize(resolved, "resolved_requests"), sums)

    def ok(self) -> DataFrame:
        """One row per distinct ok problem, keyed by ``problem_id`` in the ``request_id`` column.

        Requests asking the same question (same code sets and day set) share one answer, so
        popular trips are solved once however often they are asked.
        """
        return (self.resolved.where(F.col("status") == "ok").dropDuplicates(["problem_id"])
                .drop("request_id").withColumnRenamed("problem_id", "request_id"))

    def ok_requests(self) -> DataFrame:
        """request_id and problem_id of every distinct ok request."""
        return self.resolved.where(F.col("status") == "ok").select("request_id", "problem_id")


def covered_day_sums(ok: DataFrame, rolled: DataFrame) -> DataFrame:
    """The roll-up rows (``rollups``) on the codes and days of each ok request, with ``distance`` from
    its anchor."""
    keys = [*ROLE_COLUMNS.values(), "month", "open_mask"]
    return _day_filter_and_distance(_request_keys(ok).join(rolled, keys))


def covered_days_by_month(ok: DataFrame, sums: ScoreSums) -> DataFrame:
    """Per ok request, code combination and covered month the arrays ``day``, ``total``, ``plain_total``
    and ``n_flights``, an entry for each day with flights. Other columns of ``ok`` stay."""
    around, month = F.col("mode") == "around", F.col("month")
    asked = ok.withColumns({
        "covered_months": _covered_months(ok), "whole_months": _whole_months(ok),
        "first": F.when(around, F.col("anchor") - WINDOW_RADIUS).otherwise(F.col("start_day")),
        "span": F.when(around, F.lit(2 * WINDOW_RADIUS + 1)).otherwise(
            F.greatest(F.pmod(F.col("end_day") - F.col("start_day"), F.lit(RING_DAYS)), F.lit(1)))})
    months = sums.asked_months(_code_keys(ok).select(*SUM_KEYS)).drop("n", "a", "b")
    joined = _code_keys(asked).join(months, SUM_KEYS).where(
        F.array_contains("covered_months", month))

    # An interval leaves out impossible dates, even in months that it covers entirely.
    possible = (F.array_min("day") >= 1) & (F.array_max("day") <= days_in_month(month))
    whole = (F.col("mode") == "any") | (F.array_contains("whole_months", month) & possible)
    ring = lambda d: F.col("before") + d["day"]
    inside = lambda d: (d["day"].between(1, days_in_month(month))
                        & (F.pmod(ring(d) - F.col("first"), F.lit(RING_DAYS)) < F.col("span")))
    some = F.filter(F.arrays_zip("day", "n_flights", "plain_total", "slope"), inside)
    carried = [c for c in ok.columns if c not in (*ROLE_ARRAYS.values(), "status")]
    # Unfolding an array of one cuts a month once, not again for each measure. Whole months stay as they are.
    cut = joined.withColumns({"before": days_before_month(month), "whole": whole}).select(
        *carried, "month", "before", "whole", "day", "n_flights", "plain_total",
        F.explode(F.array(F.when(~F.col("whole"), some))).alias("some")).where(F.col("whole") | (F.size("some") > 0))
    far = F.transform("some", lambda d: d["plain_total"] + d["slope"] * ring_distance(ring(d), F.col("anchor"))
                      * DISTANCE_SLOPE_HUNDREDTHS)
    kept = {c: F.when(F.col("whole"), F.col(c)).otherwise(F.col(f"some.{c}")) for c in ("day", "plain_total", "n_flights")}
    return cut.select(*carried, "month", kept["day"].alias("day"),
                      F.when(around, far).otherwise(kept["plain_total"]).alias("total"),
                      kept["plain_total"].alias("plain_total"), kept["n_flights"].alias("n_flights"))


def one_row_per_day(months: DataFrame, *measures: str) -> DataFrame:
    """Unfold the arrays of ``covered_days_by_month``. All rows of a request are brought together before,
    so that grouping and ranking its days move no row again."""
    arrays = ["day", *measures]
    others = [c for c in months.columns if c not in ("day", "total", "plain_total", "n_flights")]
    return (months.select(*others, *arrays).repartition("request_id")
            .select(*others, F.inline(F.arrays_zip(*arrays))))


def day_totals(inputs: BatchInputs) -> DataFrame:
    """Per distinct ok problem (its id in ``request_id``) and day: the hundredths sum that ranks
    the day and the number of flights."""
    days = one_row_per_day(covered_days_by_month(inputs.ok(), inputs.sums).select(
        "request_id", "month", "day", "total", "n_flights"), "total", "n_flights")
    return days.groupBy("request_id", "month", "day").agg(
        F.sum("total").alias("total"), F.sum("n_flights").alias("n_flights"))


def _yearly(months: DataFrame) -> DataFrame:
    """Monthly sums with all months of a key in one row, and the days by their place on the ring."""
    placed = F.transform(F.arrays_zip("day", "n_flights", "slope", "plain_total"), lambda d: F.struct(
        ring_day(F.col("month"), d["day"]).alias("ring"), d["n_flights"].alias("n"), d["slope"].alias("a"),
        (d["plain_total"] - d["slope"] * 100).alias("b")))
    return months.groupBy(*ROLE_COLUMNS.values(), "open_mask").agg(
        F.collect_list(F.struct("month", "n", "a", "b", placed.alias("days"))).alias("months"))


def _kept_sums() -> F.Column:
    """The hundredths sum and number of flights that a request keeps of the ``months`` joined to it."""
    def plus(so_far, total, n):
        return F.struct((so_far["total"] + total).alias("total"), (so_far["n"] + n).alias("n"))

    def add_day(so_far, day):
        inside = F.pmod(day["ring"] - F.col("first"), F.lit(RING_DAYS)) < F.col("span")
        distance = F.when(F.col("anchor").isNotNull(), ring_distance(day["ring"], F.col("anchor")))
        return F.when(inside, plus(so_far, day_total(distance, day), day["n"])).otherwise(so_far)

    def add_month(so_far, month):
        # Sums of a month that is covered entirely are there already.
        return (F.when(F.array_contains("whole_months", month["month"]), plus(so_far, day_total(F.lit(0), month), month["n"]))
                .when(F.array_contains("covered_months", month["month"]), F.aggregate(month["days"], so_far, add_day))
                .otherwise(so_far))

    zero = F.lit(0).cast("long")
    return F.aggregate("months", F.struct(zero.alias("total"), zero.alias("n")), add_month)


def _group_totals(inputs: BatchInputs, group: str) -> DataFrame:
    """Per distinct ok problem and airline or destination: the hundredths sum and number of its kept flights.

    A request meets a year's sums of each airline or destination once, and all its rows then go to one
    place, where they are added up and ranked."""
    array, column = ROLE_ARRAYS[group], ROLE_COLUMNS[group]
    others = [c for c in ROLE_COLUMNS.values() if c != column]
    named = inputs.sums.months.where(F.col("open_mask").bitwiseAND({"destination": 2, "airline": 1}[group]) == 0)
    around = F.col("mode") == "around"
    ok = inputs.ok()
    asked = ok.withColumns({
        "covered_months": _covered_months(ok), "whole_months": _whole_months(ok),
        "first": F.when(around, F.col("anchor") - WINDOW_RADIUS).otherwise(F.col("start_day")),
        "span": F.when(around, F.lit(2 * WINDOW_RADIUS + 1)).otherwise(
            F.greatest(F.pmod(F.col("end_day") - F.col("start_day"), F.lit(RING_DAYS)), F.lit(1)))})

    def met(requests: DataFrame, keys: list[str]) -> DataFrame:
        # Sums that stand together by these keys need not move again to be gathered by year and joined.
        return requests.join(_yearly(only_asked(named, requests.select(*keys), keys).repartition(*keys)), keys)

    bound = met(_code_keys(asked.where(F.size(array) > 0)), SUM_KEYS)
    free = met(_code_keys(asked.where(F.size(array) == 0), group), [*others, "open_mask"])
    # Unfolding an array of one computes its sums once, not again in the filter on them.
    sums = [rows.select("request_id", column, F.inline(F.array(_kept_sums()))) for rows in (bound, free)]
    return (sums[0].unionByName(sums[1]).where("n > 0")
            .repartition("request_id").groupBy("request_id", column)
            .agg(F.sum("total").alias("total"), F.sum("n").alias("n_flights")))


def _answer_table(resolved: DataFrame, best: DataFrame, key_cols: list[str]) -> DataFrame:
    """Every distinct request with its status and answer rows; failures get one null row.

    ``best`` is keyed by problem id (in its ``request_id`` column); only ok requests look it up.
    """
    answered = best.select(F.col("request_id").alias("problem_id"), *key_cols, "n_flights", "mean_score")
    requests = resolved.select("request_id", "status",
                               F.when(F.col("status") == "ok", F.col("problem_id")).alias("problem_id"))
    status = F.when((F.col("status") == "ok") & F.col("n_flights").isNull(), "no_flights").otherwise(F.col("status"))
    return (requests.join(answered, "problem_id", "left")
            .select("request_id", status.alias("status"), *key_cols, "n_flights", "mean_score"))


def answers_from_totals(inputs: BatchInputs, totals: DataFrame, key_cols: list[str]) -> DataFrame:
    """Answer every distinct request by the lowest mean of its problem's ``totals``."""
    return _answer_table(inputs.resolved, with_mean_score(lowest_mean(totals, ["request_id"])), key_cols)


def batch_answers(inputs: BatchInputs, group: str | None = None) -> DataFrame:
    """Answer every distinct request: best days (``group=None``), airlines or destinations."""
    totals = day_totals(inputs) if group is None else _group_totals(inputs, group)
    key_cols = ["month", "day"] if group is None else [ROLE_COLUMNS[group]]
    return answers_from_totals(inputs, totals, key_cols)


def top_days_per_request(inputs: BatchInputs, top: int = 3) -> DataFrame:
    """For every ok request with kept flights, its days ranked by mean score, rank <= ``top``."""
    ranked = rank_by_mean(day_totals(inputs), ["request_id"])
    best = with_mean_score(ranked.where(F.col("rank") <= top)).withColumnRenamed("request_id", "problem_id")
    return inputs.ok_requests().join(best, "problem_id").select(
        "request_id", "rank", "month", "day", "n_flights", "mean_score")


def request_flight_counts(inputs: BatchInputs) -> DataFrame:
    """Kept-flight count of every ok request (possibly 0)."""
    kept = F.aggregate("n_flights", F.lit(0).cast("long"), lambda s, n: s + n)
    counts = (covered_days_by_month(inputs.ok(), inputs.sums).groupBy(F.col("request_id").alias("problem_id"))
              .agg(F.sum(kept).alias("n")))
    return (inputs.ok_requests().join(counts, "problem_id", "left")
            .select("request_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_flights"))
            .withColumn("has_flights", F.col("n_flights") > 0))
