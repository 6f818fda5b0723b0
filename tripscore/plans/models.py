"""Risk models and forecasts trained with Spark MLlib and grouped aggregations.

Features come only from the schedule: month, day of week, departure hour, distance, airline and
origin airport. Categorical columns are indexed and one-hot encoded; unseen categories get their
own slot. Logistic regression trains on the years before the scored year, in a distributed pass
over the training rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscore.functions.calendar import is_calendar_date
from tripscore.functions.scoring import score_hundredths

# Destination is left out: with one slot per airport it adds noise faster than signal.
CATEGORICAL = ["airline", "origin_airport", "month_s", "dow_s", "hour_s"]
NUMERIC = ["distance_l"]
OUTPUT_COLUMNS = ["year", "month", "day", "airline", "flight_number", "origin_airport", "destination_airport",
                  "scheduled_departure"]


def schedule_features(flights: DataFrame) -> DataFrame:
    """Add the text-coded calendar features and a log distance used by the models."""
    return (flights
            .withColumn("month_s", F.coalesce(F.col("month").cast("string"), F.lit("?")))
            .withColumn("dow_s", F.col("day_of_week").cast("string"))
            .withColumn("hour_s", F.floor(F.col("scheduled_departure") / 100).cast("string"))
            .withColumn("distance_l", F.log1p(F.col("distance").cast("double"))))


def _pipeline(label: str, reg: float = 0.03) -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_i" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL],
                            outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol=label, regParam=reg, elasticNetParam=0.0,
                               maxIter=50, probabilityCol="prob")
    return Pipeline(stages=[indexer, encoder, assembler, model])


def _fit_and_score(train: DataFrame, score: DataFrame, label: str, out_col: str) -> DataFrame:
    """The chances of ``score``'s rows; none without a row to learn from."""
    if train.isEmpty():
        return score.limit(0).select(*OUTPUT_COLUMNS, F.lit(None).cast("double").alias(out_col))
    fitted = _pipeline(label).fit(schedule_features(train))
    scored = fitted.transform(schedule_features(score))
    return scored.select(*OUTPUT_COLUMNS, vector_to_array("prob")[1].alias(out_col))


def _years(rows: DataFrame, score_year: int | None) -> tuple[DataFrame, DataFrame]:
    """The rows of the years before ``score_year``, and its own; by default the latest year."""
    if score_year is None:
        score_year = rows.agg(F.max("year")).first()[0] or 0
    return rows.where(F.col("year") < score_year), rows.where(F.col("year") == score_year)


def delay_risk_model(flights: DataFrame, score_year: int | None = None) -> DataFrame:
    """Chance of leaving 15 or more minutes late, for every flown row of ``score_year`` (default:
    the latest), learned from all earlier years."""
    flown = flights.where((F.col("cancelled") == 0) & F.col("departure_delay").isNotNull())
    train, scored = _years(flown.withColumn("label", (F.col("departure_delay") >= 15).cast("double")), score_year)
    return _fit_and_score(train, scored, "label", "p_delay")


def cancellation_risk_model(flights: DataFrame, score_year: int | None = None) -> DataFrame:
    """Chance of cancellation, for every row of ``score_year`` (default: the latest), learned
    from all earlier years."""
    train, scored = _years(flights.withColumn("label", (F.col("cancelled") == 1).cast("double")), score_year)
    return _fit_and_score(train, scored, "label", "p_cancel")


def expected_day_score_forecast(flights: DataFrame, target_year: int | None = None,
                                prior_flights: float = 20.0) -> DataFrame:
    """Forecast of each route's mean score on each calendar day in ``target_year``.

    Per (route, month, day), the yearly mean scores are combined by least squares into a level
    and a yearly trend, computed from grouped sums. The trend is shrunk by n_years / (n_years + 2)
    and the day's level toward the route's overall mean by n_flights / (n_flights + prior_flights),
    so thin days lean on their route. A common year has no 29 February. ``target_year`` defaults to the year after the last one.
    """
    dated = flights.where(F.col("month").isNotNull() & F.col("day").isNotNull())
    if target_year is None:
        target_year = (dated.agg(F.max("year")).first()[0] or 0) + 1
    score = score_hundredths().cast("double") / 100.0
    route = ["origin_airport", "destination_airport"]
    yearly = dated.groupBy(*route, "month", "day", "year").agg(
        F.avg(score).alias("y"), F.count(F.lit(1)).alias("c"))
    route_mean = dated.groupBy(*route).agg(F.avg(score).alias("route_mean"))
    x = F.col("year").cast("double")
    fit = yearly.groupBy(*route, "month", "day").agg(
        F.count(F.lit(1)).alias("n_years"), F.sum("c").alias("n_flights"),
        F.avg(x).alias("mx"), F.avg("y").alias("my"),
        F.avg(x * F.col("y")).alias("mxy"), F.avg(x * x).alias("mxx"))
    var = F.col("mxx") - F.col("mx") * F.col("mx")
    slope = F.when(var > 1e-9, (F.col("mxy") - F.col("mx") * F.col("my")) / var).otherwise(F.lit(0.0))
    shrink_trend = F.col("n_years") / (F.col("n_years") + 2.0)
    level = F.col("my") + slope * shrink_trend * (F.lit(float(target_year)) - F.col("mx"))
    weight = F.col("n_flights") / (F.col("n_flights") + F.lit(prior_flights))
    real_days = is_calendar_date(F.lit(target_year), F.col("month"), F.col("day"))
    return (fit.where(real_days).join(route_mean, route)
            .select(*route, "month", "day", F.lit(target_year).alias("forecast_year"),
                    "n_years", "n_flights",
                    (weight * level + (1 - weight) * F.col("route_mean")).alias("expected_mean_score")))
