"""Comparing airlines as if all flew the same flights."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscore.functions.scoring import score_hundredths
from tripscore.session import materialize

FACTORS = ["airline", "origin_airport", "destination_airport", "month", "hour"]


def shared_effects(totals: np.ndarray, counts: np.ndarray, pairs: tuple[np.ndarray, np.ndarray, np.ndarray],
                   flights: int, tolerance: float = 1e-13) -> tuple[float, np.ndarray]:
    """The constant and the effect of each value that explain the scores best.

    ``counts`` and ``totals`` are the flights and summed scores of each value, ``pairs`` two values
    and the flights that have both. The best effects solve linear equations in these numbers, one for
    each value; conjugate gradients solve them without a table of all pairs.
    """
    first, second, both = pairs
    right = np.append(totals, totals.sum() / len(FACTORS))  # every flight has one value of each factor
    diagonal = np.append(counts + 1.0, flights)

    def equations(x: np.ndarray) -> np.ndarray:
        out = diagonal * x
        out[:-1] += (np.bincount(first, both * x[second], len(counts)) + np.bincount(second, both * x[first], len(counts))
                     + counts * x[-1])
        out[-1] += counts @ x[:-1]
        return out

    x = np.zeros(len(right))
    rest = right.copy()
    step = ahead = rest / diagonal
    size = rest @ ahead
    aim = tolerance ** 2 * size
    for _ in range(20 * len(right)):
        if size <= aim:
            break
        moved = equations(step)
        length = size / (step @ moved)
        x, rest = x + length * step, rest - length * moved
        ahead = rest / diagonal
        size, last = rest @ ahead, size
        step = ahead + size / last * step
    return float(x[-1]), x[:-1]


def fair_airline_ranking(flights: DataFrame) -> DataFrame:
    """Each airline's flights, plain mean score, and ``adjusted_score``: the mean that all flights
    would have with this airline.

    A score is explained as a constant plus an effect each of airline, origin, destination, month and
    hour of departure, with the least squared errors plus squared effects. Flights are reduced to
    counts of values and of pairs of values; only these, as many as there are routes, reach the
    driver. Rows without a month are left out.
    """
    spark = flights.sparkSession
    cells = materialize(
        flights.where(F.col("month").isNotNull()).withColumn("hour", F.floor(F.col("scheduled_departure") / 100))
        .groupBy(*FACTORS).agg(F.count(F.lit(1)).alias("n"), F.sum(score_hundredths()).alias("total")), "score_cells")
    value = {f: F.concat(F.lit(f"{f}="), F.coalesce(F.col(f).cast("string"), F.lit("?"))) for f in FACTORS}
    values = (cells.select("n", "total", F.explode(F.array(*value.values())).alias("value"))
              .groupBy("value").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("value").collect())
    if not values:
        return spark.createDataFrame([], "airline string, n_flights long, mean_score double, adjusted_score double")
    both = F.array(*[F.struct(value[a].alias("a"), value[b].alias("b")) for a, b in combinations(FACTORS, 2)])
    pairs = (cells.select("n", F.explode(both).alias("pair")).groupBy("pair.a", "pair.b")
             .agg(F.sum("n").alias("n")).orderBy("a", "b").collect())
    place = {row["value"]: i for i, row in enumerate(values)}
    counts = np.array([float(row["n"]) for row in values])
    scores = np.array([row["total"] / 100 for row in values])
    constant, effects = shared_effects(scores, counts, (
        np.array([place[p["a"]] for p in pairs]), np.array([place[p["b"]] for p in pairs]),
        np.array([float(p["n"]) for p in pairs])), sum(row["n"] for row in values) // len(FACTORS))
    mine = np.array([row["value"].startswith("airline=") for row in values])
    others = constant + float((counts * effects)[~mine].sum()) / float(counts[mine].sum())
    return spark.createDataFrame(
        [(row["value"].partition("=")[2], row["n"], row["total"] / (100 * row["n"]), others + float(effect))
         for row, effect, own in zip(values, effects, mine) if own],
        "airline string, n_flights long, mean_score double, adjusted_score double")
