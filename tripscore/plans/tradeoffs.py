"""The days worth considering for a trip: no other day is better in every respect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscore.functions.calendar import ring_day, ring_distance
from tripscore.functions.scoring import WINDOW_RADIUS, mean_score
from tripscore.operators.ranking import rank_by_mean
from tripscore.plans.recommend import BatchInputs, ScoreSums, covered_days_by_month, one_row_per_day


def undominated(rows: DataFrame, group: str, measures: tuple[str, str, str], levels: int) -> DataFrame:
    """The rows that no other row of their ``group`` beats: none is at least as low on all three
    whole-number measures and lower on one.

    The first measure lies between 0 and ``levels`` - 1; the others below 2**24. For each of its
    levels one running minimum, in order of the second measure, holds the least row up to that level.
    A row is beaten exactly if that isn't itself. So a group is sorted once and its rows never meet in pairs.
    """
    level, second, third = map(F.col, measures)
    key = (third.cast("long") * (1 << 24) + second) * levels + level
    so_far = Window.partitionBy(group).orderBy(second)
    least = F.array(*[F.min(F.when(level <= at, key)).over(so_far) for at in range(levels)])
    return rows.withColumn("_least", F.get(least, level)).where(F.col("_least") == key).drop("_least")


def tradeoff_days_per_request(inputs: BatchInputs, not_flown: ScoreSums) -> DataFrame:
    """For each ok request the days that no other of its days beats on nearness to the asked date,
    mean score of the flights that flew, and share of cancelled flights; equal days all stay.

    ``inputs`` hold the sums of the flights that weren't cancelled, ``not_flown`` those of all others, so
    that no flight is summed twice. Days on which none flew don't compete. In searches without an anchor
    date all days count as equally near.
    """
    of_flown, of_others = (covered_days_by_month(inputs.ok(), sums).select(
        "request_id", "anchor", "month", F.lit(flew).alias("flew"), "day", "plain_total", "n_flights")
        for sums, flew in ((inputs.sums, True), (not_flown, False)))
    days = one_row_per_day(of_flown.unionByName(of_others), "plain_total", "n_flights")
    joined = (days.groupBy("request_id", "anchor", "month", "day").agg(
                  F.sum(F.when(F.col("flew"), F.col("plain_total"))).alias("total"),
                  F.sum(F.when(F.col("flew"), F.col("n_flights"))).alias("n_flown"),
                  F.sum("n_flights").alias("n_flights"))
              .where("n_flown > 0")
              .withColumn("n_cancelled", F.col("n_flights") - F.col("n_flown"))
              .withColumn("distance", ring_distance(ring_day(F.col("month"), F.col("day")), F.col("anchor")).cast("int"))
              .withColumn("level", F.coalesce("distance", F.lit(0))))
    ranked = rank_by_mean(joined, ["request_id"], "total", "n_flown", "score_rank")
    ranked = rank_by_mean(ranked, ["request_id"], "n_cancelled", "n_flights", "share_rank")
    best = undominated(ranked, "request_id", ("level", "score_rank", "share_rank"), WINDOW_RADIUS + 1).select(
        F.col("request_id").alias("problem_id"), "month", "day", "distance",
        mean_score("total", "n_flown").alias("mean_score"),
        (F.col("n_cancelled") / F.col("n_flights")).alias("cancelled_share"), "n_flights")
    return inputs.ok_requests().join(best, "problem_id").drop("problem_id")
