"""Approximate answers with bounded memory: quantiles, distinct counts and heavy hitters.

* Quantiles use Spark's Greenwald-Khanna ``percentile_approx``: with accuracy ``A`` the returned
  value's rank is within ``n / A`` of the target rank.
* Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a relative standard
  deviation of 1%.
* Heavy hitters use Spark's frequent-items sketch ``approx_top_k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_quantiles(df: DataFrame, keys: list[str], value: str, quantiles: list[float],
                     accuracy: int = 1000) -> DataFrame:
    """Per group: exact ``n_flights`` and approximate quantiles ``p<100q>`` of ``value``."""
    approx = F.percentile_approx(F.col(value), quantiles, accuracy)
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_flights"), approx.alias("_q"))
    cols = [F.col("_q")[i].cast("int").alias(f"p{round(q * 100)}") for i, q in enumerate(quantiles)]
    return grouped.select(*keys, "n_flights", *cols)


def approx_distinct(df: DataFrame, keys: list[str], value: F.Column, name: str, rsd: float = 0.01) -> DataFrame:
    """Per group: HyperLogLog++ estimate of the number of distinct ``value``s."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias(name))


def heavy_hitters(df: DataFrame, key_cols: list[str], min_share: float, tracked: int = 10_000) -> DataFrame:
    """Keys occurring in at least ``min_share`` of all rows, found in one pass.

    Returns ``key_cols`` and ``n_rows``, the estimated frequency. A key is returned when that
    reaches three quarters of ``min_share``. The sketch keeps ``tracked`` keys and errs by less
    than 4 / ``tracked`` of all rows, so every key at ``min_share`` is returned, and none below
    half of it.
    """
    if 4 / tracked > min_share / 4:
        raise ValueError("too few tracked keys for this share")
    # Keys travel as JSON arrays, so null parts survive the round trip.
    key = F.to_json(F.array(*[F.col(c).cast("string") for c in key_cols])).alias("key")
    most = int(2 / min_share)
    found = df.select(key).agg(F.expr(f"approx_top_k(key, {most}, {tracked})").alias("top"),
                               F.count(F.lit(1)).alias("n"))
    parts = F.from_json(F.col("item"), "array<string>")
    return (found.select("n", F.inline("top")).where(F.col("count") >= 0.75 * min_share * F.col("n"))
            .select(*[parts[i].alias(c) for i, c in enumerate(key_cols)], F.col("count").alias("n_rows")))
