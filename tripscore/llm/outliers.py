"""Quality rules on text statistics, with robust multivariate outliers.

Fixed rules reject texts that are very short or mostly repeat themselves. The others are judged
by how far their statistics lie from those usual for their language and source. Usual means the
minimum covariance determinant: mean and covariance of the most central half of the documents, which
a minority of odd ones can't shift.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .texts import WORD, saved, slices, type_of

_WORDS = re.compile(WORD)
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: The transformed statistics, and the least standard deviation that each is given. A statistic
#: that is constant among the central documents would otherwise reject any other value.
FEATURES = {"word_length": 0.08, "symbols": 0.04, "dup_lines": 0.2, "repeats": 0.05}
#: Chi-square with four degrees of freedom: a share of 1e-7 of normal data lies beyond.
CUT = 38.2
#: Variance of a normal distribution in four dimensions over that of its central half.
WHOLE = 2.109


def repeated_words(words: list[str], width: int = 5) -> int:
    """How many words lie in some window of ``width`` words that occurs twice or more."""
    count = len(words) - width + 1
    if count < 2:
        return 0
    index: dict[str, int] = {}
    codes = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
    if len(index) == len(words):
        return 0
    windows, span = codes[:count], len(index)
    for k in range(1, width):
        if span > (1 << 62) // len(index):  # number the windows so far anew
            windows = np.unique(windows, return_inverse=True)[1]
            span = int(windows.max()) + 1
        windows, span = windows * len(index) + codes[k:k + count], span * len(index)
    _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    repeated = np.flatnonzero(counts[inverse] > 1)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + width, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    """``STATISTICS`` of one text; all 0 for a null text."""
    words = _WORDS.findall(text or "")
    if not words:
        return (0, 0, 0, 0, 0)
    lines = [line for line in text.split("\n") if line and _WORDS.search(line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), repeated_words(words))


def measure(documents: DataFrame) -> DataFrame:
    """doc_id, lang, source and the statistics of every whole text of ``documents``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = np.array([text_statistics(t) for t in batch.column(3).to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *map(pa.array, rows.reshape(-1, 5).T)],
                                             ["doc_id", "lang", "source", *STATISTICS])

    kept = documents.select("doc_id", "lang", "source", "text")
    schema = ", ".join([*(f"{c} {type_of(kept, c)}" for c in kept.columns[:3]), *(f"{c} long" for c in STATISTICS)])
    return kept.mapInArrow(count, schema)


def _estimate(rows: pd.DataFrame, weight: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of the nearest half of a group, from sums by distance. What is usual
    in the wider group takes part like ``weight`` more documents at their mean distance."""
    k = len(FEATURES)
    given = rows.iloc[0]
    if given["usual_mean"] is None:  # no group is wider
        given, weight = {**given, "usual_mean": given["mean"], "usual_cov": np.zeros(k * k)}, 0
    mean, cov = np.array(given["usual_mean"]), np.array(given["usual_cov"]).reshape(k, k)
    off, inverse = mean - given["mean"], np.array(given["inverse"]).reshape(k, k)
    ring = 16 * np.log2(1e-3 + off @ inverse @ off + np.trace(inverse @ cov))
    order = np.argsort([*rows["ring"], ring], kind="stable")
    n = np.array([*rows["n"], weight], float)[order].cumsum()
    sums = np.array([*rows["sums"], weight * mean])[order]
    squares = np.array([*rows["squares"], weight * (cov + np.outer(mean, mean)).ravel()])[order]
    last = int(np.searchsorted(n, n[-1] / 2))
    mean = sums[:last + 1].sum(0) / n[last]
    return mean, (squares[:last + 1].sum(0) / n[last]).reshape(k, k) - np.outer(mean, mean)


def with_estimates(rows: DataFrame, estimates: DataFrame, key: str, how: str = "inner",
                   most: int = 100_000) -> DataFrame:
    """Join rows with their groups' estimates. Up to ``most`` estimates (about 25 MB) go to the
    rows, so that a large group stays spread over all tasks."""
    return rows.join(F.broadcast(estimates) if estimates.count() <= most else estimates, key, how)


def robust_estimates(features: DataFrame, weight: int = 100, steps: int = 6) -> DataFrame:
    """group, mean and inverse (of the covariance, by rows) of each group in ``features`` (group,
    wider, x).

    Starts once from the medians and once from the plain means, and concentrates: each step takes
    the documents nearest to the present estimate and estimates anew from them, which never raises
    the determinant. The start that ends with the smaller determinant counts. Distances fall into
    fine rings, and a group's sums for each ring are all that leaves a task, so groups may have
    any size. The present estimate of the ``wider`` group (null for none) takes part in each step
    like ``weight`` documents: much in small groups, hardly in large ones.
    """
    k = len(FEATURES)
    floors = np.diag(np.array([*FEATURES.values()]) ** 2)

    def refine(rows: pd.DataFrame) -> pd.DataFrame:
        mean, cov = _estimate(rows, weight)
        whole = cov * WHOLE + floors
        return pd.DataFrame({**{c: rows[c].iloc[:1] for c in ("group", "wider", "start")}, "mean": [mean],
                             "cov": [cov.ravel()], "inverse": [np.linalg.inv(whole).ravel()],
                             "determinant": [np.linalg.det(whole)]})

    def start(number: int, middle, variance) -> Column:
        """The middle and variance of every statistic, without covariances."""
        diagonal = lambda value: F.array(*(F.lit(0.0) if i % (k + 1) else value(i // k) for i in range(k * k)))
        return F.struct(F.lit(number).alias("start"), F.array(*(middle(x[i]) for i in range(k))).alias("mean"),
                        diagonal(variance).alias("cov"), diagonal(lambda i: 1 / variance(i)).alias("inverse"))

    x = F.col("x")
    least = [float(v) for v in np.diag(floors)]
    starts = F.array(start(0, lambda c: F.percentile_approx(c, 0.5), lambda i: F.lit(9 * least[i])),
                     start(1, F.avg, lambda i: F.var_pop(x[i]) + least[i]))
    estimates = saved(features.groupBy("group", "wider").agg(starts.alias("starts")).select(
        "group", "wider", F.inline("starts")))
    ring = F.floor(16 * F.log2(1e-3 + distance(x, F.col("mean"), F.col("inverse"))))
    sums = F.array(*(F.sum(x[i]) for i in range(k)))
    squares = F.array(*(F.sum(x[i] * x[j]) for i in range(k) for j in range(k)))
    for _ in range(steps):
        rings = (with_estimates(features.select("group", "x"), estimates.select("group", "start", "mean", "inverse"), "group")
                 .withColumn("ring", ring).groupBy("group", "start", "ring")
                 .agg(F.count("*").alias("n"), sums.alias("sums"), squares.alias("squares")))
        usual = estimates.select(F.col("group").alias("wider"), "start", F.col("mean").alias("usual_mean"),
                                 F.col("cov").alias("usual_cov"))
        present = estimates.select("group", "wider", "start", "mean", "inverse").join(usual, ["wider", "start"], "left")
        estimates = saved(rings.join(present, ["group", "start"]).groupBy("group", "start").applyInPandas(
            refine, "group string, wider string, start int, mean array<double>, cov array<double>, "
                    "inverse array<double>, determinant double"))
    best = F.min_by(F.struct("mean", "inverse"), F.struct("determinant", "start"))
    return estimates.groupBy("group").agg(best.alias("best")).select("group", "best.*")


def distance(x, mean, inverse):
    """The squared Mahalanobis distance as a column expression."""
    k = len(FEATURES)
    off = [x[i] - mean[i] for i in range(k)]
    return sum(off[i] * off[j] * inverse[i * k + j] for i in range(k) for j in range(k))


def judge_quality(documents: DataFrame, weight: int = 100) -> DataFrame:
    """The statistics of each of ``documents`` (doc_id, text, lang, source) and two verdicts.

    base_failed: fewer than 10 words, or over a fifth of the words in repeated 5-word windows.
    kept: not base_failed, and within ``CUT`` of what is usual for its language and source. What is
    usual for the language counts there like ``weight`` documents, and what is usual for the whole
    corpus does in the language, so that few documents are judged mostly by others. Null languages and sources are values like any other.
    Null texts fail.
    """
    words = F.greatest("n_words", F.lit(1))
    name = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit("-"))
    measured = saved(
        measure(documents)
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
        .withColumn("x", F.array(F.log(F.greatest(F.col("word_chars") / words, F.lit(1.0))),
                                 F.log1p(F.col("n_symbols") / words), F.log1p(F.col("n_dup_lines")) / 3,
                                 F.col("n_repeat_words") / words))
        .withColumns({"pooled": name("lang"), "own": F.concat(F.lit("/"), name("lang"), F.lit("\n"), name("source"))}))
    level = lambda group, wider: F.struct(group.alias("group"), wider.alias("wider"))
    levels = F.array(level(F.col("own"), F.col("pooled")), level(F.col("pooled"), F.lit("")),
                     level(F.lit(""), F.lit(None).cast("string")))
    features = saved(measured.where(~F.col("base_failed")).select("x", F.inline(levels)))
    usual = robust_estimates(features, weight).withColumnRenamed("group", "own")
    far = F.coalesce(distance(F.col("x"), F.col("mean"), F.col("inverse")) > CUT, F.lit(False))
    return (with_estimates(measured, usual, "own", "left")
            .select("doc_id", *STATISTICS, "base_failed", (~F.col("base_failed") & ~far).alias("kept")))
