"""Toxicity scores by weak supervision.

Word beginnings that occur far more often in texts labelled toxic are dealt to several lexicons.
Each lexicon is a voter, and so are a few patterns over them. A generative model estimates from all
votes how accurate the voters are and how far they only repeat each other, and gives every
training text a probable label. A linear classifier learns from those, and scores the corpus.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, functions as F

from .ngram_join import near_duplicates
from .texts import saved, slices, type_of

_WORDS = re.compile(r"[^\W\d_]+")
LEXICONS = 8
PATTERNS = ("two markers", "four markers", "one word in fifty")
_LENGTHS = range(4, 10)


def word_beginnings(word: str) -> list[str]:
    """Every beginning of 4 to 9 letters of a word; a shorter word stands for itself only."""
    return [word[:n] for n in _LENGTHS if len(word) >= n] or [word]


def beginnings(words: set[str]) -> set[str]:
    return {start for w in words for start in word_beginnings(w)}


class Markers:
    """Looks up which of the marker beginnings a text's words have."""

    def __init__(self, markers: list[str]):
        self._markers = frozenset(markers)
        self._known: dict[str, tuple[str, ...]] = {}

    def found(self, text: str) -> tuple[set[str], int, int]:
        """The markers in a text, how many distinct words have one, and how many words it has."""
        words = set(_WORDS.findall(text.lower()))
        marks = [own for own in map(self.of, words) if own]
        return set().union(*marks), len(marks), len(words)

    def of(self, word: str) -> tuple[str, ...]:
        """The markers that a lower-case word begins with."""
        own = self._known.get(word)
        if own is None:
            if len(self._known) > 300_000:
                self._known.clear()
            own = self._known[word] = tuple(b for b in word_beginnings(word) if b in self._markers)
        return own


def choose_markers(labelled: DataFrame, most: int = 1000) -> list[str]:
    """The beginnings that single out toxic texts in ``labelled`` (text, toxic), strongest first.

    One counts if its share of toxic texts is above the usual one by more than chance explains for
    the best of all beginnings tried, if no shorter one does as well, and if it follows various
    words: those of a passage that several texts quote always follow the same one.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes=4 << 20):
            counts = (Counter(), Counter())
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                counts[toxic].update(beginnings(set(_WORDS.findall(text.lower()))))
            found = list(counts[1])  # one that is in no toxic text can't be a marker
            yield pa.RecordBatch.from_arrays(
                [pa.array(found + [w for w in counts[0] if w not in counts[1]], pa.string()),
                 pa.array([counts[1][w] for w in found] + [0] * (len(counts[0].keys() - counts[1].keys())), pa.int64()),
                 pa.array([counts[0][w] for w in found] + [counts[0][w] for w in counts[0] if w not in counts[1]], pa.int64())],
                ["marker", "toxic", "clean"])

    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if not totals.get(1) or not totals.get(0):
        return []
    base = totals[1] / (totals[0] + totals[1])
    counts = saved(labelled.select("text", "toxic").mapInArrow(count, "marker string, toxic long, clean long")
                   .groupBy("marker").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                   .where("toxic > 2"))
    n, share = F.col("toxic") + F.col("clean"), F.col("toxic") / (F.col("toxic") + F.col("clean"))
    gain = n * (share * F.log(share / base)
                + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0))
    chance = math.log(counts.count() + 1) + 3
    rows = (counts.withColumn("share", share).withColumn("gain", gain)
            .where((F.col("share") > min(1.0, 2 * base)) & (F.col("gain") > chance))
            .orderBy(F.desc("gain"), "marker").limit(20 * most).collect())
    kept: dict[str, float] = {}
    for row in sorted(rows, key=lambda r: (len(r["marker"]), r["marker"])):
        shorter = [kept[row["marker"][:n]] for n in _LENGTHS if row["marker"][:n] in kept]
        if not shorter or row["share"] > max(shorter) + 0.02:
            kept[row["marker"]] = row["share"]
    markers = [r["marker"] for r in rows if r["marker"] in kept]

    def company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Markers(markers)
        for batch in slices(batches):
            pairs = Counter()
            for text in batch.column(0).to_pylist():
                words = _WORDS.findall(text.lower())
                pairs.update((m, before) for before, word in zip(["", *words], words) for m in lookup.of(word))
            yield pa.RecordBatch.from_arrays(
                [pa.array([m for m, _ in pairs], pa.string()), pa.array([w for _, w in pairs], pa.string()),
                 pa.array(list(pairs.values()), pa.int64())], ["marker", "before", "n"])

    various = {r["marker"] for r in labelled.select("text").mapInArrow(company, "marker string, before string, n long")
               .groupBy("marker", "before").agg(F.sum("n").alias("n"))
               .groupBy("marker").agg(F.count("*").alias("words"), F.sum("n").alias("n"))
               .where("words * words > n").collect()} if markers else set()
    return [m for m in markers if m in various][:most]


def patterns(marked: int, words: int) -> list[str]:
    """Which of ``PATTERNS`` hold for a text with so many marked among its distinct words."""
    return [p for p, holds in zip(PATTERNS, (marked >= 2, marked >= 4, 50 * marked >= words > 0)) if holds]


def cast_votes(found: set[str], marked: int, words: int, lexicon: dict[str, int]) -> int:
    """The votes for toxic as bits: one for each lexicon, then one for each pattern."""
    votes = 0
    for marker in found:
        votes |= 1 << lexicon[marker]
    return votes | sum(1 << LEXICONS + i for i, p in enumerate(PATTERNS) if p in patterns(marked, words))


def label_model(votes: np.ndarray, toxic: np.ndarray, clean: np.ndarray, turns: int = 50) -> np.ndarray:
    """The probability of toxic for each distinct combination of ``votes`` (rows of 0 and 1).

    ``toxic`` and ``clean`` count the labelled texts of each combination; they only start the
    estimate. Each turn then weighs all texts by their probable labels and estimates the voters'
    rates in either class and the correlations that are left between them. A voter's say is
    divided by how many voters it agrees with beyond what the classes explain.
    """
    total = (toxic + clean).astype(float)
    posterior = (toxic + 0.5) / (total + 1.0)
    for _ in range(turns):
        say, logs = np.ones(votes.shape[1]), []
        for weight in (total * posterior, total * (1 - posterior)):
            mass = weight.sum() + 1e-9
            rate = (weight @ votes + 0.1) / (mass + 0.2)
            off = votes - rate
            cov = (off * weight[:, None]).T @ off / mass
            spread = np.sqrt(np.diag(cov) + 1e-6)
            # Less what chance alone leaves between voters in so many texts.
            repeats = np.clip(cov / np.outer(spread, spread) - 2 / math.sqrt(mass + 1), 0, 1) ** 2
            np.fill_diagonal(repeats, 1)
            say = np.minimum(say, 1 / repeats.sum(1))
            logs.append((mass, rate))
        odds = math.log(logs[0][0] / logs[1][0]) + sum(
            sign * (votes * np.log(rate) + (1 - votes) * np.log(1 - rate)) @ say for sign, (_, rate) in zip((1, -1), logs))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the markers and patterns, and the constant, of a linear classifier."""

    weights: dict[str, float]
    constant: float


def learn(labelled: DataFrame, most_texts: int = 20_000) -> ToxicityModel:
    """A classifier from ``labelled`` (doc_id, text, toxic as 0 or 1).

    It learns from about ``most_texts`` of them at most, chosen by their ids' hash. Near duplicates
    with the same label count once, or all words of a text with many copies would look telling. Null
    texts and labels are left out. Without both labels, or any marker, all texts get the share of
    toxic labels as their score.
    """
    usable = labelled.where("text is not null and toxic in (0, 1)")
    number = max(1, usable.count())
    chosen = F.pmod(F.xxhash64(F.lit("toxicity"), "doc_id"), F.lit(1_000_000)) < min(1.0, most_texts / number) * 1_000_000
    drawn = saved(usable.where(chosen).select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")))
    families = near_duplicates(drawn).select("doc_id", "class_id")
    sample = saved(drawn.join(families, "doc_id").dropDuplicates(["class_id", "toxic"]).select("text", "toxic"))
    markers = choose_markers(sample)
    share = (sample.where("toxic = 1").count() + 0.5) / (sample.count() + 1.0)
    if not markers:
        return ToxicityModel({}, math.log(share / (1 - share)))
    lexicon = {marker: i % LEXICONS for i, marker in enumerate(markers)}

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Markers(markers)
        for batch in slices(batches):
            found = [lookup.found(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([sorted(f[0]) + patterns(*f[1:]) for f in found], pa.list_(pa.string())),
                 pa.array([cast_votes(*f, lexicon) for f in found], pa.int32())], ["toxic", "markers", "votes"])

    voted = saved(sample.mapInArrow(vote, "toxic int, markers array<string>, votes int"))
    # At most one row for each combination of eleven votes.
    cast = voted.groupBy("votes").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).toPandas()
    bits = (cast["votes"].to_numpy()[:, None] >> np.arange(LEXICONS + len(PATTERNS)) & 1).astype(float)
    toxic = cast["toxic"].to_numpy()
    labels = voted.sparkSession.createDataFrame(pd.DataFrame(
        {"votes": cast["votes"], "label": label_model(bits, toxic, cast["n"].to_numpy() - toxic)}))
    probable = voted.join(F.broadcast(labels), "votes")
    rows = probable.select("markers", F.lit(1.0).alias("y"), F.col("label").alias("w")).unionByName(
        probable.select("markers", F.lit(0.0).alias("y"), (1 - F.col("label")).alias("w")))
    features = [*markers, *PATTERNS]
    vectors = CountVectorizerModel.from_vocabulary(features, "markers", "x").setBinary(True).transform(rows)
    fitted = LogisticRegression(featuresCol="x", labelCol="y", weightCol="w", regParam=1e-4, maxIter=50,
                                standardization=False).fit(vectors)
    return ToxicityModel(dict(zip(features, fitted.coefficients.toArray().tolist())), float(fitted.intercept))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and the score of every whole text, from 0 to 1. Null and empty texts get the score
    of a text without markers."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Markers(list(model.weights))
        for batch in slices(batches):
            found = [lookup.found(t or "") for t in batch.column(1).to_pylist()]
            odds = [model.constant + sum(model.weights.get(m, 0.0) for m in [*sorted(f[0]), *patterns(*f[1:])])
                    for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(np.array(odds, float), -30, 30))))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(
        score, f"doc_id {type_of(documents, 'doc_id')}, score double")
