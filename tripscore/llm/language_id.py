"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three characters by rank. A text
gets the language whose profile its own ranked n-grams fit best: the out-of-place distance sums,
over the text's n-grams, how far each one's rank is from its rank in the profile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .texts import slices, text_function

UNKNOWN = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _ngrams(text: str, starts: int) -> np.ndarray:
    """The n-grams that begin in the first ``starts`` characters, each as one integer."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    letter = _letters()[points]
    points = np.where(letter, points, 1)
    pairs = points[:-1] | points[1:] << 21
    triples = pairs[:-1] | points[2:] << 42
    return np.concatenate([points[:starts][letter[:starts]], pairs[:starts][(letter[:-1] | letter[1:])[:starts]],
                           triples[:starts][letter[1:-1][:starts]]])


def count_ngrams(texts: list[str], part: int = 1 << 18) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of the texts' lower-cased words, ascending, and how often each occurs.

    Words are runs of letters with a margin on either side; an n-gram may begin or end with the
    margin. 21 bits hold a character, and the value 1 a margin. Long texts are counted in parts.
    """
    values, counts, waiting, size = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0
    for text in texts:
        text = f" {text.lower()} "
        for start in range(0, len(text), part):
            waiting.append(_ngrams(text[start:start + part + 2], part))
            size += len(waiting[-1])
            if size > 3 * part:
                values, counts = _add(values, counts, waiting)
                waiting, size = [], 0
    return _add(values, counts, waiting)


def _add(values: np.ndarray, counts: np.ndarray, grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    new, times = np.unique(np.concatenate([np.zeros(0, np.int64), *grams]), return_counts=True)
    return merge_counts((values, counts), (new, times)) if len(values) else (new, times)


def merge_counts(*tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of several tables of values and counts, added up."""
    values, place = np.unique(np.concatenate([v for v, _ in tables]), return_inverse=True)
    return values, np.bincount(place, np.concatenate([c for _, c in tables]), len(values)).astype(np.int64)


def ranked(text: str, size: int) -> np.ndarray:
    """A text's ``size`` most frequent n-grams, most frequent first, ties in ascending order."""
    values, counts = count_ngrams([text])
    return values[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, size: int = 400) -> dict[str, list[int]]:
    """The profile of each language in ``labelled`` (text, lang), from all its texts.

    Null texts and null languages are left out. The driver gets ``size`` numbers a language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}  # distinct n-grams, and how often
        for batch in slices(batches, most_bytes=1 << 20):
            texts, langs = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), object)
            for lang in set(langs):
                new = count_ngrams([texts[i] for i in np.flatnonzero(langs == lang)])
                totals[lang] = merge_counts(totals[lang], new) if lang in totals else new
        for lang, (values, counts) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(values), pa.string()), pa.array(values), pa.array(counts)],
                ["lang", "gram", "n"])

    counts = (labelled.select("text", "lang").where("text is not null and lang is not null")
              .mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def distances(text: str, grams: np.ndarray, ranks: np.ndarray, size: int) -> np.ndarray | None:
    """For each language the mean out-of-place distance as a share of the largest, or None for a
    text without a letter. ``grams`` ascend; ``ranks`` has a row for each and a column a language."""
    own = ranked(text, size)
    if not len(own):
        return None
    at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
    place = np.where((grams[at] == own)[:, None], ranks[at], size)
    # A gram that the profile lacks is as far out of place as can be.
    off = np.where(place == size, size, np.abs(place - np.arange(len(own))[:, None]))
    return off.mean(0) / size


def identifier(profiles: dict[str, list[int]], size: int = 400) -> Callable[[Column], Column]:
    """A function of a text column that gives a struct of lang_pred and score.

    lang_pred is the language at the least distance (ties: the first by name), or ``und`` for a
    text that is null or has no letter. The score is 1 minus that distance as a share of the
    largest possible; 0 for ``und``. Without any profile every text is ``und``.
    """
    langs = sorted(profiles)
    grams = np.unique(np.array([g for lang in langs for g in profiles[lang]], np.int64))
    ranks = np.full((len(grams), len(langs)), size, np.int64)
    for column, lang in enumerate(langs):
        ranks[np.searchsorted(grams, profiles[lang]), column] = np.arange(len(profiles[lang]))

    def identify(text: str | None) -> dict[str, object]:
        found = distances(text, grams, ranks, size) if text and langs else None
        if found is None:
            return {"lang_pred": UNKNOWN, "score": 0.0}
        return {"lang_pred": langs[int(found.argmin())], "score": 1.0 - float(found.min())}

    return text_function(identify, pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]))


def has_letter(text: Column) -> Column:
    """Whether a text has a letter; a null text has none."""
    return text_function(lambda t: any(map(str.isalpha, t or "")), pa.bool_())(text)
