"""Finding credentials in texts, by fixed patterns and by formats inferred from examples.

The patterns label the credentials they find. From a sample of those, one probabilistic automaton
is inferred for each kind: the examples' prefix tree, with states merged as long as their symbol
statistics are compatible. What the patterns leave of long runs of credential characters is then
scored by its likelihood under the automata against that of ordinary long runs.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .texts import saved, slices, text_function, type_of

#: The kinds of span in the order in which equal starts are listed; ``format`` is the inferred one.
KINDS = ("assign", "access", "hex", "format")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]+")
_RUN = np.zeros(256, bool)
_RUN[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"]] = True
#: The automata read classes of characters: digits, hexadecimal and other letters by case.
_CLASSES = str.maketrans("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ",
                         "0" * 10 + "a" * 6 + "g" * 20 + "A" * 6 + "G" * 20)
_SYMBOLS = 11


def long_runs(text: str, least: int = 16) -> list[tuple[int, int]]:
    """Start and end of every maximal run of at least ``least`` credential characters."""
    inside = _RUN[np.frombuffer(text.encode("latin-1", "replace"), np.uint8)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    enough = ends - starts >= least
    return list(zip(starts[enough].tolist(), ends[enough].tolist()))


def pattern_spans(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """(kind, start, end, start of the credential itself) of what the fixed patterns find."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in _KEYWORDS):
        spans = [(0, *m.span(), m.start(1)) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    for start, end in runs:
        spans += [(1, *m.span(), m.start()) for m in _ACCESS.finditer(text, start, end) if m.end() - m.start() >= 20]
        spans += [(2, *m.span(), m.start()) for m in _HEX.finditer(text, start, end) if m.end() - m.start() >= 24]
    return sorted(spans, key=lambda s: (s[1], s[0]))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in ascending order, those that touch or overlap joined."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(joined[-1][1], end)
        else:
            joined.append((start, end))
    return joined


def text_spans(text: str, least: int = 16) -> tuple[list[tuple[int, int, int, int]], list[tuple[int, int, bool]]]:
    """The pattern spans of a text, and what they leave of its long runs: start, end and whether
    it is a whole run. A sign that joins such a rest to a span belongs to neither."""
    runs = long_runs(text, least)
    found = pattern_spans(text, runs)
    spans = merged([(a, b) for _, a, b, _ in found])
    rests, first_span = [], 0
    for start, end in runs:  # both in ascending order: each span is met by the runs around it only
        while first_span < len(spans) and spans[first_span][1] <= start:
            first_span += 1
        at, near = start, first_span
        while at < end:
            a, b = spans[near] if near < len(spans) and spans[near][0] < end else (end, end)
            first = at + (at > start and at < a and not text[at].isalnum())
            last = a - (a < end and first < a and not text[a - 1].isalnum())
            if last - first >= least:
                rests.append((first, last, (first, last) == (start, end)))
            at, near = max(at, b), near + 1
    return found, rests


class FormatAutomaton:
    """A probabilistic automaton over character classes, inferred from example strings."""

    def __init__(self, examples: Iterable[str], alpha: float = 0.05):
        self.ends, self.moves = [0], [{}]  # a move: symbol -> [next state, how many took it]
        for word, times in sorted(Counter(e.translate(_CLASSES) for e in examples).items()):
            state = 0
            for symbol in word:
                if symbol not in self.moves[state]:
                    self.moves[state][symbol] = [len(self.ends), 0]
                    self.ends.append(0)
                    self.moves.append({})
                self.moves[state][symbol][1] += times
                state = self.moves[state][symbol][0]
            self.ends[state] += times
        self._margin = math.sqrt(0.5 * math.log(2 / alpha))
        self._generalise()

    def _total(self, state: int) -> int:
        return self.ends[state] + sum(n for _, n in self.moves[state].values())

    def _compatible(self, a: int, b: int) -> bool:
        """Whether all statistics of the states, and of those behind them, could be the same."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            m, n = self._total(a), self._total(b)
            if not m or not n:
                continue
            bound = self._margin * (1 / math.sqrt(m) + 1 / math.sqrt(n))
            if abs(self.ends[a] / m - self.ends[b] / n) > bound:
                return False
            for symbol in self.moves[a].keys() | self.moves[b].keys():
                x, y = self.moves[a].get(symbol), self.moves[b].get(symbol)
                if abs((x[1] if x else 0) / m - (y[1] if y else 0) / n) > bound:
                    return False
                if x and y:
                    pairs.append((x[0], y[0]))
        return True

    def _merge(self, into: int, tree: int) -> None:
        """Add the statistics of a part of the prefix tree to a state and those behind it."""
        pairs = [(into, tree)]
        while pairs:
            into, tree = pairs.pop()
            self.ends[into] += self.ends[tree]
            for symbol, (state, times) in self.moves[tree].items():
                if symbol in self.moves[into]:
                    self.moves[into][symbol][1] += times
                    pairs.append((self.moves[into][symbol][0], state))
                else:
                    self.moves[into][symbol] = [state, times]

    def _generalise(self) -> None:
        kept = [0]
        while True:
            front = [(symbol, state) for state in kept for symbol, (to, _) in sorted(self.moves[state].items())
                     if to not in kept]
            if not front:
                return
            symbol, state = max(front, key=lambda f: self.moves[f[1]][f[0]][1])
            to = self.moves[state][symbol][0]
            same = next((k for k in kept if self._compatible(k, to)), None)
            if same is None:
                kept.append(to)
            else:
                self.moves[state][symbol][0] = same
                self._merge(same, to)

    def likelihood(self, text: str) -> float:
        """Mean log-probability of the string's classes and its end; unseen moves have little."""
        state, total = 0, 0.0
        classes = text.translate(_CLASSES)
        for symbol in classes:
            times = self._total(state) + _SYMBOLS
            to, n = self.moves[state].get(symbol, (0, 0))
            total += math.log((n + 0.5) / times)
            state = to
        total += math.log((self.ends[state] + 0.5) / (self._total(state) + _SYMBOLS))
        return total / (len(classes) + 1)


def infer_formats(examples: DataFrame, sample: int = 500, longest: int = 256) -> dict[int, tuple[FormatAutomaton, float]]:
    """For each kind in ``examples`` (kind, value) an automaton, and the likelihood that all but
    a hundredth of its examples reach. It learns from at most ``sample`` distinct values of a
    kind, none longer than ``longest``, chosen by their hash."""
    order = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    rows = (examples.where(F.length("value") <= longest).distinct()
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample).collect())
    values = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r["kind"], r["place"])):
        values[row["kind"]].append(row["value"])
    learned = {kind: FormatAutomaton(v) for kind, v in values.items()}
    return {kind: (a, float(np.quantile([a.likelihood(v) for v in values[kind]], 0.01))) for kind, a in learned.items()}


def _scan(documents: DataFrame) -> DataFrame:
    """What the fixed patterns find in ``documents`` (doc_id, text), and the rests of long runs."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans, others = [], []
            for text in batch.column(1).to_pylist():
                found, rests = text_spans(text or "")
                spans.append([{"kind": k, "start": a, "end": b, "value": v, "text": text[v:b]} for k, a, b, v in found])
                others.append([{"start": a, "text": text[a:b], "whole": whole} for a, b, whole in rests])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(spans, pa.list_(pa.struct(
                    [(c, pa.int32()) for c in ("kind", "start", "end", "value")] + [("text", pa.string())]))),
                 pa.array(others, pa.list_(pa.struct(
                     [("start", pa.int32()), ("text", pa.string()), ("whole", pa.bool_())])))],
                ["doc_id", "found", "others"])

    return saved(documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {type_of(documents, 'doc_id')}, "
              "found array<struct<kind: int, start: int, end: int, value: int, text: string>>, "
              "others array<struct<start: int, text: string, whole: boolean>>"))


def _judge_of(scanned: DataFrame, margin: float) -> Callable[[str], bool]:
    """Whether a long run is a secret by its format. What stands joined to a credential is no
    example of an ordinary run."""
    ordinary = scanned.select(F.explode("others").alias("o")).where("o.whole").select(
        F.lit(-1).alias("kind"), F.col("o.text").alias("value"))
    formats = infer_formats(scanned.select(F.explode("found").alias("f")).select("f.kind", F.col("f.text").alias("value"))
                            .unionByName(ordinary))
    background = formats.pop(-1, None)

    def is_secret(run: str) -> bool:
        usual = background[0].likelihood(run) if background else -math.inf
        scores = [(a.likelihood(run), least) for a, least in formats.values()]
        return any(score >= least and score - usual >= margin for score, least in scores)

    return is_secret


def find_secrets(documents: DataFrame, margin: float = 0.3) -> DataFrame:
    """The secrets of each of ``documents`` (doc_id, text): doc_id and spans.

    A span has its kind (position in ``KINDS``), start and end in code points, and value, where the
    credential itself starts. Null and empty texts have none. A run counts as a secret by its
    format if an automaton finds it as likely as its examples, and likelier by ``margin`` a
    character than the automaton of ordinary runs does.
    """
    scanned = _scan(documents)
    is_secret = _judge_of(scanned, margin)

    @F.pandas_udf("array<struct<kind: int, start: int, end: int, value: int>>")
    def by_format(others: pd.Series) -> pd.Series:
        return others.map(lambda runs: [
            {"kind": 3, "start": r["start"], "end": r["start"] + len(r["text"]), "value": r["start"]}
            for r in runs if is_secret(r["text"])])

    found = F.transform("found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                    s["end"].alias("end"), s["value"].alias("value")))
    ranked = F.array_sort(F.concat(found, by_format("others")), lambda x, y: F.when(
        x["start"] != y["start"], x["start"] - y["start"]).otherwise(x["kind"] - y["kind"]))
    return scanned.select("doc_id", ranked.alias("spans"))


def redactor(documents: DataFrame, margin: float = 0.3) -> Callable[[Column], Column]:
    """A function of a text column that replaces every credential by a mark, with formats
    inferred from ``documents``. Texts without secrets, and null texts, stay as they are."""
    is_secret = _judge_of(_scan(documents), margin)

    def one(text: str | None) -> str | None:
        found, rests = text_spans(text or "")
        return redact(text, [(v, b) for _, _, b, v in found] + [(a, b) for a, b, _ in rests if is_secret(text[a:b])])

    return text_function(one, pa.string())


def redact(text: str | None, spans: list[tuple[int, int]], mark: str = "[SECRET]") -> str | None:
    """The text with every (start, end) replaced; spans that touch or overlap become one mark."""
    if not spans:
        return text
    parts, at = [], 0
    for start, end in merged(spans):
        parts += [text[at:start], mark]
        at = end
    return "".join([*parts, text[at:]])
