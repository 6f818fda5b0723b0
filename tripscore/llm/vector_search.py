"""Exact top-k search by inner product over quantised vectors, with score bounds (MaxScore).

A vector's components are its terms. In each shard of the vectors, a term's largest possible
contribution to a query bounds its score. Terms are essential as long as the bounds of all weaker
ones together could still reach the k-th best score known: their postings are read for all vectors.
The others are read only for vectors whose score so far plus the bounds of the terms still unread
can reach that score. Shards are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F


def quantised(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component, or null if the vector or a component is null, or a
    component is not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


def _matrix(vectors: list[np.ndarray], width: int) -> np.ndarray:
    rows = np.zeros((len(vectors), width), np.int64)
    for i, vector in enumerate(vectors):
        rows[i, :len(vector)] = vector
    return rows


def search_shard(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> Iterator[tuple[int, int, int]]:
    """(query id, id, score) of each query's k best rows, its own id aside; ``ids`` ascend."""
    postings = np.ascontiguousarray(rows.T)
    high, low = np.maximum(postings.max(1), 0), np.minimum(postings.min(1), 0)
    # Products of floats are several times faster, and exact below 2**53.
    if float(np.abs(queries).max(initial=0)) * float(np.maximum(high, -low).sum()) < 2.0 ** 52:
        postings, queries = postings.astype(np.float64), queries.astype(np.float64)
    for query_id, query in zip(query_ids.tolist(), queries):
        bound = np.maximum(query * high, query * low)
        terms = np.argsort(-bound, kind="stable")
        rest = bound.sum() - np.cumsum(bound[terms])  # what the terms after each can still add
        alive = np.flatnonzero(ids != query_id)
        # The terms with half of all bounds find k good vectors, whose exact scores set the aim.
        read = 1 + int(np.searchsorted(bound[terms].cumsum(), bound.sum() / 2))
        score = (query[terms[:read]] @ postings[terms[:read]])[alive]
        least = -np.inf
        if len(alive) > k:
            first = alive[np.argpartition(-score, k - 1)[:k]]
            least = (query @ postings[:, first]).min()
        # Essential are the terms without which no vector can reach it: these are read for all.
        essential = min(len(terms), 1 + int((rest >= least).sum()))
        if essential > read:
            more = terms[read:essential]
            score, read = score + query[more] @ postings[np.ix_(more, alive)], essential
        while read < len(terms):
            keep = score + rest[read - 1] >= least
            alive, score = alive[keep], score[keep]
            more = terms[read:] if len(alive) < 200 else terms[read:read + 8]
            score = score + query[more] @ postings[np.ix_(more, alive)]
            read += len(more)
        best = np.lexsort((ids[alive], -score))[:k]
        yield from zip([query_id] * len(best), ids[alive[best]].tolist(), score[best].astype(np.int64).tolist())


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 16_384,
          query_rows: int = 4_096) -> DataFrame:
    """The k highest inner products of every query with all ``vectors``, its own id aside.

    Both tables have vec_id and vector (integers; see ``quantised``). Returns query_id, rank (from
    1), vec_id and score; ties go to smaller ids. Null vectors take no part, a shorter vector
    counts as filled up with zeros, and rows of the same id count as one, the largest. Every query
    block meets every shard in a task of its own, so tasks stay equally small at any size.
    """
    shards = -(-vectors.count() // shard_rows) or 1
    blocks = -(-queries.count() // query_rows) or 1
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    sides = [t.select("vec_id", "vector").where("vec_id is not null and vector is not null") for t in (vectors, queries)]
    rows = sides[0].select("vec_id", "vector", part(shards).alias("shard"), each(blocks).alias("block"))
    asked = sides[1].select("vec_id", "vector", part(blocks).alias("block"), each(shards).alias("shard"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(left) and len(right):
            width = max(map(len, [*left["vector"], *right["vector"]]))
            tables = []
            for side in (left, right):
                ids, matrix = side["vec_id"].to_numpy(np.int64), _matrix(side["vector"].tolist(), width)
                order = np.lexsort((*matrix.T[::-1], ids))
                last = np.append(ids[order][1:] != ids[order][:-1], True)
                tables += [ids[order][last], matrix[order][last]]
            if width:
                found = list(search_shard(*tables, k))
            else:
                found = [(q, i, 0) for q in tables[2].tolist() for i in tables[0][tables[0] != q][:k].tolist()]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (rows.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
            .applyInPandas(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
