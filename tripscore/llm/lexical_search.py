"""Exact ranked search of texts by weighted terms, with posting lists in geometric blocks.

Documents are searched in shards that fit a task's memory. In a shard, the documents that hold a
term are clustered by similarity into blocks, and each block stores the largest contribution that
any of its documents has from every term: its summary. A summary's sum over a query's terms bounds
the scores in the block, so a block is skipped only if that bound shows that none of its documents
can reach the k-th best score found so far. The best of all shards are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from .texts import saved, slices, type_of

#: What separates terms, all ASCII signs and controls, becomes a space; capitals A-Z become small.
_TERM_BYTES = bytes(i + 32 if 0x41 <= i <= 0x5A else i if i >= 0x80 or 0x30 <= i <= 0x39 or 0x61 <= i <= 0x7A else 0x20
                    for i in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, digits and characters beyond ASCII."""
    return text.translate(_TERM_BYTES).split() if text else []


def _texts(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def _count_terms(documents: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """How many terms each document has (size), and how often it has each one asked for."""
    asked = documents.sparkSession.sparkContext.broadcast(number)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, others = asked.value, len(asked.value)
        for batch in slices(batches):
            sizes, terms, times, ends = [], [], [], [0]
            for text in _texts(batch.column(1)):
                words = terms_of(text)
                found = np.bincount([place.get(w, others) for w in words], minlength=others + 1)[:others]
                held = np.flatnonzero(found)
                sizes.append(len(words))
                terms.append(held)
                times.append(found[held])
                ends.append(ends[-1] + len(held))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(part), pa.int32()))
                     for part in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists],
                                             ["doc_id", "size", "terms", "times"])

    return saved(documents.select("doc_id", "text").mapInArrow(
        count, f"doc_id {type_of(documents, 'doc_id')}, size long, terms array<int>, times array<int>"))


def shared_queries(queries: list[np.ndarray], terms: int) -> list[np.ndarray]:
    """For each term, in ascending order, the terms that share a query with it, and itself."""
    together: list[set] = [set() for _ in range(terms)]
    for query in queries:
        for term in query.tolist():
            together[term].update(query.tolist())
    return [np.array(sorted(t), np.int64) for t in together]


class Shard:
    """Documents as rows of contributions, one column a term, and the blocks of their posting lists."""

    def __init__(self, row: np.ndarray, term: np.ndarray, contribution: np.ndarray, shape: tuple[int, int],
                 together: list[np.ndarray], block_rows: int = 64):
        self.rows, self._together, self._block_rows = np.zeros(shape, np.int64), together, block_rows
        self.rows[row, term] = contribution
        self.highest = self.rows.max(0, initial=0)
        by_term = np.argsort(term, kind="stable")
        self._postings = np.split(row[by_term], np.cumsum(np.bincount(term, minlength=shape[1]))[:-1])
        # Documents are compared by a few random projections of their contributions.
        signs = np.random.default_rng(0).choice([-1.0, 1.0], (shape[1], 16)).astype(np.float32)
        sketch = self.rows.astype(np.float32) @ signs
        self._sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)
        self._blocks: dict[int, tuple] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents that hold a term, ordered by block, where blocks start and end, and their
        summaries over the terms that share a query with it. Made when a search first needs them."""
        if term not in self._blocks:
            held = self._postings[term]
            centres = self._sketch[held[::self._block_rows]]
            nearest = (self._sketch[held] @ centres.T).argmax(1)
            held = held[np.argsort(nearest, kind="stable")]
            sizes = np.bincount(nearest)
            edges = np.concatenate([[0], np.cumsum(sizes[sizes > 0])])  # a centre may attract no document
            summaries = np.maximum.reduceat(self.rows[np.ix_(held, self._together[term])], edges[:-1], axis=0)
            self._blocks[term] = held, edges, summaries
        return self._blocks[term]

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the k best documents above 0, ties to the first rows. ``query``
        holds the positions of distinct terms in ascending order."""
        query = query[self.highest[query] > 0]
        order = query[np.argsort(-self.highest[query], kind="stable")]
        rest = np.cumsum(self.highest[order][::-1])[::-1]  # what a term and those after it can give
        seen = np.zeros(len(self.rows), bool)
        best, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        for term, most in zip(order.tolist(), rest.tolist()):
            if most < least:
                break  # documents without any of the terms before can't be among the best
            held, edges, summaries = self.blocks(term)
            bounds = summaries[:, np.searchsorted(self._together[term], query)].sum(1)
            for block in np.argsort(-bounds, kind="stable").tolist():
                if bounds[block] < least:
                    break
                rows = held[edges[block]:edges[block + 1]]
                rows = rows[~seen[rows]]
                seen[rows] = True
                found = self.rows[np.ix_(rows, query)].sum(1)
                rows, found = rows[found >= least], found[found >= least]
                best, scores = np.concatenate([best, rows]), np.concatenate([scores, found])
                if len(best) >= k:
                    top = np.lexsort((best, -scores))[:k]
                    best, scores = best[top], scores[top]
                    least = max(1, int(scores[-1]))
        top = np.lexsort((best, -scores))[:k]
        return best[top], scores[top]


def _search_block(documents: DataFrame, queries: list[tuple[int, list[bytes]]], k: int, cells: int) -> DataFrame:
    """The k best documents of each of a bounded number of queries: query, doc_id and score."""
    number = {term: i for i, term in enumerate(sorted({t for _, terms in queries for t in terms}))}
    asked = [(query, np.array(sorted(number[t] for t in terms), np.int64)) for query, terms in queries]
    counted = _count_terms(documents, number)
    texts, words = counted.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = {r["term"]: r["n"] for r in counted.select(F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("n")).collect()}  # one number for each term asked for
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * holding.get(i, 0) + 1)))
                        for i in range(len(number))], np.int64)
    shard_rows = max(1, cells // max(1, len(number)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held, together = [], 0, shared_queries([terms for _, terms in asked], len(number))
        for batch in batches:
            for start in range(0, batch.num_rows, shard_rows):
                part = batch.slice(start, shard_rows)
                if held + part.num_rows > shard_rows:
                    yield find(pa.Table.from_batches(waiting), together)
                    waiting, held = [], 0
                waiting.append(part)
                held += part.num_rows
        if waiting:
            yield find(pa.Table.from_batches(waiting), together)

    def find(part: pa.Table, together: list[np.ndarray]) -> pa.RecordBatch:
        part = part.take(pc.sort_indices(part["doc_id"], null_placement="at_start")).combine_chunks()
        size, terms, times = part["size"].to_numpy(), *(part[c].combine_chunks() for c in ("terms", "times"))
        row = np.repeat(np.arange(len(size)), pc.list_value_length(terms).to_numpy())
        term, times = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        damping = 10 + 90 * size * texts // words if words else size
        contribution = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * damping[row]))
        shard = Shard(row, term, contribution, (len(size), len(number)), together)
        found = [(query, *shard.search(terms, k)) for query, terms in asked]
        best = np.concatenate([b for _, b, _ in found])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([q for q, _, _ in found], [len(b) for _, b, _ in found]), pa.int64()),
             part["doc_id"].combine_chunks().take(pa.array(best)),
             pa.array(np.concatenate([s for _, _, s in found]), pa.int64())], ["query", "doc_id", "score"])

    return counted.where("size > 0").mapInArrow(
        search, f"query long, doc_id {type_of(documents, 'doc_id')}, score long")


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 10, block_terms: int = 8_192,
                     cells: int = 1 << 24) -> DataFrame:
    """The k best of ``documents`` (doc_id, text) for each of ``items`` (item_id, text) by the
    terms they share: item_id, rank from 1, doc_id and score.

    A score sums, over an item's distinct terms, a whole-number weight that falls with the number
    of documents holding the term, times a share that grows with its occurrences and falls with the
    document's length. Documents with score 0 are not returned; ties go to the smaller doc_id, null
    first. Null and empty texts have no terms. Repeated rows of ``documents`` count each time,
    those of ``items`` once, and items of one id but different texts are ranked separately.

    Items are searched in blocks of about ``block_terms`` terms, each in one pass over the documents,
    and a task holds about ``cells`` numbers of a shard, so memory is bounded for any tables.
    """
    spark, item_type = documents.sparkSession, type_of(items, "item_id")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([sorted(set(terms_of(t))) for t in _texts(batch.column(1))],
                                           pa.list_(pa.binary()))], ["item_id", "terms"])

    asked = saved(items.select("item_id", "text").mapInArrow(split, f"item_id {item_type}, terms array<binary>")
                  .where("size(terms) > 0").distinct()
                  .withColumn("query", F.xxhash64("item_id", "terms")))
    blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // block_terms)
    found = spark.createDataFrame([], f"query long, doc_id {type_of(documents, 'doc_id')}, score long")
    for block in range(blocks):
        rows = asked.where(F.pmod("query", F.lit(blocks)) == block).select("query", "terms").collect()
        if rows:
            found = found.unionByName(_search_block(
                documents, [(r["query"], [bytes(t) for t in r["terms"]]) for r in rows], k, cells))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(asked.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score"))
