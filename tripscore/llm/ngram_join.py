"""Near-duplicate documents: a join on the Jaccard similarity of their word 5-grams.

MinHash signatures are cut into bands, and texts that agree on a band come into the same
candidate group. The full n-gram sets then decide: every pair within a group is compared, in blocks
of bounded size, so that a group of any size spreads over many tasks and no pair is written out.
Texts with equal sets count as one text in all of this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from .components import components
from .texts import saved, slices, type_of

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MIX = 0x9E3779B97F4A7C15


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length, 0x100000001B3, np.uint64))


_IN_WORD = _powers(4096)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_set(text: str, n: int = 5) -> np.ndarray:
    """The distinct word n-grams of a text as ascending 64-bit hashes. A text of fewer words has
    one, of all its words; one without a word has none. White space between words doesn't matter."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    inside = ~_SPACE[data]
    if not inside.any():
        return np.zeros(0, np.uint64)
    data, inside = data[inside.argmax():], inside[inside.argmax():]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    values = np.where(inside, (data.astype(np.uint64) + np.uint64(1)) * _IN_WORD[place % len(_IN_WORD)], np.uint64(0))
    words = _mixed(np.add.reduceat(values, starts))
    grams = np.zeros(max(1, len(words) - n + 1), np.uint64)
    for k in range(min(n, len(words))):
        grams = grams * np.uint64(_MIX) + words[k:k + len(grams)]
    return np.unique(_mixed(grams))


def bands_for(similarity: float, recall: float = 0.999, hashes: int = 128) -> tuple[int, int]:
    """Bands and rows for a signature of at most ``hashes`` values: the most rows, so the fewest
    false candidates, with which a pair of that similarity agrees on a band at that recall."""
    for rows in range(hashes, 0, -1):
        miss = 1 - similarity ** rows
        bands = next((b for b in range(1, hashes // rows + 1) if 1 - miss ** b >= recall), None)
        if bands:
            return bands, rows
    raise ValueError("no signature of this size reaches the recall")


def band_keys(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each band of the set's MinHash signature."""
    count = bands * rows
    factors = _mixed(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(count, ~np.uint64(0))
    for start in range(0, len(grams), 4096):
        least = np.minimum(least, (_mixed_low(grams[start:start + 4096, None] * factors)).min(0))
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for row in least.reshape(bands, rows).T:
        keys = _mixed(keys * np.uint64(_MIX) + row)
    return keys


def _mixed_low(x: np.ndarray) -> np.ndarray:
    """Fold the well mixed high half of products into the low one."""
    return x ^ (x >> np.uint64(32))


def linked_pairs(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """A square matrix of which sets have at least that Jaccard similarity; none with itself."""
    sizes = np.array([len(s) for s in sets], np.int64)
    _, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[place] > 1
    columns = np.cumsum(counts > 1) - 1
    owner, place = owner[shared], columns[place[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        a, b = np.searchsorted(place, (start, start + 4096))
        member = np.zeros((len(sets), 4096), np.float32)
        member[owner[a:b], place[a:b] - start] = 1
        common += member @ member.T
    common = common.astype(np.float64)
    union = sizes[:, None] + sizes[None, :] - common
    linked = common >= similarity * union - 1e-9
    np.fill_diagonal(linked, False)
    return linked


def _roots(linked: np.ndarray) -> np.ndarray:
    """The smallest position that each position is connected to."""
    root = np.arange(len(linked))
    while True:
        least = np.minimum(root, np.where(linked, root[None, :], len(linked)).min(1))
        least = least[least]
        if (least == root).all():
            return root
        root = least


def near_duplicates(documents: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.999,
                    block: int = 800) -> DataFrame:
    """The class of each of ``documents`` (doc_id, text), and its number of links.

    Returns a row for each document: doc_id; class_id, the smallest doc_id that a chain of links
    leads to; and links, how many other documents have at least that ``similarity``. Texts without
    a word have no links; null texts count as such. Rows that repeat a doc_id are documents of
    their own. ``recall`` is that of a pair just at the similarity, before groups are compared in
    full; equal sets are always found.
    """
    return _classes(documents, similarity, n, recall, block).select("doc_id", "class_id", "links")


def keep_one(documents: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.999,
             block: int = 800) -> DataFrame:
    """``documents`` with one left of each near-duplicate class, that with the smallest doc_id.
    Of texts without a word only repeated rows (same doc_id and text) go."""
    classes = _classes(documents, similarity, n, recall, block)
    first = (classes.where("class is not null").groupBy("class")
             .agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select("first")
             .unionByName(classes.where("class is null").select(F.struct("doc_id", "text_hash").alias("first"))))
    rows = documents.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"),
                            F.struct("*").alias("row"))
    return (rows.join(first, F.col("key") == F.col("first"), "left_semi")
            .dropDuplicates(["key"]).select("row.*"))


def _classes(documents: DataFrame, similarity: float, n: int, recall: float, block: int) -> DataFrame:
    bands, rows = bands_for(similarity, recall)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [ngram_set(t or "", n) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2),
                 pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                 pa.array([band_keys(s, bands, rows).view(np.int64) if len(s) else None for s in sets],
                          pa.list_(pa.int64()))], ["doc_id", "text_hash", "node", "keys"])

    id_type = type_of(documents, "doc_id")
    signed = saved(documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        sign, f"doc_id {id_type}, text_hash long, node binary, keys array<long>"))
    nodes = saved(signed.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min(F.xxhash64("doc_id", "text_hash")).alias("place"),
        F.count("*").alias("copies"), F.first("keys").alias("keys")))
    shown = nodes.select("node", F.explode("keys").alias("key"))
    shared = (shown.groupBy("key").agg(F.min("node").alias("b"), F.count("*").alias("members"))
              .where("members > 1").drop("members"))
    groups = components(shown.withColumnRenamed("node", "a").join(shared, "key").select("a", "b"))
    members = saved(groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct()))

    # One document stands for each node; its text gives the full set again. It is found by a hash,
    # which documents without a doc_id have too.
    texts = documents.select("text", F.xxhash64("doc_id", F.xxhash64("text")).alias("place")).join(
        nodes.join(members, "node").select("place", "node", "root"), "place").drop("place")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = set()  # repeated rows come together; one is enough
        for batch in slices(batches):
            same, sets = [], []
            for i, (text, node) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                if node not in done and xxhash.xxh3_128_digest(grams := ngram_set(text or "", n)) == node:
                    done.add(node)
                    same.append(i)
                    sets.append(grams.tobytes())
            same = pa.array(same, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).take(same), batch.column(2).take(same), pa.array(sets, pa.binary())],
                ["node", "root", "grams"])

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in frame.drop_duplicates("node").groupby("root", sort=False):
            linked = linked_pairs([np.frombuffer(g, np.uint64) for g in group["grams"]], similarity)
            names, copies, side = (group[c].to_numpy() for c in ("node", "copies", "side"))
            if group["cross"].iat[0]:  # pairs within a side belong to another task
                linked &= side[:, None] != side[None, :]
            found.append(pd.DataFrame({"node": names, "root": names[_roots(linked)], "links": linked @ copies}))
        return pd.concat(found)

    # A large group is dealt to blocks, and every pair of blocks is a task's work.
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / block).alias("blocks"))
    side = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    work = (texts.select("text", "node", "root")
            .mapInArrow(gather, "node binary, root binary, grams binary")
            .join(nodes.select("node", "copies"), "node").join(sizes, "root")
            .withColumn("side", side).withColumn("other", other)
            .withColumn("x", F.least("side", "other")).withColumn("y", F.greatest("side", "other"))
            .withColumn("cross", F.col("x") != F.col("y")))
    many = -(-members.count() // block) or 1
    task = F.when(F.col("blocks") > 1, F.xxhash64("root", "x", "y")).otherwise(F.pmod(F.xxhash64("root"), F.lit(many)))
    compared = saved(work.withColumn("task", task).select("task", "root", "node", "grams", "copies", "side", "cross")
                     .groupBy("task").applyInPandas(compare, "node binary, root binary, links long"))
    classes = components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))

    labelled = (nodes.select("node", "first_id", "copies")
                .join(classes.withColumnRenamed("root", "class"), "node", "left")
                .withColumn("class", F.coalesce("class", "node"))
                .join(compared.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"))
    names = labelled.groupBy("class").agg(F.min("first_id").alias("class_id"))
    labelled = labelled.join(names, "class").select(
        "node", "class", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return signed.select("doc_id", "text_hash", "node").join(labelled, "node", "left").select(
        "doc_id", "text_hash", "class", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
