"""Stable placement of documents in shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size, and shards
take turns claiming their best free slot. Slots are shared out evenly, and a shard that joins or
leaves moves few slots besides its own. A document's slot is its id's hash; the shard is looked up.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, functions as F


def lookup_table(shards: list[str], slots: int = 65_537) -> list[int]:
    """The shard (as position in ``shards``) of each of ``slots`` slots; ``slots`` is a prime well
    above the number of shards, which bounds their imbalance by shards / slots."""
    if len(set(shards)) != len(shards) or not 0 < len(shards) <= slots:
        raise ValueError("shards must be distinct, at least one, and no more than the slots")
    if any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be a prime")
    slot = [xxhash.xxh64_intdigest(name, 1) % slots for name in shards]
    step = [xxhash.xxh64_intdigest(name, 2) % (slots - 1) + 1 if slots > 2 else 1 for name in shards]
    table, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(shards), free)):
            while table[slot[shard]] >= 0:
                slot[shard] = (slot[shard] + step[shard]) % slots
            table[slot[shard]] = shard
            free -= 1
    return table


def place(documents: DataFrame, shards: list[str], slots: int = 65_537) -> DataFrame:
    """``documents`` with the name of each one's shard in ``shard``, which replaces a column of
    that name. Placement depends on doc_id alone (null: one fixed shard), so repeated rows stay
    together and reruns agree. The broadcast table has ``slots`` rows, whatever the corpus holds."""
    table = [(slot, shards[shard]) for slot, shard in enumerate(lookup_table(shards, slots))]
    lookup = documents.sparkSession.createDataFrame(table, "shard_slot int, shard string")
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int")
    return (documents.drop("shard", "shard_slot").withColumn("shard_slot", slot)
            .join(F.broadcast(lookup), "shard_slot").drop("shard_slot"))


def write_shards(documents: DataFrame, path: str, shards: list[str], slots: int = 65_537) -> None:
    """Write whole documents to one folder for each shard, in files of the session's advisory
    partition size: large shards are split over tasks and small ones share a task."""
    placed = place(documents, shards, slots)
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
