"""Packing documents into training sequences of a fixed token capacity.

Pieces are dealt to groups by hash, and every group packs its own by best-fit decreasing. Lower
bounds from dual-feasible functions certify a group's number of sequences. A group with a gap to
its bound keeps its full sequences only, a certified one all but its emptiest; the other pieces are
dealt anew, so that groups exchange documents, and packed again.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .texts import saved, slices, type_of
from .tokens import encoder_of, read_definition


def token_pieces(documents: DataFrame, capacity: int = 2048, end_id: int = 0,
                 tokenizer_file: str | None = None, kept_words: int = 300_000) -> DataFrame:
    """The documents' tokens in pieces of at most ``capacity``: doc_id, piece, start, length and
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers).

    ``end_id`` ends every document; a null text counts as empty. Only documents longer than the
    capacity are cut, into full pieces after a first one that holds the rest. ``kept_words`` is how
    many words' ids a Python worker remembers: fewer take less memory and more time.
    """
    definition = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(definition.value, kept_words)
        for batch in slices(batches):
            rows, found = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = memoryview(encoder.encode(text) + end if text else end)
                size = len(ids) // 4
                start, stop, piece = 0, (size - 1) % capacity + 1, 0
                while start < size:
                    rows.append(row)
                    found.append((piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start, stop, piece = stop, stop + capacity, piece + 1
            columns = np.array(found, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(columns[0].astype(np.int32)),
                 *map(pa.array, columns[1:])], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {type_of(documents, 'doc_id')}, piece int, start long, length long, ids_crc32 long")


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that any packing of these lengths needs.

    A dual-feasible function changes lengths so that whatever fits one sequence still does; the
    changed total over the capacity then bounds the count. Two families are tried: one drops
    pieces below a limit and rounds up those that leave less than it, one rounds to k-ths.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    total = np.concatenate([[0], np.cumsum(counts * sizes)])
    number = np.concatenate([[0], np.cumsum(counts)])
    low = np.arange(capacity // 2 + 1)
    high = capacity - low
    weight = (total[high + 1] - total[low]) + capacity * (number[-1] - number[high + 1])
    best = int(-(-weight.max() // capacity))
    for k in range(1, 20):
        scaled = (k + 1) * sizes
        parts = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)
        best = max(best, int(-(-int((counts * parts).sum()) // (k * capacity))))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each length its sequence and its offset there; for each sequence the room left."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, left = 0, []  # bit r of rooms: some sequence has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(left)
            left.append(0)
        sequence[i], offset[i] = at, capacity - room
        left[at] = room - length
        if room > length:
            by_room[room - length].append(at)
            rooms |= 1 << (room - length)
    return sequence, offset, np.array(left, np.int64)


def _packer(capacity: int, turn: int, final: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy(np.int64)
        sequence, offset, left = best_fit_decreasing(lengths, capacity)
        settled = (left == 0) | final
        if len(left) == least_sequences(lengths, capacity):
            # No packing of the group's own pieces is better; only its last gap is worth sharing.
            settled |= np.arange(len(left)) != left.argmax()
        return rows.drop(columns="pack_group").assign(
            sequence_id=(turn << 58) + (int(key[0]) << 24) + sequence, offset=offset, settled=settled[sequence])

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = 2048, group_size: int = 20_000,
                exchanges: int = 3) -> DataFrame:
    """``pieces`` with sequence_id and offset: where each lies in sequences of ``capacity``.

    Every piece is placed exactly once; pieces have a length from 1 to ``capacity``. Groups hold
    about ``group_size`` pieces, whatever the corpus holds. After ``exchanges`` exchanges the rest
    stays as packed. Ids of sequences are distinct, not consecutive; an empty table stays empty.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    open_pieces, settled = saved(pieces), None
    for turn in range(exchanges + 1):
        groups = -(-open_pieces.count() // group_size) or 1
        # Ids and lengths are dealt by hash with another seed each time.
        dealt = open_pieces.withColumn("pack_group", F.pmod(
            F.xxhash64(F.lit(turn), "doc_id", "piece", "ids_crc32"), F.lit(groups)))
        packed = saved(dealt.groupBy("pack_group").applyInPandas(
            _packer(capacity, turn, turn == exchanges), f"{schema}, sequence_id long, offset long, settled boolean"))
        part = packed.where("settled").drop("settled")
        settled = part if settled is None else settled.unionByName(part)
        open_pieces = packed.where("not settled").drop("settled", "sequence_id", "offset")
        if open_pieces.isEmpty():
            break
    return settled
