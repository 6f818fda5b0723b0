"""Token ids of a corpus in Parquet files laid out for selective reads.

Each row holds one document's ids as a list column. Ids are dictionary encoded (16 bits or fewer
an id for a vocabulary of 50,000), positions and lengths are delta encoded, and small row groups
with page indexes let a reader fetch single documents, or the metadata alone. Rows are in
ascending order of document id over all files, so that files and pages cover narrow id ranges.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .texts import slices, type_of
from .tokens import encoder_of, read_definition


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str | None = None,
                      end_id: int = 2, row_group_bytes: int = 32 << 20,
                      page_rows: int = 1000) -> None:
    """Encode every whole text of ``documents`` (doc_id, text) and write the files to ``path``.

    A null text counts as empty and has only the end id. Repeated ids are kept, in the order of
    their texts. Other columns of ``documents`` are not read.
    """
    definition = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))
    end = int(end_id).to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(definition.value)
        part, written = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids = [encoder.encode(text) + end if text else end for text in batch.column(1).to_pylist()]
            sizes = np.fromiter((len(x) // 4 for x in ids), np.int64, len(ids))
            ends = np.cumsum(sizes)
            tokens = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(ids), part, np.int32)),
                 pa.array(written + ends - sizes), pa.array(sizes), tokens],
                ["doc_id", "part", "part_start", "n_tokens", "tokens"])
            written += int(ends[-1]) if len(ids) else 0

    (documents.select("doc_id", "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, f"doc_id {type_of(documents, 'doc_id')}, part int, part_start long, "
                         "n_tokens long, tokens array<int>")
     .write.option("compression", "snappy")
     .option("parquet.writer.version", "v2")
     .option("parquet.enable.dictionary", "false")
     .option("parquet.enable.dictionary#tokens.list.element", "true")
     .option("parquet.block.size", row_group_bytes)
     .option("parquet.page.row.count.limit", page_rows)
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of written token files: doc_id, start (ids of all documents before it),
    n_tokens and tokens. Columns that a query does not use are not read."""
    files = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each written file: small enough for a single task and for a broadcast.
    parts = (files.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
             .select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base")))
    return files.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "tokens")


def token_digests(tokens: DataFrame) -> DataFrame:
    """doc_id, start, and n_tokens and ids_crc32 (of the ids as little-endian unsigned 32-bit
    integers) as counted from the ids themselves."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ids, ends = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(ends).astype(np.int64)),
                 pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "tokens").mapInArrow(
        digest, f"doc_id {type_of(tokens, 'doc_id')}, start long, n_tokens long, ids_crc32 long")
