"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tripscore.session import work_dir

#: A word is a run of characters other than the space and the ASCII controls tab to return.
WORD = r"[^\x20\x09-\x0D]+"


def saved(table: DataFrame) -> DataFrame:
    """The table, computed once and kept in the cluster's shared checkpoint folder."""
    work_dir(table.sparkSession)
    return table.checkpoint()


def word_count(text: Column) -> Column:
    """Words of a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def type_of(table: DataFrame, column: str) -> str:
    return table.schema[column].dataType.simpleString()


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``most_bytes`` in each: bounded memory
    for batches of long texts. A longer text comes alone."""
    for batch in batches:
        mean = max(1, batch.column(column).nbytes // max(1, batch.num_rows))
        step = max(1, most_bytes // mean)
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            if part.num_rows > 1 and part.column(column).nbytes > 4 * most_bytes:
                yield from (part.slice(i, 1) for i in range(part.num_rows))
            else:
                yield part


def text_function(function: Callable[[str | None], object], result: pa.DataType) -> Callable[[Column], Column]:
    """``function`` as a function of a text column. Python objects are made for about 4 MB of text
    at a time, however much a batch holds. Spark runs it once for each text, also where a filter and
    a result both use what it gives."""
    @F.arrow_udf(from_arrow_type(result))
    def apply(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.concat_arrays([pa.array(map(function, part.column(0).to_pylist()), result) for part in slices([batch])]
                                or [pa.array([], result)])

    return apply.asNondeterministic()
