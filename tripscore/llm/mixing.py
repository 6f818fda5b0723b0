"""Mixing the sources of a corpus to target weights.

Documents repeat in whole epochs as often as a source's target allows. The rest of the target is
a weighted sample without replacement: every document draws an exponential key that is divided
by its quality weight, and documents are taken in ascending order of keys until their summed
sizes reach the budget. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from .texts import saved, word_count


def text_quality(text: Column, words: Column) -> Column:
    """A weight from 0 to 1 that falls with the markup and filler symbols in each word."""
    symbols = F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0))
    return 1 / (1 + 4 * symbols / F.greatest(words, F.lit(1)))


def source_targets(sizes: DataFrame, shares: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3) -> DataFrame:
    """``sizes`` (source, source_size, and more) with each source's target.

    Sources in ascending order, null last, weigh ``shares`` in turn, and share the total size by
    weight. A target stops at ``most_epochs`` times its source; the excess goes to the others by
    weight. So there is one level such that each target is the level times the weight, or its
    limit if that is lower. The table has one row for each source and is handled in one task.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before, all_rows = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    full = F.col("limit") <= F.col("weight") * F.col("level")
    return (sizes.withColumn("place", F.row_number().over(order))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, shares)),
                                               ((F.col("place") - 1) % len(shares) + 1).cast("int")))
            .withColumn("limit", most_epochs * F.col("source_size"))
            .withColumn("total", F.sum("source_size").over(all_rows))
            .withColumn("weights", F.sum("weight").over(all_rows))
            .withColumn("level", (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0)))
                        / (F.col("weights") - F.coalesce(F.sum("weight").over(before), F.lit(0))))
            .withColumn("level", (F.col("total") - F.coalesce(F.sum(F.when(full, F.col("limit"))).over(all_rows), F.lit(0)))
                        / F.nullif(F.sum(F.when(~full, F.col("weight"))).over(all_rows), F.lit(0)))
            .withColumn("target", F.least(F.col("limit").cast("double"),
                                          F.col("weight") * F.col("level")))
            .drop("place", "weight", "limit", "total", "weights", "level"))


def mix_sources(documents: DataFrame, shares: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3,
                seed: int = 17, bucket_rows: int = 5000) -> DataFrame:
    """How often the mix takes each of ``documents`` (doc_id, text, source).

    Returns a row for each document: doc_id, text_hash, size (words), source_size, target (its
    source's) and copies (0 to ``most_epochs``). A source's taken words miss its target by half a document at
    most. Equal input gives equal output. Null texts have size 0. Rows with the same id draw the
    same key; their sizes break ties.

    A source of any size spreads over many tasks: keys fall into buckets of about ``bucket_rows``
    documents, the buckets' summed sizes find the one in which the budget ends, and only that
    bucket's documents are put in order.
    """
    words = word_count(F.col("text"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / 2.0 ** 53
    sized = saved(documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", words.alias("size"),
                                   text_quality(F.col("text"), words).alias("quality"))
                  .withColumn("key", -F.log(uniform) / F.col("quality")))
    sources = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"),
                                    F.avg("quality").alias("quality")), shares, most_epochs)
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    sources = saved(sources.withColumn("epochs", epochs)
                    .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
                    .withColumn("buckets", F.ceil(F.col("rows") / bucket_rows))
                    .withColumnsRenamed({"source": "of", "quality": "mean_quality"}))
    # Ascending in the key, and about evenly filled.
    bucket = F.floor((1 - F.exp(-F.col("key") * F.col("mean_quality"))) * F.col("buckets"))
    dealt = (sized.join(sources, F.col("source").eqNullSafe(F.col("of")))
             .withColumn("bucket", bucket))
    below = Window.partitionBy("of").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    last = (dealt.groupBy("of", "bucket").agg(F.sum("size").alias("words"), F.first("budget").alias("budget"))
            .withColumn("below", F.coalesce(F.sum("words").over(below), F.lit(0)))
            .where("below + words > budget").groupBy("of")
            .agg(F.min_by("below", "bucket").alias("below"), F.min("bucket").alias("last")))
    last = saved(last.withColumnRenamed("of", "cut_of"))
    dealt = dealt.join(last, F.col("of").eqNullSafe(F.col("cut_of")), "left")
    inside = F.col("last").isNull() | (F.col("bucket") < F.col("last"))
    sums = (Window.partitionBy("of").orderBy("key", "doc_id", "size")
            .rowsBetween(Window.unboundedPreceding, -1))
    so_far = F.col("below") + F.coalesce(F.sum("size").over(sums), F.lit(0))
    at_edge = F.coalesce(F.col("bucket") == F.col("last"), F.lit(False))
    parts = (dealt.where(~at_edge).withColumn("extra", inside),
             dealt.where(at_edge).withColumn("extra", so_far + F.col("size") / 2 <= F.col("budget")))
    return parts[0].unionByName(parts[1]).select(
        "doc_id", "text_hash", "size", "source_size", "target",
        F.least(F.col("epochs") + F.col("extra").cast("int"), F.lit(most_epochs)).cast("int").alias("copies"))


def mixed(documents: DataFrame, shares: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3) -> DataFrame:
    """The mix itself: ``documents`` with each row as often as ``mix_sources`` takes it."""
    equal = Window.partitionBy("doc_id", "text_hash")
    copies = mix_sources(documents, shares, most_epochs).select(
        "doc_id", "text_hash", "copies", F.row_number().over(equal.orderBy("copies")).alias("nth")).alias("mix")
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row"))
    rows = rows.withColumn("nth", F.row_number().over(equal.orderBy("text_hash")))
    same = F.col("rows.doc_id").eqNullSafe(F.col("mix.doc_id"))
    for column in ("text_hash", "nth"):
        same &= F.col(f"rows.{column}") == F.col(f"mix.{column}")
    return (rows.alias("rows").join(copies.where("copies > 0"), same)
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))
