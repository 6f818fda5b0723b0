"""Finding known texts within a few single-character edits of typed ones.

Two texts that few edits part still share a text that both give when as many characters are deleted.
So both sides are indexed by their deletion variants, an equality join finds the candidates, and
only those are compared by edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deletions(text: Column, most: int) -> Column:
    """The distinct texts that ``text`` gives when up to ``most`` characters are deleted, itself
    included."""
    def shorter(t: Column) -> Column:
        places = F.when(F.length(t) > 0, F.sequence(F.lit(1), F.length(t))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))

    found = last = F.array(text)
    for _ in range(most):
        last = F.array_distinct(F.flatten(F.transform(last, shorter)))
        found = F.concat(found, last)
    return F.array_distinct(found)


def close_texts(typed: DataFrame, known: DataFrame, most: int) -> DataFrame:
    """Every row of ``typed`` with every row of ``known`` whose text takes at most ``most``
    insertions, deletions and replacements, as ``n_edits``.

    The texts are in the columns ``typed_name`` and ``known_name``. Only typed texts short enough to
    be near a known one are indexed, so a long one costs nothing.
    """
    longest = F.broadcast(known.agg(F.coalesce(F.max(F.length("known_name")), F.lit(0)).alias("longest")))  # one row
    short = typed.join(longest, F.length("typed_name") <= F.col("longest") + most).drop("longest")
    left = short.withColumn("variant", F.explode(deletions(F.col("typed_name"), most)))
    right = known.withColumn("variant", F.explode(deletions(F.col("known_name"), most)))
    return (left.join(right, "variant").drop("variant").distinct()
            .withColumn("n_edits", F.levenshtein("typed_name", "known_name"))
            .where(F.col("n_edits") <= most))
