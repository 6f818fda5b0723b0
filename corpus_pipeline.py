"""A training corpus from raw documents, in five stages.

Each stage takes (spark, documents, folder of the tables) and returns the documents that it keeps, in
the same columns; the last returns their places in training sequences. ``run`` applies all stages
and keeps what each returns as Parquet in the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripscore.llm import language_id, mixing, ngram_join, packing, secrets
from tripscore.session import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set each document's language by its text; drop documents without a letter. Where no document
    with a letter has a language to learn from, all keep what they have."""
    profiles = language_id.learn_profiles(docs)
    if not profiles:
        return docs.where(language_id.has_letter(F.col("text")))
    language = language_id.identifier(profiles)(F.col("text"))
    found = docs.select(F.struct("*").alias("row"), language["lang_pred"].alias("found"))
    return found.where(F.col("found") != language_id.UNKNOWN).select(
        *(F.col("found").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.keep_one(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    redacted = docs.withColumn("text", secrets.redactor(docs)(F.col("text")))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and sample documents so that sources have their target shares."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all tokens in sequences of 2,048. Executors still hold memory of the stages before, so
    their Python workers remember fewer words than packing alone would let them."""
    return packing.pack_pieces(packing.token_pieces(docs, kept_words=100_000))


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus/{name.replace(' ', '-')}")
    return docs
