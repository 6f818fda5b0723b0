"""One function for each corpus job, taking (spark, folder) of the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripscore.session import new_output_path

from . import (language_id, lexical_search, mixing, ngram_join, outliers, packing, secrets, sharding, token_files,
               toxicity, url_filters, vector_search, whitening)

#: Domains and folders whose pages are always taken, or never.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", vector_search.quantised(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources with weights 1, 2, 3 takes of every document."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files; return what the files hold of each."""
    path = new_output_path(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path)
    return token_files.token_digests(token_files.read_token_files(spark, path))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to 64 shards; return each one's shard as read back."""
    path = new_output_path(spark, "shards")
    sharding.write_shards(_table(spark, folder, "documents"), path, [f"shard-{i:03d}" for i in range(64)])
    return spark.read.parquet(path).select("doc_id", "shard", F.length("text").alias("n_chars"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return packing.pack_pieces(packing.token_pieces(_table(spark, folder, "documents")))


def held_out() -> Column:
    """Whether a document is kept aside to measure what was learned from the others."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles of the documents not held out."""
    documents = _table(spark, folder, "documents")
    profiles = language_id.learn_profiles(documents.where(~held_out()))
    language = language_id.identifier(profiles)(F.col("text"))
    return documents.select("doc_id", held_out().alias("held_out"), language.alias("language")).select(
        "doc_id", "held_out", "language.*")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, and how many others are that similar to it."""
    return ngram_join.near_duplicates(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to be labelled toxic, learned from labels not held out."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    labelled = documents.select("doc_id", "text").where(~held_out()).join(labels.select("doc_id", "toxic"), "doc_id")
    return toxicity.score_toxicity(documents, toxicity.learn(labelled)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether it is kept for its language and source."""
    return outliers.judge_quality(_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets: counts by pattern, a digest of the patterns' spans, and
    all spans as kind:start:end."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    kinds = F.array(*map(F.lit, secrets.KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(joined(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def ranked_benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item by the terms they share."""
    return lexical_search.ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight strongest components of all, scaled to unit variance."""
    scaled = whitening.whole_numbers(_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return whitening.whiten(scaled).withColumn("deviation", F.col("deviation").try_cast("long"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be taken by its URL: by the rule that decides, else by the kind of page."""
    rules = [(f"||{rule}", action, 1) for rule, action in URL_RULES.items()]
    rules += [(pattern, "block", 0) for pattern in url_filters.SERVICE_PAGES]
    judged = url_filters.judge_urls(_table(spark, folder, "pages"), spark.createDataFrame(
        rules, "pattern string, action string, priority int"))
    return judged.select("page_id", "host", "path", F.when(F.col("priority") == 1, F.ltrim("pattern", F.lit("|"))).alias("rule"),
                         F.coalesce("action", F.lit("allow")).alias("verdict"), "pattern")
