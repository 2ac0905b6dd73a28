"""The corpus operators applied to a folder of tables, with production parameters.

Each job takes (spark, data_dir) and reads whole tables there: `documents` (doc_id, text,
source, lang, ...), `pages` (page_id, url), `benchmark` (item_id, text), `labels` (doc_id, quality,
toxic), `embeddings` (vec_id, embedding).
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeloom.llm import (decontamination, exact_dedup, filter_audit, licenses, line_dedup, mixing, near_join, pii, sharding,
                          toxicity, url_filter, vector_join, whitening)
from timeloom.llm.common import word_count
from timeloom.session import apply_recommended_conf
from timeloom.sources.records import table_path

URL_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_recommended_conf(spark)
    return spark.read.parquet(table_path(data_dir, name))


def training_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, toxic) without every fifth document, which is held out to measure the score."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0).select("doc_id", "toxic")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or reworded."""
    return decontamination.find_benchmark(
        _table(spark, data_dir, "documents"), "doc_id", "text", _table(spark, data_dir, "benchmark"), "item_id", "text"
    ).withColumnsRenamed({"key": "doc_id", "item": "item_id"})


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    scored = toxicity.score_toxicity(_table(spark, data_dir, "documents"), "doc_id", "text",
                                     training_labels(_table(spark, data_dir, "labels")))
    return scored.select(F.col("key").alias("doc_id"), (F.crc32(F.col("key").cast("string")) % 5 == 0).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def delete_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without later copies of runs of at least 3 lines or 50 words."""
    return line_dedup.delete_repeated_lines(_table(spark, data_dir, "documents"), "doc_id", "text").withColumnRenamed("key", "doc_id")


def replace_personal_data(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Every document with surrogates for personal data.

    Pass a secret to get the same surrogates again; without one, each run draws its own.
    """
    return pii.replace_personal_data(_table(spark, data_dir, "documents"), "doc_id", "text", secret or token_hex(32)).withColumnRenamed("key", "doc_id")


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"), "doc_id", "text").withColumnRenamed("key", "doc_id")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document gives to a mix of sources weighted 5, 2, 1 in turn, which is as
    large as the corpus and repeats no document more than 3 times."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.mix_sources(docs, "doc_id", "source", "size").select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def deduplicate_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the one that stays of its equal texts."""
    return exact_dedup.deduplicate(_table(spark, data_dir, "documents"), "doc_id", "text").select(
        F.col("key").alias("doc_id"), F.col("keep_key").alias("keep_id"), "group_size", "kept", F.col("digest").alias("text_sha256"))


def filter_urls(spark: SparkSession, data_dir: str, labelled: DataFrame) -> DataFrame:
    """Allow or block every page by its URL; labelled: (host, path, verdict) to learn from."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), "page_id", "url", labelled, URL_RULES).withColumnRenamed("key", "page_id")


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles agree to 85 percent."""
    return near_join.near_groups(_table(spark, data_dir, "documents"), "doc_id", "text").select(
        F.col("key").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 16 shards of nearly equal bytes, equal texts together."""
    return sharding.assign_shards(_table(spark, data_dir, "documents"), "doc_id", "text").select(
        F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding whitened on the first four principal components."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"), "vec_id", "embedding").withColumnRenamed("key", "vec_id").withColumn(
        "deviation", F.col("deviation").cast("long"))


def group_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return vector_join.near_vectors(_table(spark, data_dir, "embeddings"), "vec_id", "embedding").withColumnsRenamed(
        {"key": "vec_id", "component": "component_id"})


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove per language, in every order of applying them."""
    labels = _table(spark, data_dir, "labels").withColumnRenamed("doc_id", "key")
    return filter_audit.audit_filters(_table(spark, data_dir, "documents"), "doc_id", "text", "lang", labels)
