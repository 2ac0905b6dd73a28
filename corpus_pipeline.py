"""From raw documents to shards for training.

Toxic documents go, one document of each group of near copies stays, documents that hold
benchmark items go, sources are mixed to their target weights, and what is left is put into
shards. Each stage works on what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeloom.llm import decontamination, mixing, near_join, sharding, toxicity
from timeloom.llm.common import word_count
from timeloom.llm.jobs import training_labels
from timeloom.session import apply_recommended_conf, staged
from timeloom.sources.records import table_path


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    gone = keys.select(F.col("key").alias("gone_key"))
    return docs.join(gone, docs["doc_id"] == gone["gone_key"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    labels = training_labels(spark.read.parquet(table_path(data_dir, "labels")))
    return _without(docs, toxicity.score_toxicity(docs, "doc_id", "text", labels).where("score >= 0.5"))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Near copies share 80 percent of their 5-word shingles; the smallest doc_id of a group stays."""
    return _without(docs, near_join.near_groups(docs, "doc_id", "text", width=5, percent=80).where("key != component"))


def drop_benchmark_holders(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return _without(docs, decontamination.find_benchmark(docs, "doc_id", "text", benchmark, "item_id", "text"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A document that the mix takes several times stands there as often."""
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    taken = mixing.mix_sources(sizes, "doc_id", "source", "size").where("copies > 0")
    copies = taken.groupBy(F.col("key").alias("taken_key")).agg(F.max("copies").cast("int").alias("taken_copies"))
    joined = docs.join(copies, docs["doc_id"].eqNullSafe(copies["taken_key"]))
    return joined.select(*[docs[c] for c in docs.columns], F.explode(F.array_repeat(F.lit(0), F.col("taken_copies"))).alias("taken_copy")).drop("taken_copy")


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shard and slot of each document of the mix."""
    return sharding.assign_shards(docs, "doc_id", "text").withColumnRenamed("key", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_near_copy),
    ("benchmark", drop_benchmark_holders),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written and read again."""
    apply_recommended_conf(spark)
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
