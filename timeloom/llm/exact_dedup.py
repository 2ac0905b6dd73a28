"""Exact deduplication with an extendible-hash index on shared files.

Texts are keyed by a 64-bit hash. The index is a directory over the leading bits of that
hash: a bucket that holds more than its capacity is split in two by one more bit, doubling
the directory where needed. Each bucket is a range of hashes with one owner. Texts that
share a hash form a chain there and are told apart by their bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeloom.llm.common import text_of
from timeloom.operators.joins import bounded_broadcast
from timeloom.session import staged

FINE_BITS = 16
FIRST_BITS = 3


def normalised(column: Column) -> Column:
    """Null as empty, and each run of ASCII white space as one space."""
    return F.regexp_replace(text_of(column), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def directory(slots: DataFrame, capacity: int) -> DataFrame:
    """Bucket of each fine slot, as its depth in bits and its prefix.

    slots: (slot, entries), slot being the leading FINE_BITS bits of the hash, so that there are
    2^FINE_BITS rows at most. All buckets start at FIRST_BITS bits. Each round doubles the
    directory by one bit, in which only the buckets over capacity are split. A single slot over
    capacity stays whole.
    """
    slots = slots.withColumn("depth", F.lit(FIRST_BITS))
    prefix = F.expr(f"shiftrightunsigned(slot, {FINE_BITS} - depth)")
    for depth in range(FIRST_BITS, FINE_BITS):
        load = F.sum("entries").over(Window.partitionBy("depth", prefix))
        slots = staged(slots.withColumn("overfull", (F.col("depth") == depth) & (load > capacity)), "index-directory")
        if slots.where("overfull").isEmpty():
            break
        slots = slots.select("slot", "entries", (F.col("depth") + F.col("overfull").cast("int")).alias("depth"))
    return slots.select("slot", F.col("depth").alias("bucket_depth"), prefix.alias("bucket"))


def build_index(texts: DataFrame, capacity: int = 1_000_000) -> DataFrame:
    """The index over (key, text): one entry per distinct text.

    Entries: bucket_depth, bucket, hash, chain (0 for the first text of a hash, 1 for the next
    ...), digest (SHA-256 of the text), keep_key (smallest key), group_size.
    """
    # Grouping by the text itself compares bytes; copies are merged before they are shuffled.
    distinct = staged(
        texts.groupBy(F.xxhash64("text").alias("hash"), "text")
        .agg(F.min("key").alias("keep_key"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("text", 256).alias("digest"), "keep_key", "group_size"), "index-entries")
    slot = F.shiftrightunsigned("hash", 64 - FINE_BITS).cast("int")
    buckets = directory(distinct.groupBy(slot.alias("slot")).agg(F.count(F.lit(1)).alias("entries")), capacity)
    chain = F.row_number().over(Window.partitionBy("bucket_depth", "bucket", "hash").orderBy("digest")) - 1
    return distinct.join(bounded_broadcast(buckets, 1 << FINE_BITS), slot == F.col("slot")).select(
        "bucket_depth", "bucket", "hash", chain.alias("chain"), "digest", "keep_key", "group_size")


def deduplicate(docs: DataFrame, key: str, text: str, capacity: int = 1_000_000) -> DataFrame:
    """For every row, which row of its equal texts stays: the one with the smallest key.

    Texts are equal when identical after `normalised`. Returns key, keep_key, group_size,
    kept, digest, one row per input row. Null texts count as empty. A null key stays only
    if its group has no other key; of rows that repeat the smallest key all are kept.
    """
    rows = docs.select(F.col(key).alias("key"), normalised(F.col(text)).alias("text"))
    index = staged(build_index(rows, capacity), "dedup-index")
    entries = index.select(F.col("hash").alias("e_hash"), F.col("digest").alias("e_digest"), "keep_key", "group_size")
    keyed = rows.select("key", F.xxhash64("text").alias("hash"), F.sha2("text", 256).alias("digest"))
    return keyed.join(entries, (F.col("hash") == F.col("e_hash")) & (F.col("digest") == F.col("e_digest"))).select(
        "key", "keep_key", "group_size", F.col("key").eqNullSafe(F.col("keep_key")).alias("kept"), "digest")
