"""Join helpers: size-checked broadcasts and a salted self-join for hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default ceiling on rows of a side that may be broadcast. Callers pass tables whose size is
# bounded by a vocabulary or a curated file; the count proves it before the hint is given.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """`broadcast(df)` when df is proven to hold at most max_rows rows, else df unchanged.

    Counting runs a job, so pass cached or cheap-to-scan frames. Beyond the bound the join
    falls back to a shuffle join (which AQE may still turn into a broadcast at run time).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_group_facts(rows: DataFrame, facts: DataFrame, key: str, size: str, share: int = 1_000) -> DataFrame:
    """Inner join of rows with one row of facts per key, safe against keys that hold many rows.

    facts must be cheap to scan (a stored table); `size` is the number of rows a key has. Keys
    with more than one part in `share` of all rows are at most `share` many, so their facts are
    broadcast and their rows stay where they are. Only the rows of all other keys are shuffled.
    """
    limit = (facts.agg(F.sum(size)).first()[0] or 0) // share
    hot = F.broadcast(facts.where(F.col(size) > limit))
    others = rows.join(hot.select(key), key, "left_anti")
    return rows.join(hot, key).unionByName(others.join(facts.where(F.col(size) <= limit), key))


def null_safe_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    """Join condition matching NULL keys to NULL keys (an equi-join Spark can still hash)."""
    cond = None
    for lcol, rcol in pairs:
        c = left[lcol].eqNullSafe(right[rcol])
        cond = c if cond is None else cond & c
    return cond


def salted_pairs(
    df: DataFrame,
    key: str,
    node: str,
    order: str,
    hot_threshold: int = 5_000,
    salt_buckets: int = 64,
) -> DataFrame:
    """All (a, b) node pairs sharing `key` with a.order < b.order, one row per (key, a, b).

    A plain self-join sends every row of a key to one task, so a key with k rows makes that
    task emit about k*k/2 pairs. Keys with more than `hot_threshold` rows are split instead:
    the left side is spread over `salt_buckets` salts by a hash of the node and the right side
    is copied once per salt, so each pair is still produced exactly once but by many tasks.
    The hot-key list has at most rows/hot_threshold entries; it is broadcast once its count
    is checked, and joined by a shuffle beyond that.

    df: distinct rows of (key, node, order). Returns key, src node, src order, dst node, dst order.
    """
    degree = df.groupBy(key).agg(F.count(F.lit(1)).alias("_deg"))
    hot = degree.where(F.col("_deg") > hot_threshold).select(F.col(key).alias("_hot_key"))
    hot = bounded_broadcast(hot)
    tagged = df.join(hot, df[key] == hot["_hot_key"], "left").withColumn("_hot", F.col("_hot_key").isNotNull()).drop("_hot_key")
    left = tagged.select(
        F.col(key),
        F.col(node).alias("src"),
        F.col(order).alias("src_order"),
        F.when(F.col("_hot"), F.pmod(F.xxhash64(F.col(node)), F.lit(salt_buckets))).otherwise(F.lit(0)).cast("int").alias("_salt"),
    )
    right = tagged.select(
        F.col(key).alias("_rkey"),
        F.col(node).alias("dst"),
        F.col(order).alias("dst_order"),
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))).alias("_rsalt"),
    )
    joined = left.join(
        right,
        (left[key] == right["_rkey"]) & (left["_salt"] == right["_rsalt"]) & (left["src_order"] < right["dst_order"]),
        "inner",
    )
    return joined.select(key, "src", "src_order", "dst", "dst_order")
