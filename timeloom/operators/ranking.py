"""Gap-free global row numbers without funnelling a table through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def id_prefix(col: str, chars: int = 2) -> Column:
    """First characters of an id: a coarsening of the id's binary order (a <= b implies
    prefix(a) <= prefix(b)), so prefix buckets are contiguous ranges of that order."""
    return F.substring(F.col(col), 1, chars)


def global_row_number(df: DataFrame, buckets: list[Column], order: list[str], out: str = "i") -> DataFrame:
    """Add a 0-based row number over the total order (buckets..., order...).

    `buckets` must be a monotone coarsening of `order` (e.g. (y0, prefix of id) for order
    (y0, id)). Rows are numbered inside each bucket by a window partitioned on the bucket, and
    each bucket's offset is the running count of all earlier buckets. Only the bucket counts
    (bounded by the number of buckets, not by the data) pass through a single-partition window,
    so a hot leading key such as one busy year is still spread over many tasks.
    """
    names = [f"_b{k}" for k in range(len(buckets))]
    tagged = df.select("*", *[b.alias(n) for b, n in zip(buckets, names)])
    counts = tagged.groupBy(*names).agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.orderBy(*[F.col(n).asc_nulls_first() for n in names]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*names, F.coalesce(F.sum("_cnt").over(running), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*names).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    numbered = tagged.withColumn("_rn", F.row_number().over(inner))
    joined = numbered.join(F.broadcast(offsets), [numbered[n].eqNullSafe(offsets[n]) for n in names], "inner")
    keep = [numbered[c] for c in df.columns]
    return joined.select(*keep, (F.col("_offset") + F.col("_rn") - F.lit(1)).cast("long").alias(out))
