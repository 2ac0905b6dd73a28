"""Mix sources to target weights by thresholds on a hash of the document key.

A source that gets less than its own size keeps the documents whose hash lies below a
threshold; one that gets more takes whole copies of everything and a thresholded rest. The
threshold comes from histograms of words by (source, hash slot): the slot in which the budget
runs out is split again and again until it holds one key. Nothing is sorted, and a larger
budget always keeps what a smaller one kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeloom.session import staged
from timeloom.operators.joins import bounded_broadcast

KEY_BITS = 60
SLOT_BITS = 12
#: Sources are a curated list; their table is broadcast while it is this small.
MAX_BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.0,
                   max_repeats: int = 3) -> DataFrame:
    """Target size of each source.

    sizes: (source, source_size), one row per source. Sources in code-point order, null last,
    take the weights in turn. A source stops at max_repeats times its own size; what it leaves
    is shared by weight among the others. Adds column `target`.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = sizes.select("source", "source_size",
                           F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")).alias("w"),
                           (F.col("source_size") * max_repeats).cast("double").alias("cap"))
    everything = Window.partitionBy()
    # In order of cap per weight, sources are full up to some point and share evenly beyond it.
    fuller = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("budget") - F.coalesce(F.sum("cap").over(fuller), F.lit(0.0))
    left_w = F.sum("w").over(everything) - F.coalesce(F.sum("w").over(fuller), F.lit(0.0))
    judged = (weighed.withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
              .withColumn("full", F.col("cap") * left_w <= F.col("w") * left))
    spent = F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))
    open_w = F.sum(F.when(~F.col("full"), F.col("w"))).over(everything)
    return judged.withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(
        F.least("cap", F.col("w") * (F.col("budget") - spent) / open_w))).select("source", "source_size", "target")


def mix_sources(docs: DataFrame, key: str, source: str, size: str, weights: Sequence[float] = (5, 2, 1),
                share: float = 1.0, max_repeats: int = 3) -> DataFrame:
    """How often each document is taken so that sources reach their targets.

    docs: any rows with a key, a source and a size (0 or more; null counts as 0). Returns, per
    row: key, size, source_size, target (of its source), copies. Null sources form one source.
    Rows with the same key, source and size are taken together. The taken size of a source
    differs from its target by at most half of one document. An empty table gives no rows.
    """
    sized = F.coalesce(F.col(size), F.lit(0)).cast("long")
    rows = staged(docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"), sized.alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.col(key), F.col(source), sized), 64 - KEY_BITS).alias("h")), "mix-rows")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = staged(
        source_targets(sizes, weights, share, max_repeats)
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("long"))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "mix-targets")

    # The open slot of each source: its first hash, and what the budget leaves for it.
    open_slots = targets.select("source", F.lit(0).cast("long").alias("start"), F.col("rest"))
    for low in range(KEY_BITS - SLOT_BITS, -1, -SLOT_BITS):
        o = bounded_broadcast(open_slots.withColumnRenamed("source", "o_source"), MAX_BROADCAST_SOURCES)
        inside = rows.join(o, F.col("source").eqNullSafe(F.col("o_source"))
                           & (F.shiftrightunsigned("h", low + SLOT_BITS) == F.shiftrightunsigned("start", low + SLOT_BITS)))
        slots = inside.groupBy("source", "rest", F.shiftleft(F.shiftrightunsigned("h", low), low).alias("start")).agg(
            F.sum("size").alias("words"), F.min("h").alias("first"), F.max("h").alias("last"))
        before = F.coalesce(F.sum("words").over(
            Window.partitionBy("source").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        open_slots = staged(
            slots.withColumn("before", before).where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest")))
            .select("source", "start", (F.col("rest") - F.col("before")).alias("rest"), "words", "first", "last"), "mix-slots")
        if open_slots.where(F.col("first") < F.col("last")).isEmpty():
            break
    # One key is left in each open slot: it is taken if that brings the source nearer to its target.
    limits = open_slots.select(F.col("source").alias("l_source"), F.when(F.col("rest") * 2 >= F.col("words"), F.col("first") + 1)
                               .otherwise(F.col("first")).alias("limit"))
    # A source without an open slot has a rest of its whole size by rounding, or no words at all.
    per_source = bounded_broadcast(
        targets.join(limits, F.col("source").eqNullSafe(F.col("l_source")), "left")
        .select(F.col("source").alias("t_source"), "source_size", "target", "whole",
                F.coalesce("limit", F.when(F.col("rest") > 0, F.lit(1 << KEY_BITS)).otherwise(F.lit(0))).alias("limit")),
        MAX_BROADCAST_SOURCES)
    return rows.join(per_source, F.col("source").eqNullSafe(F.col("t_source"))).select(
        "key", "size", "source_size", "target",
        (F.col("whole") + (F.col("h") < F.col("limit")).cast("long")).alias("copies"))
