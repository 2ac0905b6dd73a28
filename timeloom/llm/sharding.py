"""Cut a corpus into shards of nearly equal size without splitting groups of equal texts.

Groups are put in the order of their text's hash and gathered into cells of that order; a
cell is the atomic unit. The smallest capacity with which a greedy walk over the cells needs
no more than the wanted shards is found by binary search, and the order is cut there.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeloom.llm.common import text_of
from timeloom.operators.joins import bounded_broadcast
from timeloom.session import staged

CELL_BITS = 16
#: Rows that one task numbers within a shard, about.
ROWS_PER_LANE = 50_000


def cut_positions(sizes: list[int], shards: int) -> list[int]:
    """First unit of shards 1, 2, ... for the contiguous partition with the smallest maximum.

    sizes: of the atomic units, in order. Within the smallest feasible capacity, each cut is
    placed where the shard comes nearest to an equal part of what is left, so that one very
    large unit does not leave the last shards empty.
    """
    ends = [0, *accumulate(sizes)]
    total, n = ends[-1], len(sizes)

    def reach(start: int, capacity: int) -> int:
        return bisect_right(ends, ends[start] + capacity) - 1

    def feasible(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = reach(at, capacity)
            if at == n:
                return True
        return False

    low, high = max([0, *sizes]), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if feasible(middle) else (middle + 1, high)
    needed = [0] * (n + 1)  # shards for the units from here on
    for i in range(n - 1, -1, -1):
        needed[i] = 1 + needed[reach(i, low)]
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        aim = ends[at] + (total - ends[at]) / (left + 1)
        cut = bisect_right(ends, aim) - 1
        cut += cut < n and ends[cut + 1] - aim < aim - ends[cut]
        cut = min(max(cut, at), reach(at, low))
        while needed[cut] > left:
            cut += 1
        cuts.append(cut)
        at = cut
    return cuts


def assign_shards(docs: DataFrame, key: str, text: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every row, shards being equal in bytes as far as equal texts allow.

    Size is the UTF-8 bytes of the text plus 1. Returns: key, size, text_crc32, shard, slot.
    Slots number the rows of a shard from 0 without gaps. Null texts count as empty and lie
    with the empty ones; null or repeated keys are rows like others; an empty table gives none.
    """
    body = text_of(F.col(text))
    rows = staged(docs.select(
        F.col(key).alias("key"), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(body), 64 - CELL_BITS).cast("int").alias("cell")), "shard-rows")
    # At most 2^CELL_BITS rows, however large the corpus.
    cells = sorted(rows.groupBy("cell").agg(F.sum("size"), F.count(F.lit(1))).collect())
    cuts = cut_positions([c[1] for c in cells], shards)
    firsts = [cells[c][0] if c < len(cells) else 1 << CELL_BITS for c in cuts]
    shard: Column = F.lit(0)
    for first in firsts:
        shard = shard + (F.col("cell") >= first).cast("int")

    # Each shard is numbered in lanes, dealt by a hash of the row, so that no task numbers a whole shard.
    lanes = max(64, sum(c[2] for c in cells) // (shards * ROWS_PER_LANE))
    laned = rows.select("*", shard.alias("shard"), F.pmod(F.xxhash64("key", "text_crc32", "size"), F.lit(lanes)).cast("int").alias("lane"))
    earlier = Window.partitionBy("n_shard").orderBy("n_lane").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bounded_broadcast(laned.groupBy(F.col("shard").alias("n_shard"), F.col("lane").alias("n_lane")).agg(F.count(F.lit(1)).alias("n"))
                                .select("n_shard", "n_lane", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")))
    place = F.row_number().over(Window.partitionBy("shard", "lane").orderBy("key", "text_crc32", "size"))
    return (laned.withColumn("place", place)
            .join(offsets, (F.col("shard") == F.col("n_shard")) & (F.col("lane") == F.col("n_lane")))
            .select("key", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).cast("long").alias("slot")))
