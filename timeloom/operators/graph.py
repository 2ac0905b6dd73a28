"""Membership graph: band-person rows, the time-directed lineage between timeline bands,
its undirected families and its forward reach."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeloom.functions.dates import strict_year
from timeloom.operators.components import connected_components
from timeloom.operators.joins import salted_pairs
from timeloom.operators.ranking import global_row_number
from timeloom.params import SMALL_COUNTER_CAP
from timeloom.session import staged


def band_members(raw_artists: DataFrame) -> DataFrame:
    """Distinct (band_mbid, person_mbid, y_begin, y_end) rows.

    Years are read strictly (no window or order check) before de-duplicating, so relations
    that differ only in unreadable date text collapse; relations without a person are dropped.
    """
    rel = raw_artists.select(F.col("mbid").alias("band_mbid"), F.explode("members").alias("_m"))
    return (
        rel.where(F.col("_m.mbid").isNotNull())
        .select(
            "band_mbid",
            F.col("_m.mbid").alias("person_mbid"),
            strict_year(F.col("_m.begin")).alias("y_begin"),
            strict_year(F.col("_m.end")).alias("y_end"),
        )
        .distinct()
    )


def lineage_edges(person_bands: DataFrame, hot_threshold: int = 5_000, salt_buckets: int = 64) -> DataFrame:
    """Edges src -> dst between bands sharing a person, src.y0 < dst.y0 strictly.

    person_bands: (person_mbid, i, y0). Rows are de-duplicated first, so repeated stints of
    one person in one band count once; persons in very many bands are salted (see
    `salted_pairs`). shared = distinct shared persons, capped at 255.
    """
    distinct_rows = person_bands.select("person_mbid", "i", "y0").distinct()
    pairs = salted_pairs(distinct_rows, "person_mbid", "i", "y0", hot_threshold, salt_buckets)
    return pairs.groupBy("src", "dst").agg(
        F.least(F.count(F.lit(1)), F.lit(SMALL_COUNTER_CAP)).cast("short").alias("shared")
    )


def member_lineage(members: DataFrame, frieze: DataFrame) -> DataFrame:
    """Directed, weighted edges between timeline bands that share members.

    Membership years are ignored; only timeline bands take part; equal start years give no edge.
    """
    rows = frieze.select(F.col("mbid").alias("_fm"), "i", F.col("y0").cast("int").alias("y0"))
    pb = members.select("band_mbid", "person_mbid").join(rows, F.col("band_mbid") == F.col("_fm"), "inner")
    return lineage_edges(pb.select("person_mbid", "i", "y0"))


def lineage_neighbours(lineage: DataFrame, frieze: DataFrame) -> DataFrame:
    """Each lineage edge seen from both ends: i, neighbour, direction of the neighbour (`earlier`
    or `later`), its name and start year, and the persons shared."""
    ends = lineage.select(F.inline(F.array(
        F.struct(F.col("dst").alias("i"), F.col("src").alias("neighbour"), F.lit("earlier").alias("direction"), "shared"),
        F.struct(F.col("src").alias("i"), F.col("dst").alias("neighbour"), F.lit("later").alias("direction"), "shared"))))
    named = frieze.select(F.col("i").alias("neighbour"), F.col("name").alias("neighbour_name"), F.col("y0").alias("neighbour_y0"))
    return ends.join(named, "neighbour").select("i", "neighbour", "direction", "neighbour_name", "neighbour_y0", "shared")


def lineage_components(lineage: DataFrame) -> DataFrame:
    """Connected components of the undirected lineage graph.

    Rows without edges are absent. Output: i, component (smallest i in the component), size.
    """
    labels = connected_components(lineage.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("i"), "component", F.col("size").cast("long").alias("size"))


def _heights(edges: DataFrame) -> DataFrame:
    """(node, height) of an acyclic graph: the largest number of edges on a path from the node on."""
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    heights = staged(nodes.withColumn("height", F.lit(0)), "heights")
    while True:
        following = edges.join(heights, F.col("dst") == F.col("node")).groupBy("src").agg((F.max("height") + 1).alias("found"))
        higher = staged(heights.join(following, F.col("node") == F.col("src"), "left").select(
            "node", F.greatest("height", "found").alias("height"), (F.col("found") > F.col("height")).alias("changed")), "heights")
        heights = higher.select("node", "height")
        if higher.where("changed").isEmpty():
            return heights


def _reach_counts(edges: DataFrame, state_bytes: int) -> DataFrame:
    """(src, descendants, depth) of a graph whose edges all lead from a smaller to a larger number.

    Reachable nodes are counted in blocks of targets. A task reads the edges that can lead to its
    block from the last source to the first and keeps one bit per node and target, so each
    source finds the bits of its successors complete. Pairs are counted, but never stored.
    """
    size = (edges.agg(F.max("dst")).first()[0] or 0) + 1
    width = 64 * max(1, min(state_bytes * 8 // size, -(-size // 32)) // 64)
    last = (size - 1) // width
    lists = edges.groupBy("src").agg(F.collect_set("dst").alias("dsts"))
    blocks = F.sequence(F.floor(F.array_min("dsts") / width).cast("int"), F.lit(last).cast("int"))
    copies = lists.select(F.explode(blocks).alias("block"), "src", "dsts").select(
        "block", "src", F.filter("dsts", lambda dst: dst < (F.col("block").cast("long") + 1) * width).alias("dsts"))

    def counted(block: int, bits: np.ndarray, depth: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(bits), 10_000):
            src = start + np.flatnonzero(depth[start:start + 10_000])
            n = np.bitwise_count(bits[src]).sum(axis=1, dtype=np.int64) - (src >= block * width)  # a node's own bit does not count
            yield pa.record_batch([pa.array(src), pa.array(n), pa.array(depth[src])], ["src", "descendants", "depth"])

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, bits, depth = None, None, None
        for batch in batches:
            dsts = batch.column(2)
            ends, flat = dsts.offsets.to_numpy() - dsts.offsets[0].as_py(), dsts.flatten().to_numpy()
            for k, (block, src) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                if block != at:
                    if at is not None:
                        yield from counted(at, bits, depth)
                    at, own = block, np.arange(width)
                    bits, depth = np.zeros(((at + 1) * width, width // 64), np.uint64), np.zeros((at + 1) * width, np.int32)
                    bits[at * width + own, own // 64] = np.uint64(1) << (own % 64).astype(np.uint64)
                following = flat[ends[k]:ends[k + 1]]
                bits[src] |= np.bitwise_or.reduce(bits[following], axis=0)
                depth[src] = depth[following].max() + 1
        if at is not None:
            yield from counted(at, bits, depth)

    ordered = copies.repartition(last + 1, "block").sortWithinPartitions("block", F.desc("src"))
    found = ordered.mapInArrow(sweep, "src long, descendants long, depth int")
    return found.groupBy("src").agg(F.sum("descendants").alias("descendants"), F.max("depth").alias("depth"))


def lineage_descendants(spark: SparkSession, lineage: DataFrame, state_bytes: int = 1 << 28) -> DataFrame:
    """For each band with outgoing edges: distinct bands reachable forward and the longest path.

    Edges always point to a strictly later start year, so the graph is acyclic, and timeline
    indices rise along them. Nodes numbered otherwise are numbered anew by their height.
    state_bytes bounds the memory of a task.
    """
    edges = lineage.select(F.col("src").cast("long"), F.col("dst").cast("long"))
    if edges.where("src >= dst OR src < 0").isEmpty():
        return _reach_counts(edges, state_bytes).withColumnRenamed("src", "i")
    falling = _heights(edges).withColumn("fall", -F.col("height"))
    numbers = staged(global_row_number(falling, [F.col("fall")], ["fall", "node"], "place"), "places")
    ends = [numbers.select(F.col("node").alias(f"_{end}"), F.col("place").alias(f"{end}_place")) for end in ("src", "dst")]
    renumbered = edges.join(ends[0], F.col("src") == F.col("_src")).join(ends[1], F.col("dst") == F.col("_dst")).select(
        F.col("src_place").alias("src"), F.col("dst_place").alias("dst"))
    return _reach_counts(renumbered, state_bytes).join(numbers, F.col("src") == F.col("place")).select(
        F.col("node").alias("i"), "descendants", "depth")
