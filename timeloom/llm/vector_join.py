"""Near-duplicate embeddings by sorted projection passes.

A pass hashes each vector to the signs of its projections on random directions and sorts the
vectors by these bits, most significant first, so that similar ones mostly come to lie close
together. Neighbours in a bounded window are compared exactly. What one pass puts far apart,
others put together; the links of all passes are united to groups. Within a group every vector
then counts its links exactly, so a link that no window held still counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeloom.llm.vectors import is_finite_vector, matrix
from timeloom.operators.components import connected_components
from timeloom.operators.joins import join_group_facts
from timeloom.session import staged

WINDOW = 1024
BITS = 62
# Vectors of one group that are compared all with all in a task. Larger groups are cut into shells.
GROUP = 4096
SHELLS = 32


def _unit(column: pa.Array) -> np.ndarray:
    x = matrix(column)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _clusters(near: np.ndarray) -> np.ndarray:
    """Smallest member of the connected component of each node; near: adjacency matrix."""
    label = np.arange(len(near))
    seen = near.sum(axis=1) <= 1
    for start in range(len(near)):
        if seen[start]:
            continue
        member, edge = near[start].copy(), near[start]
        while edge.any():
            reached = near[edge].any(axis=0)
            edge = reached & ~member
            member |= reached
        label[member], seen = start, seen | member
    return label


def passes_needed(n: int, threshold: float, window: int = WINDOW, recall: float = 0.999) -> int:
    """Passes after which a pair just at the threshold has met in a window with probability `recall`.

    Two vectors share the sign on a random direction with probability 1 - angle / pi, and meet if
    they share so many leading bits that only half a window of vectors does.
    """
    bits = max(0.0, math.log2(max(n, 1) / (window / 2)))
    meet = (1 - math.acos(threshold) / math.pi) ** math.ceil(bits)
    return 1 if meet >= recall else math.ceil(math.log(1 - recall) / math.log(1 - meet))


def projection_pass(vectors: DataFrame, length: int, number: int, threshold: float, window: int = WINDOW) -> DataFrame:
    """Links (a, b) that connect all vectors that one pass finds near each other.

    vectors: (id, vector), ids being longs. b is one member of a's group in the window, so that
    there are no more links than vectors, however large the group.
    """
    directions = np.random.default_rng([11, number]).standard_normal((length, BITS))
    kind = vectors.schema["vector"].dataType.simpleString()
    weights = 1 << np.arange(BITS, dtype=np.int64)[::-1]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = matrix(batch.column(1)) @ directions > 0 if batch.num_rows else np.zeros((0, BITS), bool)
            yield pa.record_batch([pa.array(bits @ weights, pa.int64()), *batch.columns], ["hash", "id", "vector"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = np.empty(0, np.int64), np.empty((0, length))
        for batch in batches:
            for start in range(0, batch.num_rows, window // 2):
                part = batch.slice(start, window // 2)
                ids, rows = np.append(ids, np.asarray(part.column(0))), np.vstack([rows, _unit(part.column(1))])
                label = _clusters(rows @ rows.T >= threshold)
                linked = label != np.arange(len(label))
                yield pa.record_batch([pa.array(ids[linked]), pa.array(ids[label[linked]])], ["a", "b"])
                ids, rows = ids[-(window // 2):], rows[-(window // 2):]

    in_order = vectors.mapInArrow(hashed, f"hash long, id long, vector {kind}").repartitionByRange("hash", "id").sortWithinPartitions("hash", "id")
    return in_order.select("id", "vector").mapInArrow(compared, "a long, b long")


def _count_links(cells: DataFrame, length: int, threshold: float) -> DataFrame:
    """(id, links): copies of the cell's targets that are near each probe of the cell.

    cells: (component, shell, block, slice, probe, id, copies, vector). A cell has few targets;
    they are held while its probes, of any number, pass by.
    """
    names = ["component", "shell", "block", "slice", "probe"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, targets, copies = None, np.empty((0, length)), np.empty(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            places = np.column_stack([np.asarray(batch.column(k), np.int64) for k in range(5)])
            ids, weights, unit = np.asarray(batch.column(5)), np.asarray(batch.column(6)), _unit(batch.column(7))
            cuts = [0, *(np.flatnonzero((places[1:] != places[:-1]).any(axis=1)) + 1), len(places)]
            links = np.zeros(len(ids), np.int64)
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                here = tuple(places[lo, :4])
                if places[lo, 4] == 0:
                    same = here == cell
                    targets = np.vstack([targets, unit[lo:hi]]) if same else unit[lo:hi]
                    copies = np.append(copies, weights[lo:hi]) if same else weights[lo:hi]
                    cell = here
                    continue
                for at in range(lo, hi, WINDOW):
                    to = min(at + WINDOW, hi)
                    links[at:to] = (unit[at:to] @ targets.T >= threshold) @ copies
            probes = places[:, 4] == 1
            yield pa.record_batch([pa.array(ids[probes]), pa.array(links[probes])], ["id", "links"])

    return cells.select(*names, "id", "copies", "vector").repartition(*names[:4]).sortWithinPartitions(*names).mapInArrow(count, "id long, links long")


def _shells(members: DataFrame, leaders: DataFrame, threshold: float) -> DataFrame:
    """members with `shell`, their angle to their group's leader in parts of the threshold's angle."""
    joined = join_group_facts(members.drop("size"), leaders, "component", "size").select("component", "size", "id", "copies", "vector", "leader")
    width = math.acos(threshold) / SHELLS

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosine = (_unit(batch.column(4)) * _unit(batch.column(5))).sum(axis=1) if batch.num_rows else np.empty(0)
            shell = (np.arccos(np.clip(cosine, -1, 1)) / width).astype(np.int32)
            yield pa.record_batch([*batch.columns[:5], pa.array(shell)], ["component", "size", "id", "copies", "vector", "shell"])

    kind = members.schema["vector"].dataType.simpleString()
    return joined.mapInArrow(place, f"component long, size long, id long, copies long, vector {kind}, shell int")


def _large_group_links(members: DataFrame, length: int, threshold: float) -> DataFrame:
    """(id, links) within groups too large for one task, in parts that add up.

    Two vectors whose angles to the leader add up to less than the threshold's angle are near;
    two whose angles differ by more are not. Only shells between these cases are compared.
    """
    leaders = staged(members.where("id = component").select("component", "size", F.col("vector").alias("leader")), "vector-leaders")
    placed = staged(_shells(members, leaders, threshold), "vector-shells")
    shells = staged(placed.groupBy("component", "shell").agg(
        F.sum("copies").alias("shell_copies"), F.count(F.lit(1)).alias("vectors"), F.max("size").alias("size")), "vector-shell-sizes")
    other = shells.select(F.col("component").alias("c"), F.col("shell").alias("s"), F.col("shell_copies").alias("near"))
    sure = shells.join(other, (F.col("component") == F.col("c")) & (F.col("shell") + F.col("s") + 2 < SHELLS)).groupBy("component", "shell").agg(
        F.sum("near").alias("links"), F.max("vectors").alias("vectors"))
    place = F.struct("component", "shell").alias("place")
    within = join_group_facts(placed.select("id", place), staged(sure.select(place, "links", "vectors"), "vector-sure-links"), "place", "vectors").select("id", "links")

    blocks = F.ceil(F.col("vectors") / WINDOW).cast("int")
    slices = F.ceil(F.col("size") / (64 * WINDOW)).cast("int")
    sizes = shells.select(F.col("component").alias("c"), F.col("shell").alias("s"), blocks.alias("blocks"), slices.alias("slices"))
    unsure = (F.col("shell") + F.col("s") + 2 >= SHELLS) & (F.abs(F.col("shell") - F.col("s")) <= SHELLS + 1)
    probes = placed.join(sizes, (F.col("component") == F.col("c")) & unsure).select(
        "component", F.col("s").alias("shell"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64("id"), F.col("slices")).cast("int").alias("slice"), F.lit(1).alias("probe"), "id", "copies", "vector")
    targets = placed.join(sizes, (F.col("component") == F.col("c")) & (F.col("shell") == F.col("s"))).select(
        "component", "shell", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.lit(0).alias("probe"), "id", "copies", "vector")
    return within.unionByName(_count_links(targets.unionByName(probes), length, threshold))


def group_links(members: DataFrame, length: int, threshold: float, group: int = GROUP) -> DataFrame:
    """(id, links) for members (component, size, id, copies, vector), own copies included."""
    small = members.where(F.col("size") <= group).select(
        "component", F.lit(0).alias("shell"), F.lit(0).alias("block"), F.lit(0).alias("slice"), F.explode(F.array(F.lit(0), F.lit(1))).alias("probe"),
        "id", "copies", "vector")
    found = _count_links(small, length, threshold)
    large = members.where(F.col("size") > group)
    if not large.isEmpty():
        found = found.unionByName(_large_group_links(large, length, threshold))
    return found.groupBy("id").agg(F.sum("links").alias("links"))


def near_vectors(embeddings: DataFrame, key: str, vector: str, threshold: float = 0.95) -> DataFrame:
    """For each vector its number of links and its group, vectors linking at a cosine of threshold or more.

    Returns one row per row: key, n_links (other rows linked directly), component (smallest key
    reachable by links) and kept (whether that is the row's own key). Groups are found in so many
    passes that a pair just at the threshold is missed once in a thousand; links within a group
    are exact.

    Vectors that are null, empty or zero, hold null or non-finite entries, or are not of the most
    common length (the longer one on a tie) link with nothing. Equal vectors are compared as one
    and counted singly, so repeated rows link with each other. A null key keeps its row and is
    never the smallest key of a group that has others. Other columns are not read.
    """
    rows = embeddings.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    usable = is_finite_vector(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    lengths = rows.where(usable).groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    usable = F.coalesce(usable & (F.size("vector") == length), F.lit(False))
    distinct = staged(rows.where(usable).groupBy("vector").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"))
                      .withColumn("id", F.monotonically_increasing_id()), "distinct-vectors")

    links = None
    for number in range(passes_needed(distinct.count(), threshold)):
        found = staged(projection_pass(distinct.select("id", "vector"), length, number, threshold), "projection-pass")
        links = found if links is None else links.unionByName(found)
    labels = connected_components(staged(links.distinct(), "vector-links"))
    sizes = staged(labels.join(distinct.select(F.col("id").alias("node"), "first"), "node").groupBy("component").agg(
        F.count(F.lit(1)).alias("size"), F.min("first").alias("group_key")), "vector-groups")
    members = staged(join_group_facts(labels, sizes, "component", "size").join(distinct, F.col("node") == F.col("id")).drop("node"), "vector-members")
    counted = group_links(members.drop("first", "group_key"), length, threshold)
    grouped = members.select("id", "group_key").join(counted, "id")
    facts = staged(distinct.join(grouped, "id", "left").select(
        "vector", "copies", F.coalesce("links", "copies").alias("links"), F.coalesce("group_key", "first").alias("component")), "vector-facts")
    linked = join_group_facts(rows.where(usable), facts, "vector", "copies").select("key", (F.col("links") - 1).alias("n_links"), "component")
    alone = rows.where(~usable).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component"))
    return linked.unionByName(alone).withColumn("kept", F.col("key").eqNullSafe(F.col("component")))
