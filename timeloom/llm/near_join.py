"""Link texts whose sets of word shingles have a high Jaccard similarity, and form groups.

Exact: every pair at or above the threshold counts, though not every pair is compared.

1. Texts with equal sets become one class; one row stands for it from then on.
2. All shingles have one order, rare ones first. Of a set that may miss at most m shingles of
   its partner, the first m + 1 are looked up: two sets at the threshold share one of these. A
   passage found in very many documents so brings together only documents made of little else.
3. Each set is compared with the holder that leads most of its shingles, and links are merged.
4. What is left is searched in a tree of signatures: a node holds the OR of the shingle
   bitmaps below it and the range of set sizes. Two nodes are opened only if their largest
   possible overlap reaches the threshold. Nodes are components of step 3, then single sets;
   pairs within a component are never opened.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeloom.llm.common import hash_words, in_pieces, mix64, split_words
from timeloom.operators.components import connected_components
from timeloom.session import staged

ODD = np.uint64(0x9E3779B97F4A7C15)
LONGS = pa.list_(pa.int64())
#: Shingles are counted by hash in this many slots. The counts only order them; any order gives the same links.
SLOTS = 1 << 18


def _distinct(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct members; for short arrays much faster than numpy's own function."""
    ordered = np.sort(hashes)
    return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles.

    A text with fewer words than `width` has one shingle, its whole sequence; one without
    words has none.
    """
    offsets, codes, vocabulary = split_words(texts)
    words = mix64(hash_words(vocabulary))[codes]
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled = mix64(rolled * ODD + words[k:k + len(rolled)])
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= width:
            yield _distinct(rolled[start:end - width + 1])
        elif end > start:
            whole = np.full(1, end - start, np.uint64)
            for w in words[start:end]:
                whole = mix64(whole * ODD + w)
            yield whole
        else:
            yield np.empty(0, np.uint64)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Bitmap of a set with 2 to 4 bits for each member, as 64-bit words (a power of two of them)."""
    words = 1 << max(0, int(len(hashes) * 2 - 1).bit_length() - 6)
    bits = np.zeros(words * 64, np.uint8)
    bits[(hashes & np.uint64(words * 64 - 1)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").view(np.int64)


def set_bits(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap.view(np.uint64)).sum())


def most_common(a: np.ndarray, surplus_a: int, b: np.ndarray, surplus_b: int) -> int:
    """Most members that sets with these bitmaps can share; the wider bitmap is folded."""
    width = min(len(a), len(b))
    surplus = min([s for x, s in ((a, surplus_a), (b, surplus_b)) if len(x) == width])
    a, b = (np.bitwise_or.reduce(x.reshape(-1, width), axis=0) for x in (a, b))
    return set_bits(a & b) + surplus


def _size_band(n: Column, percent: int) -> Column:
    """Sets at the threshold lie in the same or in neighbouring bands of size."""
    return F.floor(F.log(n.cast("double")) / (math.log(100 / percent) * 1.0001)) if percent < 100 else n


def shingle_frequency(docs: DataFrame, width: int) -> np.ndarray:
    """In how many texts the shingles of each hash slot occur, over all texts, on a logarithmic scale."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in in_pieces(batches):
            found = [np.empty(0, np.uint64), *shingle_sets(batch.column(1), width)]
            total += np.bincount(_slots(np.concatenate(found)), minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "n"])

    counted = docs.mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()  # SLOTS rows at most
    total = np.zeros(SLOTS)
    total[np.asarray(counted["slot"])] = np.asarray(counted["n"])
    return (np.log2(1 + total) * 4).astype(np.uint8)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int64)


def rarest(hashes: np.ndarray, frequency: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of a sorted set, rare ones first: one more than a partner at the threshold can lack."""
    n = len(hashes)
    order = np.argsort(frequency[_slots(hashes)], kind="stable")
    return hashes[order[:min(n, n - -(-n * percent // 100) + 1)]]


def _profiles(docs: DataFrame, width: int, percent: int, frequency: np.ndarray) -> DataFrame:
    schema = pa.schema([("key", pa.int64()), ("n", pa.int64()), ("print", pa.binary()), ("rare", LONGS), ("surplus", pa.int64()), ("bits", LONGS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            rows = []
            for key, s in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), width)):
                bits = sketch(s)
                rows.append((key, len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(),
                             rarest(s, frequency, percent).view(np.int64), len(s) - set_bits(bits), bits))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)] if rows else
                                             [pa.array([], t) for t in schema.types], schema=schema)

    return docs.mapInArrow(run, "key long, n long, print binary, rare array<long>, surplus long, bits array<long>")


def _possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of tree nodes whose largest possible overlap reaches the threshold.

    nodes: (node, least_n, most_n, surplus, bits). The surplus of a set is its members less its
    bits. Two sets overlap in no more than their common bits plus the surplus of either, if the
    bitmaps are compared at that one's width.
    """
    def side(s: str) -> DataFrame:
        return nodes.select(*[F.col(c).alias(f"{c}_{s}") for c in nodes.columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = {name: batch.column(name) for name in batch.schema.names}
            n = np.asarray(x["least_n_a"]) + np.asarray(x["least_n_b"])
            most = [most_common(np.asarray(a.values), s, np.asarray(b.values), t) for a, s, b, t in
                    zip(x["bits_a"], x["surplus_a"].to_pylist(), x["bits_b"], x["surplus_b"].to_pylist())]
            keep = np.array(most, np.int64) * (100 + percent) >= percent * n
            yield pa.RecordBatch.from_arrays([x["a"], x["b"]], names=["a", "b"]).filter(pa.array(keep))

    sized = (pairs.join(side("a"), F.col("a") == F.col("node_a")).join(side("b"), F.col("b") == F.col("node_b"))
             .where((F.col("most_n_a") * 100 >= F.col("least_n_b") * percent) & (F.col("most_n_b") * 100 >= F.col("least_n_a") * percent)))
    kind = pairs.schema["a"].dataType.simpleString()
    return sized.drop("node_a", "node_b", "most_n_a", "most_n_b").mapInArrow(run, f"a {kind}, b {kind}")


def _linked(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Of pairs (a, b) of keys, those whose shingle sets reach the threshold."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("w")).distinct()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, 500):
            keep = []
            repeated = batch.column("text_b").dictionary_encode()  # one text often stands for many pairs
            others = list(shingle_sets(repeated.dictionary, width))
            for x, at in zip(shingle_sets(batch.column("text_a"), width), repeated.indices.to_pylist()):
                y = others[at]
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    held = staged(docs.join(wanted, F.col("key") == F.col("w"), "left_semi"), "join-texts")
    a, b = (held.select(F.col("key").alias(f"k_{s}"), F.col("text").alias(f"text_{s}")) for s in "ab")
    return pairs.join(a, F.col("a") == F.col("k_a")).join(b, F.col("b") == F.col("k_b")).select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def near_groups(docs: DataFrame, key: str, text: str, width: int = 4, percent: int = 85) -> DataFrame:
    """Number of shingles and group of every row.

    Two texts link when 100 * common shingles >= percent * shingles of either; groups are what
    links reach. Words are runs without ASCII white space, A-Z lower-cased. Returns key, n,
    component (the smallest key of the group), one row per input row. Texts without words, null
    ones included, link with nothing. Rows that repeat a key count as one document. A row
    without a key joins a group only by a set equal to that of a row with one.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows = staged(_profiles(docs, width, percent, shingle_frequency(docs, width)), "join-profiles")
    classes = staged(rows.where("n > 0").groupBy(F.col("print").alias("c_print")).agg(F.min("key").alias("first")), "join-classes")
    sets = rows.join(classes, (F.col("print") == F.col("c_print")) & (F.col("key") == F.col("first")), "left_semi")

    # Most shingles looked up have one holder; sizes join only what is left. Both readers of the sets use one shuffle.
    tokens = sets.select("key", F.posexplode("rare").alias("place", "shingle"))
    shared = tokens.groupBy(F.col("shingle").alias("s")).agg(F.count(F.lit(1)).alias("holders")).where("holders > 1").select("s")
    sizes = rows.select(F.col("key").alias("k"), "n").distinct()
    tokens = tokens.join(shared, F.col("shingle") == F.col("s"), "left_semi").join(sizes, F.col("key") == F.col("k")).drop("k")
    tokens = staged(tokens.withColumn("band", _size_band(F.col("n"), percent)), "join-tokens")

    leaders = tokens.groupBy(F.col("shingle").alias("s"), F.col("band").alias("t")).agg(F.min("key").alias("leader"))
    led = tokens.join(leaders, (F.col("shingle") == F.col("s")) & (F.col("band") == F.col("t"))).where("key != leader")
    # One shuffle by key serves both counts and the join after them; a key has no more rows than it looks up shingles.
    first = (led.select("key", "leader").repartition("key").groupBy("key", "leader").agg(F.count(F.lit(1)).alias("times"))
             .groupBy(F.col("key").alias("a")).agg(F.max_by("leader", F.struct("times", "leader")).alias("b")))
    documents = rows.select(F.col("key").alias("node"), F.col("n").alias("least_n"), F.col("n").alias("most_n"), "surplus", "bits")
    links = staged(_linked(staged(_possible(first, documents, percent), "join-first"), docs, width, percent), "join-links")
    merged = connected_components(links)

    # Shingles whose holders are all in one component have nothing left to compare.
    placed = tokens.join(merged, F.col("key") == F.col("node"), "left").select(
        "shingle", "key", "n", "place", "band", F.coalesce("component", "key").alias("part"))
    holders = [F.count("key").alias("h"), F.bit_xor(F.xxhash64("key")).alias("h1"), F.bit_xor(F.xxhash64(F.lit(1), "key")).alias("h2")]
    mixed = placed.groupBy(F.col("shingle").alias("s")).agg(F.min("part").alias("p"), F.max("part").alias("q"), *holders,
                                                            F.min_by("place", "key").alias("first_place")).where("p < q")
    # The shingles of a passage mostly have the same holders. One of them, the first in every holder's order, brings all pairs together.
    mixed = mixed.groupBy("h", "h1", "h2").agg(F.min_by("s", "first_place").alias("s")).select("s")
    placed = staged(placed.join(mixed, F.col("shingle") == F.col("s"), "left_semi"), "join-placed")
    pairs = _open_pairs(placed, documents, percent)
    late = _linked(staged(_possible(pairs, documents, percent), "join-pairs"), docs, width, percent)
    groups = connected_components(links.union(late))

    named = classes.join(groups, F.col("first") == F.col("node"), "left").select("c_print", F.coalesce("component", "first").alias("group"))
    return rows.join(named, F.col("print") == F.col("c_print"), "left").select("key", "n", F.coalesce("group", "key").alias("component"))


def _open_pairs(placed: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a looked-up shingle and lie in components that may hold a link between them."""
    one = placed.select("shingle", F.col("part").alias("part_a"), F.col("key").alias("a"), F.col("n").alias("n_a"), F.col("place").alias("place_a"),
                        F.explode(F.array(F.col("band"), F.col("band") + 1)).alias("band_a"), F.col("band").alias("own_a"))
    other = placed.select(F.col("shingle").alias("s"), F.col("part").alias("part_b"), F.col("key").alias("b"), F.col("n").alias("n_b"),
                          F.col("place").alias("place_b"), F.col("band").alias("band_b"))
    across = (F.col("shingle") == F.col("s")) & (F.col("band_a") == F.col("band_b")) & (F.col("part_a") != F.col("part_b"))
    # What follows the first common shingle in both sets bounds how much they share.
    most = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    near = (most * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent) & ((F.col("own_a") < F.col("band_b")) | (F.col("a") < F.col("b")))
    met = staged(one.join(other, across & near).select("part_a", "part_b", "a", "b").distinct(), "join-met")
    parts = met.select(F.least("part_a", "part_b").alias("a"), F.greatest("part_a", "part_b").alias("b")).distinct()
    opened = staged(_possible(parts, _part_nodes(placed, documents), percent), "join-parts").select(F.col("a").alias("low"), F.col("b").alias("high"))
    return met.join(opened, (F.least("part_a", "part_b") == F.col("low")) & (F.greatest("part_a", "part_b") == F.col("high")), "left_semi").select("a", "b")


def _part_nodes(placed: DataFrame, documents: DataFrame) -> DataFrame:
    """Tree nodes of whole components: OR of the bitmaps, folded to the narrowest, and size range."""
    members = staged(placed.select("part", F.col("key").alias("k")).distinct().join(documents, F.col("k") == F.col("node"))
                     .select("part", F.col("least_n").alias("n"), "bits"), "join-members")
    widths = members.groupBy(F.col("part").alias("p")).agg(F.min(F.size("bits")).alias("width"))
    fold = "transform(sequence(0, width - 1), i -> aggregate(sequence(i, size(bits) - 1, width), 0L, (word, j) -> word | bits[j]))"
    folded = members.join(widths, F.col("part") == F.col("p")).select("part", "n", F.expr(fold).alias("bits"))
    words = folded.select("part", "n", F.expr("n - aggregate(bits, 0L, (total, word) -> total + bit_count(word))").alias("surplus"),
                          F.posexplode("bits").alias("at", "word"))
    ranges = [F.min("least_n").alias("least_n"), F.max("most_n").alias("most_n"), F.max("surplus").alias("surplus")]
    return (words.withColumns({"least_n": F.col("n"), "most_n": F.col("n")}).groupBy("part", "at").agg(*ranges, F.bit_or("word").alias("word"))
            .groupBy(F.col("part").alias("node")).agg(*ranges, F.array_sort(F.collect_list(F.struct("at", "word")))["word"].alias("bits")))
