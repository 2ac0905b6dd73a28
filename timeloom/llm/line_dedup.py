"""Delete repeated runs of lines, keeping the first copy of each.

The corpus is one long sequence of line ids. Its suffixes are ranked by their first 1, 2, 3, ...
lines: the rank of a longer prefix is the place of the pair of ranks of its two overlapping
parts. Suffixes with equal ranks form an interval of the suffix array whose longest common
prefix is at least that long: the copies of one run. Runs count from a number of lines on, and
shorter ones if they have many words. Longer runs are covered by such intervals at each of
their lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeloom.llm.common import text_of, word_count
from timeloom.operators.ranking import global_row_number
from timeloom.session import staged


def lines_of(text: Column) -> Column:
    return F.split(text_of(text), "\n", -1)


def _ranked(pairs: DataFrame, bits: int = 8) -> DataFrame:
    """Rank of each distinct (first, second) that occurs more than once, in their order."""
    repeated = staged(pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "line-pairs")
    top = repeated.agg(F.max("first")).first()[0] or 0
    step = max(1, (top >> bits) + 1)
    return global_row_number(repeated, [F.floor(F.col("first") / step)], ["first", "second"], "rank")


def _later_copies(suffixes: DataFrame, length: int) -> DataFrame:
    """(doc, at): lines of runs of `length` lines whose rank an earlier run has."""
    kept = suffixes.groupBy(F.col("rank").alias("r")).agg(F.min(F.struct("order", "doc", "at")).alias("kept"))
    later = suffixes.join(kept, F.col("rank") == F.col("r")).where(F.struct("order", "doc", "at") > F.col("kept"))
    # A copy that overlaps the kept one in the same document loses only what lies beyond it.
    start = F.when(F.col("doc") == F.col("kept.doc"), F.greatest(F.col("at"), F.col("kept.at") + length)).otherwise(F.col("at"))
    return later.select("doc", F.explode(F.sequence(start, F.col("at") + length - 1)).alias("at"))


def repeated_lines(docs: DataFrame, run: int, words: int) -> DataFrame:
    """(doc, at): lines that belong to a later copy of a run of at least `run` lines or `words` words.

    docs: (order, doc, text), doc being unique and order the precedence of copies.
    """
    lines = docs.select("order", "doc", F.posexplode(lines_of(F.col("text"))).alias("at", "line"))
    hashed = lines.select("order", "doc", "at", F.md5("line").alias("id"), word_count(F.col("line")).alias("own"))
    # Only lines that occur again can be part of a repeated run.
    common = staged(hashed.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id"), "line-ids")
    ids = global_row_number(common, [F.substring("id", 1, 2)], ["id"], "rank").withColumnRenamed("id", "l")
    suffixes = staged(hashed.join(ids, F.col("id") == F.col("l")).select("order", "doc", "at", "own", F.col("own").alias("words"), "rank"), "line-ranks")
    found = []
    for length in range(1, run):
        found.append(_later_copies(suffixes.where(F.col("words") >= words), length))
        later = suffixes.select(F.col("doc").alias("d"), (F.col("at") - 1).alias("a"), F.col("words").alias("rest"), F.col("rank").alias("second"))
        pairs = staged(suffixes.withColumnRenamed("rank", "first").join(later, (F.col("doc") == F.col("d")) & (F.col("at") == F.col("a")))
                       .select("order", "doc", "at", "own", (F.col("own") + F.col("rest")).alias("words"), "first", "second"), "line-halves")
        ranks = _ranked(pairs).select(F.col("first").alias("f"), F.col("second").alias("s"), "rank")
        suffixes = staged(pairs.join(ranks, (F.col("first") == F.col("f")) & (F.col("second") == F.col("s")))
                          .select("order", "doc", "at", "own", "words", "rank"), "line-ranks")
    return reduce(DataFrame.union, found, _later_copies(suffixes, run)).distinct()


def _may_lose_lines(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """rows with `hit`: false only where no line of the document goes.

    The hashes of documents that lose lines set bits in at most 2^20 masks of 64 bits, so what is
    broadcast has a fixed bound. Documents whose bit is set by another one are told apart later.
    """
    cells = gone.select(F.pmod("g", F.lit(1 << 26)).alias("b")).groupBy(F.shiftright("b", 6).alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, cast(b % 64 as int)))").alias("mask"))
    joined = rows.withColumn("bit", F.pmod("doc", F.lit(1 << 26))).join(F.broadcast(cells), F.shiftright("bit", 6) == F.col("cell"), "left")
    return joined.withColumn("hit", F.coalesce(F.expr("getbit(mask, cast(bit % 64 as int))") == 1, F.lit(False))).drop("bit", "cell", "mask")


def delete_repeated_lines(docs: DataFrame, key: str, text: str, run: int = 3, words: int = 50) -> DataFrame:
    """Each row's text without later copies of repeated runs of lines: (key, text, lines, deleted).

    A run counts if it has at least `run` lines or at least `words` words.

    The copy in the row with the smallest key stays. lines counts those of the input. Null texts
    count as empty and have one empty line. Rows equal in key and text are one document and get
    the same result. A text whose lines are all deleted is empty.
    """
    rows = docs.select(F.col(key).alias("key"), text_of(F.col(text)).alias("text"))
    named = rows.select("key", F.xxhash64("key", "text").alias("doc"), "text")
    repeated = repeated_lines(named.select(F.col("key").alias("order"), "doc", "text"), run, words)
    gone = staged(repeated.groupBy(F.col("doc").alias("g")).agg(F.collect_set("at").alias("gone")), "line-deletions")
    # Only texts that may lose a line are shuffled; all others pass as they are.
    marked = _may_lose_lines(named, gone)
    whole = marked.where("not hit").select("key", "text", F.size(lines_of(F.col("text"))).alias("lines"), F.lit(0).alias("deleted"))
    joined = marked.where("hit").join(gone, F.col("doc") == F.col("g"), "left")
    left = F.filter(lines_of(F.col("text")), lambda line, at: ~F.array_contains("gone", at))
    cut = joined.select("key", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
                        F.size(lines_of(F.col("text"))).alias("lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("deleted"))
    return whole.union(cut)
