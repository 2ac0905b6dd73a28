"""How filters of a corpus interact: what each removes in every order of applying them.

Each filter has a table of the ids that fail it. A set of filters that has run already is a
prefix. Left-anti joins with the id tables give the documents that survive a prefix, left-semi
joins those that the next filter removes from them. What a filter removes depends on the set
before it and not on that set's order, so each set is joined once, level by level.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeloom.llm.common import text_of
from timeloom.operators.joins import join_group_facts
from timeloom.session import staged

REPEATED = "E"


def words_of(text: Column) -> Column:
    """Words between ASCII white space, repeats included."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """Failure conditions of the filters that judge a text alone.

    A: under 100 words, B: under 80 percent distinct words, C: over 10 percent capitals,
    D: one of the signs #$%&*|.
    """
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * (F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))) > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def repeated_texts(texts: DataFrame) -> DataFrame:
    """Keys whose text a smaller key has, too. texts: (key, digest), digest being a hash of the text."""
    groups = staged(texts.groupBy("digest").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1"),
                    "repeated-texts")
    return join_group_facts(texts, groups, "digest", "copies").where("key > first").select("key")


def removals(documents: DataFrame, failing: DataFrame, filters: list[str]) -> DataFrame:
    """What each filter removes after each set of other filters.

    documents: (key, part, good, toxic), one row per key; failing: (filter, key). A set is a bit
    mask over `filters`. Returns (part, before, filter, removed, good_lost, toxic_lost), without
    rows where nothing is removed. n filters have n * 2^(n-1) such steps, so n should be small.
    """
    choices = F.array(*[F.struct(F.lit(f).alias("filter"), F.lit(1 << k).alias("bit")) for k, f in enumerate(filters)])
    # Documents that fail nothing survive every prefix; they need no joins.
    survivors = documents.join(failing.select("key"), "key", "left_semi").withColumn("before", F.lit(0))
    levels = []
    for level in range(len(filters)):
        unused = F.filter(choices, lambda c: F.col("before").bitwiseAND(c["bit"]) == 0)
        steps = survivors.select("*", F.inline(unused))
        levels.append(staged(
            steps.join(failing, ["filter", "key"], "left_semi").groupBy("part", "before", "filter").agg(
                F.count(F.lit(1)).alias("removed"), F.sum("good").alias("good_lost"), F.sum("toxic").alias("toxic_lost")), "filter-removals"))
        if level + 1 < len(filters):
            # Adding filters in rising order only reaches each larger set once.
            survivors = staged(steps.where("before < bit").join(failing, ["filter", "key"], "left_anti").select(
                *documents.columns, (F.col("before") + F.col("bit")).alias("before")), "filter-survivors")
    out = levels[0]
    for found in levels[1:]:
        out = out.unionByName(found)
    return out


def every_order(parts: DataFrame, removed: DataFrame, filters: list[str]) -> DataFrame:
    """One row per part, order of the filters and step, from the removals after each set.

    parts: (part, documents). All tables here have a few rows per part.
    """
    bits = {f: 1 << k for k, f in enumerate(filters)}
    steps = [("".join(order), k + 1, f, sum(bits[x] for x in order[:k]))
             for order in permutations(filters) for k, f in enumerate(order)]
    literal = F.from_json(F.lit(json.dumps([dict(zip(("filter_order", "step", "filter", "before"), s)) for s in steps])),
                          "array<struct<filter_order string, step int, filter string, before int>>")
    rows = parts.select("*", F.inline(literal)).join(removed, ["part", "before", "filter"], "left").fillna(
        0, ["removed", "good_lost", "toxic_lost"])
    one_order = Window.partitionBy("part", "filter_order")
    all_orders = Window.partitionBy("part", "filter")
    alone = F.max(F.when(F.col("step") == len(filters), F.col("removed"))).over(all_orders)
    failing = F.max(F.when(F.col("step") == 1, F.col("removed"))).over(all_orders)
    return rows.select(
        "part", "filter_order", "step", "filter",
        (F.col("documents") - F.sum("removed").over(one_order.orderBy("step"))).alias("kept"),
        "removed", (failing - F.col("removed")).alias("redundant"), alone.alias("unique_fails"), "good_lost", "toxic_lost",
        F.sum("removed").over(all_orders).alias("shapley"))


def audit_filters(documents: DataFrame, key: str, text: str, part: str, labels: DataFrame) -> DataFrame:
    """The five text filters over documents, in all 120 orders, for each value of `part`.

    Filters A to D judge the text (see `text_failures`); E fails a text that a document with a
    smaller key has, too, whether or not a filter removed that one. labels: (key, quality, toxic).

    Returns part, filter_order, step (from 1), filter, and counts of documents of that part: kept
    after the step, removed by it, redundant (failing its filter but removed earlier),
    unique_fails (failing no other filter), good_lost (removed, quality 1), toxic_lost (removed,
    toxic 1), and shapley (removals by the filter summed over all orders).

    Null parts count as the empty string, null texts as empty. Rows without a key are left out,
    for no id table can hold them. Rows that share a key count as one document, which fails a
    filter if one of its texts does; its part is the smallest. Other columns are not read.
    """
    source = documents.select(F.col(key).alias("key"), text_of(F.col(text)).alias("text"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
    tests = text_failures(F.col("text"), F.col("words"))
    judged = staged(source.where("key IS NOT NULL").withColumn("words", words_of(F.col("text"))).select(
        "key", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
        F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in tests.items()])).alias("fails")), "filter-verdicts")
    failing = staged(
        judged.select(F.explode("fails").alias("filter"), "key")
        .unionByName(repeated_texts(judged.select("key", "digest")).select(F.lit(REPEATED).alias("filter"), "key")).distinct(), "failing-ids")
    marks = labels.groupBy("key").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    known = staged(judged.groupBy("key").agg(F.min("part").alias("part")).join(marks, "key", "left").select(
        "key", "part", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")), "filter-documents")
    filters = [*tests, REPEATED]
    parts = known.groupBy("part").agg(F.count(F.lit(1)).alias("documents"))
    return every_order(parts, removals(known, failing, filters), filters)
