"""Keyed tables: partial rewrites, one switch for all tables, and stopped updates."""

import tempfile

from timeloom.sources.keyed import KeyedTables

SCHEMA = "k string, v int"


def _rows(df):
    return sorted((r["k"] or "", r["v"]) for r in df.collect())


def _put(spark, tables, name, rows):
    new = spark.createDataFrame(rows, SCHEMA)
    tables.update(name, SCHEMA, "k", new.select("k"), lambda old: old.join(new, old["k"].eqNullSafe(new["k"]), "left_anti").unionByName(new))


def test_updates_switch_together_and_touch_few_buckets(spark):
    path = tempfile.mkdtemp(prefix="keyed-")
    tables = KeyedTables(spark, path, buckets=16)
    first = [(f"k{i}", i) for i in range(100)] + [(None, 7)]
    _put(spark, tables, "a", first)
    _put(spark, tables, "b", [("x", 1)])
    assert tables.read("a", SCHEMA).isEmpty()
    tables.commit()
    assert _rows(tables.read("a", SCHEMA)) == sorted((k or "", v) for k, v in first) and _rows(tables.read("b", SCHEMA)) == [("x", 1)]
    before = set(tables.read("a", SCHEMA).inputFiles())
    _put(spark, KeyedTables(spark, path, buckets=16), "a", [("k5", -5)])  # stopped before it was committed
    _put(spark, tables, "a", [("k5", 50)])
    tables.commit()
    again = KeyedTables(spark, path, buckets=16)
    assert dict(_rows(again.read("a", SCHEMA)))["k5"] == 50 and again.read("a", SCHEMA).count() == 101
    assert len(before - set(again.read("a", SCHEMA).inputFiles())) == 1 and again.unused_folders().count() == 1
    key = spark.createDataFrame([("k5",)], "k string")
    assert 0 < again.read("a", SCHEMA, key).count() < 30


def test_a_bucket_can_become_empty(spark):
    tables = KeyedTables(spark, tempfile.mkdtemp(prefix="keyed-"), buckets=4)
    _put(spark, tables, "a", [("x", 1)])
    tables.commit()
    tables.update("a", SCHEMA, "k", spark.createDataFrame([("x",)], "k string"), lambda old: old.where("false"))
    tables.commit()
    assert tables.read("a", SCHEMA).count() == 0
    tables.update("a", SCHEMA, "k", spark.createDataFrame([], "k string"), lambda old: old)
    tables.commit()
