"""Members, lineage edges, families and forward reach, checked against brute force."""

import itertools
import random

from pyspark.sql import functions as F

from conftest import artist, make_build, uuid_of
from timeloom.operators import graph
from timeloom.operators.joins import salted_pairs


def test_members_dedupe_after_reading_years(spark):
    band = artist(uuid_of(1), "1990", members=[("p1", "1990", None), ("p1", "1990", None), ("p2", "????-01", "1995"),
                                                 (None, "1990", None), ("p3", "????", None), ("p3", "??", None)])
    got = sorted((r["person_mbid"], r["y_begin"], r["y_end"]) for r in make_build(spark, [band]).members.collect())
    assert got == [("p1", 1990, None), ("p2", None, 1995), ("p3", None, None)]


def _genre(*names):
    return [(n, n, 1) for n in names]


def test_lineage_direction_and_equal_years(spark):
    rows = [artist(uuid_of(1), "1985", genres=_genre("g"), members=[("p", None, None)]),
            artist(uuid_of(2), "1985", genres=_genre("g"), members=[("p", None, None)])]
    assert make_build(spark, rows).lineage.count() == 0
    rows = [artist(uuid_of(1), "1990", genres=_genre("g"), members=[("p", None, None), ("q", "2000", None)]),
            artist(uuid_of(2), "1980", genres=_genre("g"), members=[("p", "1981", None), ("q", None, None), ("q", "1999", None)])]
    b = make_build(spark, rows)
    idx = {r["mbid"]: r["i"] for r in b.frieze.collect()}
    edges = [(r["src"], r["dst"], r["shared"]) for r in b.lineage.collect()]
    assert edges == [(idx[uuid_of(2)], idx[uuid_of(1)], 2)]


def test_salted_pairs_equal_plain_pairs(spark):
    rnd = random.Random(7)
    rows = [(f"p{rnd.randint(0, 5)}", n, rnd.randint(1980, 1990)) for n in range(60)]
    rows += [("hot", n, 1980 + n % 15) for n in range(60)]
    df = spark.createDataFrame(rows, "person string, node long, y int").distinct()
    got = sorted(tuple(r) for r in salted_pairs(df, "person", "node", "y", hot_threshold=10, salt_buckets=7)
                 .select("person", "src", "dst").collect())
    expected = sorted((p1, a, b) for (p1, a, ya), (p2, b, yb) in itertools.product(set(rows), repeat=2) if p1 == p2 and ya < yb)
    assert got == expected


def _random_dag(n, m, seed):
    rnd = random.Random(seed)
    level = {i: rnd.randint(0, 6) for i in range(n)}
    edges = set()
    while len(edges) < m:
        a, b = rnd.sample(range(n), 2)
        if level[a] < level[b]:
            edges.add((a, b))
        elif level[b] < level[a]:
            edges.add((b, a))
    return sorted(edges)


def test_components_and_descendants_match_brute_force(spark):
    edges = _random_dag(40, 45, 3)
    df = spark.createDataFrame([(a, b, 1) for a, b in edges], "src long, dst long, shared smallint")
    comp = {r["i"]: (r["component"], r["size"]) for r in graph.lineage_components(df).collect()}
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    for node in adj:
        seen, stack = {node}, [node]
        while stack:
            for nxt in adj[stack.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    stack.append(nxt)
        assert comp[node] == (min(seen), len(seen))
    assert set(comp) == set(adj)

    out = {}
    for a, b in edges:
        out.setdefault(a, []).append(b)

    def reach(v):
        seen, stack = set(), [v]
        while stack:
            for nxt in out.get(stack.pop(), []):
                if nxt not in seen:
                    seen.add(nxt)
                    stack.append(nxt)
        return seen

    def depth(v):
        return 0 if v not in out else 1 + max(depth(w) for w in out[v])

    got = {r["i"]: (r["descendants"], r["depth"]) for r in graph.lineage_descendants(spark, df).collect()}
    assert got == {v: (len(reach(v)), depth(v)) for v in out}


def test_descendants_of_a_long_chain_are_counted_in_one_pass(spark):
    edges = [(k, k + step) for k in range(2000) for step in (1, 2) if k + step < 2000]
    df = spark.createDataFrame(edges + edges[:9], "src long, dst long")
    got = {r["i"]: (r["descendants"], r["depth"]) for r in graph.lineage_descendants(spark, df, state_bytes=1 << 15).collect()}
    assert got == {k: (1999 - k, 1999 - k) for k in range(1999)}


def test_frieze_index_is_stable_across_partitionings(spark):
    rows = [artist(uuid_of(k), str(1950 + k % 7), genres=_genre("g")) for k in range(80)]
    b = make_build(spark, rows)
    first = sorted((r["i"], r["mbid"]) for r in b.frieze.collect())
    expected = sorted(((y, m) for y, m in ((int(r[3]), r[0]) for r in rows)))
    assert [m for _, m in first] == [m for _, m in expected]
    assert [i for i, _ in first] == list(range(80))
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        again = sorted((r["i"], r["mbid"]) for r in make_build(spark, list(reversed(rows))).frieze.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert again == first
    assert b.frieze.where(F.col("n_albums") != 0).count() == 0
