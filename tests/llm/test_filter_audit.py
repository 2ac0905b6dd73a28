"""The filter audit against running every order of the filters one by one."""

from __future__ import annotations

import random
import re
from itertools import permutations

from timeloom.llm import filter_audit

SCHEMA = "id long, text string, part string, key string, before string, digest string, filter string"


def brute_force(rows, labels):
    """rows: (id, text, part). Applies the filters in every order to the documents of each part."""
    seen, fails = {}, {}
    for i, t, _ in sorted(rows, key=lambda r: r[0]):
        t = t or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails[i] = {f for f, bad in zip("ABCDE", (len(w) < 100, 100 * len(set(w)) < 80 * len(w), 100 * len(re.findall("[A-Z]", t)) > 10 * len(t),
                                                  re.search(r"[#$%&*|]", t), t in seen)) if bad}
        seen.setdefault(t, i)
    out, shapley = {}, {}
    for part in {p or "" for *_, p in rows}:
        mine = {i for i, _, p in rows if (p or "") == part}
        for order in map("".join, permutations("ABCDE")):
            left = set(mine)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in fails[i]}
                failing = {i for i in mine if f in fails[i]}
                left -= gone
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
                out[part, order, step] = (len(left), len(gone), len(failing - gone), sum(fails[i] == {f} for i in mine),
                                          sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone))
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def audited(spark, rows, labels):
    docs = spark.createDataFrame([(i, t, p, "k", "b", "d", "f") for i, t, p in rows], SCHEMA)
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "key long, quality int, toxic int")
    got = filter_audit.audit_filters(docs, "id", "text", "part", marks).collect()
    assert all(r["filter"] == r.filter_order[r.step - 1] for r in got)
    return {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley) for r in got}


def test_every_order_matches_brute_force(spark):
    rng = random.Random(1)
    texts = []
    for _ in range(60):
        n = rng.choice([20, 99, 100, 140])
        texts.append(" ".join(rng.choice(["w", "W", "WORD"]) + str(rng.randrange(rng.choice([60, 5000]))) for _ in range(n)) + rng.choice(["", "", " 5%"]))
    rows = [(i, rng.choice(texts) if i % 3 else texts[i % 60], rng.choice(["en", "de", None, ""])) for i in range(200)] + [(500, None, "fr"), (501, "", "fr")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 200, 2)}
    assert audited(spark, rows, labels) == brute_force(rows, labels)


def test_odd_rows(spark):
    rows = [(1, None, None), (2, "", "a"), (3, " \n ", "a"), (4, "word " * 30_000, "a"), (5, "x | y", "a")]
    assert audited(spark, rows, {}) == brute_force(rows, {})
    assert audited(spark, [], {}) == {}
    repeated = audited(spark, [(7, "x", "b"), (7, "x", "a"), (None, "x", "c")], {7: (1, 1)})
    assert {k[0] for k in repeated} == {"a"} and repeated["a", "ABCDE", 1] == (0, 1, 0, 1, 1, 1, 120)
