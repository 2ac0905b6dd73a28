"""Whitening and near-duplicate search of embeddings against dense linear algebra on small tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from timeloom.llm import vector_join, whitening

SCHEMA = "id long, v array<float>, hash string, component string, vector string, x int"
NAN, INF = float("nan"), float("inf")
ODD = [(1, None), (2, []), (3, [1.0, None]), (4, [NAN, 1.0]), (5, [INF, 1.0]), (6, [0.0, 0.0]), (7, [1.0, 2.0]), (8, [1.0, 2.0]), (8, [1.0, 2.0]),
       (None, [2.0, 4.0]), (9, [1.0, 2.0, 3.0]), (10, [-2.0, 1.0])]


def table(spark, rows):
    return spark.createDataFrame([(i, v, "h", "c", "w", 0) for i, v in rows], SCHEMA)


def clustered(rng, n, size, spread=0.02, group=6):
    centres = rng.standard_normal((n // group, size)) / np.sqrt(size)
    return (np.repeat(centres, group, axis=0) + spread * rng.standard_normal((n // group * group, size)) / np.sqrt(size)).astype(np.float32)


def brute_links(vectors, threshold=0.95):
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= threshold
    label = np.arange(len(near))
    while True:
        lower = np.where(near, label, len(near)).min(axis=1)
        if (lower == label).all():
            return {i: (int(near[i].sum()) - 1, int(label[i])) for i in range(len(near))}
        label = lower


def test_whitening_matches_dense_eigenvectors(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((900, 40)) * np.linspace(1, 3, 40) + 1).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist()) for i in range(300)]
    got = whitening.whiten(table(spark, rows), "id", "v").collect()
    x = np.floor(256 * vectors.astype(np.float64))
    values, turn = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 4 * len(rows) and {r.n for r in got} == {900} and max(r.identity_error for r in got) < 1e-9
    for c in range(1, 5):
        want = (x - x.mean(axis=0)) @ turn[:, -c] / np.sqrt(values[-c])
        mine = np.array([r.whitened for r in sorted((r for r in got if r.component == c and r.key < 900), key=lambda r: r.key)])
        assert np.abs(mine * np.sign(mine @ want) - want).max() < 1e-7
        assert all(r.explained == pytest.approx(values[-c] / values.sum(), rel=1e-9) for r in got if r.component == c)
    exact = {i: int(((900 * x[i].astype(object) - x.astype(np.int64).sum(axis=0)) ** 2).sum()) for i in range(900)}
    assert all(int(r.deviation) == exact[r.key] for r in got if r.key < 900)


@pytest.mark.parametrize("values", [[5.0] * 60, [1e9, 1e5, 10.0, 9.99] + [1.0] * 50, [3.0] * 45 + [1.0] * 15, [7.0, 0.0, 0.0, 0.0, 0.0]])
def test_eigenvectors_of_awkward_spectra(values):
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.standard_normal((len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    found, vectors, _ = whitening.leading_eigenvectors(lambda q: matrix @ q, len(values), 4)
    assert found == pytest.approx(sorted(values)[:-5:-1], rel=1e-9, abs=1e-6)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-8 * max(values)


def test_whitening_of_odd_rows(spark):
    got = whitening.whiten(table(spark, ODD), "id", "v").collect()
    assert sorted((r.key or 0, r.component) for r in got) == sorted((k, c) for k in (0, 6, 7, 8, 8, 10) for c in (1, 2))
    assert {r.n for r in got} == {4}
    assert whitening.whiten(table(spark, []), "id", "v").count() == 0
    same = whitening.whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]), "id", "v").collect()
    assert [(r.whitened, r.explained, r.identity_error, int(r.deviation)) for r in same] == [(None, None, None, 0)] * 4


def test_deviation_beyond_64_bits(spark):
    rows = [(1, [1e12, 0.0]), (2, [0.0, 1e12])]
    x = int(np.floor(256 * np.float64(np.float32(1e12))))
    assert {int(r.deviation) for r in whitening.whiten(table(spark, rows), "id", "v").collect()} == {2 * x * x}


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = np.vstack([clustered(rng, 1800, 32), clustered(rng, 300, 32, spread=0.3), rng.standard_normal((300, 32)).astype(np.float32)])
    vectors[50:90] = vectors[10]
    got = vector_join.near_vectors(table(spark, [(i, v.tolist()) for i, v in enumerate(vectors)]), "id", "v").collect()
    want = brute_links(vectors)
    assert {r.key: (r.n_links, r.component) for r in got} == want
    assert all(r.kept == (r.key == r.component) for r in got)


def test_links_of_large_groups_are_exact(spark):
    rng = np.random.default_rng(4)
    tight, loose = rng.standard_normal(16), rng.standard_normal(16)
    vectors = np.vstack([tight + 0.05 * rng.standard_normal((700, 16)), loose + 0.22 * rng.standard_normal((700, 16))]).astype(np.float32)
    want = brute_links(vectors)
    rows = [(i, want[i][1], 1, vectors[i].tolist()) for i in range(len(vectors))]
    members = spark.createDataFrame(rows, "id long, component long, copies long, vector array<float>")
    members = members.join(members.groupBy("component").agg(F.count("id").alias("size")), "component").where("size > 1")
    got = {r.id: r.links - 1 for r in vector_join.group_links(members, 16, 0.95, group=100).collect()}
    assert got == {i: links for i, (links, _) in want.items() if links}
    assert len(set(got.values())) > 50


def test_near_vectors_of_odd_rows(spark):
    got = vector_join.near_vectors(table(spark, ODD), "id", "v").collect()
    assert len(got) == len(ODD)
    assert sorted((r.key or 0, r.n_links, r.component) for r in got if r.n_links) == [(0, 3, 7), (7, 3, 7), (8, 3, 7), (8, 3, 7)]
    assert all(r.component == r.key and r.kept for r in got if not r.n_links)
    assert vector_join.near_vectors(table(spark, []), "id", "v").count() == 0
