"""Views of the timeline: bands per window, neighbours, and search by name."""

import random
import unicodedata

import pytest

from conftest import artist, make_build, uuid_of
from timeloom.operators import graph, timeline

FRIEZE = "i long, mbid string, name string, y0 short, y1 short, n_albums short"


def test_best_bands_of_each_window_match_a_plain_ranking(spark):
    rng = random.Random(2)
    bands = []
    for i in range(500):
        y0 = rng.choice([1850, 1851, 1900, 1960, 2026, rng.randint(1850, 2026)])
        bands.append((i, str(i), f"n{i}", y0, min(2026, y0 + rng.choice([0, 5, 60, 200])), rng.choice([0, 0, 1, 255])))
    got = timeline.top_bands_in_window(spark.createDataFrame(bands, FRIEZE), shown=20).collect()
    want = set()
    for start in range(1850, 1998):
        here = sorted((-n, i, name) for i, _, name, y0, y1, n in bands if y0 <= start + 29 and y1 >= start)
        want |= {(start, rank, i, name, -n, max(0, len(here) - 20)) for rank, (n, i, name) in enumerate(here[:20], 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_tasks_cut_windows_before_the_shuffle(spark):
    plan = timeline.top_bands_in_window(spark.createDataFrame([], FRIEZE))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Partial") >= 2 and "WindowGroupLimit" in plan


@pytest.mark.parametrize("text", ["Áth", "ÁTH", "ath", "a\u0301th"])
def test_search_ignores_case_and_accents(spark, text):
    names = ["Baile Átha", "bath", unicodedata.normalize("NFD", "ÁTH"), "A th", None, "", "\u0130ath", "øth", "Ath"]
    frieze = spark.createDataFrame([(i, f"m{i}", n, 1990, 1990, 0) for i, n in enumerate(names)], FRIEZE)
    bands = spark.createDataFrame([(f"m{i}", [("g", f"genre {i}")] if i else []) for i in range(len(names))], "mbid string, genres array<struct<mbid:string,name:string>>")
    got = {r.i: (r.name, r.y0, r.main_genre) for r in timeline.name_search(frieze, bands, text).collect()}
    assert got == {i: (names[i], 1990, f"genre {i}" if i else None) for i in (0, 1, 2, 6, 8)}


@pytest.mark.parametrize("text, found", [("ø", {0}), ("o", {1}), ("ß", {2}), ("ss", {3}), ("ΟΔΟΣ", {4, 5}), ("οδος", {4, 5}), ("", {0, 1, 2, 3, 4, 5})])
def test_letters_without_accents_stay_themselves(spark, text, found):
    names = ["Ø", "ö", "ß", "SS", "Οδός", "οδοσα"]
    frieze = spark.createDataFrame([(i, f"m{i}", n, 1990, 1990, 0) for i, n in enumerate(names)], FRIEZE)
    bands = frieze.selectExpr("mbid", "cast(null as array<struct<mbid:string,name:string>>) AS genres")
    assert {r.i for r in timeline.name_search(frieze, bands, text).collect()} == found


def test_each_edge_is_seen_from_both_ends(spark):
    genre = [("g", "g", 1)]
    b = make_build(spark, [artist(uuid_of(1), "1980", genres=genre, members=[("p", None, None), ("q", None, None)], name="first"),
                           artist(uuid_of(2), "1990", genres=genre, members=[("p", None, None), ("q", None, None)], name="second"),
                           artist(uuid_of(3), "1990", genres=genre, members=[("q", None, None)], name="third")])
    got = sorted(tuple(r) for r in graph.lineage_neighbours(b.lineage, b.frieze).collect())
    assert got == [(0, 1, "later", "second", 1990, 2), (0, 2, "later", "third", 1990, 1), (1, 0, "earlier", "first", 1980, 2), (2, 0, "earlier", "first", 1980, 1)]
