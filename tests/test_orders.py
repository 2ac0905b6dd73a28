"""The order of genres, and the year from which density is incomplete."""

import random

import pytest

from timeloom.operators import analyses, timeline


def _order(spark, names, pairs):
    vocabulary = spark.createDataFrame([(n,) for n in names], "genre_mbid string")
    got = timeline.genre_order(vocabulary, spark.createDataFrame(pairs, "genre_a string, genre_b string, n_bands long")).collect()
    return {r.genre_mbid: r.position for r in got}


def test_genres_that_share_bands_stand_together(spark):
    rng = random.Random(1)
    names = [f"g{i:02d}" for i in range(60)]
    rng.shuffle(names)
    groups = [names[i::4] for i in range(4)]  # four styles, mixed in every other order
    pairs = {}
    for k in range(600):
        a, b = sorted(rng.sample(groups[k % 4] if k % 20 else names, 2))
        pairs[a, b] = pairs.get((a, b), 0) + 1
    rows = [(a, b, n) for (a, b), n in pairs.items()]
    places = _order(spark, [*names, "alone", None], rows)
    assert sorted(places.values()) == list(range(61)) and set(places) == {*names, "alone"}
    mean = sum(n * abs(places[a] - places[b]) for a, b, n in rows) / sum(n for *_, n in rows)
    assert mean < 0.4 * 62 / 3
    rng.shuffle(rows)
    assert _order(spark, ["alone", None, *sorted(names)], rows) == places


def test_order_without_shared_bands(spark):
    assert sorted(_order(spark, ["b", "a", None], []).values()) == [0, 1]
    assert _order(spark, [], []) == {}


RISE = [1000 + 20 * k for k in range(40)]


@pytest.mark.parametrize("name, totals, want", [
    ("level", [1000 + (k * 37) % 11 for k in range(40)], None),
    ("constant", [1000] * 40, None),
    ("rising", RISE, None),
    ("step", [1000 + (k * 37) % 11 for k in range(34)] + [400, 410, 395, 405, 400, 398], 2020),
    ("perfect step", [500] * 30 + [100] * 10, 2016),
    ("decline", RISE[:31] + [1500 - 150 * k for k in range(1, 10)], 2017),
    ("empty", [], None),
])
def test_planted_drops_are_found_at_their_year(spark, name, totals, want):
    cells = [(genre, 1987 + k, t // 2 + (t % 2 if genre == "b" else 0)) for k, t in enumerate(totals) for genre in "ab"]
    got = analyses.density_cutoff_year(spark.createDataFrame(cells, "genre_mbid string, year long, present long"), 2026).collect()
    assert len(got) == 1 and got[0].cutoff_year == want
    assert got[0].last_present == (totals[-1] if totals else 0) and got[0].present == (totals[want - 1987] if want else None)
