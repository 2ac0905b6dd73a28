"""Genre vocabulary, reliability under the single-artist rule, eligibility and density."""

import pytest

from conftest import artist, make_build, release, rows_by, uuid_of
from timeloom.operators import analyses, genres
from timeloom.params import BuildParams

EXCLUDED, SMALL, CLEAN, ORPHAN = "g-excluded", "g-small", "g-clean", "g-orphan"


def _fixture_rows():
    b1, b2, b3, b4, b5 = (uuid_of(k) for k in range(1, 6))
    artists = [
        artist(b1, "1990", genres=[(EXCLUDED, "excluded", 1)]),
        artist(b2, "1991", genres=[(EXCLUDED, "excluded", 1)]),
        artist(b3, "1992", genres=[(SMALL, "small", 1)]),
        artist(b4, "1993", genres=[(CLEAN, "clean", 1)]),
        artist(b5, "1994", genres=[(ORPHAN, "orphan", 1)]),
    ]
    releases = []
    for k in range(125):
        releases.append(release(f"x1-{k}", "2000", [b1, "co-artist"]))
        releases.append(release(f"x2-{k}", "2000", [b2, "co-artist"]))
    releases += [release(f"s-{k}", "2000", [b3, "co-artist"]) for k in range(10)]
    releases += [release(f"c-{k}", "2000", [b4]) for k in range(250)]
    return artists, releases


@pytest.fixture(scope="module")
def reliability_rows():
    return _fixture_rows()


def test_reliability_and_eligibility(spark, reliability_rows):
    b = make_build(spark, *reliability_rows)
    got = rows_by(b.genres, "genre_mbid")
    assert (got[EXCLUDED]["n_candidate_credits"], got[EXCLUDED]["multi_artist_drop_pct"], got[EXCLUDED]["density_eligible"]) == (250, 100.0, False)
    assert (got[SMALL]["n_candidate_credits"], got[SMALL]["multi_artist_drop_pct"], got[SMALL]["density_eligible"]) == (10, 100.0, True)
    assert (got[CLEAN]["n_candidate_credits"], got[CLEAN]["multi_artist_drop_pct"], got[CLEAN]["density_eligible"]) == (250, 0.0, True)
    assert (got[ORPHAN]["n_candidate_credits"], got[ORPHAN]["multi_artist_drop_pct"], got[ORPHAN]["density_eligible"]) == (0, None, True)
    assert genres.density_exclusions(b.genres).first().asDict() == {"genres": 1, "band_genre_pairs": 2}
    assert b.density.where(f"genre_mbid = '{EXCLUDED}'").count() == 0


def test_parameters_move_the_exclusions(spark, reliability_rows):
    strict = make_build(spark, *reliability_rows, params=BuildParams(min_candidate_credits=5))
    assert {r["genre_mbid"] for r in strict.genres.where("not density_eligible").collect()} == {EXCLUDED, SMALL}
    lenient = make_build(spark, *reliability_rows, params=BuildParams(multi_artist_drop_limit=100.1))
    assert lenient.genres.where("not density_eligible").count() == 0


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (1, 2000), (3, 2000), (0, 7), (7, 7), (0, 0)], "m long, n long")
    got = [r[0] for r in df.select(genres.rounded_percent("m", "n")).collect()]
    assert got == [12.5, 33.3, 66.7, 0.1, 0.2, 0.0, 100.0, None]


def test_two_bands_of_one_genre_on_a_release_count_twice(spark):
    a, b = uuid_of(1), uuid_of(2)
    built = make_build(spark, [artist(a, "1990", genres=[("g", "g", 1)]), artist(b, "1990", genres=[("g", "g", 2)])],
                       [release("r", "2000", [a, b])])
    row = built.genres.first()
    assert (row["n_bands"], row["n_candidate_credits"], row["multi_artist_drop_pct"]) == (2, 2, 100.0)


def test_density_counts_groups_per_year_and_repeated_genres(spark):
    a, b, o = uuid_of(1), uuid_of(2), uuid_of(3)
    built = make_build(spark, [
        artist(a, "2000", "2002", genres=[("g", "g", 1), ("g", "g", 1)]),
        artist(b, "2001", None, genres=[("g", "g", 1)]),
        artist(o, "2000", "2002", type="Orchestra", genres=[("g", "g", 1)]),
    ])
    cells = {(r["genre_mbid"], r["year"]): r["present"] for r in built.density.collect()}
    assert cells == {("g", 2000): 2, ("g", 2001): 3, ("g", 2002): 2}
    years = {r["year"]: r["groups"] for r in analyses.active_groups_by_year(built.bands).collect()}
    assert years == {2000: 1, 2001: 2, 2002: 1}


def test_sorted_genres_order(spark):
    rows = [artist(uuid_of(1), genres=[("b", "rock", 1), ("a", "jazz", 5), ("c", "jazz", 5), ("d", None, 5), ("e", "pop", None), ("f", "Zed", 1)])]
    built = make_build(spark, rows)
    order = [g["mbid"] for g in built.bands.first()["genres"]]
    assert order == ["a", "c", "d", "f", "b", "e"]


def test_cooccurrence_counts_each_band_once_per_pair(spark):
    rows = [artist(uuid_of(1), genres=[("a", "a", 1), ("b", "b", 1), ("a", "a", 2), (None, "x", 1)]),
            artist(uuid_of(2), genres=[("b", "b", 1), ("a", "a", 1), ("c", "c", 1)]),
            artist(uuid_of(3), genres=[("c", "c", 1)])]
    built = make_build(spark, rows)
    got = {(r["genre_a"], r["genre_b"]): r["n_bands"] for r in analyses.genre_cooccurrence(built.raw_artists).collect()}
    assert got == {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1}
