"""Lifespan inference with provenance, refusal counters and presence intervals."""

import pytest

from conftest import artist, make_build, release, rows_by, uuid_of
from timeloom.operators import lifespan

# begin, end, album years -> y0 (source), y_end (source), presence end
CASES = [
    (None, "1969", [2022], None, None, 1969, "declared", None),
    (None, "1969", [1965], 1965, "first_album", 1969, "declared", 1969),
    ("2005", None, [1959], 2005, "declared", None, None, 2005),
    ("2005", None, [2007], 2005, "declared", 2007, "last_album", 2007),
    ("0742", None, [2016], None, None, 2016, "last_album", None),
    ("????-01-01", None, [2016], 2016, "first_album", 2016, "last_album", 2016),
    ("1990", None, [1992, 1998], 1990, "declared", 1998, "last_album", 1998),
    (None, None, [], None, None, None, None, None),
    (None, "1537", [], None, None, None, None, None),
    ("1977", "2020", [2025], 1977, "declared", 2020, "declared", 2020),
    ("2090", "2000", [], None, None, None, None, None),
]


@pytest.fixture(scope="module")
def built(spark):
    artists, releases = [], []
    for k, (begin, end, years, *_rest) in enumerate(CASES):
        artists.append(artist(uuid_of(k), begin, end))
        for j, y in enumerate(years):
            releases.append(release(f"rg-{k}-{j}", f"{y}-01-01", [uuid_of(k)]))
    return make_build(spark, artists, releases)


def test_lifespan_cases(built):
    got = rows_by(built.bands, "mbid")
    for k, (_b, _e, _y, y0, y0s, ye, yes, pe) in enumerate(CASES):
        row = got[uuid_of(k)]
        assert (row["y0"], row["y0_source"], row["y_end"], row["y_end_source"], row["y_presence_end"]) == (y0, y0s, ye, yes, pe), k


def test_presence_has_rows_only_for_known_start(built):
    pres = rows_by(built.presence, "mbid")
    assert set(pres) == {uuid_of(k) for k, c in enumerate(CASES) if c[3] is not None}


def test_neutralised_inferences_count_each_refusal(spark):
    rows = [artist(uuid_of(1), None, "1969"), artist(uuid_of(2), "2005", None), artist(uuid_of(3), "0742", None),
            artist(uuid_of(4), "0742", "1960")]
    rel = [release("a", "2022", [uuid_of(1)]), release("b", "1959", [uuid_of(2)]), release("c", "2016", [uuid_of(3)]),
           release("d", "1970", [uuid_of(4)])]
    b = make_build(spark, rows, rel)
    got = lifespan.neutralised_inferences(b.lifespans).first().asDict()
    assert got == {"first_album_after_declared_end": 2, "last_album_before_declared_begin": 1,
                   "first_album_with_begin_below_min_year": 2}
