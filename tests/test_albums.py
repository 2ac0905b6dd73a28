"""Which releases count as album evidence."""

from conftest import artist, make_build, release, uuid_of
from timeloom.operators import albums as alb


def test_album_rules(spark):
    a, b = uuid_of(1), uuid_of(2)
    rels = [
        release("demo", "2000", [a], ["Demo"]), release("ost", "2001", [a], ["Soundtrack"]),
        release("comp", "2002", [a], ["Compilation", "Demo"]), release("live", "2003", [a], ["Live"]),
        release("pair", "2004", [a, b]), release("twice", "2005", [a, a]), release("future", "2027", [a]),
        release("with-null", "2006", [a, None]), release("empty", "2007", []), release("guest", "2008", [a, "not-a-band"]),
        release("person", "2009", ["someone"]), release("null-secondary", "2010", [a], [None]),
    ]
    built = make_build(spark, [artist(a, "1990"), artist(b, "1990")], rels)
    got = {r["rg_mbid"]: r["soundtrack"] for r in built.albums.collect()}
    assert got == {"demo": False, "ost": True, "twice": False, "with-null": False, "null-secondary": False}
    cands = {r["rg_mbid"]: (sorted(r["credited"]), r["multi"]) for r in built.candidates.collect()}
    assert cands["empty"] == ([], False)
    assert cands["guest"] == (sorted([a, "not-a-band"]), True)
    assert "future" not in cands and "comp" not in cands and "live" not in cands


def test_album_bounds_without_albums(spark):
    built = make_build(spark, [artist(uuid_of(1), "1990")], [])
    row = built.bounds.first()
    assert (row["y_first_album"], row["y_last_album"], row["n_albums"]) == (None, None, 0)


def test_single_artist_releases_keep_secondary_types(spark):
    a = uuid_of(1)
    built = make_build(spark, [artist(a, "1990")], [release("l", "2000", [a, None], ["Live"]), release("x", "1700", [a])])
    singles = alb.single_artist_releases(built.raw_release_groups, built.raw_artists).collect()
    assert [(r["rg_mbid"], r["secondary"]) for r in singles] == [("l", ["Live"])]
