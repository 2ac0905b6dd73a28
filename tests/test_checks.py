"""Every data check is silent on a clean build and reports rows on a table corrupted to break it."""

import pytest
from pyspark.sql import functions as F

from conftest import artist, make_build, release, uuid_of
from timeloom.operators import checks
from timeloom.params import DEFAULT_CONTRACT, BuildParams


def _g(*names):
    return [(n, n, 1) for n in names]


@pytest.fixture(scope="module")
def clean(spark):
    a, b, c = uuid_of(1), uuid_of(2), uuid_of(3)
    rows = [artist(a, "1980", "1990", genres=_g("g1", "g2"), members=[("p", None, None), ("q", "1981", None)]),
            artist(b, "1985", None, genres=_g("g1"), members=[("p", "1986", "1990")]),
            artist(c, None, None, type="Orchestra", genres=_g("g3"))]
    rels = [release("r1", "1982", [a]), release("r2", "1987", [b], ["Soundtrack"]), release("r3", "1988", [a, b])]
    corr = [(c, "begin", "1970", "note", "https://example.org/c")]
    b_ = make_build(spark, rows, rels, corr)
    return checks.Tables.from_build(b_)


def test_clean_build_is_silent(clean):
    assert {k: v for k, v in checks.violation_counts(clean).items() if v} == {}


def _count(t, name):
    return checks.CHECKS[name](t, DEFAULT_CONTRACT).count()


def corruptions(t):
    """name -> corrupted Tables. The corrupted rows are made up for the test."""
    b, al, g, d, f, m, li, co = t.bands, t.albums, t.genres, t.density, t.frieze, t.members, t.lineage, t.corrections
    first = F.col("mbid") == F.lit(uuid_of(1))
    return {
        "duplicate_band": t.replace(bands=b.unionByName(b.where(first))),
        "band_unexpected_type": t.replace(bands=b.withColumn("type", F.when(first, F.lit("group")).otherwise(F.col("type")))),
        "band_out_of_window": t.replace(bands=b.withColumn("y0", F.when(first, F.lit(1700)).otherwise(F.col("y0")))),
        "end_before_begin": t.replace(bands=b.withColumn("y_end", F.when(first, F.lit(1900)).otherwise(F.col("y_end")))),
        "end_after_dump_year": t.replace(bands=b.withColumn("y_end_declared", F.when(first, F.lit(2030)).otherwise(F.col("y_end_declared")))),
        "end_before_min_year": t.replace(bands=b.withColumn("y_end", F.when(first, F.lit(1700)).otherwise(F.col("y_end")))),
        "y0_source_mismatch": t.replace(bands=b.withColumn("y0_source", F.when(first, F.lit("first_album")).otherwise(F.col("y0_source")))),
        "y_end_source_mismatch": t.replace(bands=b.withColumn("y_end_source", F.when(first, F.lit(None)).otherwise(F.col("y_end_source")))),
        "first_album_mismatch": t.replace(bands=b.withColumn("y_first_album", F.when(first, F.lit(1999)).otherwise(F.col("y_first_album")))),
        "last_album_mismatch": t.replace(albums=al.withColumn("y", F.col("y") + 1)),
        "album_without_band": t.replace(albums=al.withColumn("band_mbid", F.lit("nobody"))),
        "album_out_of_window": t.replace(albums=al.withColumn("y", F.lit(2027))),
        "album_extra_secondary_type": t.replace(raw_release_groups=t.raw_release_groups.withColumn("secondary", F.array(F.lit("Live")))),
        "band_genres_out_of_order": t.replace(bands=b.withColumn("genres", F.reverse("genres"))),
        "unknown_genre": t.replace(genres=g.where(F.col("genre_mbid") != "g2")),
        "genre_n_bands_mismatch": t.replace(genres=g.withColumn("n_bands", F.col("n_bands") + 1)),
        "presence_out_of_range": t.replace(presence=t.presence.withColumn("y_presence_end", F.col("y_presence_end") + 100)),
        "presence_end_mismatch": t.replace(presence=t.presence.withColumn("y_presence_end", F.col("y_presence_end") - 1)),
        "density_out_of_range": t.replace(density=d.withColumn("year", F.lit(1700).cast("long"))),
        "density_above_band_count": t.replace(density=d.withColumn("present", F.lit(99).cast("long"))),
        "density_population_mismatch": t.replace(density=d.withColumn("present", F.col("present") + 1)),
        "density_missing_cell": t.replace(density=d.where(F.col("year") != 1985)),
        "density_excluded_genre_present": t.replace(raw_release_groups=t.raw_release_groups.unionByName(
            d.sparkSession.range(300).select(F.concat(F.lit("fake-"), F.col("id").cast("string")).alias("mbid"), F.lit("t").alias("title"),
                                             F.lit("1990").alias("date"), F.array().cast("array<string>").alias("secondary"),
                                             F.array(F.lit(uuid_of(1)), F.lit("guest")).alias("artists")))),
        "frieze_population_mismatch": t.replace(genres=g.withColumn("density_eligible", F.lit(False))),
        "frieze_missing_band": t.replace(frieze=f.where(F.col("i") != 0)),
        "frieze_index_broken": t.replace(frieze=f.withColumn("i", F.lit(0).cast("long"))),
        "frieze_year_unencodable": t.replace(frieze=f.withColumn("y1", (F.col("y0") - 1).cast("short"))),
        "frieze_mbid_unencodable": t.replace(frieze=f.withColumn("mbid", F.concat(F.col("mbid"), F.lit("\n")))),
        "lineage_mismatch": t.replace(lineage=li.withColumn("shared", (F.col("shared") + 1).cast("short"))),
        "member_without_band": t.replace(members=m.withColumn("band_mbid", F.lit("nobody"))),
        "member_without_person": t.replace(members=m.withColumn("person_mbid", F.lit(None).cast("string"))),
        "duplicate_member": t.replace(members=m.unionByName(m)),
        "corrections_file_too_large": t.replace(corrections=co.unionByName(co.crossJoin(d.sparkSession.range(60)).drop("id"))),
        "corrections_invalid": t.replace(corrections=co.withColumn("field", F.lit("name"))),
        "corrections_duplicate": t.replace(corrections=co.unionByName(co)),
    }


def test_every_check_has_a_corruption(clean):
    assert len(checks.CHECKS) == 35
    assert set(corruptions(clean)) == set(checks.CHECKS)


@pytest.mark.parametrize("name", list(checks.CHECKS))
def test_corruption_is_reported_by_name(clean, name):
    corrupted = corruptions(clean)[name]
    assert _count(corrupted, name) > 0


def test_build_with_other_parameters_trips_checks(spark):
    rows = [artist(uuid_of(1), "2028", genres=_g("g"))]
    b = make_build(spark, rows, params=BuildParams(dump_year=2030))
    failing = {k for k, v in checks.violation_counts(checks.Tables.from_build(b)).items() if v}
    assert "band_out_of_window" in failing


def test_faults_of_the_build_do_not_reach_the_checks(spark, monkeypatch):
    """Each check works out for itself what it verifies: a fault in the code that builds a table is found."""
    from timeloom.operators import genres, graph

    a, b = uuid_of(1), uuid_of(2)
    rows = [artist(a, "1980", "1990", genres=_g("shared"), members=[("p", None, None)]),
            artist(b, "1985", "1999", genres=_g("shared", "own"), members=[("p", None, None)])]
    rels = [release(f"r{k}", "1986", [a, b]) for k in range(200)] + [release(f"s{k}", "1987", [b]) for k in range(201)]
    t = checks.Tables.from_build(make_build(spark, rows, rels))
    assert {r["genre_mbid"]: r["density_eligible"] for r in t.genres.collect()} == {"shared": False, "own": True}
    assert [_count(t, n) for n in ("density_excluded_genre_present", "density_missing_cell", "density_population_mismatch", "lineage_mismatch")] == [0] * 4

    right = genres.genre_reliability
    monkeypatch.setattr(genres, "genre_reliability", lambda *args: right(*args).withColumn("multi_artist_drop_pct", F.lit(0.0)))
    assert _count(checks.Tables.from_build(make_build(spark, rows, rels)), "density_excluded_genre_present") == 1
    monkeypatch.setattr(genres, "genre_reliability", lambda *args: right(*args).withColumn("multi_artist_drop_pct", F.lit(99.0)))
    assert _count(checks.Tables.from_build(make_build(spark, rows, rels)), "density_missing_cell") == 15
    monkeypatch.undo()
    spans = genres.expand_spans
    monkeypatch.setattr(genres, "expand_spans", lambda *args: spans(*args).withColumn("total", F.col("total") + 1))
    assert _count(checks.Tables.from_build(make_build(spark, rows, rels)), "density_population_mismatch") == 15
    edges = graph.lineage_edges
    monkeypatch.setattr(graph, "lineage_edges", lambda *args: edges(*args).where("false"))
    lost = checks.Tables.from_build(make_build(spark, [*rows, artist(uuid_of(3), "1970", genres=_g("own"), members=[("p", None, None)])], rels))
    assert _count(lost, "lineage_mismatch") == 1


def test_checks_broadcast_small_tables_only(spark, monkeypatch):
    name, limits = "spark.sql.autoBroadcastJoinThreshold", []
    usual = spark.conf.get(name)

    def noted(t, c):
        limits.append(int(spark.conf.get(name)))
        return t.bands.limit(0)

    monkeypatch.setattr(checks, "CHECKS", {"noted": noted})
    assert checks.validate(checks.Tables.from_build(make_build(spark, [artist(uuid_of(1), "1990")]))).count() == 0
    assert limits == [1 << 16] and spark.conf.get(name) == usual


@pytest.mark.parametrize("session, inside", [("10m", "65536"), ("1kb", "1kb"), ("-1", "-1")])
def test_checks_and_the_tables_they_read_lower_an_explicit_broadcast_limit(spark, monkeypatch, session, inside):
    name, limits = "spark.sql.autoBroadcastJoinThreshold", {}
    built = make_build(spark, [artist(uuid_of(1), "1990")])

    class Noted:
        def __getattr__(self, table):
            limits[table] = spark.conf.get(name)
            return getattr(built, table)

    monkeypatch.setattr(checks, "CHECKS", {"duplicate_band": checks.duplicate_band})
    spark.conf.set(name, session)
    try:
        assert checks.validate(checks.Tables.from_build(Noted())).count() == 0
        assert spark.conf.get(name) == session
    finally:
        spark.conf.unset(name)
    del limits["corrections"]  # read as it is, without a join
    assert len(limits) == 10 and set(limits.values()) == {inside}
