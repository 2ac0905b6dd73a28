"""Dump-line classification, staged extraction, reconciliation and record projections."""

import json
import tempfile

import pytest

from timeloom.schemas import ARTIST_RECORD, DUMP_LINES
from timeloom.sources import dump
from timeloom.sources.records import project_artists, project_release_groups, read_artist_records, read_release_group_records

GOOD_ARTIST = json.dumps({"id": "a1", "name": "A", "type": "Group", "life-span": {"begin": "1990", "end": None, "ended": False},
                          "begin-area": {"name": "Town"}, "genres": [{"id": "g", "name": "rock", "count": 3}],
                          "relations": [{"type": "member of band", "begin": "1991", "end": None, "artist": {"id": "p1"}},
                                        {"type": "collaboration", "artist": {"id": "p2"}}]})
PERSON = json.dumps({"id": "a2", "type": "Person"})
ALBUM = json.dumps({"id": "r1", "title": "T", "primary-type": "Album", "first-release-date": "1999",
                    "secondary-types": None, "artist-credit": [{"artist": {"id": "a1"}}, {"artist": None}]})
SINGLE = json.dumps({"id": "r2", "primary-type": "Single"})


def _lines(spark, rows):
    return spark.createDataFrame([(k, a, m, line) for k, (a, m, line) in enumerate(rows)], DUMP_LINES)


def test_classify_lines(spark):
    a, r = "artist.tar.xz", "release-group.tar.xz"
    rows = [
        (a, "mbdump/artist", GOOD_ARTIST), (a, "mbdump/artist", "  " + PERSON + " \r"), (a, "mbdump/artist", ""),
        (a, "mbdump/artist", " \t "), (a, "mbdump/artist", "{not json"), (a, "mbdump/artist", GOOD_ARTIST[:40]),
        (a, "mbdump/artist", '{"id": "tab\there", "type": "Group"}'), (a, "mbdump/artist", PERSON + " trailing"),
        (a, "mbdump/artist", PERSON + "] x"), (a, "mbdump/artist", PERSON + ",0] x"), (a, "mbdump/artist", PERSON + PERSON),
        (a, "mbdump/artist", "{'id': 'single-quoted'}"), (a, "mbdump/artist", '{"ID": "upper"}'),
        (a, "COPYING", '{"id": "licence"}'), (r, "mbdump/release-group", "Licence text line"),
        (r, "mbdump/release-group", ALBUM), (r, "mbdump/release-group", SINGLE),
    ]
    got = {row["line_id"]: (row["status"], row["record_id"]) for row in dump.parse_dump_lines(_lines(spark, rows)).collect()}
    assert got == {
        0: ("record", "a1"), 1: ("record", "a2"), 4: ("malformed", None), 5: ("malformed", None),
        6: ("record", "tab\there"), 7: ("malformed", None), 8: ("malformed", None), 9: ("malformed", None),
        10: ("malformed", None), 11: ("malformed", None), 12: ("record", None), 15: ("record", "r1"), 16: ("record", "r2"),
    }


def test_extract_reconcile_round_trip(spark):
    a, r = "artist.tar.xz", "release-group.tar.xz"
    rows = [(a, "mbdump/artist", GOOD_ARTIST), (a, "mbdump/artist", PERSON), (a, "mbdump/artist", "{not json"),
            (r, "mbdump/release-group", ALBUM), (r, "mbdump/release-group", SINGLE), (r, "mbdump/release-group", SINGLE),
            (r, "README", "{}")]
    out = tempfile.mkdtemp(prefix="extract-") + "/staged"
    counts = dump.extract_dump(spark, _lines(spark, rows), out).first().asDict()
    assert counts == {"artists_kept": 1, "artists_dropped": 1, "release_groups_kept": 1, "release_groups_dropped": 2}
    verdict = dump.reconcile_extraction(spark, out).first().asDict()
    assert verdict == {"verdict": True, "artists_loaded": 1, "release_groups_loaded": 1}
    artist = spark.read.parquet(f"{out}/raw_artists").first().asDict(recursive=True)
    assert artist["begin_area"] == "Town" and artist["genres"] == [{"mbid": "g", "name": "rock", "votes": 3}]
    assert artist["members"] == [{"mbid": "p1", "begin": "1991", "end": None}]
    rg = spark.read.parquet(f"{out}/raw_release_groups").first().asDict()
    assert rg["secondary"] == [] and rg["artists"] == ["a1", None] and rg["date"] == "1999"


def test_reconcile_is_null_without_counts_and_false_on_mismatch(spark):
    out = tempfile.mkdtemp(prefix="extract-") + "/staged"
    dump.extract_dump(spark, _lines(spark, [("artist.tar.xz", "mbdump/artist", GOOD_ARTIST)]), out)
    spark.read.parquet(f"{out}/raw_artists").write.mode("append").parquet(f"{out}/raw_artists")
    assert dump.reconcile_extraction(spark, out).first()["verdict"] is False
    # A staged folder whose counts record was never written.
    other = tempfile.mkdtemp(prefix="extract-") + "/staged"
    spark.read.parquet(f"{out}/raw_artists").write.parquet(f"{other}/raw_artists")
    spark.read.parquet(f"{out}/raw_release_groups").write.parquet(f"{other}/raw_release_groups")
    assert dump.reconcile_extraction(spark, other).first()["verdict"] is None
    # One whose counts record lacks a field.
    spark.createDataFrame([('{"artists_kept": 2}',)], "value string").write.text(f"{other}/extraction_counts")
    assert dump.reconcile_extraction(spark, other).first()["verdict"] is None


def test_genre_without_vote_count_fails(spark):
    bad = json.dumps({"id": "a3", "type": "Group", "genres": [{"id": "g", "name": "rock"}]})
    nulled = json.dumps({"id": "a4", "type": "Group", "genres": [{"id": "g", "name": "rock", "count": None}]})
    ok = dump.staged_artists(dump.classify_lines(_lines(spark, [("artist.tar.xz", "mbdump/artist", nulled)]))).collect()
    assert ok[0]["genres"][0]["votes"] is None
    with pytest.raises(Exception, match="vote count"):
        dump.staged_artists(dump.classify_lines(_lines(spark, [("artist.tar.xz", "mbdump/artist", bad)]))).collect()


def test_projections_take_latest_version(spark, small_dir):
    records = read_artist_records(spark, small_dir)
    raw = project_artists(records)
    assert raw.count() == raw.select("mbid").distinct().count()
    later = records.groupBy("id").agg({"last_updated": "max"}).withColumnRenamed("max(last_updated)", "lu")
    latest = records.join(later, (records["id"] == later["id"]) & (records["last_updated"] == later["lu"]), "left_semi")
    expected = latest.where("type in ('Group', 'Orchestra', 'Choir')").select("id").distinct().count()
    assert raw.count() == expected
    rgs = project_release_groups(read_release_group_records(spark, small_dir))
    assert rgs.where("secondary is null or artists is null").count() == 0
    assert [f.name for f in ARTIST_RECORD][:2] == ["id", "name"]
