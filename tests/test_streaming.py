"""Streams: keyed upserts, daily edit counts and streamed extraction, with restarts."""

import tempfile

from pyspark.sql import functions as F

from timeloom.schemas import ARTIST_RECORD, DUMP_LINES
from timeloom.sources import dump
from timeloom.sources.records import latest_records, read_artist_records
from timeloom.streaming import dump as stream_dump
from timeloom.streaming import records as stream_records


def _rows(df):
    return sorted(map(str, df.collect()))


def _split(df, folder, parts, order):
    """Write df as `parts` files (one per slice of `order`), in slice order."""
    ranked = df.withColumn("_slice", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order)))
    for k in range(1, parts + 1):
        ranked.where(F.col("_slice") == k).drop("_slice").coalesce(1).write.parquet(f"{folder}/part-{k:03d}")


def test_upsert_merges_batches_and_ignores_replays(spark, small_dir):
    records = read_artist_records(spark, small_dir)
    src = tempfile.mkdtemp(prefix="src-")
    _split(records, src, 4, "last_updated")
    table = tempfile.mkdtemp(prefix="table-")
    stream_records.upsert_records(spark, f"{src}/part-00[12]", ARTIST_RECORD, table, max_files_per_trigger=1)
    stream_records.upsert_records(spark, f"{src}/part-00[1234]", ARTIST_RECORD, table, max_files_per_trigger=1)
    got = stream_records.current_records(spark, table, ARTIST_RECORD)
    assert len(got.inputFiles()) <= 64  # nothing is merged when it is read
    expected = latest_records(records)
    assert got.count() == expected.count() == records.select("id").distinct().count()
    assert _rows(got) == _rows(expected.select(*got.columns))
    # The first batch arriving again (as a new file in the source folder) changes nothing.
    spark.read.parquet(f"{src}/part-001").write.parquet(f"{src}/part-005")
    stream_records.upsert_records(spark, f"{src}/part-00*", ARTIST_RECORD, table)
    assert _rows(stream_records.current_records(spark, table, ARTIST_RECORD)) == _rows(expected.select(*got.columns))


def test_daily_counts_survive_restart(spark, small_dir):
    records = read_artist_records(spark, small_dir)
    src = tempfile.mkdtemp(prefix="src-")
    _split(records, src, 3, "id")
    work = tempfile.mkdtemp(prefix="edits-")
    stream_records.record_edits(spark, {"artist": (f"{src}/part-00[1]", ARTIST_RECORD)}, work)
    stream_records.record_edits(spark, {"artist": (f"{src}/part-00[123]", ARTIST_RECORD)}, work, max_files_per_trigger=1)
    got = {(r["day"], r["records"], r["distinct_ids"]) for r in stream_records.daily_update_counts(spark, work).collect()}
    exp = records.groupBy(F.to_date("last_updated").alias("day")).agg(F.count(F.lit(1)).alias("n"), F.countDistinct("id").alias("d"))
    assert got == {(r["day"], r["n"], r["d"]) for r in exp.collect()}


def test_streamed_extraction_matches_batch(spark, small_dir):
    lines = dump.read_dump_lines(spark, f"{small_dir}/dump_lines.parquet")
    src = tempfile.mkdtemp(prefix="src-")
    _split(lines, src, 5, "line_id")
    out = tempfile.mkdtemp(prefix="stream-") + "/x"
    stream_dump.stream_extract(spark, f"{src}/part-00[12]", out, max_files_per_trigger=1)
    stream_dump.stream_extract(spark, f"{src}/part-00[12345]", out, max_files_per_trigger=2)
    got = {r["archive"]: (r["kept"], r["dropped"], r["malformed"]) for r in stream_dump.archive_counts(spark, out).collect()}
    batch_dir = tempfile.mkdtemp(prefix="batch-") + "/x"
    counts = dump.extract_dump(spark, lines, batch_dir).first()
    assert got["artist.tar.xz"][:2] == (counts["artists_kept"], counts["artists_dropped"])
    assert got["release-group.tar.xz"][:2] == (counts["release_groups_kept"], counts["release_groups_dropped"])
    staged = stream_dump.staged_table(spark, out, "raw_artists")
    assert staged.count() == counts["artists_kept"]
    batch = spark.read.parquet(f"{batch_dir}/raw_artists")
    assert _rows(staged) == _rows(batch.select(*staged.columns))
    assert DUMP_LINES.names[0] == "line_id"
