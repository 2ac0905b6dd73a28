"""Streamed dump extraction: dump lines arriving in line order, staged as they come.

Each micro-batch is classified and parsed exactly like the batch extraction, then appended
to three folders: a line ledger (line_id, archive, status, kept) and the two staged raw tables,
each row carrying its line_id. A batch replayed after a crash may append its rows again, but
readers keep one row per line_id, so counts and staged tables are exactly-once by key; the
checkpoint makes a restarted stream continue after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeloom.schemas import DUMP_LINES, RAW_ARTISTS, RAW_RELEASE_GROUPS
from timeloom.sources import dump


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = dump.classify_lines(batch).withColumn("_kept", (F.col("status") == F.lit("record")) & dump.kept_flag())
        classified = classified.persist()
        classified.select("line_id", "archive", "status", F.col("_kept").alias("kept"), F.lit(batch_id).alias("batch")).write.mode(
            "append").parquet(f"{out_dir}/lines")
        kept = classified.where(F.col("_kept"))
        dump.staged_artists(kept.where(F.col("archive") == F.lit(dump.ARTIST_ARCHIVE)), keep=("line_id",)).write.mode(
            "append").parquet(f"{out_dir}/raw_artists")
        dump.staged_release_groups(kept.where(F.col("archive") == F.lit(dump.RELEASE_GROUP_ARCHIVE)), keep=("line_id",)).write.mode(
            "append").parquet(f"{out_dir}/raw_release_groups")
        classified.unpersist()

    return write


def stream_extract(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Run (or resume) the streamed extraction over everything available at source."""
    reader = spark.readStream.schema(DUMP_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).writeStream.foreachBatch(_write_batch(out_dir))
             .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def _one_per_line(df: DataFrame) -> DataFrame:
    """Keep one row per line_id (replays append identical rows)."""
    return df.dropDuplicates(["line_id"])


def staged_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A staged raw table (raw_artists or raw_release_groups), one row per dump line."""
    schema = RAW_ARTISTS if name == "raw_artists" else RAW_RELEASE_GROUPS
    full = spark.read.parquet(f"{out_dir}/{name}")
    return _one_per_line(full).select(*[f.name for f in schema.fields])


def archive_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """(archive, kept, dropped, malformed) over every line processed so far."""
    lines = _one_per_line(spark.read.schema("line_id long, archive string, status string, kept boolean, batch long").parquet(f"{out_dir}/lines"))
    rec = F.col("status") == F.lit("record")
    return lines.groupBy("archive").agg(
        F.count_if(rec & F.col("kept")).cast("long").alias("kept"),
        F.count_if(rec & ~F.col("kept")).cast("long").alias("dropped"),
        F.count_if(~rec).cast("long").alias("malformed"),
    )

