"""Streaming jobs over a data folder: each runs its stream to the end of the available input
inside a fresh work folder and returns the final result read back from the sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timeloom.schemas import ARTIST_RECORD, RELEASE_GROUP_RECORD
from timeloom.session import apply_recommended_conf, fresh_work_dir
from timeloom.streaming import dump as stream_dump
from timeloom.streaming import records as stream_records


def _table_glob(data_dir: str, name: str) -> str:
    """A file-stream source path for one table of the folder (a table may be one file or a folder).

    A stream reads single files only through a pattern; this one fits the table's own name alone.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def daily_update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_recommended_conf(spark)
    work = fresh_work_dir(spark, "edits")
    stream_records.record_edits(spark, {
        "artist": (_table_glob(data_dir, "artist_records"), ARTIST_RECORD),
        "release_group": (_table_glob(data_dir, "release_group_records"), RELEASE_GROUP_RECORD),
    }, work)
    return stream_records.daily_update_counts(spark, work)


def upsert_artist_records(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_recommended_conf(spark)
    table = fresh_work_dir(spark, "artists-table")
    stream_records.upsert_records(spark, _table_glob(data_dir, "artist_records"), ARTIST_RECORD, table)
    return stream_records.current_records(spark, table, ARTIST_RECORD)


def upsert_release_group_records(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_recommended_conf(spark)
    table = fresh_work_dir(spark, "release-groups-table")
    stream_records.upsert_records(spark, _table_glob(data_dir, "release_group_records"), RELEASE_GROUP_RECORD, table)
    return stream_records.current_records(spark, table, RELEASE_GROUP_RECORD)


def stream_extract_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_recommended_conf(spark)
    out = fresh_work_dir(spark, "stream-extract")
    stream_dump.stream_extract(spark, _table_glob(data_dir, "dump_lines"), out)
    return stream_dump.archive_counts(spark, out)
