"""Streams over the record tables: keyed upserts and daily edit counts.

With a checkpoint folder a stopped stream resumes where it left off. A batch replayed after a crash
changes nothing: upserts keep the latest version of a record, and edit counts use Spark's file
sink, which commits each micro-batch exactly once. Readers see committed batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timeloom.sources.keyed import KeyedTables
from timeloom.sources.records import latest_records


def _source(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run_to_end(stream: DataFrame, sink_dir: str, checkpoint_dir: str) -> None:
    """Process everything available now, in as many micro-batches as the source allows."""
    query = (stream.writeStream.format("parquet")
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start(sink_dir))
    query.awaitTermination()


# ---- keyed upserts ----------------------------------------------------------------------------

TABLE = "records"


def upsert_records(spark: SparkSession, source: str, schema: T.StructType, table_dir: str,
                   max_files_per_trigger: int | None = None, key: str = "id", buckets: int = 16) -> None:
    """Merge arriving record batches into the keyed table under table_dir.

    The stored table holds one row per id after every batch: the one with the greatest
    last_updated. A batch rewrites only the buckets of its ids and becomes visible as a whole. A
    replayed or stale row (last_updated not greater than the stored one) never wins, so replays
    are harmless, and a stopped stream resumes from table_dir/_checkpoint.
    """
    tables = KeyedTables(spark, table_dir, buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        tables.update(TABLE, schema, key, batch.select(key), lambda stored: latest_records(stored.unionByName(batch), key))
        tables.commit()

    query = (_source(spark, source, schema, max_files_per_trigger).writeStream.foreachBatch(merge)
             .option("checkpointLocation", f"{table_dir}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def current_records(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The keyed table as stored: one row per id, its latest version, all columns as given."""
    return KeyedTables(spark, table_dir).read(TABLE, schema)


# ---- daily edit counts ------------------------------------------------------------------------

def _edits(stream: DataFrame, kind: str) -> DataFrame:
    return stream.select(F.lit(kind).alias("kind"), F.to_date("last_updated").alias("day"), "id")


def record_edits(spark: SparkSession, sources: dict[str, tuple[str, T.StructType]], work_dir: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Append (kind, day, id) of every arriving record to the edit ledger, exactly once.

    sources: kind -> (path, schema). Day is the UTC date of last_updated. Late rows are simply
    appended whenever they arrive: nothing is windowed or dropped, so the counts are final
    whatever the arrival order.
    """
    streams = [_edits(_source(spark, path, schema, max_files_per_trigger), kind) for kind, (path, schema) in sources.items()]
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)
    _run_to_end(union, f"{work_dir}/edits", f"{work_dir}/_checkpoint")


def daily_update_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    """(kind, day, records, distinct_ids) over the committed edit ledger."""
    edits = spark.read.schema("kind string, day date, id string").parquet(f"{work_dir}/edits")
    return edits.groupBy("kind", "day").agg(
        F.count(F.lit(1)).cast("long").alias("records"), F.countDistinct("id").cast("long").alias("distinct_ids")
    )
