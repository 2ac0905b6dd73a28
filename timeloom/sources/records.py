"""Record tables: latest version per id and the projections every build step reads.

The record tables hold every version of a record as it was emitted, with repeats. A build
works on the *current* catalogue: the version with the greatest `last_updated` per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeloom.params import BAND_TYPES, MEMBER_RELATION
from timeloom.schemas import ARTIST_RECORD, CORRECTIONS, RELEASE_GROUP_RECORD


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_artist_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(ARTIST_RECORD).parquet(table_path(data_dir, "artist_records"))


def read_release_group_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(RELEASE_GROUP_RECORD).parquet(table_path(data_dir, "release_group_records"))


def read_corrections(spark: SparkSession, path: str | None, fmt: str = "parquet") -> DataFrame:
    """Curated date corrections with a fixed five-string schema.

    `path=None` gives an empty typed table, so a build without corrections needs no special case.
    `fmt='csv'` reads a CSV with a header row and double-quote escaping (the curated file format).
    """
    if path is None:
        return spark.createDataFrame([], CORRECTIONS)
    if fmt == "csv":
        return spark.read.schema(CORRECTIONS).option("header", True).option("escape", '"').csv(path)
    return spark.read.schema(CORRECTIONS).parquet(path)


def latest_records(records: DataFrame, key: str = "id", version: str = "last_updated") -> DataFrame:
    """One row per key: the row with the greatest version.

    Rows equal in (key, version) are identical copies, so any of them may win. A hash
    aggregation with `max_by` shuffles each key once and combines repeats map-side; keys are
    record ids, so no group is larger than the handful of versions of one record.
    """
    others = [c for c in records.columns if c != key]
    packed = F.struct(*[F.col(c) for c in others])
    return (
        records.groupBy(key)
        .agg(F.max_by(packed, F.col(version)).alias("_latest"))
        .select(key, *[F.col(f"_latest.{c}").alias(c) for c in others])
    )


def artist_projection(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map artist record columns onto the raw_artists shape (no filtering, no de-duplication);
    `keep` columns of the input are carried after them."""
    members = F.transform(
        F.filter(F.coalesce(F.col("relations"), F.array()), lambda r: r["type"] == F.lit(MEMBER_RELATION)),
        lambda r: F.struct(r["artist"]["id"].alias("mbid"), r["begin"].alias("begin"), r["end"].alias("end")),
    )
    genres = F.transform(
        F.coalesce(F.col("genres"), F.array()),
        lambda g: F.struct(g["id"].alias("mbid"), g["name"].alias("name"), g["count"].alias("votes")),
    )
    return records.select(
        F.col("id").alias("mbid"),
        "name",
        "type",
        F.col("life_span.begin").alias("begin"),
        F.col("life_span.end").alias("end"),
        F.col("life_span.ended").alias("ended"),
        "country",
        F.col("begin_area.name").alias("begin_area"),
        genres.alias("genres"),
        members.alias("members"),
        "last_updated",
        *keep,
    )


def project_artists(artist_records: DataFrame) -> DataFrame:
    """raw_artists: the latest version of each artist whose type is Group, Orchestra or Choir.

    Columns are narrowed to the projection *before* the shuffle that picks the latest version,
    so only the fields a build reads travel over the network. The type filter is applied after,
    because it must judge the latest version, not any version.
    """
    projected = artist_projection(artist_records)
    latest = latest_records(projected, key="mbid")
    return latest.where(F.col("type").isin(*BAND_TYPES)).drop("last_updated")


def release_projection(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map release-group record columns onto the raw_release_groups shape (plus primary_type,
    last_updated and the `keep` columns)."""
    return records.select(
        F.col("id").alias("mbid"),
        "title",
        F.col("first_release_date").alias("date"),
        F.coalesce(F.col("secondary_types"), F.array().cast("array<string>")).alias("secondary"),
        F.transform(F.coalesce(F.col("artist_credit"), F.array()), lambda c: c["artist"]["id"]).alias("artists"),
        "primary_type",
        "last_updated",
        *keep,
    )


def project_release_groups(release_group_records: DataFrame) -> DataFrame:
    """raw_release_groups: the latest version of each release group whose primary type is Album."""
    latest = latest_records(release_projection(release_group_records), key="mbid")
    return latest.where(F.col("primary_type") == F.lit("Album")).drop("primary_type", "last_updated")
