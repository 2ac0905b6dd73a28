"""Raw dump lines: classify, parse and stage the records of the two dump archives.

A dump archive member is a stream of lines, one JSON object per record line. Lines are
stripped of ASCII white space; lines that do not then start with '{' (blank lines, licence
text) are skipped silently. Every other line is either exactly one JSON object (a record) or
malformed. Parsing stays inside the JVM (`from_json`), with raw control characters allowed
inside strings and single quotes refused, as strict JSON requires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timeloom.params import BAND_TYPES
from timeloom.schemas import DUMP_ARTIST, DUMP_LINES, DUMP_RELEASE_GROUP, EXTRACTION_COUNTS
from timeloom.sources.records import artist_projection, release_projection

ARTIST_ARCHIVE = "artist.tar.xz"
RELEASE_GROUP_ARCHIVE = "release-group.tar.xz"
DUMP_MEMBER_PREFIX = "mbdump/"
# ASCII white space stripped from both ends of a line: space, tab, CR, LF, VT, FF.
ASCII_WHITESPACE = " \t\r\n\u000b\f"
JSON_OPTIONS = {"allowUnquotedControlChars": "true", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DUMP_LINES).parquet(path)


def _is_single_json_value(text: Column) -> Column:
    """True when text is exactly one JSON value with only white space around it.

    `from_json` ignores anything after the first complete value, so the text is parsed twice,
    as `[text]` and as `[text,0]`: a lone value gives arrays of one and two elements, while a
    value followed by anything else (']', a second value, junk) fails one of the two forms.
    """
    as_array = T.ArrayType(T.StringType())
    one = F.from_json(F.concat(F.lit("["), text, F.lit("]")), as_array, JSON_OPTIONS)
    two = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), as_array, JSON_OPTIONS)
    return F.coalesce((F.size(one) == 1) & (F.size(two) == 2), F.lit(False))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Dump-member lines that look like records, with their parse status.

    Output: line_id, archive, member, text (stripped), status ('record' or 'malformed').
    """
    stripped = F.btrim(F.col("line"), F.lit(ASCII_WHITESPACE))
    candidates = lines.where(F.col("member").startswith(DUMP_MEMBER_PREFIX)).select(
        "line_id", "archive", "member", stripped.alias("text")
    ).where(F.col("text").startswith("{"))
    status = F.when(_is_single_json_value(F.col("text")), F.lit("record")).otherwise(F.lit("malformed"))
    return candidates.withColumn("status", status)


def parse_dump_lines(lines: DataFrame) -> DataFrame:
    """line_id, member, status and the record's top-level "id" (NULL for malformed lines)."""
    classified = classify_lines(lines)
    rid = F.from_json("text", T.StructType([T.StructField("id", T.StringType())]), JSON_OPTIONS)["id"]
    return classified.select(
        "line_id", "member", "status", F.when(F.col("status") == F.lit("record"), rid).alias("record_id")
    )


def _field(name: str, dtype: str = "string") -> Column:
    return F.from_json("text", f"struct<`{name}`: {dtype}>", JSON_OPTIONS)[name]


def kept_flag() -> Column:
    """Whether a parsed record is kept: artist type Group/Orchestra/Choir, release-group primary type Album."""
    is_artist = F.col("archive") == F.lit(ARTIST_ARCHIVE)
    is_rg = F.col("archive") == F.lit(RELEASE_GROUP_ARCHIVE)
    return F.coalesce(
        (is_artist & _field("type").isin(*BAND_TYPES)) | (is_rg & (_field("primary-type") == F.lit("Album"))),
        F.lit(False),
    )


def _genre_without_votes() -> Column:
    """True when some genre object of the record lacks a "count" key (explicit null is fine)."""
    genres = _field("genres", "array<string>")
    missing = F.exists(F.coalesce(genres, F.array().cast("array<string>")),
                       lambda g: ~F.coalesce(F.array_contains(F.json_object_keys(g), "count"), F.lit(True)))
    return F.coalesce(missing, F.lit(False))


def staged_artists(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Kept artist record lines projected onto the raw_artists shape (no de-duplication),
    followed by the line's `keep` columns.

    A kept artist with a genre lacking its vote count fails the job, as a broken dump must.
    """
    parsed = records.select(
        *keep,
        F.when(_genre_without_votes(), F.raise_error(F.lit("artist record has a genre without a vote count"))).alias("_guard"),
        F.from_json("text", DUMP_ARTIST, JSON_OPTIONS).alias("r"),
    )
    shaped = parsed.select(
        *keep,
        "_guard",
        F.col("r.id").alias("id"), F.col("r.name").alias("name"), F.col("r.type").alias("type"),
        F.col("r.country").alias("country"), F.col("r.`life-span`").alias("life_span"),
        F.col("r.`begin-area`").alias("begin_area"), F.col("r.genres").alias("genres"),
        F.col("r.relations").alias("relations"), F.lit(None).cast("timestamp").alias("last_updated"),
    )
    projected = artist_projection(shaped.where(F.col("_guard").isNull()), keep)
    return projected.drop("last_updated")


def staged_release_groups(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Kept release-group record lines projected onto the raw_release_groups shape, followed
    by the line's `keep` columns."""
    parsed = records.select(*keep, F.from_json("text", DUMP_RELEASE_GROUP, JSON_OPTIONS).alias("r"))
    shaped = parsed.select(
        *keep,
        F.col("r.id").alias("id"), F.col("r.title").alias("title"),
        F.col("r.`primary-type`").alias("primary_type"),
        F.col("r.`first-release-date`").alias("first_release_date"),
        F.col("r.`secondary-types`").alias("secondary_types"),
        F.col("r.`artist-credit`").alias("artist_credit"),
        F.lit(None).cast("timestamp").alias("last_updated"),
    )
    return release_projection(shaped, keep).drop("primary_type", "last_updated")


def extraction_metrics(classified: DataFrame):
    """Aggregates of one extraction pass: kept, dropped and malformed lines per archive."""
    rec = F.col("status") == F.lit("record")
    art = F.col("archive") == F.lit(ARTIST_ARCHIVE)
    rg = F.col("archive") == F.lit(RELEASE_GROUP_ARCHIVE)
    kept = F.col("_kept")
    return [
        F.count_if(rec & art & kept).alias("artists_kept"),
        F.count_if(rec & art & ~kept).alias("artists_dropped"),
        F.count_if(rec & rg & kept).alias("release_groups_kept"),
        F.count_if(rec & rg & ~kept).alias("release_groups_dropped"),
        F.count_if(~rec & art).alias("artists_malformed"),
        F.count_if(~rec & rg).alias("release_groups_malformed"),
    ]


def line_counts(lines: DataFrame) -> dict[str, int]:
    """Record lines kept and dropped and lines malformed, per archive, counted from the dump itself."""
    classified = classify_lines(lines)
    judged = classified.withColumn("_kept", (F.col("status") == F.lit("record")) & kept_flag())
    return {k: int(v or 0) for k, v in judged.agg(*extraction_metrics(judged)).first().asDict().items()}


def extraction_record(spark: SparkSession, staged_dir: str) -> dict[str, int]:
    """The counts record that `extract_dump` wrote, malformed lines included."""
    return {k: int(v) for k, v in spark.read.json(f"{staged_dir}/extraction_counts").first().asDict().items()}


def extract_dump(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Stage both archives' kept records under out_dir and write the counts record beside them.

    Writes out_dir/raw_artists (Parquet), out_dir/raw_release_groups (Parquet) and
    out_dir/extraction_counts (one JSON object). The classified lines are cached, so each line is
    parsed once for the counts and both writes; malformed lines are in neither count but are recorded.
    Returns the four-count row.
    """
    classified = classify_lines(lines).withColumn("_kept", F.col("status") == F.lit("record"))
    classified = classified.withColumn("_kept", F.col("_kept") & kept_flag())
    # Parse each line once: the classified lines feed the counts and both archive writes.
    classified = classified.persist()
    metrics = classified.agg(*extraction_metrics(classified)).first().asDict()
    kept = classified.where(F.col("_kept"))
    staged_artists(kept.where(F.col("archive") == F.lit(ARTIST_ARCHIVE))).write.mode("errorifexists").parquet(f"{out_dir}/raw_artists")
    staged_release_groups(kept.where(F.col("archive") == F.lit(RELEASE_GROUP_ARCHIVE))).write.mode("errorifexists").parquet(
        f"{out_dir}/raw_release_groups"
    )
    classified.unpersist()
    row = {k: int(v or 0) for k, v in metrics.items()}
    with_malformed = T.StructType(EXTRACTION_COUNTS.fields + [
        T.StructField("artists_malformed", T.LongType()), T.StructField("release_groups_malformed", T.LongType())])
    counts = spark.createDataFrame([row], with_malformed)
    counts.coalesce(1).write.mode("errorifexists").json(f"{out_dir}/extraction_counts")
    return counts.select(*[f.name for f in EXTRACTION_COUNTS.fields])


def reconcile_extraction(spark: SparkSession, staged_dir: str) -> DataFrame:
    """Compare the counts record with the staged rows read back with their fixed schemas.

    verdict: true when both kept counts equal the rows loaded, false when either differs, NULL
    when the counts record is absent, unreadable or lacks a field. Only false blocks a release.
    """
    from timeloom.schemas import RAW_ARTISTS, RAW_RELEASE_GROUPS

    artists_loaded = spark.read.schema(RAW_ARTISTS).parquet(f"{staged_dir}/raw_artists").count()
    rgs_loaded = spark.read.schema(RAW_RELEASE_GROUPS).parquet(f"{staged_dir}/raw_release_groups").count()
    kept_a = kept_r = None
    try:
        rec = spark.read.schema(EXTRACTION_COUNTS).option("mode", "FAILFAST").json(f"{staged_dir}/extraction_counts").take(2)
        if len(rec) == 1:
            kept_a, kept_r = rec[0]["artists_kept"], rec[0]["release_groups_kept"]
    except Exception:
        kept_a = kept_r = None
    if kept_a is None or kept_r is None:
        verdict = None
    else:
        verdict = bool(kept_a == artists_loaded and kept_r == rgs_loaded)
    schema = "verdict boolean, artists_loaded bigint, release_groups_loaded bigint"
    return spark.createDataFrame([(verdict, artists_loaded, rgs_loaded)], schema)
