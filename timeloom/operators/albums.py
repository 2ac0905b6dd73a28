"""Album evidence: which releases can date a band, and the bounds they give."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeloom.functions.dates import strict_year
from timeloom.params import ALLOWED_SECONDARY, DEFAULT_PARAMS, BuildParams


def has_value(arr: Column, value: str) -> Column:
    """Null-safe array membership: false (not NULL) when the array holds NULLs but not value."""
    return F.coalesce(F.exists(arr, lambda x: x == F.lit(value)), F.lit(False))


def credited_ids(artists: Column) -> Column:
    """Distinct non-NULL credited ids, sorted. NULLs are dropped first, so [a, NULL] is one artist."""
    return F.array_sort(F.array_distinct(F.array_compact(artists)))


def candidate_releases(raw_release_groups: DataFrame, p: BuildParams = DEFAULT_PARAMS) -> DataFrame:
    """Releases that can count as album evidence.

    Year read strictly and inside the window; no secondary type other than Soundtrack or Demo
    (NULL elements ignored, so an empty or all-NULL list qualifies). `credited` keeps every
    distinct credited id, known band or not, and `multi` marks co-credited releases.
    """
    y = strict_year("date")
    extra = F.filter(F.col("secondary"), lambda s: s.isNotNull() & ~s.isin(*ALLOWED_SECONDARY))
    return (
        raw_release_groups.where(y.between(F.lit(p.min_year), F.lit(p.dump_year)) & (F.size(extra) == 0))
        .select(
            F.col("mbid").alias("rg_mbid"),
            "title",
            y.alias("y"),
            credited_ids(F.col("artists")).alias("credited"),
            has_value(F.col("secondary"), "Soundtrack").alias("soundtrack"),
        )
        .withColumn("multi", F.size("credited") > 1)
    )


def albums(candidates: DataFrame, raw_artists: DataFrame) -> DataFrame:
    """Candidates credited to exactly one distinct artist who is a known band.

    A semi join against the band ids keeps the release side narrow; a band credited on a large
    share of releases is a skewed key, which AQE's skew-join handling splits at run time.
    The band's own lifespan does not limit its albums.
    """
    single = single_credits(candidates)
    bands = raw_artists.select(F.col("mbid").alias("_band"))
    return single.join(bands, single["band_mbid"] == bands["_band"], "left_semi")


def single_credits(candidates: DataFrame) -> DataFrame:
    """Candidates credited to one artist, whether or not that artist is a known band."""
    return candidates.where(F.size("credited") == 1).select(
        F.col("credited")[0].alias("band_mbid"), "rg_mbid", "title", "y", "soundtrack"
    )


def album_bounds(raw_artists: DataFrame, albums_df: DataFrame) -> DataFrame:
    """Per band: first and last album year and album count (NULL years and 0 without albums).

    albums_df may hold artists that are no bands (see `single_credits`): releases are combined
    per artist before they are shuffled or meet the bands, so a credit found on a tenth of all
    releases costs one partial row per task.
    """
    per_band = albums_df.groupBy("band_mbid").agg(
        F.min("y").alias("y_first_album"),
        F.max("y").alias("y_last_album"),
        F.count(F.lit(1)).alias("n_albums"),
    )
    ids = raw_artists.select("mbid")
    return ids.join(per_band, ids["mbid"] == per_band["band_mbid"], "left").select(
        "mbid", "y_first_album", "y_last_album", F.coalesce(F.col("n_albums"), F.lit(0)).cast("long").alias("n_albums")
    )


def single_artist_releases(raw_release_groups: DataFrame, raw_artists: DataFrame, p: BuildParams = DEFAULT_PARAMS) -> DataFrame:
    """Releases with exactly one distinct non-NULL credited id that is a known band, dated in
    the window (any secondary types): band_mbid, rg_mbid, y, secondary."""
    ids = credited_ids(F.col("artists"))
    y = strict_year("date")
    single = raw_release_groups.where((F.size(ids) == 1) & y.between(F.lit(p.min_year), F.lit(p.dump_year))).select(
        ids[0].alias("band_mbid"), F.col("mbid").alias("rg_mbid"), y.alias("y"), "secondary"
    )
    bands = raw_artists.select(F.col("mbid").alias("_band"))
    return single.join(bands, single["band_mbid"] == bands["_band"], "left_semi")
