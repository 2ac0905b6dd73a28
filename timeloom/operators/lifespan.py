"""Lifespan inference with provenance, presence intervals and the published bands table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeloom.params import DEFAULT_PARAMS, BuildParams

DECLARED = "declared"
FIRST_ALBUM = "first_album"
LAST_ALBUM = "last_album"


def with_lifespan(df: DataFrame) -> DataFrame:
    """Adds y0, y0_source, y_end, y_end_source.

    Needs y0_declared, y_end_declared, begin_below_min_year, y_first_album, y_last_album.
    Each edge is the declared year, else admissible album evidence, else NULL:
    the first album is refused after a declared end or when the declared begin lies below
    the window; the last album is refused before a declared begin. The source label is NULL
    exactly when the value is.
    """
    y0d, yed = F.col("y0_declared"), F.col("y_end_declared")
    yfa, yla = F.col("y_first_album"), F.col("y_last_album")
    first_ok = yfa.isNotNull() & (yed.isNull() | (yfa <= yed)) & ~F.col("begin_below_min_year")
    last_ok = yla.isNotNull() & (y0d.isNull() | (yla >= y0d))
    return df.select(
        "*",
        F.when(y0d.isNotNull(), y0d).when(first_ok, yfa).alias("y0"),
        F.when(y0d.isNotNull(), F.lit(DECLARED)).when(first_ok, F.lit(FIRST_ALBUM)).alias("y0_source"),
        F.when(yed.isNotNull(), yed).when(last_ok, yla).alias("y_end"),
        F.when(yed.isNotNull(), F.lit(DECLARED)).when(last_ok, F.lit(LAST_ALBUM)).alias("y_end_source"),
    )


def neutralised_inferences(df: DataFrame) -> DataFrame:
    """One row counting album inferences refused because declared evidence contradicts them."""
    y0d, yed = F.col("y0_declared"), F.col("y_end_declared")
    yfa, yla = F.col("y_first_album"), F.col("y_last_album")
    return df.agg(
        F.count_if(y0d.isNull() & yfa.isNotNull() & yed.isNotNull() & (yfa > yed)).cast("long").alias("first_album_after_declared_end"),
        F.count_if(yed.isNull() & yla.isNotNull() & y0d.isNotNull() & (yla < y0d)).cast("long").alias("last_album_before_declared_begin"),
        F.count_if(y0d.isNull() & yfa.isNotNull() & F.col("begin_below_min_year")).cast("long").alias("first_album_with_begin_below_min_year"),
    )


def presence_end(p: BuildParams = DEFAULT_PARAMS):
    """Closed presence end: least(dump_year, y_end, else y0); NULL when y0 is unknown.

    An unknown end gives the one-year interval [y0, y0], not an open one. `least` skips NULLs,
    so the y0 guard is what keeps undated bands from getting the dump year.
    """
    return F.when(F.col("y0").isNotNull(), F.least(F.lit(p.dump_year), F.coalesce(F.col("y_end"), F.col("y0"))))


def presence(bands: DataFrame) -> DataFrame:
    """Presence rows of bands with a known start: mbid, y0, y_presence_end."""
    return bands.where(F.col("y0").isNotNull()).select("mbid", "y0", "y_presence_end")


BANDS_COLUMNS = (
    "mbid", "name", "type", "y0_declared", "y_end_declared", "ended", "country", "begin_area",
    "genres", "y_first_album", "y_last_album", "y0", "y0_source", "y_end", "y_end_source", "y_presence_end",
)
