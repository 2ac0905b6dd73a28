"""Corrections and declared dates: what the catalogue itself states about each lifespan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeloom.functions.dates import strict_year
from timeloom.operators.joins import bounded_broadcast
from timeloom.params import DEFAULT_PARAMS, BuildParams

CORRECTABLE_FIELDS = ("begin", "end")
# A curated corrections list is small by nature; larger inputs are joined without a broadcast.
MAX_BROADCAST_CORRECTIONS = 100_000


def corrections_by_artist(corrections: DataFrame) -> DataFrame:
    """One row per corrected artist: whether begin/end are corrected and the value to use.

    Repeated (mbid, field) pairs are a data error the checks report; the build still picks one
    value deterministically (smallest (value, source, justification), NULL value first).
    """
    valid = corrections.where(F.col("field").isin(*CORRECTABLE_FIELDS))
    aggs = []
    for field in CORRECTABLE_FIELDS:
        hit = F.col("field") == F.lit(field)
        order = F.struct(F.col("value").isNotNull(), F.col("value"), F.col("source"), F.col("justification"))
        aggs.append(F.max(F.when(hit, F.lit(True))).alias(f"fix_{field}"))
        aggs.append(F.min_by(F.when(hit, F.col("value")), F.when(hit, order)).alias(f"value_{field}"))
    return valid.groupBy("mbid").agg(*aggs)


def apply_corrections(raw_artists: DataFrame, corrections: DataFrame) -> DataFrame:
    """raw_artists with `begin`/`end` replaced verbatim where a valid correction exists.

    A NULL correction value blanks the date; values are not validated here, they are read
    like any raw date later. The per-artist pivot is broadcast after its size is checked, so
    the artist table is never shuffled for this step.
    """
    fixes = bounded_broadcast(corrections_by_artist(corrections).withColumnRenamed("mbid", "_fix_mbid"),
                              MAX_BROADCAST_CORRECTIONS)
    joined = raw_artists.join(fixes, raw_artists["mbid"] == fixes["_fix_mbid"], "left")
    cols = []
    for c in raw_artists.columns:
        if c in CORRECTABLE_FIELDS:
            cols.append(F.when(F.coalesce(F.col(f"fix_{c}"), F.lit(False)), F.col(f"value_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def with_strict_years(corrected: DataFrame) -> DataFrame:
    """Adds b, e: the strictly read begin and end years."""
    return corrected.withColumn("b", strict_year("begin")).withColumn("e", strict_year("end"))


def strict_years(corrected: DataFrame) -> DataFrame:
    return with_strict_years(corrected).select("mbid", F.col("b").alias("begin_year"), F.col("e").alias("end_year"))


def with_declared_years(corrected: DataFrame, p: BuildParams = DEFAULT_PARAMS) -> DataFrame:
    """Adds the declared years and the seven date-anomaly flags.

    y0_declared = b inside the window; y_end_declared = e inside the window and not before b.
    The order test uses the raw b, so a future begin voids an otherwise valid end.
    """
    df = with_strict_years(corrected)
    b, e = F.col("b"), F.col("e")

    def in_w(y):
        return y.between(F.lit(p.min_year), F.lit(p.dump_year))

    return df.select(
        "*",
        F.when(in_w(b), b).alias("y0_declared"),
        F.when(in_w(e) & (b.isNull() | (e >= b)), e).alias("y_end_declared"),
        (F.col("begin").isNotNull() & b.isNull()).alias("begin_illegible"),
        (F.col("end").isNotNull() & e.isNull()).alias("end_illegible"),
        F.coalesce(b > F.lit(p.dump_year), F.lit(False)).alias("begin_future"),
        F.coalesce(e > F.lit(p.dump_year), F.lit(False)).alias("end_future"),
        F.coalesce(b < F.lit(p.min_year), F.lit(False)).alias("begin_below_min_year"),
        F.coalesce(e < F.lit(p.min_year), F.lit(False)).alias("end_below_min_year"),
        F.coalesce((e <= F.lit(p.dump_year)) & (e < b), F.lit(False)).alias("end_before_begin"),
    )


ANOMALY_FLAGS = (
    "begin_illegible", "end_illegible", "begin_future", "end_future",
    "begin_below_min_year", "end_below_min_year", "end_before_begin",
)


def declared_years(dated: DataFrame) -> DataFrame:
    return dated.select("mbid", "y0_declared", "y_end_declared")


def date_anomalies(dated: DataFrame) -> DataFrame:
    """One row of seven counts; each is 0, never NULL, when nothing matches."""
    return dated.agg(*[F.count_if(F.col(f)).cast("long").alias(f) for f in ANOMALY_FLAGS])
