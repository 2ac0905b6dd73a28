"""Witness subsets: a small, self-contained slice of the catalogue for fast tests.

Given a list of artist ids, the subset holds those artists, every album release crediting any
of them (so their album evidence and co-credits stay intact) and the listed ids that were not
found. The whole build can then run on the subset in seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeloom.plans.build import Build, RawInputs, build
from timeloom.params import DEFAULT_PARAMS, BuildParams


def witness_subset(raw_artists: DataFrame, raw_release_groups: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(artists, releases, missing ids) for the id list `ids` (column `mbid`, exact comparison).

    Joins are semi/anti joins on the id, so each release appears once however many listed ids
    it credits. A list as large as the catalogue still works: nothing is broadcast blindly.
    """
    wanted = ids.select(F.col("mbid").alias("_w")).where(F.col("_w").isNotNull()).distinct()
    artists = raw_artists.join(wanted, raw_artists["mbid"] == wanted["_w"], "left_semi")
    credits = raw_release_groups.select(F.col("mbid").alias("_rg"), F.explode("artists").alias("_a"))
    hit = credits.join(wanted, credits["_a"] == wanted["_w"], "left_semi").select("_rg").distinct()
    releases = raw_release_groups.join(hit, raw_release_groups["mbid"] == hit["_rg"], "left_semi")
    known = raw_artists.select(F.col("mbid").alias("_k"))
    missing = wanted.join(known, wanted["_w"] == known["_k"], "left_anti").select(F.col("_w").alias("mbid"))
    return artists, releases, missing


def witness_rows(raw_artists: DataFrame, raw_release_groups: DataFrame, ids: DataFrame) -> DataFrame:
    """The subset as (kind, mbid) rows: 'artist', 'release_group' and 'missing'."""
    artists, releases, missing = witness_subset(raw_artists, raw_release_groups, ids)
    return (
        artists.select(F.lit("artist").alias("kind"), "mbid")
        .unionByName(releases.select(F.lit("release_group").alias("kind"), "mbid"))
        .unionByName(missing.select(F.lit("missing").alias("kind"), "mbid"))
    )


def build_from_witnesses(inputs: RawInputs, ids: DataFrame, p: BuildParams = DEFAULT_PARAMS,
                         stage_dir: str | None = None) -> Build:
    """The whole build over the witness subset (corrections are kept whole; the checks flag
    those naming artists outside the subset)."""
    artists, releases, _ = witness_subset(inputs.raw_artists, inputs.raw_release_groups, ids)
    return build(RawInputs(artists, releases, inputs.corrections), p, stage_dir=stage_dir)


def table_counts(spark, b: Build) -> DataFrame:
    """(name, rows) of the published tables of a build, each counted by its own job (a staged
    build keeps every plan short); only the seven counts reach the driver."""
    from timeloom.plans.release import published_tables

    counts = [(name, df.count()) for name, df in published_tables(b).items()]
    return spark.createDataFrame(counts, "name string, rows bigint")
