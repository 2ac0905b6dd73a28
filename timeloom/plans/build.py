"""The catalogue build: from current raw records to every published table, lazily.

    raw_artists + corrections -> corrected -> dated (declared years, anomaly flags)
    raw_release_groups -> candidates -> albums -> album bounds
    dated + bounds -> lifespans -> bands (with presence end)
    raw_artists + candidates -> vocabulary, reliability, eligibility -> genres
    bands + genres -> density;  bands + genres + bounds -> frieze
    raw_artists -> members;  members + frieze -> lineage

`build()` returns lazy DataFrames. `build(..., stage_dir=...)` materialises the tables many later
steps read (bands, genres, frieze, members...) once, so checks and writers do not recompute them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeloom.functions.arrays import sort_genres
from timeloom.operators import albums as alb
from timeloom.operators import dates, genres, graph, lifespan, timeline
from timeloom.operators.joins import bounded_broadcast
from timeloom.params import DEFAULT_PARAMS, BuildParams
from timeloom.sources import records

# The genre vocabulary is a controlled list; broadcast it only while it stays this small.
MAX_BROADCAST_GENRES = 1_000_000


@dataclass
class RawInputs:
    raw_artists: DataFrame
    raw_release_groups: DataFrame
    corrections: DataFrame


def load_inputs(spark: SparkSession, data_dir: str, corrections_path: str | None = "default") -> RawInputs:
    """Current raw tables of a data folder holding the record tables and the corrections."""
    artists = records.project_artists(records.read_artist_records(spark, data_dir))
    releases = records.project_release_groups(records.read_release_group_records(spark, data_dir))
    if corrections_path == "default":
        corrections_path = records.table_path(data_dir, "date_corrections")
    corr = records.read_corrections(spark, corrections_path)
    return RawInputs(artists, releases, corr)


def eligible_set(genres_df: DataFrame) -> DataFrame:
    """Density-eligible genre ids, broadcast once their count is checked."""
    return bounded_broadcast(genres.eligible_genres(genres_df), MAX_BROADCAST_GENRES)


def _stager(stage_dir: str | None):
    """Return stage(df, name): identity without a stage folder; otherwise write df as Parquet
    under stage_dir/name and read it back. Reading back cuts the plan (later queries plan a
    scan, not the whole lineage) and keeps the table on shared storage, so losing an executor
    does not force a recomputation from the raw records."""
    def stage(df: DataFrame, name: str) -> DataFrame:
        if stage_dir is None:
            return df
        path = f"{stage_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return df.sparkSession.read.parquet(path)

    return stage


class Build:
    """All release tables of one build, each constructed on first use.

    Without stage_dir every table is a lazy plan (right for a single query, which then plans
    only what it reads). With stage_dir, tables read by several later steps are materialised
    there once, on first use, and later steps read them back.
    """

    def __init__(self, inputs: RawInputs, p: BuildParams = DEFAULT_PARAMS, stage_dir: str | None = None):
        self.inputs = inputs
        self.params = p
        self.stage_dir = stage_dir
        self._stage = _stager(stage_dir)

    @cached_property
    def raw_artists(self) -> DataFrame:
        return self._stage(self.inputs.raw_artists, "raw_artists")

    @cached_property
    def raw_release_groups(self) -> DataFrame:
        return self._stage(self.inputs.raw_release_groups, "raw_release_groups")

    @cached_property
    def corrections(self) -> DataFrame:
        return self.inputs.corrections

    @cached_property
    def corrected(self) -> DataFrame:
        return dates.apply_corrections(self.raw_artists, self.corrections)

    @cached_property
    def dated(self) -> DataFrame:
        return self.lifespans if self.stage_dir else dates.with_declared_years(self.corrected, self.params)

    @cached_property
    def candidates(self) -> DataFrame:
        return self._stage(alb.candidate_releases(self.raw_release_groups, self.params), "candidates")

    @cached_property
    def albums(self) -> DataFrame:
        return self._stage(alb.albums(self.candidates, self.raw_artists), "albums")

    @cached_property
    def bounds(self) -> DataFrame:
        if self.stage_dir:
            return self.lifespans.select("mbid", "y_first_album", "y_last_album", "n_albums")
        return alb.album_bounds(self.raw_artists, alb.single_credits(self.candidates))

    @cached_property
    def lifespans(self) -> DataFrame:
        dated = dates.with_declared_years(self.corrected, self.params)
        bounds = alb.album_bounds(self.raw_artists, alb.single_credits(self.candidates)).withColumnRenamed("mbid", "_bm")
        joined = dated.join(bounds, F.col("mbid") == F.col("_bm"), "left").drop("_bm")
        return self._stage(lifespan.with_lifespan(joined), "lifespans")

    @cached_property
    def bands(self) -> DataFrame:
        out = self.lifespans.select(
            "mbid", "name", "type", "y0_declared", "y_end_declared", "ended", "country", "begin_area",
            sort_genres("genres").alias("genres"), "y_first_album", "y_last_album",
            "y0", "y0_source", "y_end", "y_end_source",
        ).withColumn("y_presence_end", lifespan.presence_end(self.params))
        return self._stage(out, "bands")

    @cached_property
    def presence(self) -> DataFrame:
        return lifespan.presence(self.bands)

    @cached_property
    def vocabulary(self) -> DataFrame:
        if self.stage_dir:
            return self.genres.select("genre_mbid", "name", "n_bands")
        return genres.genre_vocabulary(self.raw_artists)

    @cached_property
    def reliability(self) -> DataFrame:
        if self.stage_dir:
            return self.genres.select("genre_mbid", "n_candidate_credits", "multi_artist_drop_pct")
        return genres.genre_reliability(self.candidates, self.raw_artists, self.vocabulary)

    @cached_property
    def eligibility(self) -> DataFrame:
        if self.stage_dir:
            return self.genres.select("genre_mbid", "density_eligible")
        return genres.genre_eligibility(self.reliability, self.params)

    @cached_property
    def genres(self) -> DataFrame:
        vocabulary = genres.genre_vocabulary(self.raw_artists)
        reliability = genres.genre_reliability(self.candidates, self.raw_artists, vocabulary)
        eligibility = genres.genre_eligibility(reliability, self.params)
        return self._stage(genres.genres_table(vocabulary, reliability, eligibility), "genres")

    @cached_property
    def eligible(self) -> DataFrame:
        return eligible_set(self.genres) if self.stage_dir else genres.eligible_genres(self.genres)

    @cached_property
    def density(self) -> DataFrame:
        return self._stage(genres.genre_density(self.bands, self.eligible, self.params), "density")

    @cached_property
    def frieze(self) -> DataFrame:
        return self._stage(timeline.frieze_timeline(self.bands, self.eligible, self.bounds), "frieze")

    @cached_property
    def members(self) -> DataFrame:
        return self._stage(graph.band_members(self.raw_artists), "members")

    @cached_property
    def lineage(self) -> DataFrame:
        return self._stage(graph.member_lineage(self.members, self.frieze), "lineage")


def build(inputs: RawInputs, p: BuildParams = DEFAULT_PARAMS, stage_dir: str | None = None) -> Build:
    """All release tables from the raw inputs (see Build)."""
    return Build(inputs, p, stage_dir)
