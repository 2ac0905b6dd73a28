"""Keeping a release up to date as new record versions arrive, without a full rebuild.

The state of a catalogue is a set of keyed tables: the latest records, one row per band, and
sums from which the shared tables follow. A batch of record versions changes some records; these
affect some bands; and what the bands contributed to a sum is subtracted as it was and added as
it is. Only buckets with affected rows are read and written.

    artists, releases     latest version per id
    evidence              per artist and year: albums of their own, credits, shared credits
    bands                 the published row, its members and its credit counts
    genres, cells         sums over bands per genre name, and per genre and year
    people                dated bands per person

Bands, albums and members are read off the state as they are. The timeline's index shifts with
every band that joins it, so the timeline is ranked anew from the band rows. Its links follow from
the bands of each person: a person with many bands links all pairs of them, so the pairs are
counted when they are read and never stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeloom.functions.arrays import sort_genres
from timeloom.operators import albums as alb
from timeloom.operators import dates, genres, graph, lifespan, timeline
from timeloom.params import BAND_TYPES, DEFAULT_PARAMS, BuildParams
from timeloom.session import staged
from timeloom.sources.keyed import KeyedTables
from timeloom.sources.records import artist_projection, latest_records, release_projection

GENRES = "array<struct<mbid:string,name:string,votes:int>>"
MEMBERS = "array<struct<mbid:string,begin:string,end:string>>"
SCHEMAS = {
    "artists": f"mbid string, name string, type string, begin string, end string, ended boolean, country string, begin_area string, "
               f"genres {GENRES}, members {MEMBERS}, last_updated timestamp",
    "releases": "mbid string, title string, date string, secondary array<string>, artists array<string>, primary_type string, last_updated timestamp",
    "evidence": "artist string, y int, albums bigint, credits bigint, multi bigint",
    "bands": f"mbid string, name string, type string, y0_declared int, y_end_declared int, ended boolean, country string, begin_area string, "
             f"genres {GENRES}, y_first_album int, y_last_album int, y0 int, y0_source string, y_end int, y_end_source string, "
             f"y_presence_end int, members {MEMBERS}, n_albums bigint, credits bigint, multi bigint",
    "genres": "genre_mbid string, name string, bands bigint, credits bigint, multi bigint",
    "cells": "genre_mbid string, year int, present bigint",
    "people": "person string, band string",
}


def _newer(tables: KeyedTables, name: str, batch: DataFrame, needed: list[str]) -> DataFrame:
    """Rows of the batch that are later than the stored version of their id, with its needed columns as `stored`."""
    latest = latest_records(batch, "mbid")
    known = tables.read(name, SCHEMAS[name], batch.select("mbid"))
    known = known.select(F.col("mbid").alias("_id"), F.struct(*needed, "last_updated").alias("stored"))
    joined = latest.join(known, F.col("mbid") == F.col("_id"), "left").drop("_id")
    return staged(joined.where(F.col("stored").isNull() | (F.col("last_updated") > F.col("stored.last_updated"))), f"newer-{name}")


def _replace(tables: KeyedTables, name: str, key: str, rows: DataFrame, gone: DataFrame | None = None) -> None:
    """Put rows in the place of all stored rows of their keys and of the keys in gone (one column named as the key)."""
    def change(old: DataFrame) -> DataFrame:
        parts = old.withColumn("_age", F.lit(2)).unionByName(rows.select(*old.columns, F.lit(0).alias("_age")))
        if gone is not None:
            parts = parts.unionByName(gone.withColumn("_age", F.lit(1)), allowMissingColumns=True)
        youngest = F.min("_age").over(Window.partitionBy("_bucket", key))
        return tables.dealt(parts, key).withColumn("_youngest", youngest).where("_age = 0 OR _age = 2 AND _youngest = 2")

    keys = rows.select(key)
    tables.update(name, SCHEMAS[name], key, keys if gone is None else keys.unionByName(gone), change)


def _add(tables: KeyedTables, name: str, by: list[str], change: DataFrame) -> None:
    """Add a table of changes to stored sums; rows whose sums are all 0 go."""
    sums = [c for c in change.columns if c not in by]
    change = staged(change.groupBy(*by).agg(*[F.sum(c).alias(c) for c in sums]).where(" OR ".join(f"{c} != 0" for c in sums)), f"change-{name}")
    tables.update(name, SCHEMAS[name], by[0], change.select(by[0]), lambda old: tables.dealt(old.unionByName(change.select(old.columns)), by[0]).groupBy(
        "_bucket", *by).agg(*[F.sum(c).alias(c) for c in sums]).where(" OR ".join(f"{c} != 0" for c in sums)))


def _signed(new: DataFrame, old: DataFrame, sums: list[str]) -> DataFrame:
    return new.unionByName(old.withColumns({c: -F.col(c) for c in sums}))


def _credits(releases: DataFrame, p: BuildParams) -> DataFrame:
    """What releases say about each credited artist: one row per release and artist."""
    candidates = alb.candidate_releases(releases.where(F.col("primary_type") == "Album"), p)
    return candidates.select(F.explode("credited").alias("artist"), "y", (~F.col("multi")).cast("long").alias("albums"),
                             F.lit(1).cast("long").alias("credits"), F.col("multi").cast("long").alias("multi"))


def _band_rows(artists: DataFrame, evidence: DataFrame, corrections: DataFrame, p: BuildParams) -> DataFrame:
    own = F.when(F.col("albums") > 0, F.col("y"))
    bounds = evidence.groupBy("artist").agg(F.min(own).alias("y_first_album"), F.max(own).alias("y_last_album"),
                                            *[F.sum(c).alias(c) for c in ("albums", "credits", "multi")])
    dated = dates.with_declared_years(dates.apply_corrections(artists.where(F.col("type").isin(*BAND_TYPES)), corrections), p)
    rows = lifespan.with_lifespan(dated.join(bounds, F.col("mbid") == F.col("artist"), "left"))
    rows = rows.withColumn("genres", sort_genres("genres")).withColumn("y_presence_end", lifespan.presence_end(p))
    counts = [F.coalesce(c, F.lit(0)).alias(n) for c, n in (("albums", "n_albums"), ("credits", "credits"), ("multi", "multi"))]
    return rows.select(*lifespan.BANDS_COLUMNS, "members", *counts)


def _genre_sums(bands: DataFrame) -> DataFrame:
    return genres.band_genre_elements(bands, "credits", "multi").select(
        "genre_mbid", F.col("genre_name").alias("name"), F.lit(1).cast("long").alias("bands"), "credits", "multi")


def _cells(bands: DataFrame, p: BuildParams) -> DataFrame:
    lo, hi = genres.clipped_span(p)
    groups = bands.where((F.col("type") == "Group") & F.col("y0").isNotNull()).select("genres", lo.alias("lo"), hi.alias("hi"))
    spans = genres.band_genre_elements(groups, "lo", "hi").groupBy("genre_mbid", "lo", "hi").agg(F.count(F.lit(1)).alias("n"))
    return genres.expand_spans(spans, ["genre_mbid"]).withColumnRenamed("total", "present")


def _people(bands: DataFrame) -> DataFrame:
    """Members of the groups that have a start year; only these can be on the timeline."""
    dated = bands.where((F.col("type") == "Group") & F.col("y0").isNotNull())
    return dated.select(F.explode("members.mbid").alias("person"), F.col("mbid").alias("band")).where("person IS NOT NULL").distinct()


def _update_people(tables: KeyedTables, affected: DataFrame, old: DataFrame, new: DataFrame) -> None:
    """Give the members of affected bands, former ones included, their present bands."""
    before, after = _people(old), staged(_people(new), "new-people")
    persons = before.select("person").unionByName(after.select("person")).distinct()
    gone = affected.select(F.col("mbid").alias("_gone"))
    tables.update("people", SCHEMAS["people"], "person", persons, lambda stored: stored.join(
        gone, F.col("band") == F.col("_gone"), "left_anti").unionByName(after))


def refresh(tables: KeyedTables, artist_records: DataFrame, release_group_records: DataFrame, corrections: DataFrame,
            p: BuildParams = DEFAULT_PARAMS) -> None:
    """Bring the state up to date with a batch of record versions, in one switch.

    Versions may arrive in any order and more than once: only one later than the stored version
    counts, so a batch that is run again after a stop changes nothing. The first batch builds the
    state. Corrections and parameters belong to a state; other ones need a fresh folder.
    """
    artists = _newer(tables, "artists", artist_projection(artist_records), [])
    releases = _newer(tables, "releases", release_projection(release_group_records), ["date", "secondary", "artists", "primary_type"])
    sums = ["albums", "credits", "multi"]
    evidence = staged(_signed(_credits(releases.drop("stored"), p), _credits(releases.where("stored IS NOT NULL").select("mbid", "title", "stored.*"), p), sums),
                      "evidence")
    affected = staged(artists.select("mbid").unionByName(evidence.select(F.col("artist").alias("mbid"))).distinct(), "affected")
    _replace(tables, "artists", "mbid", artists)
    _replace(tables, "releases", "mbid", releases)
    _add(tables, "evidence", ["artist", "y"], evidence)

    ids = affected.withColumnRenamed("mbid", "_id")
    known = tables.pending("artists", SCHEMAS["artists"], affected)
    facts = tables.pending("evidence", SCHEMAS["evidence"], affected)
    new = staged(_band_rows(known.join(ids, F.col("mbid") == F.col("_id"), "left_semi"), facts.join(ids, F.col("artist") == F.col("_id"), "left_semi"),
                            corrections, p), "new-bands")
    stored = tables.read("bands", SCHEMAS["bands"], affected)
    old = staged(stored.join(ids, F.col("mbid") == F.col("_id"), "left_semi"), "old-bands")
    _replace(tables, "bands", "mbid", new, old.select("mbid"))
    _add(tables, "genres", ["genre_mbid", "name"], _signed(_genre_sums(new), _genre_sums(old), ["bands", "credits", "multi"]))
    _add(tables, "cells", ["genre_mbid", "year"], _signed(_cells(new, p), _cells(old, p), ["present"]))
    _update_people(tables, affected, old, new)
    tables.commit()


def current_tables(tables: KeyedTables, p: BuildParams = DEFAULT_PARAMS) -> dict[str, DataFrame]:
    """The seven published tables of the present state, equal to those of a full build."""
    bands = tables.read("bands", SCHEMAS["bands"])
    sums = tables.read("genres", SCHEMAS["genres"]).groupBy("genre_mbid").agg(
        F.min("name").alias("name"), F.sum("bands").alias("n_bands"), F.sum("credits").alias("n_candidate_credits"), F.sum("multi").alias("_multi"))
    measured = sums.withColumn("multi_artist_drop_pct", genres.rounded_percent("_multi", "n_candidate_credits"))
    genre_table = staged(measured.select("genre_mbid", "name", "n_bands", "n_candidate_credits", "multi_artist_drop_pct",
                                         genres.is_eligible(p).alias("density_eligible")), "genres")
    eligible = genres.eligible_genres(genre_table)
    cells = tables.read("cells", SCHEMAS["cells"])
    frieze = staged(timeline.frieze_timeline(bands, eligible, bands), "frieze")
    people = tables.read("people", SCHEMAS["people"]).withColumnsRenamed({"person": "person_mbid", "band": "band_mbid"})
    releases = tables.read("releases", SCHEMAS["releases"]).where(F.col("primary_type") == "Album")
    return {
        "bands": bands.select(*lifespan.BANDS_COLUMNS),
        "albums": alb.albums(alb.candidate_releases(releases, p), bands).select("band_mbid", "rg_mbid", "title", "y", "soundtrack"),
        "genres": genre_table,
        "density": cells.join(eligible, cells["genre_mbid"].eqNullSafe(eligible["_eligible"]), "left_semi").select(
            "genre_mbid", F.col("year").cast("long").alias("year"), "present"),
        "members": graph.band_members(bands),
        "frieze": frieze,
        "lineage": graph.member_lineage(people, frieze),
    }
