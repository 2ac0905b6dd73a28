"""Jobs: each reads a data folder (record tables and corrections) and returns one result.

Every job takes (spark, data_dir) and returns a DataFrame; nothing is collected. They are the
entry points a scheduler or notebook calls, and the units the test-suite checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeloom.operators import albums as alb
from timeloom.operators import analyses, checks, dates, genres, graph, lifespan, timeline
from timeloom.params import DEFAULT_CONTRACT, DEFAULT_PARAMS
from timeloom.plans.build import Build, build, load_inputs
from timeloom.session import apply_recommended_conf, fresh_work_dir


def _build(spark: SparkSession, data_dir: str, staged: bool = False) -> Build:
    """The build of a data folder in a fresh work folder.

    staged=True materialises every shared table there on first use (for jobs that read many
    tables or fan out, such as a whole set of checks and the graph jobs); otherwise everything
    stays one lazy plan.
    """
    apply_recommended_conf(spark)
    return build(load_inputs(spark, data_dir), DEFAULT_PARAMS, stage_dir=fresh_work_dir(spark, "build") if staged else None)


def _raw(spark: SparkSession, data_dir: str):
    apply_recommended_conf(spark)
    return load_inputs(spark, data_dir)


# ---- inputs and dates -------------------------------------------------------------------

def project_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).raw_artists


def project_release_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).raw_release_groups


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return dates.apply_corrections(raw.raw_artists, raw.corrections).select("mbid", "begin", "end")


def strict_years(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return dates.strict_years(dates.apply_corrections(raw.raw_artists, raw.corrections))


def declared_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return dates.declared_years(_build(spark, data_dir).dated)


def date_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return dates.date_anomalies(_build(spark, data_dir).dated)


# ---- albums and lifespans -----------------------------------------------------------------

def sorted_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.sorted_genres(_raw(spark, data_dir).raw_artists)


def candidate_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).candidates.select("rg_mbid", "y", "credited", "multi", "soundtrack")


def albums(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).albums.select("band_mbid", "rg_mbid", "title", "y", "soundtrack")


def album_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).bounds


def band_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).lifespans.select("mbid", "y0", "y0_source", "y_end", "y_end_source")


def neutralised_inferences(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifespan.neutralised_inferences(_build(spark, data_dir).lifespans)


def presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).presence


def bands_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).bands.select(*lifespan.BANDS_COLUMNS)


# ---- genres and density -------------------------------------------------------------------

def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.genre_vocabulary(_raw(spark, data_dir).raw_artists)


def genre_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).reliability


def genre_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).eligibility


def density_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.density_exclusions(_build(spark, data_dir).genres)


def genre_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).density


# ---- timeline and graph ---------------------------------------------------------------------

def frieze_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir, staged=True).frieze.select(*timeline.FRIEZE_COLUMNS)


def frieze_genre_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir, staged=True)
    return timeline.frieze_genre_positions(b.frieze, b.bands, b.vocabulary)


def band_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.band_members(_raw(spark, data_dir).raw_artists)


def member_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir, staged=True).lineage


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.lineage_components(_build(spark, data_dir, staged=True).lineage)


def lineage_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.lineage_descendants(spark, _build(spark, data_dir, staged=True).lineage)


def lineage_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir, staged=True)
    return graph.lineage_neighbours(b.lineage, b.frieze)


def top_bands_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.top_bands_in_window(_build(spark, data_dir, staged=True).frieze)


def name_search(spark: SparkSession, data_dir: str, text: str = "Áth") -> DataFrame:
    b = _build(spark, data_dir, staged=True)
    return timeline.name_search(b.frieze, b.bands, text)


# ---- analyses -------------------------------------------------------------------------------

def coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir, staged=True)
    return analyses.coverage_profile(b.bands, b.bounds, b.density, b.lineage)


def demo_before_studio(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return analyses.demo_before_studio(alb.single_artist_releases(raw.raw_release_groups, raw.raw_artists))


def late_live_releases(spark: SparkSession, data_dir: str, gap: int = 20) -> DataFrame:
    b = _build(spark, data_dir)
    singles = alb.single_artist_releases(b.raw_release_groups, b.raw_artists)
    return analyses.late_live_releases(singles, b.bounds, gap)


def active_groups_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.active_groups_by_year(_build(spark, data_dir).bands)


def active_groups_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.active_groups_by_country(_build(spark, data_dir).bands)


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.genre_cooccurrence(_raw(spark, data_dir).raw_artists)


def genre_order(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir).raw_artists
    return timeline.genre_order(genres.genre_vocabulary(raw), analyses.genre_cooccurrence(raw))


def density_cutoff_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.density_cutoff_year(_build(spark, data_dir).density, DEFAULT_PARAMS.dump_year)


def approx_genre_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir).raw_artists
    return analyses.approx_genre_persons(graph.band_members(raw), raw)


# ---- checks ---------------------------------------------------------------------------------

def run_check(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Violating rows of one named check over a fresh build of the data folder."""
    return checks.CHECKS[name](checks.Tables.from_build(_build(spark, data_dir, staged=True)), DEFAULT_CONTRACT)


def validate_release(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir, staged=True)
    return checks.validate(checks.Tables.from_build(b), DEFAULT_CONTRACT)


def _check_job(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return run_check(spark, data_dir, name)

    job.__name__ = name
    job.__doc__ = f"Violating rows of the `{name}` data check over a fresh build."
    return job


duplicate_band = _check_job("duplicate_band")
band_unexpected_type = _check_job("band_unexpected_type")
band_out_of_window = _check_job("band_out_of_window")
end_before_begin = _check_job("end_before_begin")
end_after_dump_year = _check_job("end_after_dump_year")
end_before_min_year = _check_job("end_before_min_year")
y0_source_mismatch = _check_job("y0_source_mismatch")
y_end_source_mismatch = _check_job("y_end_source_mismatch")
first_album_mismatch = _check_job("first_album_mismatch")
last_album_mismatch = _check_job("last_album_mismatch")
album_without_band = _check_job("album_without_band")
album_out_of_window = _check_job("album_out_of_window")
album_extra_secondary_type = _check_job("album_extra_secondary_type")
band_genres_out_of_order = _check_job("band_genres_out_of_order")
unknown_genre = _check_job("unknown_genre")
genre_n_bands_mismatch = _check_job("genre_n_bands_mismatch")
presence_out_of_range = _check_job("presence_out_of_range")
presence_end_mismatch = _check_job("presence_end_mismatch")
density_out_of_range = _check_job("density_out_of_range")
density_above_band_count = _check_job("density_above_band_count")
density_population_mismatch = _check_job("density_population_mismatch")
density_missing_cell = _check_job("density_missing_cell")
density_excluded_genre_present = _check_job("density_excluded_genre_present")
frieze_population_mismatch = _check_job("frieze_population_mismatch")
frieze_missing_band = _check_job("frieze_missing_band")
frieze_index_broken = _check_job("frieze_index_broken")
frieze_year_unencodable = _check_job("frieze_year_unencodable")
frieze_mbid_unencodable = _check_job("frieze_mbid_unencodable")
lineage_mismatch = _check_job("lineage_mismatch")
member_without_band = _check_job("member_without_band")
member_without_person = _check_job("member_without_person")
duplicate_member = _check_job("duplicate_member")
corrections_file_too_large = _check_job("corrections_file_too_large")
corrections_invalid = _check_job("corrections_invalid")
corrections_duplicate = _check_job("corrections_duplicate")


# ---- dump ingestion -------------------------------------------------------------------------

def _dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from timeloom.sources import dump
    from timeloom.sources.records import table_path

    apply_recommended_conf(spark)
    return dump.read_dump_lines(spark, table_path(data_dir, "dump_lines"))


def parse_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from timeloom.sources import dump

    return dump.parse_dump_lines(_dump_lines(spark, data_dir))


def _extract(spark: SparkSession, data_dir: str) -> str:
    from timeloom.sources import dump

    out = fresh_work_dir(spark, "extract")
    dump.extract_dump(spark, _dump_lines(spark, data_dir), out)
    return out


def extract_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both archives into a fresh work folder; return the counts record read back."""
    from timeloom.schemas import EXTRACTION_COUNTS

    out = _extract(spark, data_dir)
    return spark.read.schema(EXTRACTION_COUNTS).json(f"{out}/extraction_counts")


def reconcile_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    from timeloom.sources import dump

    return dump.reconcile_extraction(spark, _extract(spark, data_dir))


# ---- release --------------------------------------------------------------------------------

def write_release_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven tables into a fresh release folder; report rows and sortedness read back."""
    from timeloom.plans import release

    b = _build(spark, data_dir, staged=True)
    out = fresh_work_dir(spark, "release")
    paths = release.write_release_tables(release.published_tables(b), out)
    parts = [release.verify_sorted(spark, paths[n], k).select(F.lit(n).alias("name"), "rows", "sorted")
             for n, k in release.TABLE_KEYS.items()]
    res = parts[0]
    for q in parts[1:]:
        res = res.unionByName(q)
    return res


def write_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    from timeloom.plans import release

    b = _build(spark, data_dir, staged=True)
    out = fresh_work_dir(spark, "exports")
    paths = release.write_exports(release.published_tables(b), out)
    return release.export_rows(spark, paths)


def _publish(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    from timeloom.plans import release
    from timeloom.sources import dump

    staged = _extract(spark, data_dir)
    verdict = dump.reconcile_extraction(spark, staged).first().asDict()
    b = _build(spark, data_dir, staged=True)
    out = fresh_work_dir(spark, "release")
    rows = release.publish(spark, b, out, reconcile=verdict, dump_id=data_dir.rstrip("/").rsplit("/", 1)[-1],
                           extraction=dump.extraction_record(spark, staged))
    return out, rows


def publish_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate and publish into a fresh release folder; (name, rows) per table, read back."""
    from timeloom.plans.release import TABLE_KEYS

    out, _ = _publish(spark, data_dir)
    parts = [spark.read.parquet(f"{out}/tables/{n}").agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(n).alias("name"), "rows")
             for n in TABLE_KEYS]
    res = parts[0]
    for q in parts[1:]:
        res = res.unionByName(q)
    return res


def release_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, then return the manifest (written last) as (section, value) rows, where value
    is the section's JSON text (objects) or plain value."""
    out, _ = _publish(spark, data_dir)
    text = spark.read.text(f"{out}/manifest")
    return text.select(F.explode(F.from_json("value", "map<string,string>")).alias("section", "value"))


def incremental_release_refresh(spark: SparkSession, data_dir: str, since: str = "2026-06-01") -> DataFrame:
    """Build the catalogue as it stood before a date and refresh it with the records edited since.

    Returns name, rows and row_hash_sum (a digest that does not depend on the rows' order) of each
    published table after the refresh; a full build of all records gives the same.
    """
    from timeloom.plans import refresh, release
    from timeloom.sources import keyed, records

    apply_recommended_conf(spark)
    artists, releases = records.read_artist_records(spark, data_dir), records.read_release_group_records(spark, data_dir)
    corrections = records.read_corrections(spark, records.table_path(data_dir, "date_corrections"))
    tables = keyed.KeyedTables(spark, fresh_work_dir(spark, "catalogue-state"))
    late = F.col("last_updated") >= F.lit(since).cast("timestamp")
    for part in (~late, late):
        refresh.refresh(tables, artists.where(part), releases.where(part), corrections)
    digests = [release.content_digest(df).select(F.lit(name).alias("name"), "rows", "row_hash_sum")
               for name, df in refresh.current_tables(tables).items()]
    res = digests[0]
    for q in digests[1:]:
        res = res.unionByName(q)
    return res
