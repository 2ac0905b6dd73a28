"""Data checks of a built release. Each returns its violating rows; a clean build returns none.

The checks recompute what they verify from the tables themselves and hold them to the bounds
of a CheckContract, never to the build parameters, so a build run with other parameters trips
them. Every check is a plain DataFrame query; `validate` counts them all in one job.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timeloom.operators.genres import band_genre_elements
from timeloom.params import ALLOWED_SECONDARY, BAND_TYPES, DEFAULT_CONTRACT, SMALL_COUNTER_CAP, CheckContract

UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


class Tables:
    """The tables the checks read, taken from a build on first use.

    Any table may be swapped for a corrupted copy (`replace`), which is how the checks are
    tested; only the tables a check reads are ever planned.
    """

    NAMES = ("bands", "albums", "genres", "density", "presence", "frieze", "members", "lineage",
             "corrections", "raw_artists", "raw_release_groups")

    def __init__(self, source=None, **tables):
        self._source = source
        self._tables = dict(tables)

    def __getattr__(self, name):
        if name.startswith("_") or name not in Tables.NAMES:
            raise AttributeError(name)
        if name not in self._tables:
            self._tables[name] = getattr(self._source, name)
        return self._tables[name]

    @classmethod
    def from_build(cls, b) -> "Tables":
        return cls(source=b)

    def replace(self, **kw) -> "Tables":
        return Tables(self._source, **{**self._tables, **kw})


def _outside(col, lo: int, hi: int):
    return col.isNotNull() & ((col < F.lit(lo)) | (col > F.lit(hi)))


def duplicate_band(t: Tables, c: CheckContract) -> DataFrame:
    counts = t.bands.groupBy("mbid").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("mbid").isNull() | (F.col("n") > 1)).select("mbid", F.col("n").cast("long"))


def band_unexpected_type(t: Tables, c: CheckContract) -> DataFrame:
    return t.bands.where(~F.coalesce(F.col("type").isin(*BAND_TYPES), F.lit(False))).select("mbid", "type")


def band_out_of_window(t: Tables, c: CheckContract) -> DataFrame:
    return t.bands.where(_outside(F.col("y0"), c.min_year, c.dump_year)).select("mbid", "y0")


def end_before_begin(t: Tables, c: CheckContract) -> DataFrame:
    return t.bands.where(F.col("y_end") < F.col("y0")).select("mbid", "y0", "y_end")


def end_after_dump_year(t: Tables, c: CheckContract) -> DataFrame:
    return t.bands.where(F.col("y_end_declared") > F.lit(c.dump_year)).select("mbid", "y_end_declared")


def end_before_min_year(t: Tables, c: CheckContract) -> DataFrame:
    low = F.coalesce(F.col("y_end_declared") < F.lit(c.min_year), F.lit(False)) | F.coalesce(F.col("y_end") < F.lit(c.min_year), F.lit(False))
    return t.bands.where(low).select("mbid", "y_end_declared", "y_end")


def _source_mismatch(t: Tables, value: str, label: str, evidence: dict[str, str]) -> DataFrame:
    v, s = F.col(value), F.col(label)
    bad = v.isNull() != s.isNull()
    bad = bad | (s.isNotNull() & ~s.isin(*evidence))
    for name, col in evidence.items():
        bad = bad | ((s == F.lit(name)) & ~v.eqNullSafe(F.col(col)))
    return t.bands.where(F.coalesce(bad, F.lit(False))).select("mbid", value, label)


def y0_source_mismatch(t: Tables, c: CheckContract) -> DataFrame:
    return _source_mismatch(t, "y0", "y0_source", {"declared": "y0_declared", "first_album": "y_first_album"})


def y_end_source_mismatch(t: Tables, c: CheckContract) -> DataFrame:
    return _source_mismatch(t, "y_end", "y_end_source", {"declared": "y_end_declared", "last_album": "y_last_album"})


def _album_recount(t: Tables) -> DataFrame:
    return t.albums.groupBy(F.col("band_mbid").alias("_b")).agg(F.min("y").alias("_min"), F.max("y").alias("_max"))


def first_album_mismatch(t: Tables, c: CheckContract) -> DataFrame:
    r = _album_recount(t)
    j = t.bands.join(r, t.bands["mbid"] == r["_b"], "left")
    return j.where(~F.col("y_first_album").eqNullSafe(F.col("_min"))).select("mbid", "y_first_album")


def last_album_mismatch(t: Tables, c: CheckContract) -> DataFrame:
    r = _album_recount(t)
    j = t.bands.join(r, t.bands["mbid"] == r["_b"], "left")
    return j.where(~F.col("y_last_album").eqNullSafe(F.col("_max"))).select("mbid", "y_last_album")


def album_without_band(t: Tables, c: CheckContract) -> DataFrame:
    ids = t.bands.select(F.col("mbid").alias("_b"))
    return t.albums.join(ids, t.albums["band_mbid"] == ids["_b"], "left_anti").select("rg_mbid", "band_mbid")


def album_out_of_window(t: Tables, c: CheckContract) -> DataFrame:
    return t.albums.where(_outside(F.col("y"), c.min_year, c.dump_year)).select("rg_mbid", "y")


def album_extra_secondary_type(t: Tables, c: CheckContract) -> DataFrame:
    extra = F.exists("secondary", lambda s: s.isNotNull() & ~s.isin(*ALLOWED_SECONDARY))
    raw = t.raw_release_groups.where(F.coalesce(extra, F.lit(False))).select(F.col("mbid").alias("_r"))
    return t.albums.join(raw, t.albums["rg_mbid"] == raw["_r"], "left_semi").select("rg_mbid")


def band_genres_out_of_order(t: Tables, c: CheckContract) -> DataFrame:
    g = F.col("genres")
    n = F.size(g)
    pairs = F.arrays_zip(F.slice(g, 1, F.greatest(n - 1, F.lit(0))), F.slice(g, 2, F.greatest(n - 1, F.lit(0))))

    def broken(pair):
        a, b = pair["0"], pair["1"]
        return (b["votes"] > a["votes"]) | ((b["votes"] == a["votes"]) & (b["name"] < a["name"]))

    bad = F.coalesce(F.exists(pairs, broken), F.lit(False))
    return t.bands.where((n >= 2) & bad).select("mbid")


def unknown_genre(t: Tables, c: CheckContract) -> DataFrame:
    el = band_genre_elements(t.bands, "mbid")
    vocab = t.genres.select(F.col("genre_mbid").alias("_g"))
    return el.join(vocab, el["genre_mbid"].eqNullSafe(vocab["_g"]), "left_anti").select("mbid", "genre_mbid").distinct()


def genre_n_bands_mismatch(t: Tables, c: CheckContract) -> DataFrame:
    el = band_genre_elements(t.bands).groupBy(F.col("genre_mbid").alias("_g")).agg(F.count(F.lit(1)).alias("_n"))
    j = t.genres.join(el, t.genres["genre_mbid"].eqNullSafe(el["_g"]), "left")
    return j.where(F.col("n_bands") != F.coalesce(F.col("_n"), F.lit(0))).select("genre_mbid", F.col("n_bands").cast("long"))


def presence_out_of_range(t: Tables, c: CheckContract) -> DataFrame:
    b = t.bands.select(F.col("mbid").alias("_b"), F.col("y0").alias("_y0"), F.col("y_end").alias("_ye"))
    j = t.presence.join(b, t.presence["mbid"] == b["_b"], "left")
    rule = F.least(F.lit(c.dump_year), F.coalesce(F.col("_ye"), F.col("_y0")))
    bad = (F.col("y_presence_end") < F.col("y0")) | (F.col("y_presence_end") > F.lit(c.dump_year)) | ~F.col("y_presence_end").eqNullSafe(rule)
    return j.where(F.coalesce(bad, F.lit(False))).select("mbid", "y0", "y_presence_end")


def presence_end_mismatch(t: Tables, c: CheckContract) -> DataFrame:
    p = t.presence.select(F.col("mbid").alias("_p"), F.col("y_presence_end").alias("_pe"))
    j = t.bands.join(p, t.bands["mbid"] == p["_p"], "inner")
    return j.where(~F.col("y_presence_end").eqNullSafe(F.col("_pe"))).select("mbid")


def density_out_of_range(t: Tables, c: CheckContract) -> DataFrame:
    return t.density.where(_outside(F.col("year"), c.min_year, c.dump_year)).select("genre_mbid", "year")


def density_above_band_count(t: Tables, c: CheckContract) -> DataFrame:
    g = t.genres.select(F.col("genre_mbid").alias("_g"), "n_bands")
    j = t.density.join(g, t.density["genre_mbid"].eqNullSafe(g["_g"]), "left")
    return j.where(F.col("_g").isNull() & F.col("n_bands").isNull() | (F.col("present") > F.col("n_bands"))).select(
        "genre_mbid", "year", "present"
    )


def _active_by_year(t: Tables) -> DataFrame:
    """(genre_mbid, year, active) recounted from bands by a sweep over their first and last years.

    Each band adds one to its genres in its first year and takes it away after its last; the
    running sum holds until the next such year. A genre has few distinct years, however many bands.
    """
    groups = t.bands.where((F.col("type") == F.lit("Group")) & (F.col("y0") <= F.col("y_presence_end")))
    turns = groups.select(F.explode("genres.mbid").alias("genre_mbid"), F.inline(F.array(
        F.struct(F.col("y0").alias("turn"), F.lit(1).alias("change")), F.struct((F.col("y_presence_end") + 1).alias("turn"), F.lit(-1).alias("change")))))
    sweep = Window.partitionBy("genre_mbid").orderBy("turn")
    running = turns.groupBy("genre_mbid", "turn").agg(F.sum("change").alias("change")).select(
        "genre_mbid", "turn", F.lead("turn").over(sweep).alias("following"), F.sum("change").over(sweep).alias("active"))
    return running.where("active > 0").select("genre_mbid", F.explode(F.sequence(F.col("turn").cast("long"), F.col("following").cast("long") - 1)).alias("year"), "active")


def density_population_mismatch(t: Tables, c: CheckContract) -> DataFrame:
    """Recount each (genre, year) from bands and compare every cell with it, repeated cells too."""
    recount = _active_by_year(t).select(F.col("genre_mbid").alias("_g"), F.col("year").alias("_y"), "active")
    cells = t.density.select("genre_mbid", "year", "present")
    return cells.join(recount, F.col("genre_mbid").eqNullSafe(F.col("_g")) & (F.col("year") == F.col("_y")), "left").where(
        F.col("present") != F.coalesce("active", F.lit(0))).select("genre_mbid", "year", "present")


def genre_unreliable_recomputed(t: Tables, c: CheckContract) -> DataFrame:
    """Genres that lose too many album credits to the single-artist rule, under the contract bounds.

    Derived from raw releases and bands alone: neither the published rates nor the code that made
    them is used. A rate counts as rounded to one decimal, so it reaches the limit from half a
    tenth below.
    """
    year = F.when(F.col("date").rlike("^[0-9]{4}"), F.left("date", F.lit(4)).cast("int"))
    others = F.array_except(F.array_compact("secondary"), F.array(*[F.lit(x) for x in ALLOWED_SECONDARY]))
    dated = t.raw_release_groups.where((year >= c.min_year) & (year <= c.dump_year) & (F.size(others) == 0))
    artists = dated.select(F.array_distinct(F.array_compact("artists")).alias("artists"))
    credits = artists.select(F.explode("artists").alias("artist"), F.when(F.size("artists") > 1, 1).otherwise(0).alias("shared"))
    per_band = credits.groupBy("artist").agg(F.count("shared").alias("all"), F.sum("shared").alias("shared"))
    listed = t.bands.select("mbid", F.explode("genres.mbid").alias("_unreliable"))
    rates = listed.join(per_band, F.col("mbid") == F.col("artist")).groupBy("_unreliable").agg(F.sum("all").alias("all"), F.sum("shared").alias("shared"))
    tenths = math.ceil(round(10 * c.multi_artist_drop_limit, 6))
    too_many = 2000 * F.col("shared") + F.col("all") >= 2 * tenths * F.col("all")
    return rates.where((F.col("all") >= c.min_candidate_credits) & too_many).select("_unreliable")


def density_excluded_genre_present(t: Tables, c: CheckContract) -> DataFrame:
    bad = genre_unreliable_recomputed(t, c)
    return t.density.join(bad, t.density["genre_mbid"].eqNullSafe(bad["_unreliable"]), "left_semi").select("genre_mbid").distinct()


def density_missing_cell(t: Tables, c: CheckContract) -> DataFrame:
    bad = genre_unreliable_recomputed(t, c)
    active = _active_by_year(t).where(F.col("year").between(c.min_year, c.dump_year)).select("genre_mbid", "year")
    implied = active.join(bad, active["genre_mbid"].eqNullSafe(bad["_unreliable"]), "left_anti")
    have = t.density.select(F.col("genre_mbid").alias("_g"), F.col("year").alias("_y"))
    return implied.join(have, implied["genre_mbid"].eqNullSafe(have["_g"]) & (implied["year"] == have["_y"]), "left_anti")


def _eligible_genres(t: Tables) -> DataFrame:
    return t.genres.where(F.coalesce(F.col("density_eligible"), F.lit(False))).select(F.col("genre_mbid").alias("_e"))


def _bands_with_eligible(t: Tables, bands: DataFrame) -> DataFrame:
    el = band_genre_elements(bands, "mbid")
    e = _eligible_genres(t)
    return el.join(e, el["genre_mbid"].eqNullSafe(e["_e"]), "left_semi").select(F.col("mbid").alias("_ok")).distinct()


def frieze_population_mismatch(t: Tables, c: CheckContract) -> DataFrame:
    ok = _bands_with_eligible(t, t.bands)
    return t.frieze.join(ok, t.frieze["mbid"] == ok["_ok"], "left_anti").select("i", "mbid")


def frieze_missing_band(t: Tables, c: CheckContract) -> DataFrame:
    groups = t.bands.where((F.col("type") == F.lit("Group")) & F.col("y0").isNotNull())
    ok = _bands_with_eligible(t, groups)
    f = t.frieze.select(F.col("mbid").alias("_f"))
    return ok.join(f, ok["_ok"] == f["_f"], "left_anti").select(F.col("_ok").alias("mbid"))


def frieze_index_broken(t: Tables, c: CheckContract) -> DataFrame:
    dup = t.frieze.groupBy("i").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(
        F.lit("duplicate_i").alias("problem"), "i"
    )
    stats = t.frieze.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("i").alias("d"), F.max("i").alias("m"))
    distinct_bad = stats.where(F.col("n") != F.col("d")).select(F.lit("distinct_mismatch").alias("problem"), F.lit(None).cast("long").alias("i"))
    max_bad = stats.where(~(F.col("m") + F.lit(1)).eqNullSafe(F.col("n")) & (F.col("n") > 0)).select(
        F.lit("max_mismatch").alias("problem"), F.lit(None).cast("long").alias("i")
    )
    return dup.select("problem", F.col("i").cast("long")).unionByName(distinct_bad).unionByName(max_bad)


def frieze_year_unencodable(t: Tables, c: CheckContract) -> DataFrame:
    y0, y1 = F.col("y0").cast("int"), F.col("y1").cast("int")
    bad = y0.isNull() | y1.isNull() | (y0 < 0) | (y0 > 32767) | (y1 < 0) | (y1 > 32767) | (y1 < y0)
    return t.frieze.where(bad).select("i")


def frieze_mbid_unencodable(t: Tables, c: CheckContract) -> DataFrame:
    ok = F.coalesce(F.col("mbid").rlike(UUID_PATTERN), F.lit(False))
    return t.frieze.where(~ok).select("i", "mbid")


def lineage_mismatch(t: Tables, c: CheckContract) -> DataFrame:
    """Rebuild edges from members, band years from bands and indices from the frieze by mbid.

    Each membership of a timeline band meets those of the same person in bands that began later.
    """
    years = t.bands.select(F.col("mbid").alias("_bm"), F.col("y0").alias("_y0"))
    placed = t.frieze.select(F.col("mbid").alias("_fm"), "i").join(years, F.col("_fm") == F.col("_bm"))
    stays = t.members.join(placed, F.col("band_mbid") == F.col("_fm")).select("person_mbid", F.col("i").alias("_s"), F.col("_y0").alias("_began")).distinct()
    later = stays.select(F.col("person_mbid").alias("_p"), F.col("_s").alias("_d"), F.col("_began").alias("_later"))
    rebuilt = stays.join(later, (F.col("person_mbid") == F.col("_p")) & (F.col("_began") < F.col("_later"))).groupBy("_s", "_d").agg(
        F.least(F.count("_p"), F.lit(SMALL_COUNTER_CAP)).cast("short").alias("expected"))
    j = t.lineage.join(rebuilt, (F.col("src") == F.col("_s")) & (F.col("dst") == F.col("_d")), "full_outer")
    return j.where(~F.col("shared").eqNullSafe(F.col("expected"))).select(
        F.coalesce(F.col("src"), F.col("_s")).alias("src"), F.coalesce(F.col("dst"), F.col("_d")).alias("dst"), "shared", "expected"
    )


def member_without_band(t: Tables, c: CheckContract) -> DataFrame:
    ids = t.bands.select(F.col("mbid").alias("_b"))
    return t.members.join(ids, t.members["band_mbid"] == ids["_b"], "left_anti").select("band_mbid", "person_mbid", "y_begin", "y_end")


def member_without_person(t: Tables, c: CheckContract) -> DataFrame:
    return t.members.where(F.col("person_mbid").isNull()).select("band_mbid", "y_begin", "y_end")


def duplicate_member(t: Tables, c: CheckContract) -> DataFrame:
    cols = ["band_mbid", "person_mbid", "y_begin", "y_end"]
    return t.members.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(*cols, F.col("n").cast("long"))


def corrections_file_too_large(t: Tables, c: CheckContract) -> DataFrame:
    return t.corrections.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > F.lit(c.max_corrections)).select(F.col("n").cast("long"))


def corrections_invalid(t: Tables, c: CheckContract) -> DataFrame:
    ids = t.raw_artists.select(F.col("mbid").alias("_a")).distinct()
    j = t.corrections.join(ids, t.corrections["mbid"] == ids["_a"], "left")
    bad = ~F.coalesce(F.col("field").isin("begin", "end"), F.lit(False)) | F.col("_a").isNull()
    return j.where(bad).select("mbid", "field")


def corrections_duplicate(t: Tables, c: CheckContract) -> DataFrame:
    return t.corrections.groupBy("mbid", "field").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(
        "mbid", "field", F.col("n").cast("long")
    )


CHECKS: dict[str, Callable[[Tables, CheckContract], DataFrame]] = {
    "duplicate_band": duplicate_band,
    "band_unexpected_type": band_unexpected_type,
    "band_out_of_window": band_out_of_window,
    "end_before_begin": end_before_begin,
    "end_after_dump_year": end_after_dump_year,
    "end_before_min_year": end_before_min_year,
    "y0_source_mismatch": y0_source_mismatch,
    "y_end_source_mismatch": y_end_source_mismatch,
    "first_album_mismatch": first_album_mismatch,
    "last_album_mismatch": last_album_mismatch,
    "album_without_band": album_without_band,
    "album_out_of_window": album_out_of_window,
    "album_extra_secondary_type": album_extra_secondary_type,
    "band_genres_out_of_order": band_genres_out_of_order,
    "unknown_genre": unknown_genre,
    "genre_n_bands_mismatch": genre_n_bands_mismatch,
    "presence_out_of_range": presence_out_of_range,
    "presence_end_mismatch": presence_end_mismatch,
    "density_out_of_range": density_out_of_range,
    "density_above_band_count": density_above_band_count,
    "density_population_mismatch": density_population_mismatch,
    "density_missing_cell": density_missing_cell,
    "density_excluded_genre_present": density_excluded_genre_present,
    "frieze_population_mismatch": frieze_population_mismatch,
    "frieze_missing_band": frieze_missing_band,
    "frieze_index_broken": frieze_index_broken,
    "frieze_year_unencodable": frieze_year_unencodable,
    "frieze_mbid_unencodable": frieze_mbid_unencodable,
    "lineage_mismatch": lineage_mismatch,
    "member_without_band": member_without_band,
    "member_without_person": member_without_person,
    "duplicate_member": duplicate_member,
    "corrections_file_too_large": corrections_file_too_large,
    "corrections_invalid": corrections_invalid,
    "corrections_duplicate": corrections_duplicate,
}


def _byte_count(size: str) -> int:
    """A size as Spark's settings give it (`-1`, `65536`, `256k`, `10mb`) in bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


@contextmanager
def _small_broadcasts(spark: SparkSession, limit: int = 1 << 16) -> Iterator[None]:
    """Lower the session's limit for broadcasts while the checks run, unless it is lower already.

    Dozens of joins with bands, albums and members would each send such a table through the
    driver as long as it is just below the session's limit. Stored tables count with their
    compressed size, so each can take many times the limit there.
    """
    name = "spark.sql.autoBroadcastJoinThreshold"
    explicit, current = spark.conf.getAll.get(name), spark.conf.get(name)
    if _byte_count(current) <= limit:
        yield
        return
    spark.conf.set(name, limit)
    try:
        yield
    finally:
        if explicit is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, explicit)


def violation_counts(t: Tables, c: CheckContract = DEFAULT_CONTRACT, parallel_jobs: int = 8) -> dict[str, int]:
    """Violations per check, each counted by its own small job.

    Keeping the checks apart keeps every plan small (one union of 35 recomputations would be
    planned and shown as one enormous query); only the 35 counters reach the driver. The jobs
    are independent, so they are submitted from a few threads and Spark runs them side by side.
    """
    names = list(CHECKS)
    with _small_broadcasts(t.corrections.sparkSession):
        for table in Tables.NAMES:
            getattr(t, table)  # build (and stage) every input once, before the threads share them
        with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
            counts = list(pool.map(lambda n: CHECKS[n](t, c).count(), names))
    return dict(zip(names, counts))


def validate(t: Tables, c: CheckContract = DEFAULT_CONTRACT) -> DataFrame:
    """(check, violations) for every failing check; empty when the release is clean."""
    spark = t.corrections.sparkSession
    failing = [(name, n) for name, n in violation_counts(t, c).items() if n > 0]
    return spark.createDataFrame(failing, "check string, violations bigint")
