"""Genre vocabulary, genre reliability under the single-artist rule, and genre density."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeloom.functions.arrays import sort_genres
from timeloom.operators.joins import null_safe_on
from timeloom.params import DEFAULT_PARAMS, BuildParams


def sorted_genres(raw_artists: DataFrame) -> DataFrame:
    return raw_artists.select("mbid", sort_genres("genres").alias("genres"))


def band_genre_elements(bands: DataFrame, *keep: str) -> DataFrame:
    """One row per genre element of each band (repeats kept): kept columns + genre_mbid, genre_name."""
    g = F.explode("genres").alias("_g")
    return bands.select(*keep, g).select(*keep, F.col("_g.mbid").alias("genre_mbid"), F.col("_g.name").alias("genre_name"))


def genre_vocabulary(raw_artists: DataFrame) -> DataFrame:
    """Per genre id (NULL is a group): one of its names (the smallest) and its element count."""
    return band_genre_elements(raw_artists).groupBy("genre_mbid").agg(
        F.min("genre_name").alias("name"), F.count(F.lit(1)).alias("n_bands")
    )


def rounded_percent(part: str, whole: str):
    """round(100 * part / whole, 1) with halves away from zero, computed exactly in integers
    and returned as a double; NULL when whole is 0."""
    num = F.lit(2000) * F.col(part) + F.col(whole)
    den = F.lit(2) * F.col(whole)
    tenths = ((num - num % den) / den).cast("long")
    return F.when(F.col(whole) > 0, tenths / F.lit(10.0)).cast("double")


def genre_reliability(candidates: DataFrame, raw_artists: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per vocabulary genre: candidate credits carried by its bands and the share on co-credited releases.

    Counted over (release, credited band, genre element) rows, taken before the single-artist
    rule. Candidates are first reduced to one row per credited artist (map-side combined, so a
    hugely credited artist is cheap), then joined to band genres: the fan-out is per artist,
    never per release.
    """
    per_artist = (
        candidates.select(F.explode("credited").alias("artist"), "multi")
        .groupBy("artist")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("multi").alias("n_multi"))
    )
    elements = band_genre_elements(raw_artists, "mbid")
    per_genre = (
        elements.join(per_artist, elements["mbid"] == per_artist["artist"], "inner")
        .groupBy(F.col("genre_mbid").alias("_genre"))
        .agg(F.sum("n").alias("credits"), F.sum("n_multi").alias("multi_credits"))
    )
    vocab = vocabulary.select("genre_mbid")
    joined = vocab.join(per_genre, null_safe_on(vocab, per_genre, [("genre_mbid", "_genre")]), "left")
    return joined.select(
        "genre_mbid",
        F.coalesce(F.col("credits"), F.lit(0)).cast("long").alias("n_candidate_credits"),
        F.coalesce(F.col("multi_credits"), F.lit(0)).cast("long").alias("_multi"),
    ).select("genre_mbid", "n_candidate_credits", rounded_percent("_multi", "n_candidate_credits").alias("multi_artist_drop_pct"))


def is_eligible(p: BuildParams = DEFAULT_PARAMS) -> Column:
    """False only when the rounded rate reaches the limit with enough credits. A NULL rate (no
    credits) is eligible."""
    excluded = (F.col("multi_artist_drop_pct") >= F.lit(p.multi_artist_drop_limit)) & (
        F.col("n_candidate_credits") >= F.lit(p.min_candidate_credits)
    )
    return ~F.coalesce(excluded, F.lit(False))


def genre_eligibility(reliability: DataFrame, p: BuildParams = DEFAULT_PARAMS) -> DataFrame:
    return reliability.select("genre_mbid", is_eligible(p).alias("density_eligible"))


def genres_table(vocabulary: DataFrame, reliability: DataFrame, eligibility: DataFrame) -> DataFrame:
    """The published genres table: vocabulary, reliability figures and eligibility flag."""
    rel = reliability.withColumnRenamed("genre_mbid", "_g1")
    eli = eligibility.withColumnRenamed("genre_mbid", "_g2")
    out = vocabulary.join(rel, null_safe_on(vocabulary, rel, [("genre_mbid", "_g1")]), "left")
    out = out.join(eli, out["genre_mbid"].eqNullSafe(eli["_g2"]), "left")
    return out.select("genre_mbid", "name", "n_bands", "n_candidate_credits", "multi_artist_drop_pct", "density_eligible")


def density_exclusions(genres: DataFrame) -> DataFrame:
    excluded = genres.where(~F.col("density_eligible"))
    return excluded.agg(
        F.count(F.lit(1)).cast("long").alias("genres"),
        F.coalesce(F.sum("n_bands"), F.lit(0)).cast("long").alias("band_genre_pairs"),
    )


def eligible_genres(genres: DataFrame) -> DataFrame:
    return genres.where(F.col("density_eligible")).select(F.col("genre_mbid").alias("_eligible"))


def clipped_span(p: BuildParams = DEFAULT_PARAMS):
    """(lo, hi): the presence interval clipped to the window."""
    lo = F.greatest(F.col("y0"), F.lit(p.min_year))
    hi = F.least(F.col("y_presence_end"), F.lit(p.dump_year))
    return lo, hi


def expand_spans(spans: DataFrame, keys: list[str], weight: str = "n") -> DataFrame:
    """Turn weighted (keys, lo, hi) spans into (keys, year, sum of weights) cells.

    Identical spans were already combined, so each distinct span is expanded once; empty
    spans (lo > hi) are dropped before `sequence`, which would otherwise count down.
    """
    cells = spans.where(F.col("lo") <= F.col("hi")).select(
        *keys, F.explode(F.sequence("lo", "hi")).alias("year"), F.col(weight)
    )
    return cells.groupBy(*keys, "year").agg(F.sum(weight).alias("total"))


def genre_density(bands: DataFrame, eligible: DataFrame, p: BuildParams = DEFAULT_PARAMS) -> DataFrame:
    """Groups active per eligible genre and year (closed intervals, no zero cells).

    Plan: genre elements of dated groups are semi-joined to the (small, broadcast) eligible
    genre set, identical (genre, lo, hi) spans are counted map-side, and only distinct spans
    are expanded to years. No cross join with a year table is ever formed.
    """
    lo, hi = clipped_span(p)
    groups = bands.where((F.col("type") == F.lit("Group")) & F.col("y0").isNotNull()).select(
        "genres", lo.alias("lo"), hi.alias("hi")
    )
    elements = band_genre_elements(groups, "lo", "hi")
    kept = elements.join(eligible, elements["genre_mbid"].eqNullSafe(eligible["_eligible"]), "left_semi")
    spans = kept.groupBy("genre_mbid", "lo", "hi").agg(F.count(F.lit(1)).alias("n"))
    cells = expand_spans(spans, ["genre_mbid"])
    return cells.select("genre_mbid", F.col("year").cast("long").alias("year"), F.col("total").cast("long").alias("present"))
