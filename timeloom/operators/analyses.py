"""Analyses over a built release: coverage, release-history questions and activity counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from timeloom.operators.albums import has_value
from timeloom.operators.genres import band_genre_elements, clipped_span, expand_spans
from timeloom.params import DEFAULT_PARAMS, BuildParams


def coverage_profile(bands: DataFrame, bounds: DataFrame, density: DataFrame, lineage: DataFrame) -> DataFrame:
    """(measure, label, n) rows: lifespan sources (NULL is a label), placeable bands, bands
    without albums, total density mass and lineage edges with at least two shared members."""
    def by_source(col: str) -> DataFrame:
        return bands.groupBy(F.col(col).alias("label")).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(col).alias("measure"), "label", "n"
        )

    scalars = [
        bands.agg(F.count_if(F.col("y0").isNotNull()).alias("n")).select(F.lit("placeable").alias("measure"), "n"),
        bounds.agg(F.count_if(F.col("n_albums") == 0).alias("n")).select(F.lit("without_albums").alias("measure"), "n"),
        density.agg(F.coalesce(F.sum("present"), F.lit(0)).alias("n")).select(F.lit("present_sum").alias("measure"), "n"),
        lineage.agg(F.count_if(F.col("shared") >= 2).alias("n")).select(F.lit("strong_edges").alias("measure"), "n"),
    ]
    out = by_source("y0_source").unionByName(by_source("y_end_source"))
    for s in scalars:
        out = out.unionByName(s.select("measure", F.lit(None).cast("string").alias("label"), "n"))
    return out.select("measure", "label", F.col("n").cast("long").alias("n"))


def demo_before_studio(singles: DataFrame) -> DataFrame:
    """Among bands with both a demo and a studio album (empty secondary list), those whose
    first demo came strictly earlier, and the median lead in years.

    singles: single-artist releases of known bands in the window (band_mbid, y, secondary).
    The median is exact; its buffer holds one counter per distinct lead, and leads are year
    differences inside the window, so the single global group stays small at any scale.
    """
    per_band = singles.groupBy("band_mbid").agg(
        F.min(F.when(has_value(F.col("secondary"), "Demo"), F.col("y"))).alias("y_demo"),
        F.min(F.when(F.coalesce(F.size("secondary"), F.lit(0)) <= 0, F.col("y"))).alias("y_studio"),
    )
    both = per_band.where(F.col("y_demo").isNotNull() & F.col("y_studio").isNotNull())
    first = F.col("y_demo") < F.col("y_studio")
    return both.agg(
        F.count(F.lit(1)).cast("long").alias("bands_with_both"),
        F.count_if(first).cast("long").alias("demo_first"),
        F.median(F.when(first, F.col("y_studio") - F.col("y_demo"))).cast("double").alias("median_lead"),
    )


def late_live_releases(singles: DataFrame, bounds: DataFrame, gap: int = 20) -> DataFrame:
    """Distinct bands with a single-artist Live release more than `gap` years after their last album."""
    live = singles.where(has_value(F.col("secondary"), "Live")).select("band_mbid", "y")
    last = bounds.where(F.col("y_last_album").isNotNull()).select(F.col("mbid").alias("_b"), "y_last_album")
    late = live.join(last, (live["band_mbid"] == last["_b"]) & (live["y"] - last["y_last_album"] > F.lit(gap)), "inner")
    return late.agg(F.countDistinct("band_mbid").cast("long").alias("bands"))


def _dated_groups(bands: DataFrame, p: BuildParams) -> DataFrame:
    lo, hi = clipped_span(p)
    return bands.where((F.col("type") == F.lit("Group")) & F.col("y0").isNotNull()).select(
        "mbid", "country", lo.alias("lo"), hi.alias("hi")
    )


def active_groups_by_year(bands: DataFrame, p: BuildParams = DEFAULT_PARAMS) -> DataFrame:
    """Distinct groups present in each year (one row per mbid in bands, so rows are bands).

    Identical spans are counted first, then each distinct span is expanded once.
    """
    spans = _dated_groups(bands, p).groupBy("lo", "hi").agg(F.count(F.lit(1)).alias("n"))
    cells = expand_spans(spans, [])
    return cells.select(F.col("year").cast("int").alias("year"), F.col("total").cast("long").alias("groups"))


def active_groups_by_country(bands: DataFrame, p: BuildParams = DEFAULT_PARAMS) -> DataFrame:
    """Groups present per country (verbatim, NULL its own group) and year."""
    spans = _dated_groups(bands, p).groupBy("country", "lo", "hi").agg(F.count(F.lit(1)).alias("n"))
    cells = expand_spans(spans, ["country"])
    return cells.select("country", F.col("year").cast("int").alias("year"), F.col("total").cast("long").alias("groups"))


def genre_cooccurrence(raw_artists: DataFrame) -> DataFrame:
    """Bands listing each unordered pair of distinct genre ids together (genre_a < genre_b).

    Pairs are formed inside each band's own (sorted, distinct, non-NULL) genre list, without a
    join, and counted with map-side combining.
    """
    ids = F.array_sort(F.array_distinct(F.array_compact(F.transform("genres", lambda g: g["mbid"]))))
    per_band = raw_artists.select(ids.alias("g")).where(F.size("g") >= 2)
    pairs = per_band.select(
        F.explode(
            F.flatten(
                F.transform(
                    "g",
                    lambda x, k: F.transform(F.slice("g", k + 2, F.size("g")), lambda y: F.struct(x.alias("genre_a"), y.alias("genre_b"))),
                )
            )
        ).alias("pair")
    )
    return pairs.groupBy(F.col("pair.genre_a").alias("genre_a"), F.col("pair.genre_b").alias("genre_b")).agg(
        F.count(F.lit(1)).cast("long").alias("n_bands")
    )


def approx_genre_persons(members: DataFrame, raw_artists: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct persons per genre, via mergeable HLL sketches.

    Each band's members are folded into one sketch; band sketches are then unioned per genre,
    so the member list is never multiplied by the genre list. lg_k=14 keeps the relative
    standard error near 0.8%, well inside a 5% tolerance; small sets are counted exactly.
    """
    per_band = members.groupBy("band_mbid").agg(F.hll_sketch_agg("person_mbid", lg_k).alias("sk"))
    elements = band_genre_elements(raw_artists, "mbid").where(F.col("genre_mbid").isNotNull()).select("mbid", "genre_mbid").distinct()
    joined = elements.join(per_band, elements["mbid"] == per_band["band_mbid"], "inner")
    per_genre = joined.groupBy("genre_mbid").agg(F.hll_union_agg("sk", True).alias("sk"))
    return per_genre.select(
        "genre_mbid", F.greatest(F.hll_sketch_estimate("sk").cast("double"), F.lit(1.0)).alias("persons")
    )


def density_cutoff_year(density: DataFrame, last_year: int, span: int = 30, shortest: int = 3, least_fall: float = 0.2) -> DataFrame:
    """The last year whose total density is comparable with the years before it.

    Near the present the density falls because recent groups are incompletely described, not
    because fewer play. The yearly totals of the last `span` years are fitted by one straight line
    and by two that part after some year, each of at least `shortest` years. The best such year is
    the cut-off if two lines are clearly better (by the Bayesian information criterion) and the
    last year lies below the line before the cut-off's end by `least_fall` or more.

    One row: cutoff_year (NULL if all years are comparable), present (total of that year),
    last_year and last_present. Years without cells count as 0.
    """
    spark = density.sparkSession
    years = spark.range(last_year - span + 1, last_year + 1).select(F.col("id").alias("year"), (F.col("id") - (last_year - span)).cast("double").alias("x"))
    totals = density.where(F.col("year") > last_year - span).groupBy(F.col("year").alias("_y")).agg(F.sum("present").alias("_t"))
    series = years.join(totals, F.col("year") == F.col("_y"), "left").select("year", "x", F.coalesce("_t", F.lit(0)).cast("double").alias("t"))

    def error(window: WindowSpec):
        """Squared error of the straight line through the window's years, and its value at the current year."""
        n, x, t = F.count("x").over(window), F.sum("x").over(window), F.sum("t").over(window)
        xx, xt = F.sum(F.col("x") * F.col("x")).over(window) - x * x / n, F.sum(F.col("x") * F.col("t")).over(window) - x * t / n
        slope = F.when(xx > 0, xt / xx).otherwise(0.0)
        return F.greatest(F.sum(F.col("t") * F.col("t")).over(window) - t * t / n - slope * xt, F.lit(0.0)), t / n + slope * (F.col("x") - x / n)

    order = Window.orderBy("year")  # `span` rows in all
    before, after = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(1, Window.unboundedFollowing)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest, level = error(before)
    fits = series.select("year", "x", "t", (rest + error(after)[0]).alias("two"), error(whole)[0].alias("one"), level.alias("level"),
                         F.last("t").over(whole).alias("last"), F.avg(F.col("t") * F.col("t")).over(whole).alias("scale"))
    noise = F.col("scale") * 1e-9 + 1e-9  # a perfect fit has no logarithm
    better = span * F.log((F.col("one") + noise) / (F.col("two") + noise)) > 3 * F.log(F.lit(span))
    breaks = fits.where(F.col("x").between(shortest, span - shortest))
    best = breaks.agg(F.min_by(F.struct("year", "t", (better & (F.col("last") <= (1 - least_fall) * F.col("level"))).alias("ok")),
                               F.struct("two", "year")).alias("b"), F.first("last").alias("last"))
    found = F.coalesce(F.col("b.ok"), F.lit(False))
    return best.select(F.when(found, F.col("b.year")).cast("int").alias("cutoff_year"), F.when(found, F.col("b.t")).cast("long").alias("present"),
                       F.lit(last_year).alias("last_year"), F.col("last").cast("long").alias("last_present"))
