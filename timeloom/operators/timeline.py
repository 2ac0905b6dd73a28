"""The timeline (frieze): drawable groups, their gap-free index and their genre positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeloom.functions.text import fold_text, folded
from timeloom.operators.genres import band_genre_elements, expand_spans
from timeloom.operators.joins import bounded_broadcast
from timeloom.operators.ranking import global_row_number, id_prefix
from timeloom.params import SMALL_COUNTER_CAP
from timeloom.session import staged

FRIEZE_COLUMNS = ("i", "mbid", "name", "y0", "y1", "ended", "y_end_is_declared", "n_albums")


def drawable_groups(bands: DataFrame, eligible: DataFrame) -> DataFrame:
    """Groups with a known start that list at least one density-eligible genre."""
    groups = bands.where((F.col("type") == F.lit("Group")) & F.col("y0").isNotNull())
    elements = band_genre_elements(groups, "mbid")
    with_eligible = elements.join(eligible, elements["genre_mbid"].eqNullSafe(eligible["_eligible"]), "left_semi")
    ids = with_eligible.select(F.col("mbid").alias("_drawable")).distinct()
    return groups.join(ids, groups["mbid"] == ids["_drawable"], "left_semi")


def frieze_timeline(bands: DataFrame, eligible: DataFrame, bounds: DataFrame) -> DataFrame:
    """Timeline rows ranked by (y0, mbid): i runs 0..n-1 without gaps.

    y1 is the presence end, `ended` and `y_end_is_declared` default to false, and the album
    count is capped at 255 to fit the timeline's small counter.
    """
    rows = drawable_groups(bands, eligible).select(
        "mbid", "name", "y0", "y_presence_end", "ended", "y_end_source"
    )
    counts = bounds.select(F.col("mbid").alias("_m"), "n_albums")
    rows = rows.join(counts, rows["mbid"] == counts["_m"], "left").drop("_m")
    ranked = global_row_number(rows, [F.col("y0"), id_prefix("mbid")], ["y0", "mbid"])
    return ranked.select(
        "i",
        "mbid",
        "name",
        F.col("y0").cast("short").alias("y0"),
        F.col("y_presence_end").cast("short").alias("y1"),
        F.coalesce(F.col("ended"), F.lit(False)).alias("ended"),
        F.coalesce(F.col("y_end_source") == F.lit("declared"), F.lit(False)).alias("y_end_is_declared"),
        F.least(F.coalesce(F.col("n_albums"), F.lit(0)), F.lit(SMALL_COUNTER_CAP)).cast("short").alias("n_albums"),
    )


def vocabulary_positions(vocabulary: DataFrame) -> DataFrame:
    """0-based position of each genre in the vocabulary ordered by genre_mbid (NULL first)."""
    ids = vocabulary.select("genre_mbid")
    return global_row_number(ids, [id_prefix("genre_mbid")], ["genre_mbid"], out="genre_pos").select(
        "genre_mbid", F.col("genre_pos").cast("int").alias("genre_pos")
    )


def frieze_genre_positions(frieze: DataFrame, bands: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Each timeline band's sorted genres as vocabulary positions: (i, ord, genre_pos).

    Ineligible genres are included; `ord` is the place in the band's sorted genre list.
    """
    ids = frieze.select("i", F.col("mbid").alias("_fm"))
    listed = bands.select("mbid", "genres").join(ids, bands["mbid"] == ids["_fm"], "inner")
    elements = listed.select("i", F.posexplode("genres").alias("ord", "_g")).select(
        "i", F.col("ord").cast("int").alias("ord"), F.col("_g.mbid").alias("_gm")
    )
    positions = bounded_broadcast(vocabulary_positions(vocabulary))
    joined = elements.join(positions, elements["_gm"].eqNullSafe(positions["genre_mbid"]), "inner")
    return joined.select("i", "ord", "genre_pos")


def top_bands_in_window(frieze: DataFrame, first: int = 1850, last: int = 1997, years: int = 30, shown: int = 300) -> DataFrame:
    """For each window of `years` years, the `shown` bands present in it with most albums.

    One row per window_start (first to last) and band: rank (albums descending, then i), i, name,
    n_albums, and hidden, the number of bands of that window that are not shown.

    A band is in one unbroken range of windows. Of all bands with the same range only the best
    `shown` can be shown anywhere, so each range is cut to these first and only they are copied to
    its windows. Both cuts are a row number with an upper limit, which tasks apply to their own
    rows before the shuffle: no task sorts a whole window.
    """
    best = [F.col("n_albums").desc(), F.col("i")]
    rows = frieze.select("i", "name", "n_albums", F.greatest(F.lit(first), F.col("y0") - (years - 1)).cast("int").alias("lo"),
                         F.least(F.lit(last), F.col("y1")).cast("int").alias("hi")).where("lo <= hi")
    counts = expand_spans(rows.groupBy("lo", "hi").agg(F.count(F.lit(1)).alias("n")), []).select(F.col("year").alias("w"), "total")
    able = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lo", "hi").orderBy(*best))).where(F.col("rank") <= shown)
    placed = able.select(F.explode(F.sequence("lo", "hi")).alias("window_start"), "i", "name", "n_albums")
    ranked = placed.withColumn("rank", F.row_number().over(Window.partitionBy("window_start").orderBy(*best))).where(F.col("rank") <= shown)
    return ranked.join(F.broadcast(counts), F.col("window_start") == F.col("w")).select(  # one row per window
        "window_start", "rank", "i", "name", "n_albums", F.greatest(F.col("total") - shown, F.lit(0)).alias("hidden"))


def name_search(frieze: DataFrame, bands: DataFrame, text: str) -> DataFrame:
    """Timeline bands whose name contains text, whatever its case and accents: i, name, y0 and
    main_genre (the first of the band's sorted genres). A NULL name never matches."""
    found = frieze.where(folded(F.col("name")).contains(fold_text(text))).select("i", F.col("mbid").alias("_m"), "name", "y0")
    main = bands.select("mbid", F.get("genres", F.lit(0))["name"].alias("main_genre"))
    return found.join(main, F.col("_m") == F.col("mbid")).select("i", "name", "y0", "main_genre")


def _places(keys: DataFrame, order: list) -> DataFrame:
    """(genre_mbid, place): the genres numbered in the given order. One task does it, for a
    vocabulary is a controlled list that does not grow with the catalogue."""
    return staged(keys.select("genre_mbid", (F.row_number().over(Window.orderBy(*order, "genre_mbid")) - 1).cast("long").alias("place")), "genre-places")


def genre_order(vocabulary: DataFrame, cooccurrence: DataFrame, patience: int = 12) -> DataFrame:
    """An order of all genres with an id in which genres that share bands stand near each other.

    vocabulary: (genre_mbid, ...); cooccurrence: (genre_a, genre_b, n_bands). The genres with most
    shared bands start in the middle. Each round moves every genre half-way to the mean place of
    its neighbours, weighted by the bands shared, and numbers the genres anew. The order with the
    least mean distance of all rounds is returned, once `patience` rounds have brought nothing
    better. All sums are of whole numbers and ties go by id, so equal input gives equal places.
    """
    links = staged(cooccurrence.select(F.inline(F.array(
        F.struct(F.col("genre_a").alias("genre_mbid"), F.col("genre_b").alias("other"), "n_bands"),
        F.struct(F.col("genre_b").alias("genre_mbid"), F.col("genre_a").alias("other"), "n_bands")))), "genre-links")
    weights = links.groupBy("genre_mbid").agg(F.sum("n_bands").alias("weight"))
    known = vocabulary.where("genre_mbid IS NOT NULL").select("genre_mbid").distinct()
    heaviest = _places(known.join(weights, "genre_mbid", "left"), [F.col("weight").desc_nulls_last()])
    places = _places(heaviest, [F.when(F.col("place") % 2 == 0, F.col("place")).otherwise(-F.col("place"))])
    best, least, since = places, None, 0
    while since <= patience:
        near = places.select(F.col("genre_mbid").alias("other"), F.col("place").alias("other_place"))
        pulls = links.join(near, "other").join(places, "genre_mbid").groupBy("genre_mbid", "place").agg(
            F.sum(F.col("n_bands") * F.abs(F.col("place") - F.col("other_place"))).alias("distance"),
            F.sum(F.col("n_bands") * (F.col("place") + F.col("other_place"))).alias("pull"), F.sum("n_bands").alias("weight"))
        pulls = staged(pulls, "genre-pulls")
        distance = pulls.agg(F.sum("distance")).first()[0]
        if distance is None:
            break  # no genres share bands: any order will do
        best, least, since = (places, distance, 0) if least is None or distance < least else (best, least, since + 1)
        moved = places.join(pulls.select("genre_mbid", "pull", "weight"), "genre_mbid", "left")
        places = _places(moved, [F.coalesce(F.col("pull") / (2 * F.col("weight")), F.col("place"))])
    return best.select("genre_mbid", F.col("place").cast("int").alias("position"))
