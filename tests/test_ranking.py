"""Gap-free global row numbers from bucketed windows equal a plain sort, even with a hot key."""

import random

from pyspark.sql import functions as F

from timeloom.operators.ranking import global_row_number, id_prefix


def test_row_numbers_match_a_sort_with_a_hot_year_and_null_ids(spark):
    rnd = random.Random(11)
    rows = [(1990 if k % 3 == 0 else rnd.randint(1950, 2000), f"{rnd.getrandbits(64):016x}") for k in range(600)]
    rows += [(1990, None), (1950, "")]
    df = spark.createDataFrame(rows, "y0 int, mbid string").repartition(7)
    got = global_row_number(df, [F.col("y0"), id_prefix("mbid")], ["y0", "mbid"]).collect()
    assert sorted(r["i"] for r in got) == list(range(len(rows)))
    by_index = [(r["y0"], r["mbid"]) for r in sorted(got, key=lambda r: r["i"])]
    expected = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or ""))
    assert by_index == expected
