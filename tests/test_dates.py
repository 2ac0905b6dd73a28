"""Strict year reading, declared years and the seven date-anomaly counters."""

from pyspark.sql import functions as F

from conftest import artist, make_build, make_inputs, rows_by, uuid_of
from timeloom.functions.dates import strict_year
from timeloom.operators import dates


def test_strict_year_reads_only_four_leading_ascii_digits(spark):
    cases = {"1980-05": 1980, "0742": 742, "????-01": None, " 1999": None, "": None, "19??": None,
             "1987/1988": 1987, "2001-00-00": 2001, "1999T12:00": 1999, "199": None, "+199": None, "١٩٨٠": None}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r["s"]: r["y"] for r in df.select("s", strict_year("s").alias("y")).collect()}
    for text, year in cases.items():
        assert got[text] == year, text
    assert got[None] is None


def test_declared_years_window_and_raw_order_test(spark):
    rows = [artist(uuid_of(1), "2090", "2000"), artist(uuid_of(2), "0742", "1990"), artist(uuid_of(3), "1990", "1980"),
            artist(uuid_of(4), None, "1537"), artist(uuid_of(5), "1985-03", "2030"), artist(uuid_of(6), "1970", "1975")]
    b = make_build(spark, rows)
    got = rows_by(dates.declared_years(b.dated), "mbid")
    assert (got[uuid_of(1)]["y0_declared"], got[uuid_of(1)]["y_end_declared"]) == (None, None)
    assert (got[uuid_of(2)]["y0_declared"], got[uuid_of(2)]["y_end_declared"]) == (None, 1990)
    assert (got[uuid_of(3)]["y0_declared"], got[uuid_of(3)]["y_end_declared"]) == (1990, None)
    assert (got[uuid_of(4)]["y0_declared"], got[uuid_of(4)]["y_end_declared"]) == (None, None)
    assert (got[uuid_of(5)]["y0_declared"], got[uuid_of(5)]["y_end_declared"]) == (1985, None)
    assert (got[uuid_of(6)]["y0_declared"], got[uuid_of(6)]["y_end_declared"]) == (1970, 1975)


def test_anomaly_counters_are_not_swapped(spark):
    shapes = [("????-01-01", None, 2), ("2000-01-01", "????-06", 3), ("2090-01-01", None, 4), ("2000-01-01", "2090-01-01", 5),
              ("2010-01-01", "2005-01-01", 6), ("0742", None, 7), (None, "1700-01-01", 8)]
    rows, k = [], 0
    for begin, end, n in shapes:
        for _ in range(n):
            k += 1
            rows.append(artist(uuid_of(k), begin, end))
    got = dates.date_anomalies(make_build(spark, rows).dated).first().asDict()
    assert got == {"begin_illegible": 2, "end_illegible": 3, "begin_future": 4, "end_future": 5,
                   "end_before_begin": 6, "begin_below_min_year": 7, "end_below_min_year": 8}


def test_anomaly_counters_are_zero_on_empty_input(spark):
    got = dates.date_anomalies(make_build(spark, []).dated).first().asDict()
    assert set(got.values()) == {0}


def test_corrections_overwrite_before_reading(spark):
    rows = [artist(uuid_of(1), "1998", None), artist(uuid_of(2), "1998", None), artist(uuid_of(3), "1990", "1995")]
    fixes = [(uuid_of(1), "end", "2007", "a \"quoted\", note", "https://example.org/1"),
             (uuid_of(2), "end", "1500", "too early", "https://example.org/2"),
             (uuid_of(3), "end", None, "blank it", "https://example.org/3"),
             (uuid_of(3), "name", "x", "other field", "https://example.org/4"),
             (uuid_of(99), "begin", "1900", "unknown id", "https://example.org/5")]
    b = make_build(spark, rows, corrections=fixes)
    got = rows_by(b.bands, "mbid")
    assert got[uuid_of(1)]["y_end_declared"] == 2007
    assert got[uuid_of(2)]["y_end_declared"] is None
    assert got[uuid_of(3)]["y_end_declared"] is None and got[uuid_of(3)]["y0_declared"] == 1990
    assert b.bands.count() == 3


def test_absent_corrections_behave_as_empty(spark):
    from timeloom.sources.records import read_corrections

    empty = read_corrections(spark, None)
    assert empty.count() == 0 and [f.name for f in empty.schema] == ["mbid", "field", "value", "justification", "source"]
    inp = make_inputs(spark, [artist(uuid_of(1), "1990")])
    out = dates.apply_corrections(inp.raw_artists, empty)
    assert out.select("begin").first()[0] == "1990"
    assert out.where(F.col("begin").isNull()).count() == 0
