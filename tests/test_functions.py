"""List-text parsing, release dates and JSON list checks."""

from __future__ import annotations

from pyspark.sql import functions as F

from sonora.functions.dates import release_year, utc_month, valid_release_date
from sonora.functions.lists import credit_pieces, json_string_array, quoted_items


def _eval(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_credit_pieces(spark):
    got = _eval(spark, credit_pieces, ["['a1', 'a2']", "[]", None, "['a b']", '["x"]'])
    assert got == [["a1", "a2"], [""], None, ["ab"], ['"x"']]


def test_quoted_items(spark):
    got = _eval(spark, quoted_items, ["['pop', 'hip hop']", '["children\'s music"]', "[]", None, "pop", "['a', 'a']"])
    assert got == [["pop", "hip hop"], ["children's music"], [], None, None, ["a", "a"]]


def test_json_string_array(spark):
    got = _eval(spark, json_string_array, ['["a", "b"]', "[]", '["a", ', "[1, 2]", '["a", null]', "nope"])
    assert got == [["a", "b"], [], None, None, None, None]


def test_release_dates(spark):
    vals = ["2020-05-17", "1999", "1975-03", "0000", "2021-02-30", "2021-13", "999", None, "0999-01-01"]
    assert _eval(spark, valid_release_date, vals) == [True, True, True, False, False, False, False, False, False]
    assert _eval(spark, release_year, ["2020-05-17", "0000", "19x9", None]) == [2020, None, None, None]


def test_utc_month_ignores_session_zone(spark):
    import datetime

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT TIMESTAMP '2021-02-01 03:00:00 UTC' AS ts")
        assert df.select(utc_month(F.col("ts"))).first()[0] == datetime.date(2021, 2, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_very_long_texts_and_lists(spark):
    # Made-up lists far beyond what a matcher's stack holds.
    text = '["' + "x" * 100_000 + '"]'
    genres = "[" + ", ".join(["'pop'"] * 50_000) + "]"
    df = spark.createDataFrame([(text, genres), (text[:-1], genres[:-1])], "json string, genres string")
    rows = df.select(F.size(json_string_array(F.col("json"))), F.size(quoted_items(F.col("genres")))).collect()
    assert [tuple(r) for r in rows] == [(1, 50_000), (None, None)] or [tuple(r) for r in rows] == [(1, 50_000), (-1, -1)]


def test_release_dates_end_with_the_text(spark):
    df = spark.createDataFrame([("1999\n",), ("1975-03\n",), ("1975-03-02\n",), ("1975-03-02",)], "d string")
    assert [r[0] for r in df.select(valid_release_date(F.col("d"))).collect()] == [False, False, False, True]
