"""Reports without SQL of their own, on small made-up inputs."""

from __future__ import annotations

import datetime

from sonora.operators import extracts as ex
from sonora.operators import readings as rd
from sonora.plans.fact_reports import fact_of, fact_sample_rows
from sonora.plans.graph_reports import most_followed_artist
from sonora.schemas import ARTISTS_SCHEMA

JAN, FEB, MAR = (datetime.date(2021, m, 1) for m in (1, 2, 3))


def test_sample_rows_are_fact_rows(spark, sf001):
    sample = fact_sample_rows(spark, sf001).persist()
    assert sample.count() == 5
    assert sample.exceptAll(fact_of(spark, sf001)).isEmpty()


def test_month_counts(spark):
    tracks = spark.createDataFrame([("a", JAN), ("a", JAN), ("b", JAN), ("a", MAR), ("c", MAR)], "id string, extract_month date")
    artists = spark.createDataFrame([("x", JAN), ("x", FEB), ("y", FEB)], "id string, extract_month date")
    got = sorted(map(tuple, ex.month_counts(tracks, artists).collect()))
    assert got == [(JAN, 3, 2, 2, 1, 1), (FEB, 0, 0, 0, 2, 1), (MAR, 2, 2, 1, 0, 0)]


def test_forecast_follows_the_trend_within_bounds(spark):
    rows = [("artist", "up", JAN, 10), ("artist", "up", FEB, 20), ("artist", "up", MAR, 30), ("artist", "top", JAN, 50), ("artist", "top", FEB, 100), ("artist", "one", FEB, 7), ("track", "t", FEB, 7)]
    snapshot = spark.createDataFrame(rows, "entity_type string, entity_id string, month date, popularity bigint")
    got = {r.artist_id: (r.forecast_month, r.forecast_popularity) for r in rd.popularity_forecast(snapshot).collect()}
    assert got == {"up": (datetime.date(2021, 4, 1), 40.0), "top": (MAR, 100.0), "one": (MAR, 7.0)}


def test_most_followed_artist_skips_missing_counts(spark):
    rows = [("d", 5.0), ("b", 9.0), ("a", float("nan")), ("c", 9.0), ("e", None)]
    artists = spark.createDataFrame([(i, f, "[]", i, 1) for i, f in rows], ARTISTS_SCHEMA)
    assert [r.id for r in most_followed_artist(artists).collect()] == ["b"]
