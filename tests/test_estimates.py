"""Sketch-based estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sonora.functions.dates import release_year, utc_month
from sonora.operators import readings as rd
from sonora.plans import catalog_profiles as cp
from sonora.plans import readings_reports as rr


def test_distinct_entities_within_two_percent(spark, sf01):
    r = spark.read.parquet(f"{sf01}/popularity_readings.parquet")
    exact = (
        r.withColumn("kind", rd.kind_of(F.col("entity_type")))
        .where(F.col("kind").isin("track", "artist"))
        .groupBy(utc_month(F.col("observed_at")).alias("month"), "kind")
        .agg(F.count_distinct("entity_id").alias("n"))
    )
    est = rr.approx_distinct_entities_monthly(spark, sf01)
    joined = est.join(exact, ["month", "kind"])
    assert joined.count() == est.count() == exact.count()
    assert joined.agg(F.max(F.abs(F.col("entities") - F.col("n")) / F.col("n"))).first()[0] <= 0.02


def test_distinct_tracks_per_genre_within_five_percent(spark, sf01):
    est = cp.approx_distinct_tracks_per_genre(spark, sf01).withColumnRenamed("tracks", "est")
    exact = cp.genre_track_stats(spark, sf01)
    joined = est.join(exact, "genre")
    assert joined.count() == exact.count() == est.count()
    assert joined.agg(F.max(F.abs(F.col("est") - F.col("tracks")) / F.col("tracks"))).first()[0] <= 0.05


def test_percentiles_are_values_near_their_rank(spark, sf01):
    t = spark.read.parquet(f"{sf01}/tracks.parquet")
    per = t.groupBy("id").agg(
        F.max("popularity").alias("p"), F.max(release_year(F.col("release_date"))).alias("year")
    ).where("p IS NOT NULL AND year IS NOT NULL")
    values: dict[int, list[int]] = {}
    for row in per.collect():
        values.setdefault(row.year, []).append(row.p)
    for row in cp.approx_popularity_percentiles_by_year(spark, sf01).collect():
        v = sorted(values[row.year])
        assert row.tracks == len(v)
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * len(v))
            positions = [i + 1 for i, x in enumerate(v) if x == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * len(v) + 1e-9
