"""Joins with hot keys: the rows of a plain join, evenly spread."""

from __future__ import annotations

from statistics import median

import pytest
from pyspark.sql import functions as F

from sonora.operators.fact import build_fact
from sonora.operators.skew import hot_keys, join_with_hot_keys
from sonora.schemas import ARTIST_COLUMNS, TRACK_COLUMNS


@pytest.fixture()
def sort_merge(spark):
    """Fixed partitions, so that each one is a task whose rows can be counted."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_an_artist_on_half_of_all_tracks(spark, sort_merge):
    known = {"tracks": {"id": F.concat(F.lit("t"), "id"), "id_artists": F.concat(F.lit("['"), F.when(F.col("id") % 2 == 0, F.lit("star")).otherwise(F.concat(F.lit("a"), F.col("id") % 3000)), F.lit("']"))}}
    tracks = spark.range(40_000).select(*[known["tracks"].get(c, F.lit(None).cast(kind)).alias(c) for c, kind in TRACK_COLUMNS])
    ids = F.when(F.col("id") == 0, F.lit("star")).otherwise(F.concat(F.lit("a"), "id"))
    artists = spark.range(3000).select(*[ids.alias(c) if c == "id" else F.lit(None).cast(kind).alias(c) for c, kind in ARTIST_COLUMNS])
    plain, split = build_fact(tracks, artists), build_fact(tracks, artists, split_hot=True)
    assert split.columns == plain.columns and split.exceptAll(plain).isEmpty() and plain.exceptAll(split).isEmpty()
    sizes = lambda fact: [row["count"] for row in fact.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes(plain)) > 8 * median(sizes(plain))
    assert max(sizes(split)) < 2 * median(sizes(split))


def test_hot_keys_and_null_keys(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 300, "hot").when(F.col("id") > 900, None).otherwise(F.col("id").cast("string")).alias("k"), "id")
    hot = hot_keys(rows, "k", 0.1)
    assert "hot" in hot and len(hot) <= 10
    others = spark.createDataFrame([("hot", 1), ("hot", 2), ("500", 3), (None, 4)], "k string, v int")
    joined = join_with_hot_keys(rows, others, "k", hot, "id", pieces=7)
    assert joined.columns == ["k", "id", "v"] and joined.count() == 601
    assert hot_keys(rows.limit(0), "k") == []
