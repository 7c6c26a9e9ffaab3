"""Jobs write the datasets their consumers read: tile folders, quarantines, edge tables."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from sonora.operators.reports import TILE_NAMES
from sonora.plans.fact_reports import dashboard_report_job
from sonora.plans.graph_reports import related_edges_job
from sonora.plans.readings_reports import quarantine_readings_job
from tests.fixtures import edge_artists, edge_tracks


def test_dashboard_writes_one_folder_per_tile(spark, scratch_dir):
    out = f"{scratch_dir}/tiles"
    result = dashboard_report_job(edge_tracks(spark), edge_artists(spark), out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("tile="))
    assert folders == sorted(f"tile={t}" for t in TILE_NAMES)
    totals = {r.tile: r.value for r in result.where(F.col("entity_id").isNull()).collect()}
    assert totals == {"total_tracks": 4.0, "total_artists": 3.0, "total_followers": 1500.0}


def test_related_edges_job_quarantines_malformed_current_lists(spark, scratch_dir):
    t0, t1 = datetime.datetime(2022, 1, 1), datetime.datetime(2022, 2, 1)
    # Made-up fetches: b's latest list is truncated, c's older list is the malformed one.
    related = spark.createDataFrame(
        [
            ("a", '["b", "c", "b"]', t0),
            ("a", '["b", "c", "b"]', t0),
            ("b", '["a"]', t0),
            ("b", '["a", "c', t1),
            ("c", '["a"', t0),
            ("c", '["c", "a"]', t1),
        ],
        "artist_id string, related string, fetched_at timestamp",
    )
    edges = related_edges_job(related, f"{scratch_dir}/edges", f"{scratch_dir}/bad")
    assert sorted(map(tuple, edges.collect())) == [("a", 1, "b"), ("a", 2, "c"), ("a", 3, "b"), ("c", 1, "c"), ("c", 2, "a")]
    assert [r.artist_id for r in spark.read.parquet(f"{scratch_dir}/bad").collect()] == ["b"]


def test_reading_quarantine_splits_passing_and_failing(spark, scratch_dir):
    ts = datetime.datetime(2022, 3, 1, 12)
    # Made-up readings covering each rule, a padded type and a re-delivery.
    readings = spark.createDataFrame(
        [
            (1, "track", "t1", 50, None, ts, ts, "api_v1"),
            (1, "track", "t1", 50, None, ts, ts, "api_v1"),
            (2, "ARTIST ", "a1", 101, 5.0, ts, ts, "api_v2"),
            (3, "album", "x", 10, None, ts, ts, "backfill"),
            (4, "artist", "zz", None, None, ts, ts, "api_v1"),
        ],
        "reading_id bigint, entity_type string, entity_id string, popularity bigint, followers double, "
        "observed_at timestamp, loaded_at timestamp, source string",
    )
    q = quarantine_readings_job(
        readings, edge_tracks(spark), edge_artists(spark), f"{scratch_dir}/ok", f"{scratch_dir}/q"
    )
    got = sorted((r.reading_id, r.reason) for r in q.collect())
    assert got == [(2, "bad_popularity"), (3, "bad_type"), (4, "bad_popularity"), (4, "unknown_entity")]
    assert [r.reading_id for r in spark.read.parquet(f"{scratch_dir}/ok").collect()] == [1]
