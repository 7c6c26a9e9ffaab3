"""Refresh jobs on small made-up catalogs and against equivalent reports."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from sonora.operators import readings as rd
from sonora.plans import refreshes as rf
from sonora.sources import detected_csv as dc
from sonora.sources.csv_io import read_catalog_csv
from sonora.sources.tables import load_table
from tests.fixtures import edge_artists, edge_tracks, track_row
from tests.test_archives import make_zip


def test_current_readings_replace_fact_values(spark):
    at = lambda d: datetime.datetime(2022, 1, d)
    # Made-up readings: an older one, an invalid newest one, and one without followers.
    rows = [
        (1, "track", "t1", 11, None, at(1)), (2, " Track", "t1", 12, None, at(2)), (3, "track", "t1", -1, None, at(3)),
        (4, "artist", "a1", 13, None, at(2)), (5, "artist", "a3", 14, 7.0, at(2)),
    ]
    readings = spark.createDataFrame(rows, "reading_id bigint, entity_type string, entity_id string, popularity bigint, followers double, observed_at timestamp")
    fact = rf.refreshed_fact(edge_tracks(spark), edge_artists(spark), readings)
    got = {(r.track_id, r.artist_id): (r.track_popularity, r.artist_popularity, r.followers) for r in fact.collect()}
    assert got[("t1", "a1")] == (12, 13, 1000.0) and got[("t3", "a3")] == (10, 14, 7.0) and got[("t2", "a2")] == (80, 90, 0.0)
    assert fact.count() == 6


def test_unknown_artists_get_their_most_common_name(spark):
    def track(tid, ids, names):
        row = list(track_row(tid, tid, 1, ids, "2000", 0.0))
        row[5] = names
        return tuple(row)

    rows = [
        track("t1", "['x', 'a1']", "['Xe', 'Ada']"), track("t2", "['x']", '["Xi"]'), track("t3", "['x']", "['Xi']"),
        track("t3", "['x']", "['Xi']"), track("t4", "['x', 'y']", "['only one']"), track("t5", "[]", "[]"), track("t6", "['z']", None),
    ]
    tracks, artists = spark.createDataFrame(rows, edge_tracks(spark).schema), edge_artists(spark)
    found = rf.unknown_artists(tracks, artists)
    assert sorted(map(tuple, found.collect())) == [("x", "Xi", 4), ("y", None, 1), ("z", None, 1)]
    once = rf.completed_artists(artists, found)
    assert once.count() == artists.count() + 3 == rf.completed_artists(once, found).count()


def test_release_cadence(spark):
    dates = ["2020-01-01", "2020-01-11", "2020-01-11", "2020-01-31", "2020-02-30", "2021", None, "2020-03-01"]
    tracks = spark.createDataFrame([track_row(f"t{i}", "n", 1, "['a1', 'zz']", d, 0.0) for i, d in enumerate(dates)] + [track_row("s", "n", 1, "['a2']", "1999", 0.0)], edge_tracks(spark).schema)
    got = rf.release_cadence(tracks, edge_artists(spark)).collect()
    assert sorted(map(tuple, got)) == [("a1", 4, 20.0), ("a2", 0, None)]


def test_gaps_and_snapshots_fill_the_months_between(spark, sf001):
    snapshot = rd.monthly_snapshot(load_table(spark, sf001, "popularity_readings")).cache()
    gaps = rf.reading_gaps(snapshot).groupBy("entity_type", "entity_id").agg(F.sum("months").alias("gone"))
    span = (F.months_between(F.max("month"), F.min("month")) + 1).cast("bigint")
    per = snapshot.groupBy("entity_type", "entity_id").agg(span.alias("span"), F.count(F.lit(1)).alias("n"))
    assert gaps.count() > 0
    assert per.join(gaps, ["entity_type", "entity_id"], "left").where("n + coalesce(gone, 0) != span").count() == 0


def test_monthly_tiles_equal_the_tiles_of_the_monthly_fact(spark, sf001):
    from sonora.operators.reports import fact_tiles, long_report
    from sonora.plans.extract_jobs import monthly_fact_snapshot

    tiles = rf.monthly_dashboard_refresh(spark, sf001).cache()
    month = tiles.agg(F.max("snapshot_month")).first()[0]
    fact = monthly_fact_snapshot(spark, sf001).where(F.col("snapshot_month") == month)
    expected = sorted(map(str, long_report(fact_tiles(fact)).collect()))
    assert sorted(map(str, tiles.where(F.col("snapshot_month") == month).drop("snapshot_month").collect())) == expected


def test_detected_types(spark, scratch_dir):
    # Made-up file: leading zeros, a number beyond 64 bits, exponents, a short record, missing and empty values.
    text = 'a,b,c,d,e\n007,99999999999999999999,1e3,,x\n-1,2,NaN,,""\nshort\n,1.5,3.,,\n'
    archives = spark.createDataFrame([("p.zip", make_zip({"f.csv": text, "empty.csv": "q\n", "no.txt": "1"}))], "path string, content binary")
    got = dc.convert_detected(archives, f"{scratch_dir}/out")
    rows = sorted((r.member, r.position, r.column_name, r.data_type, r.records, r.missing) for r in got.collect())
    assert rows == [
        ("empty.csv", 1, "q", "string", 0, 0),
        ("f.csv", 1, "a", "bigint", 3, 1), ("f.csv", 2, "b", "double", 3, 0), ("f.csv", 3, "c", "double", 3, 0),
        ("f.csv", 4, "d", "string", 3, 3), ("f.csv", 5, "e", "string", 3, 1),
    ]


def test_csv_files_bind_by_name_whatever_their_column_order(spark, scratch_dir):
    import os

    os.makedirs(f"{scratch_dir}/csv")
    # Made-up files with two column orders, an empty text, a missing one, quotes and a line break.
    for name, text in (("1", 'id,genres,name\na,"[""x"", \'y\']",Bo\nb,,""\n'), ("2", 'name,id,genres\n"two\nlines",c, [] \n')):
        with open(f"{scratch_dir}/csv/{name}.csv", "w") as file:
            file.write(text)
    rows = read_catalog_csv(spark, f"{scratch_dir}/csv", [("id", "string"), ("name", "string"), ("genres", "string")]).collect()
    assert sorted(map(tuple, rows)) == [("a", "Bo", "[\"x\", 'y']"), ("b", "", None), ("c", "two\nlines", " [] ")]
