"""Reading zipped CSV extracts: header binding, quoting, NULLs, validation, member listing."""

from __future__ import annotations

import datetime
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from sonora.operators import extracts as ex
from sonora.plans.extract_jobs import ARTIST_NAMES, TRACK_NAMES, extract_artists, validate_archives_job
from sonora.sources import archives as ar

TRACK_HEADER = ",".join(TRACK_NAMES)

# Made-up extract rows: a quoted name with a comma, doubled quotes and a newline,
# an empty unquoted field (NULL) and a quoted empty field (empty string).
TRACKS_CSV = (
    TRACK_HEADER + "\n"
    + 't1,"Say ""Hi"", Bo",80,200000,0,"[\'Ada\']","[\'a1\']",2020-05-17,0.5,0.5,5,-4.0,1,0.1,0.1,0.0,0.1,0.5,120.0,4\n'
    + 't2,"two\nlines",,200000,1,"[\'Bo\']","[\'a2\']",1999,NaN,0.5,5,-8.0,1,0.1,0.1,0.0,0.1,0.5,120.0,4\n'
    + 't3,"",10,200000,0,[],[],1975-03,0.5,0.5,5,-20.0,1,0.1,0.1,0.0,0.1,0.5,120.0,4\n'
)
ARTISTS_REORDERED = "id,name,popularity,followers,genres\na1, Ada ,90,1000.0,\"['pop', 'hip hop']\"\na2,Bo,,,[]\n"
BAD_TRACKS = TRACK_HEADER + "\nt9,x,5.5,1,0,[],[],2001,0.5,0.5,5,-1.0,1,0.1,0.1,0.0,0.1,0.5,120.0,4\nt8,short\n"


def make_zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


@pytest.fixture(scope="module")
def archives(spark):
    rows = [
        ("landing/2021-05/a.zip", datetime.date(2021, 5, 1), make_zip({"tracks.csv": TRACKS_CSV, "artists.csv": ARTISTS_REORDERED, "readme.txt": "hi"})),
    ]
    return spark.createDataFrame(rows, "path string, extract_month date, content binary")


def test_tracks_parse_exactly(archives):
    rows = {r.id: r for r in ar.typed_records(ar.csv_records(archives, "tracks.csv"), "tracks.csv").collect()}
    assert rows["t1"].name == 'Say "Hi", Bo'
    assert rows["t2"].name == "two\nlines" and rows["t2"].popularity is None
    assert rows["t2"].danceability != rows["t2"].danceability
    assert rows["t3"].name == "" and rows["t3"].id_artists == "[]"
    assert rows["t1"].extract_month == datetime.date(2021, 5, 1)


def test_artists_bind_by_header_name_and_keep_spaces(archives):
    rows = {r.id: r for r in extract_artists(archives).collect()}
    assert rows["a1"].name == " Ada " and rows["a1"].followers == 1000.0 and rows["a1"].popularity == 90
    assert rows["a1"].genres == "['pop', 'hip hop']"
    assert rows["a2"].followers is None and rows["a2"].popularity is None


def test_members_listed_with_record_counts(archives):
    got = {(r.member, r.records) for r in ar.archive_members(archives).collect()}
    assert got == {("tracks.csv", 3), ("artists.csv", 2), ("readme.txt", None)}


def test_bad_records_fail_ingest_and_are_quarantined(spark, scratch_dir):
    bad = spark.createDataFrame(
        [("b.zip", datetime.date(2021, 6, 1), make_zip({"tracks.csv": BAD_TRACKS, "artists.csv": ARTISTS_REORDERED}))],
        "path string, extract_month date, content binary",
    )
    with pytest.raises(Exception):
        ar.typed_records(ar.csv_records(bad, "tracks.csv"), "tracks.csv").collect()
    q = validate_archives_job(bad, f"{scratch_dir}/good", f"{scratch_dir}/bad")
    got = sorted((r.member, r.record, r.reason) for r in q.collect())
    assert got == [("tracks.csv", 1, "bad_value"), ("tracks.csv", 2, "field_count")]
    assert q.where(F.col("record") == 2).first().raw == "t8,short"
    assert spark.read.parquet(f"{scratch_dir}/good/tracks").count() == 0
    assert spark.read.parquet(f"{scratch_dir}/good/artists").count() == 2


def _artist_records(spark, rows):
    return spark.createDataFrame(rows, "id string, followers double, genres string, name string, popularity bigint, extract_month date")


def test_upsert_in_order_equals_all_at_once_and_reruns_change_nothing(spark):
    m1, m2, m3 = datetime.date(2021, 1, 1), datetime.date(2021, 2, 1), datetime.date(2021, 3, 1)
    recs = _artist_records(spark, [
        ("a", 1.0, "[]", "A", 10, m1), ("b", None, "[]", "B", 20, m1),
        ("a", 2.0, "[]", "A", 11, m2), ("c", 5.0, "[]", "C", 30, m2),
        ("b", None, "[]", "B2", 21, m3),
    ])
    all_at_once = sorted(map(tuple, ex.upsert_latest(None, recs, ARTIST_NAMES).collect()))
    cur = None
    for m in (m1, m2, m3, m3):
        cur = ex.upsert_latest(cur, recs.where(F.col("extract_month") == m), ARTIST_NAMES)
    assert sorted(map(tuple, cur.collect())) == all_at_once
    a = [r for r in all_at_once if r[0] == "a"][0]
    assert a[1] == 2.0 and a[5] == m1 and a[6] == m2


def test_history_merge_equals_windowed_history(spark):
    m = [datetime.date(2021, i, 1) for i in (1, 2, 3, 4)]
    values = ["followers", "genres", "name", "popularity"]
    recs = _artist_records(spark, [
        ("a", 1.0, "[]", "A", 10, m[0]), ("a", 1.0, "[]", "A", 10, m[1]), ("a", 2.0, "[]", "A", 10, m[3]),
        ("b", None, "[]", "B", None, m[1]), ("b", None, "[]", "B", None, m[2]),
        ("c", 3.0, "['x']", "C", 5, m[2]),
    ])
    expected = sorted(map(tuple, ex.validity_history(recs, values).collect()), key=str)
    hist = ex.validity_history(recs.limit(0), values)
    for month in m + [m[3]]:
        hist = ex.merge_history(hist, recs.where(F.col("extract_month") == month), values)
    assert sorted(map(tuple, hist.collect()), key=str) == expected
    a = [r for r in expected if r[0] == "a"]
    assert [(r[1], r[2], r[3]) for r in sorted(a)] == [(m[0], m[3], False), (m[3], None, True)]


def test_change_feed(spark):
    m1, m2 = datetime.date(2021, 1, 1), datetime.date(2021, 3, 1)
    recs = spark.createDataFrame(
        [("x", 1, m1), ("y", 2, m1), ("y", 3, m2), ("z", None, m2), ("w", None, m1), ("w", None, m2)],
        "id string, popularity bigint, extract_month date",
    )
    got = sorted(map(tuple, ex.popularity_changes(recs).collect()))
    assert got == [(m2, "x", "removed", 1, None), (m2, "y", "changed", 2, 3), (m2, "z", "added", None, None)]


def test_long_fields_load_and_archives_spread_over_tasks(spark):
    # Made-up archives: one name is longer than the CSV module's own limit.
    long_name = "n" * 200_000
    rows = [
        (f"{i}.zip", datetime.date(2021, 5, 1), make_zip({"artists.csv": f"id,name,popularity,followers,genres\na{i},{long_name},1,1.0,[]\n"}))
        for i in range(4)
    ]
    few = spark.createDataFrame(rows, "path string, extract_month date, content binary").coalesce(1)
    found = extract_artists(few).select("id", F.length("name"), F.spark_partition_id()).collect()
    assert sorted(tuple(r)[:2] for r in found) == [(f"a{i}", 200_000) for i in range(4)]
    assert len({r[2] for r in found}) == 4
