"""The monthly run: fact and tiles after each month against a build from scratch, restarts, and what a month rewrites."""

from __future__ import annotations

import csv
import io
import os
import zipfile
from datetime import date, datetime
from glob import glob
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from sonora.operators import extracts as ex
from sonora.operators.fact import FACT_NAMES, build_fact
from sonora.plans import catalog_runs as cr
from sonora.plans.extract_jobs import ARTIST_NAMES, TRACK_NAMES, extract_artists, extract_tracks
from sonora.plans.fact_reports import dashboard_report_job
from sonora.sources.tables import load_table

TILE = ["tile", "rank", "entity_id", "entity_name", "value"]


def _rows(df):
    shown = lambda v: round(v, 9) if isinstance(v, float) and v == v else str(v)
    return sorted((tuple(map(shown, r)) for r in df.collect()), key=str)


def _from_scratch(archives, month, path):
    """Fact and tiles of all archives up to a month."""
    upto = archives.where(F.col("extract_month") <= F.lit(month))
    tracks = ex.upsert_latest(None, extract_tracks(upto), TRACK_NAMES).select(*TRACK_NAMES)
    artists = ex.upsert_latest(None, extract_artists(upto), ARTIST_NAMES).select(*ARTIST_NAMES)
    return _rows(build_fact(tracks, artists)), _rows(dashboard_report_job(tracks, artists, path))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_months_equal_a_build_from_scratch(spark, folder, scratch_dir):
    archives = load_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "catalog_archives")
    catalog = cr.run_months(archives, f"{scratch_dir}/catalog", buckets=5)
    history = cr.dashboard_history(catalog)
    for month in catalog.tables.months()[1::2]:
        fact, tiles = _from_scratch(archives, month, f"{scratch_dir}/tiles-{month}")
        assert _rows(catalog.fact.rows(month).select(*FACT_NAMES)) == fact
        assert _rows(history.where(F.col("as_of_month") == F.lit(month)).select(*TILE)) == tiles


def _archive(month: int, tracks: list[tuple], artists: list[tuple]) -> tuple:
    """A made-up extract: tracks of (id, credited ids, popularity, loudness), artists of (id, followers)."""
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        for name, header, rows in (
            ("tracks.csv", TRACK_NAMES, [{"id": i, "name": f"n{i}", "id_artists": str(of), "popularity": p, "loudness": loud} for i, of, p, loud in tracks]),
            ("artists.csv", ARTIST_NAMES, [{"id": i, "name": f"n{i}", "followers": f, "popularity": 5, "genres": "[]"} for i, f in artists]),
        ):
            text = io.StringIO()
            writer = csv.DictWriter(text, header, lineterminator="\n")
            writer.writeheader()
            writer.writerows(rows)
            archive.writestr(name, text.getvalue())
    day = date(2021, month, 1)
    return f"extract-{month}.zip", day, datetime(2021, month, 2), len(packed.getvalue()), packed.getvalue()


@pytest.fixture(scope="module")
def small(spark):
    months = [
        _archive(1, [(f"t{i}", [f"a{i % 7}", "late"], i, -i / 7) for i in range(60)], [(f"a{i}", i) for i in range(7)]),
        _archive(2, [("t5", ["a6"], 99, None)], []),
        _archive(3, [("t5", ["a6"], 99, None), ("new", ["a1", "a1"], 1, -3.1)], [("late", 1000.5), ("a6", 6)]),
        _archive(4, [("t5", [], 99, -1)], [("a6", 7)]),
    ]
    return spark.createDataFrame(months, "path string, extract_month date, modification_time timestamp, length bigint, content binary")


def _files(root: str) -> dict[str, float]:
    return {f: os.path.getmtime(f) for f in glob(f"{root}/**/*.parquet", recursive=True)}


def test_a_month_writes_only_the_buckets_it_touches(spark, small, scratch_dir):
    root = f"{scratch_dir}/catalog"
    first = small.where("extract_month < '2021-02-01'")
    cr.run_months(first, root, buckets=16)
    before = _files(root)
    catalog = cr.run_months(small.where("extract_month < '2021-03-01'"), root, buckets=16)
    after = _files(root)
    assert before.items() <= after.items()
    february = date(2021, 2, 1)
    assert {table: len(of.get(february, ())) for table in ("tracks", "fact", "artists") for of in [catalog.tables.versions(table, None)]} == {"tracks": 1, "fact": 1, "artists": 0}
    assert len(glob(f"{root}/fact/merged_month=2021-02-01/bucket=*")) == 1
    fact, _ = _from_scratch(small, date(2021, 1, 1), f"{scratch_dir}/tiles")
    assert _rows(catalog.fact.rows(date(2021, 1, 1)).select(*FACT_NAMES)) == fact


def test_a_stopped_run_continues_and_a_finished_month_is_left_alone(spark, small, scratch_dir, monkeypatch):
    root, refresh = f"{scratch_dir}/catalog", cr.refresh_tiles

    def stop_in_march(catalog, month, *changes):
        if month.month == 3:
            raise InterruptedError("stopped for the test")
        return refresh(catalog, month, *changes)

    monkeypatch.setattr(cr, "refresh_tiles", stop_in_march)
    with pytest.raises(InterruptedError):
        cr.run_months(small, root, buckets=4)
    monkeypatch.setattr(cr, "refresh_tiles", refresh)
    finished = {f: t for f, t in _files(root).items() if "2021-03" not in f}
    assert [m.month for m in cr.Catalog(spark, root, 4).tables.months()] == [1, 2]
    catalog = cr.run_months(small, root, buckets=4)
    assert finished.items() <= _files(root).items()
    for month in (2, 4):
        day = date(2021, month, 1)
        fact, tiles = _from_scratch(small, day, f"{scratch_dir}/tiles-{month}")
        assert _rows(catalog.fact.rows(day).select(*FACT_NAMES)) == fact
        assert _rows(cr.dashboard_history(catalog).where(F.col("as_of_month") == F.lit(day)).select(*TILE)) == tiles
    files = _files(root)
    cr.run_months(small, root, buckets=4)
    assert _files(root) == files
    late = small.where("extract_month = '2021-01-01'").withColumn("extract_month", F.lit(date(2020, 12, 1)))
    with pytest.raises(ValueError, match="can't be merged after"):
        cr.run_months(late, root, buckets=4)


def test_steps_of_a_month_take_as_many_tasks_as_their_rows_need(spark, small, scratch_dir):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        catalog = cr.Catalog(spark, f"{scratch_dir}/catalog")
        month = date(2021, 1, 1)
        catalog.tables.begin(month)
        held = catalog.tables.hold(ex.latest_by_id(extract_tracks(small.where(F.col("extract_month") == F.lit(month))), TRACK_NAMES))
        assert held.count() == 60 and held.rdd.getNumPartitions() < 10
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_best_tracks_and_artists_are_refreshed_at_the_same_time(spark, small, scratch_dir, monkeypatch):
    both, best = Barrier(2, timeout=60), cr._best

    def meet(*args):
        both.wait()
        return best(*args)

    monkeypatch.setattr(cr, "_best", meet)
    catalog = cr.run_months(small.where("extract_month = '2021-01-01'"), f"{scratch_dir}/catalog", buckets=4)
    assert cr.dashboard_history(catalog).where("tile = 'total_tracks'").first()["value"] == 60
