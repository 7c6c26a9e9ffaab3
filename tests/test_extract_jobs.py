"""Extract jobs on the test archives: incremental fact merge, monthly snapshots, ingest layout."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest

from sonora.operators import extracts as ex
from sonora.plans import extract_jobs as ej
from sonora.sources.tables import load_table


def _rows(df):
    return sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def archives(spark, sf001):
    return load_table(spark, sf001, "catalog_archives")


def test_monthly_snapshot_reload_replaces_only_its_month(spark, archives, scratch_dir):
    path = f"{scratch_dir}/snap"
    tracks, artists = ej.extract_tracks(archives), ej.extract_artists(archives)
    full = _rows(ej.monthly_fact_job(tracks, artists, path))
    first_month = min(r.extract_month for r in tracks.select("extract_month").distinct().collect())
    one = tracks.where(tracks.extract_month == first_month)
    again = ej.monthly_fact_job(one, artists.where(artists.extract_month == first_month), path)
    assert _rows(again) == full


def test_ingest_files_hold_disjoint_popularity_ranges(spark, archives, scratch_dir):
    path = f"{scratch_dir}/ingest"
    table = ej.ingest_job(ej.extract_tracks(archives).repartition(3), "ingest_layout_test", path)
    first = table.count()
    assert first == ej.extract_tracks(archives).count()
    ranges = []
    for f in sorted(glob.glob(os.path.join(path, "part-*.parquet"))):
        col = pq.read_table(f, columns=["popularity"]).column(0).to_pylist()
        vals = [v for v in col if v is not None]
        if vals:
            ranges.append((min(vals), max(vals)))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    again = ej.ingest_job(ej.extract_tracks(archives), "ingest_layout_test", path)
    assert again.count() == first


def test_current_table_versions_merge_month_by_month(spark, archives, scratch_dir):
    records = ej.extract_artists(archives)
    months = sorted(r[0] for r in records.select("extract_month").distinct().collect())
    current = None
    for i, m in enumerate(months + months[-1:]):
        out = f"{scratch_dir}/v{i}"
        ej.upsert_current_job(spark, records.where(records.extract_month == m), ej.ARTIST_NAMES, current, out)
        current = out
    all_at_once = ej.upsert_current_job(spark, records, ej.ARTIST_NAMES, None, f"{scratch_dir}/all")
    assert _rows(spark.read.parquet(current)) == _rows(all_at_once)


def test_history_versions_merge_month_by_month(spark, archives, scratch_dir):
    records = ej.extract_artists(archives)
    months = sorted(r[0] for r in records.select("extract_month").distinct().collect())
    current = None
    for i, m in enumerate(months + months[-1:]):
        out = f"{scratch_dir}/h{i}"
        ej.history_job(spark, records.where(records.extract_month == m), current, out)
        current = out
    expected = ex.validity_history(records, ej.ARTIST_VALUES)
    assert _rows(spark.read.parquet(current).select(*expected.columns)) == _rows(expected)


def test_rerunning_any_month_leaves_the_history_unchanged(spark, scratch_dir):
    import datetime

    month = lambda m: datetime.date(2021, m, 1)
    # Made-up values: a changes twice, b appears late, c skips a month.
    rows = [("a", 1, 1), ("c", 1, 5), ("a", 2, 2), ("b", 2, 7), ("a", 3, 1), ("b", 3, 7), ("c", 3, 5)]
    records = spark.createDataFrame([(i, month(m), 1.0, "[]", None, p) for i, m, p in rows], "id string, extract_month date, followers double, genres string, name string, popularity bigint")
    of = lambda m: records.where(records.extract_month == month(m))
    path = None
    for n, m in enumerate([1, 2, 3, 1, 2, 3]):
        table = ej.history_job(spark, of(m), path, f"{scratch_dir}/{n}")
        path = f"{scratch_dir}/{n}"
        if n == 2:
            expected = _rows(table)
    assert _rows(table) == expected == _rows(ex.validity_history(records, ej.ARTIST_VALUES))
    late = records.where("id = 'a'").limit(1).selectExpr("id", "date'2021-02-15' AS extract_month", "followers", "genres", "name", "99L AS popularity")
    with pytest.raises(Exception, match="later months are merged already"):
        ej.history_job(spark, late, path, f"{scratch_dir}/late")


def test_a_reloaded_month_without_rows_is_cleared(spark, archives, scratch_dir):
    tracks, artists = ej.extract_tracks(archives), ej.extract_artists(archives)
    before = ej.monthly_fact_job(tracks, artists, f"{scratch_dir}/fact")
    month = before.first().snapshot_month
    others = before.where(before.snapshot_month != month).count()
    after = ej.monthly_fact_job(tracks.where(tracks.extract_month == month), artists.limit(0), f"{scratch_dir}/fact")
    assert after.count() == others


def test_fetches_merge_into_the_current_lists(spark, sf001, scratch_dir):
    from sonora.operators import recommendations as rec
    from sonora.plans.graph_reports import upsert_lists_job

    related = load_table(spark, sf001, "related_artists")
    early = related.where("fetched_at < timestamp'2022-01-01'")
    upsert_lists_job(early, None, f"{scratch_dir}/1")
    upsert_lists_job(related, f"{scratch_dir}/1", f"{scratch_dir}/2")
    again = upsert_lists_job(early, f"{scratch_dir}/2", f"{scratch_dir}/3")
    assert _rows(rec.list_report(again).select(*rec.current_lists(related).columns)) == _rows(rec.current_lists(related))
