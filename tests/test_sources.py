"""Plain CSV scans bound by header name, JSON-object recommendation files, end-to-end ingest."""

from __future__ import annotations

import json
import os

import pytest
from sonora.schemas import ARTIST_COLUMNS
from sonora.sources import csv_io
from sonora.sources.related_lists import read_related_objects


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_header_csv_binds_by_name(spark, scratch_dir):
    # Made-up artists in two files with different column orders.
    _write(f"{scratch_dir}/csv/a.csv", 'id,followers,genres,name,popularity\na1,10.0,"[\'pop\']","Ada, ""A""",5\n')
    _write(f"{scratch_dir}/csv/b.csv", "id,name,popularity,followers,genres\na2,Bo,7,,[]\n")
    a = csv_io.read_catalog_csv(spark, f"{scratch_dir}/csv/a.csv", ARTIST_COLUMNS)
    b = csv_io.read_catalog_csv(spark, f"{scratch_dir}/csv/b.csv", ARTIST_COLUMNS)
    assert [tuple(r) for r in a.collect()] == [("a1", 10.0, "['pop']", 'Ada, "A"', 5)]
    assert [tuple(r) for r in b.collect()] == [("a2", None, "[]", "Bo", 7)]
    out = csv_io.csv_to_parquet(spark, f"{scratch_dir}/csv/b.csv", ARTIST_COLUMNS, f"{scratch_dir}/pq")
    assert out.count() == 1


def test_header_csv_rejects_bad_values(spark, scratch_dir):
    _write(f"{scratch_dir}/bad/a.csv", "id,followers,genres,name,popularity\na1,lots,[],A,5\n")
    with pytest.raises(Exception):
        csv_io.read_catalog_csv(spark, f"{scratch_dir}/bad/a.csv", ARTIST_COLUMNS).collect()


def test_related_json_objects_to_edges(spark, scratch_dir):
    # Made-up recommendation lists, one JSON object per file.
    _write(f"{scratch_dir}/rel/p1.json", json.dumps({"a1": ["a2", "a3", "a2"], "a2": []}))
    _write(f"{scratch_dir}/rel/p2.json", json.dumps({"a3": ["a1"]}))
    got = sorted(tuple(r) for r in read_related_objects(spark, f"{scratch_dir}/rel").collect())
    assert got == [("a1", 1, "a2"), ("a1", 2, "a3"), ("a1", 3, "a2"), ("a3", 1, "a1")]
