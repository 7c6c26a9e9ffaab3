"""As-of joins against a plain search, column profiles against exact values, and corrected months."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from sonora.operators.asof import asof_join
from sonora.plans import extract_jobs as ej
from sonora.schemas import ARTIST_COLUMNS, TRACK_COLUMNS
from sonora.sources.tables import load_table


def test_asof_join_with_a_hot_key_and_ties(spark):
    rng, start = random.Random(6), datetime(2021, 1, 30)
    when = lambda: start + timedelta(hours=rng.randint(0, 90))
    keys = ["hot"] * 30 + list("abcdef") + [None]
    rows = [(n, rng.choice(keys), when(), "r") for n in range(800)] + [(800, "never told", start, "r")]
    updates = [(n, rng.choice(keys), when(), rng.choice([None, 1.5, 2.0])) for n in range(300)]
    df = spark.createDataFrame(rows, "n int, k string, t timestamp, found string")
    told = spark.createDataFrame(updates, "id int, k string, t timestamp, v double")
    joined = asof_join(df.withColumnRenamed("found", "note"), told, "k", "t", "id", ["v"])
    got = sorted(((r.n, r.k, r.t, r.note, tuple(r.found) if r.found else None) for r in joined.collect()), key=lambda r: r[0])
    best = lambda k, t: max(((u[2], u[0], u[3]) for u in updates if k is not None and u[1] == k and u[2] <= t), key=lambda u: u[:2], default=None)
    assert got == [(n, k, t, note, best(k, t)) for n, k, t, note in rows]


@pytest.fixture(scope="module")
def archives(spark, odd):
    return load_table(spark, odd, "catalog_archives")


def test_column_profiles_against_exact_values(spark, archives, scratch_dir):
    first = min(ej.months_of(archives))
    ej.profile_job(archives.where(F.col("extract_month") == F.lit(first)), scratch_dir)
    # A month that has a profile isn't opened again: its content could be anything.
    broken = archives.withColumn("content", F.when(F.col("extract_month") == F.lit(first), F.lit(b"gone")).otherwise(F.col("content")))
    got = {(r.period, r.table_name, r.column_name): r for r in ej.profile_job(broken, scratch_dir).collect()}
    assert len(got) == 25 * (1 + len(ej.months_of(archives)))
    for table, records, columns in (("tracks", ej.extract_tracks(archives), TRACK_COLUMNS), ("artists", ej.extract_artists(archives), ARTIST_COLUMNS)):
        records = records.persist()
        for period, part in (("all", records), (first.strftime("%Y-%m"), records.where(F.col("extract_month") == F.lit(first)))):
            rows = part.collect()
            for name, kind in columns:
                found, values = got[period, table, name], [r[name] for r in rows if r[name] is not None and r[name] == r[name]]
                assert (found.records, found.missing) == (len(rows), len(rows) - len(values))
                assert abs(found.distinct_values - len(set(values))) <= 0.05 * len(set(values))
                if kind == "string" or not values:
                    assert found.median is None
                else:
                    ordered, middle = sorted(values), -(-len(values) // 2) - 1
                    spread = int(0.01 * len(values))
                    assert ordered[max(0, middle - spread)] <= found.median <= ordered[min(len(values) - 1, middle + spread)]
        records.unpersist()
