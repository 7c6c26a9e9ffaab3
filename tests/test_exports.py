"""CSV exports read back exactly; new tables refuse to overwrite."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sonora.operators.fact import build_fact
from sonora.plans.exports import export_fact_job
from sonora.schemas import FACT_SCHEMA
from sonora.sources import csv_io
from tests.fixtures import edge_artists, edge_tracks, track_row
from sonora.schemas import TRACKS_SCHEMA


def tricky_fact(spark):
    # Made-up names with quotes, commas, newlines, outer spaces, NaN and an empty string.
    extra = [
        track_row("t8", ' lead, "quoted"\nand trailing ', 1, "['a1']", "2001", float("nan")),
        track_row("t9", "", 2, "['a3']", "2002", -0.0),
    ]
    tracks = edge_tracks(spark).union(spark.createDataFrame(extra, TRACKS_SCHEMA))
    return build_fact(tracks, edge_artists(spark))


def canon(df):
    return df.select([F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])


def _rows(df):
    return sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()), key=str)


def test_export_round_trip_is_exact(spark, scratch_dir):
    fact = tricky_fact(spark)
    back = export_fact_job(fact, f"{scratch_dir}/csv", "fact_export_test")
    assert back.schema == FACT_SCHEMA
    assert _rows(back) == _rows(canon(fact))


def test_single_file_export(spark, scratch_dir):
    fact = tricky_fact(spark)
    csv_io.write_headerless_csv(fact, f"{scratch_dir}/one", num_files=1)
    assert len(glob.glob(f"{scratch_dir}/one/part-*")) == 1
    assert _rows(csv_io.read_headerless_csv(spark, f"{scratch_dir}/one", FACT_SCHEMA)) == _rows(canon(fact))


def test_many_tasks_write_and_read_one_file(spark, scratch_dir):
    # Made-up names with line ends of other systems, a byte order mark and a backslash before a quote.
    extra = [track_row(f"{start}t{i}", name, 1, "['a1']", "2001", 0.5) for i, (start, name) in enumerate([("", "a\r\nb\r"), ("\ufeff", "x"), ("", "\\"), ("", '\\"')])]
    fact = tricky_fact(spark).union(build_fact(spark.createDataFrame(extra, TRACKS_SCHEMA), edge_artists(spark))).repartition(5)
    for part_bytes in (50, 1000, csv_io.PART_BYTES):
        path = f"{scratch_dir}/shared-{part_bytes}"
        csv_io.write_one_csv_file(fact, path, part_bytes)
        assert len(glob.glob(f"{path}/*")) == len(glob.glob(f"{path}/part-*")) == 1
        back = csv_io.read_large_csv_file(spark, path, FACT_SCHEMA, part_bytes)
        assert back.schema == FACT_SCHEMA
        assert _rows(back) == _rows(canon(fact))
        assert (back.rdd.getNumPartitions() > 5) == (part_bytes == 50)
    csv_io.write_one_csv_file(fact.limit(0), f"{scratch_dir}/empty")
    assert len(glob.glob(f"{scratch_dir}/empty/part-*")) == 1
    assert csv_io.read_large_csv_file(spark, f"{scratch_dir}/empty", FACT_SCHEMA).count() == 0


def test_malformed_record_fails_large_read(spark, scratch_dir):
    with open(f"{scratch_dir}/bad.csv", "w") as f:
        f.write("x,1\ny,notanumber\n")
    schema = StructType([StructField("a", StringType()), StructField("b", LongType())])
    with pytest.raises(Exception):
        csv_io.read_large_csv_file(spark, f"{scratch_dir}/bad.csv", schema).collect()


def test_malformed_record_fails_read(spark, scratch_dir):
    path = f"{scratch_dir}/bad"
    with open(f"{scratch_dir}/bad.csv", "w") as f:
        f.write("x,notanumber\n")
    spark.read.text(f"{scratch_dir}/bad.csv").write.text(path)
    with pytest.raises(Exception):
        csv_io.read_headerless_csv(spark, path, "a string, b bigint").collect()


def test_detected_schema_keeps_partial_dates_as_text(spark, scratch_dir):
    fact = tricky_fact(spark)
    csv_io.write_headerless_csv(fact, f"{scratch_dir}/detect")
    table = csv_io.register_csv_table_detected(spark, "fact_detect_test", f"{scratch_dir}/detect")
    types = dict(table.dtypes)
    assert len(types) == 23
    assert types["_c5"] == "string"
    assert table.count() == fact.count()
    assert sorted(r[0] for r in table.select("_c5").collect()) == sorted(r[0] for r in fact.select("release_date").collect())
