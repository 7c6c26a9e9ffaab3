"""CSV files with headers of any kind."""

from __future__ import annotations

import io
import zipfile

from sonora.sources import detected_csv as dc


def test_stored_names_are_unique_and_never_empty():
    assert dc.stored_names(["a", "b"]) == ["a", "b"]
    assert dc.stored_names(["id", "ID", "id", "", " ", "source_file"]) == ["id", "ID_2", "id_3", "column_4", "column_5", "source_file_6"]
    assert dc.stored_names(["x_2", "x", "X"]) == ["x_2", "x", "X_3"]
    assert dc.stored_names(["x", "x_3", "x"]) == ["x", "x_3", "x_3_"]


def test_any_header_is_reported_and_converted(spark, scratch_dir):
    header = 'id,ID,id,,"a, b (c)",source_file'
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        archive.writestr("odd.csv", f"{header}\n1,2.5,x,4,5,6\n7,8,,-1,NaN,z\n")
    archives = spark.createDataFrame([("made-up.zip", packed.getvalue())], "path string, content binary")
    types = sorted((r.position, r.column_name, r.data_type, r.missing) for r in dc.convert_detected(archives, scratch_dir).collect())
    assert types == [(1, "id", "bigint", 0), (2, "ID", "double", 0), (3, "id", "string", 1), (4, "", "bigint", 0), (5, "a, b (c)", "double", 0), (6, "source_file", "string", 0)]
    table = spark.read.parquet(f"{scratch_dir}/records/schema=0")
    assert table.columns == ["source_file", "id", "ID_2", "id_3", "column_4", "a, b (c)", "source_file_6"]
    assert sorted(r[1:4] for r in map(tuple, table.collect())) == [(1, 2.5, "x"), (7, 8.0, None)]


def test_cells_are_added_up_without_sorting_them(spark, capsys):
    records = spark.createDataFrame([("p", "m", 0, ["a"], ["a"])], "path string, member string, record long, header array<string>, fields array<string>")
    dc.detected_types(records).explain()
    aggregates = [line for line in capsys.readouterr().out.split("Generate")[0].splitlines() if "Aggregate" in line]
    assert "HashAggregate" in aggregates[-1]
