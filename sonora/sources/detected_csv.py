"""CSV files whose columns aren't known beforehand.

Names come from a file's header and types from all of its values: whole numbers
within 64 bits, else decimal numbers, else text.  Parsing follows the extract
reader's dialect, so an empty unquoted field is NULL and an empty quoted one is not.
"""

from __future__ import annotations

import csv
import io
import json
import sys
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonora.session import new_run_dir
from sonora.sources.archives import LONGEST_FIELD, spread

# The function below runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHOLE_NUMBER = r"^-?[0-9]++\z"
_DECIMAL_NUMBER = r"^(?:NaN|-?[0-9]++(?:\.[0-9]*+)?(?:[eE][+-]?[0-9]++)?)\z"

_BATCH_ROWS = 4096

#: The column that says which file a record came from.
SOURCE = "source_file"


def _all_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Header and fields of every record of every CSV member; the header itself is record 0."""
    csv.field_size_limit(LONGEST_FIELD)
    schema = pa.schema([("path", pa.string()), ("member", pa.string()), ("record", pa.int64()), ("header", pa.list_(pa.string())), ("fields", pa.list_(pa.string()))])

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for i in range(batch.num_rows):
                path, content = batch.column("path")[i].as_py(), batch.column("content")[i].as_py()
                archive = zipfile.ZipFile(io.BytesIO(content))
                for info in archive.infolist():
                    if not info.filename.endswith(".csv"):
                        continue
                    with io.TextIOWrapper(archive.open(info), encoding="utf-8", newline="") as text:
                        reader = csv.reader(text, quoting=csv.QUOTE_NOTNULL)
                        header = next(reader, None)
                        if header is None:
                            continue
                        header = [name or "" for name in header]
                        yield path, info.filename, 0, header, header
                        for n, fields in enumerate(reader, start=1):
                            if len(fields) == len(header):
                                yield path, info.filename, n, header, fields

    some: list[tuple] = []
    for row in rows():
        some.append(row)
        if len(some) == _BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)
            some = []
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def unknown_csv_records(archives: DataFrame) -> DataFrame:
    """(path, member, record, header, fields) of all CSV members; records of another length than the header are left out."""
    return spread(archives.select("path", "content")).mapInArrow(
        _all_records, "path string, member string, record long, header array<string>, fields array<string>"
    )


def detected_types(records: DataFrame) -> DataFrame:
    """One row per file and column: position from 1, name, type, records, and how many of them lack a value."""
    cells = records.select("path", "member", "record", F.posexplode(F.arrays_zip("header", "fields")).alias("at", "cell"))
    value, counts = F.col("cell.fields"), F.col("record") > 0
    whole = value.rlike(_WHOLE_NUMBER) & value.try_cast("bigint").isNotNull()
    every = lambda fits: F.min(F.when(counts & value.isNotNull(), fits))
    # The name is a key here: with a maximum of texts, Spark would sort all cells instead of adding them up by hash.
    named = cells.groupBy("path", "member", "at", F.col("cell.header").alias("column_name")).agg(
        every(whole).alias("whole"),
        every(value.rlike(_DECIMAL_NUMBER)).alias("decimal"),
        F.count_if(counts).alias("records"),
        F.count_if(counts & value.isNull()).alias("missing"),
    )
    return (
        named.groupBy("path", "member", "at")
        .agg(
            F.max("column_name").alias("column_name"),
            F.coalesce(F.min("whole"), F.lit(False)).alias("whole"),
            F.coalesce(F.min("decimal"), F.lit(False)).alias("decimal"),
            F.sum("records").alias("records"),
            F.sum("missing").alias("missing"),
        )
        .select(
            "path",
            "member",
            (F.col("at") + 1).cast("bigint").alias("position"),
            "column_name",
            F.when(F.col("whole"), "bigint").when(F.col("decimal"), "double").otherwise("string").alias("data_type"),
            "records",
            "missing",
        )
    )


def stored_names(header: list[str]) -> list[str]:
    """Names for a table's columns: the header's, but unique whatever their case, and never empty.

    A name that is missing or taken gets the column's position.
    """
    taken, names = {SOURCE}, []
    for position, name in enumerate(header, start=1):
        stored = name if name.strip() and name.lower() not in taken else f"{name.strip() or 'column'}_{position}"
        while stored.lower() in taken:
            stored += "_"
        taken.add(stored.lower())
        names.append(stored)
    return names


def convert_detected(archives: DataFrame, output_dir: str) -> DataFrame:
    """Job: write every file's records as Parquet with detected types, and return the files' schemas.

    Files of one schema go into one folder, ``schema=<n>``, with their path and
    member in ``source_file`` beside the values; the loop runs once per distinct schema.
    Headers are reported as they are; see ``stored_names`` for those that can't name columns.
    """
    spark = archives.sparkSession
    staged = new_run_dir(spark, "csv-records")
    unknown_csv_records(archives).write.parquet(staged)
    records = spark.read.parquet(staged)
    types = detected_types(records)
    types.write.mode("overwrite").parquet(f"{output_dir}/schemas")
    types = spark.read.parquet(f"{output_dir}/schemas")
    columns = F.transform(F.array_sort(F.collect_list(F.struct("position", "column_name", "data_type"))), lambda c: F.array(c["column_name"], c["data_type"]))
    files = types.groupBy("path", "member").agg(F.to_json(columns).alias("layout"))
    for n, row in enumerate(files.select("layout").distinct().orderBy("layout").collect()):
        names, kinds = zip(*json.loads(row.layout))
        typed = [F.col("fields")[i].cast(kind).alias(name) for i, (name, kind) in enumerate(zip(stored_names(names), kinds))]
        same = files.where(F.col("layout") == row.layout).select("path", "member")
        values = records.where("record > 0").join(F.broadcast(same), ["path", "member"], "left_semi")
        values.select(F.struct("path", "member").alias(SOURCE), *typed).write.mode("overwrite").parquet(f"{output_dir}/records/schema={n}")
    return types
