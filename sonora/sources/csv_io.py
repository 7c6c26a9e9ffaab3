"""Headerless CSV exports and external CSV tables.

Spark's CSV defaults lose data silently: the writer trims strings, the
default escape is a backslash (so a doubled quote inside a quoted field
splits it), and a bad value
in a numeric column becomes NULL.  These helpers set the options that keep a
round trip exact: doubled-quote escaping, no trimming, multi-line records,
and ``FAILFAST`` so a malformed record fails the read instead of shifting
columns.  The one loss left is that an empty string reads back as NULL.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sonora.session import delete_folder, new_run_dir
from sonora.sources.split_csv import PART_BYTES, csv_fields, csv_records, file_parts, files_of

# The functions below run in Python workers; ship them by value, so that
# executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COPY_BYTES = 1 << 20

WRITE_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_headerless_csv(df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write ``df`` as headerless CSV files at ``path`` (replacing them).

    ``num_files`` fixes the number of data files; the upstream plan keeps its
    own parallelism, and only the final write narrows to that many tasks.
    """
    out = df.repartition(num_files) if num_files else df
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def write_one_csv_file(df: DataFrame, path: str, part_bytes: int = PART_BYTES) -> None:
    """Write ``df`` as exactly one headerless CSV file in the new folder ``path``.

    On disks that all workers share, many tasks write the rows into files of
    their own and then copy these side by side into the one file, which gets its
    name when it is whole.  Other storage lets only one task write a file.
    """
    spark = df.sparkSession
    files, folder = FileSystem.from_uri(path)
    if not isinstance(files, LocalFileSystem):
        write_headerless_csv(df, path, num_files=1)
        return
    pieces = new_run_dir(spark, "csv-pieces")
    write_headerless_csv(df, pieces)
    found = sorted(files_of(pieces)[1])
    place, size = {}, 0
    for name, length in found:
        place[name], size = size, size + length
    os.makedirs(folder)
    unfinished = os.path.join(folder, "_unfinished")
    with open(unfinished, "xb") as file:
        file.truncate(size)

    def copied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open(row["path"], "rb") as piece, open(unfinished, "r+b") as whole:
                    piece.seek(row["begin"])
                    whole.seek(place[row["path"]] + row["begin"])
                    for at in range(row["begin"], row["end"], _COPY_BYTES):
                        whole.write(piece.read(min(_COPY_BYTES, row["end"] - at)))
            yield batch.select(["begin", "end"])

    done = file_parts(spark, found, part_bytes).mapInArrow(copied, "begin long, end long").agg(F.sum(F.col("end") - F.col("begin"))).first()[0]
    if (done or 0) != size:
        raise OSError(f"{done} of {size} bytes were written to {unfinished}")
    os.rename(unfinished, os.path.join(folder, "part-00000.csv"))
    delete_folder(spark, pieces)


def register_csv_table(spark: SparkSession, table: str, path: str, schema: StructType) -> DataFrame:
    """Register headerless CSV files as an unmanaged table whose columns bind by position."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.refreshByPath(path)
    spark.catalog.createTable(table, path=path, source="csv", schema=schema, **READ_OPTIONS)
    return spark.table(table)


def register_csv_table_detected(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Register headerless CSV files as a table with a schema inferred from the data.

    Inference costs one extra pass over the files; columns are named _c0, _c1, ...
    Timestamps and dates are only detected in full ISO form, so partial dates
    such as ``1999`` or ``1975-03`` (and placeholders like ``0000``) stay text
    instead of turning into invented instants.
    """
    detected = (
        spark.read.options(**READ_OPTIONS)
        .option("inferSchema", "true")
        .option("preferDate", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
        .schema
    )
    return register_csv_table(spark, table, path, detected)


def read_headerless_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headerless CSV files with a positional schema, failing on malformed records."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def read_large_csv_file(spark: SparkSession, path: str, schema: StructType, part_bytes: int = PART_BYTES) -> DataFrame:
    """As ``read_headerless_csv``, but many tasks read one file."""
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    # The parser drops a byte order mark at the start of a text, so an empty field goes first.
    record = F.concat(F.lit(","), "record")
    row = F.from_csv(record, f"`_first` string, {columns}", READ_OPTIONS).alias("row")
    return csv_records(spark, path, part_bytes).select(row).select(*[F.col("row")[field.name].alias(field.name) for field in schema])


def read_catalog_csv(spark: SparkSession, path: str, columns: list[tuple[str, str]]) -> DataFrame:
    """Read CSV files with a header row, binding values to ``columns`` by header name.

    Columns may come in another order in every file, and a large file is read by
    many tasks.  Every field is read as text and then cast to its column type; a
    value that does not parse fails the job (rather than becoming NULL), and a
    file lacking a column is rejected.
    """
    typed = []
    for i, (name, sql_type) in enumerate(columns):
        v = F.col("fields")[i]
        if sql_type == "string":
            typed.append(v.alias(name))
            continue
        parsed = v.try_cast(sql_type)
        bad = v.isNotNull() & (v != "") & parsed.isNull()
        message = F.concat(F.lit(f"value of {name} is not {sql_type}: "), v, F.lit(", in "), F.col("source"))
        typed.append(F.when(bad, F.raise_error(message)).otherwise(parsed).cast(sql_type).alias(name))
    return csv_fields(spark, path, [name for name, _ in columns]).select(*typed)


def csv_to_parquet(spark: SparkSession, csv_path: str, columns: list[tuple[str, str]], parquet_path: str) -> DataFrame:
    """Convert header CSV files to Parquet with typed columns, rows unchanged; replaces the output."""
    read_catalog_csv(spark, csv_path, columns).write.mode("overwrite").parquet(parquet_path)
    return spark.read.parquet(parquet_path)
