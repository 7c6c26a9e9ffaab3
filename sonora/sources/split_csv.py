"""Plain CSV files, each read by many tasks.

A line break ends a record only if it lies outside quotes, which a task can't
know from its own part of a file.  So the quotes of all parts are counted
first; whether their sum up to a part is odd says if it begins inside quotes.
Each part then yields the records that begin in it.

A field that holds a quote must itself be quoted, with inner quotes doubled.
An empty unquoted field is NULL, an empty quoted one is the empty text, and no
text is trimmed.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sonora.sources.archives import LONGEST_FIELD

# The functions below run in Python workers; ship them by value, so that
# executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of a file that one task reads.
PART_BYTES = 64 << 20

_READ_BYTES = 1 << 20


def files_of(path: str) -> tuple[FileSystem, list[tuple[str, int]]]:
    """The file system, and path and size of the file or of the folder's files; hidden ones are left out."""
    files, root = FileSystem.from_uri(path)
    info = files.get_file_info(root)
    found = [info] if info.is_file else files.get_file_info(FileSelector(root, recursive=True))
    return files, [(f.path, f.size) for f in found if f.is_file and f.size and not f.base_name.startswith(("_", "."))]


def record_ends(data: bytes, inside: bool) -> np.ndarray:
    """Places after each line break outside quotes, given whether the data begins inside some."""
    ends, quotes = [np.empty(0, np.int64)], int(inside)
    for begin in range(0, len(data), _READ_BYTES):  # the running count takes many times the memory of its letters
        letters = np.frombuffer(data, np.uint8, min(_READ_BYTES, len(data) - begin), begin)
        counted = np.cumsum(letters == ord('"')) + quotes
        ends.append(np.flatnonzero((letters == ord("\n")) & (counted & 1 == 0)) + begin + 1)
        quotes = int(counted[-1]) & 1
    return np.concatenate(ends)


def first_record(file: BinaryIO) -> bytes:
    """A file's header with its line end."""
    file.seek(0)
    data = b""
    while more := file.read(_READ_BYTES):
        data += more
        if len(ends := record_ends(data, False)):
            return data[:ends[0]]
    return data


def records_of_part(file: BinaryIO, begin: int, end: int, inside: bool) -> bytes:
    """The text of all records that begin in a part of a file."""
    file.seek(max(begin - 1, 0))
    before = file.read(1) if begin else b"\n"
    file.seek(begin)
    data = file.read(end - begin)
    ends = record_ends(data, inside)
    if before == b"\n" and not inside:
        start = 0
    elif len(ends) and ends[0] < len(data):
        start = int(ends[0])
    else:
        return b""
    if not len(ends) or ends[-1] < len(data):  # the last record goes on in the next part
        odd = (data.count(b'"') + inside) % 2 == 1
        parts = [data]
        while more := file.read(_READ_BYTES):
            if len(rest := record_ends(more, odd)):
                parts.append(more[:rest[0]])
                break
            parts.append(more)
            odd ^= more.count(b'"') % 2 == 1
        data = b"".join(parts)
    return data[start:]


def file_parts(spark: SparkSession, found: list[tuple[str, int]], part_bytes: int = PART_BYTES) -> DataFrame:
    """(path, begin, end): files, given with their sizes, in parts that one task each should take."""
    listed = spark.createDataFrame(found, "path string, size long").where("size > 0")
    parts = listed.select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(part_bytes).cast("long"))).alias("begin"))
    tasks = max(1, sum(-(-size // part_bytes) for _, size in found))
    return parts.select("path", "begin", F.least("size", F.col("begin") + part_bytes).alias("end")).repartition(tasks)


def _quoted_parts(spark: SparkSession, files: FileSystem, found: list[tuple[str, int]], part_bytes: int) -> DataFrame:
    """(path, begin, end, inside): parts of files, and whether each begins inside quotes."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quotes = []
            for row in batch.to_pylist():
                with files.open_input_file(row["path"]) as file:
                    file.seek(row["begin"])
                    sizes = [min(_READ_BYTES, row["end"] - at) for at in range(row["begin"], row["end"], _READ_BYTES)]
                    quotes.append(sum(file.read(size).count(b'"') for size in sizes))
            yield batch.append_column("quotes", pa.array(quotes, pa.int64()))

    quotes = file_parts(spark, found, part_bytes).mapInArrow(counted, "path string, begin long, end long, quotes long")
    earlier = Window.partitionBy("path").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    inside = quotes.select("path", "begin", "end", (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).alias("inside"))
    return inside.repartition(max(1, sum(-(-size // part_bytes) for _, size in found)))


def csv_records(spark: SparkSession, path: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """(record): the text of every record of files without a header."""
    files, found = files_of(path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with files.open_input_file(row["path"]) as file:
                data = records_of_part(file, row["begin"], row["end"], row["inside"])
            ends = record_ends(data, False).tolist()
            if data and (not ends or ends[-1] < len(data)):
                ends.append(len(data) + 1)  # the last line of a file may lack its line break
            begins = [0, *ends[:-1]]
            for at in range(0, len(ends), 4096):
                yield pa.RecordBatch.from_pydict({"record": [data[a:b - 1].decode() for a, b in zip(begins[at:at + 4096], ends[at:at + 4096])]})

    return _quoted_parts(spark, files, found, part_bytes).mapInArrow(cut, "record string")


def csv_fields(spark: SparkSession, path: str, names: list[str], part_bytes: int = PART_BYTES) -> DataFrame:
    """(source, fields): every record's fields as text in the order of ``names``, found by header, and where it came from.

    A file without one of the names, or a record of another length than its header, fails the job.
    """
    files, found = files_of(path)

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(LONGEST_FIELD)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with files.open_input_file(row["path"]) as file:
                head = first_record(file)
                text = io.BytesIO(records_of_part(file, row["begin"], row["end"], row["inside"]))
            if not row["begin"]:
                text.seek(len(head))
            header = next(csv.reader(io.StringIO(head.decode(), newline="")))
            if absent := set(names) - set(header):
                raise ValueError(f"{row['path']} lacks columns {sorted(absent)}")
            places = [header.index(name) for name in names]
            source, some = f"{row['path']} from byte {row['begin']}", []
            for fields in csv.reader(io.TextIOWrapper(text, "utf-8", newline=""), quoting=csv.QUOTE_NOTNULL):
                if len(fields) != len(header):
                    raise ValueError(f"a record in {source} has {len(fields)} fields instead of {len(header)}")
                some.append([fields[at] for at in places])
                if len(some) == 4096:
                    yield _batch(source, some)
                    some = []
            yield _batch(source, some)

    return _quoted_parts(spark, files, found, part_bytes).mapInArrow(parsed, "source string, fields array<string>")


def _batch(source: str, rows: list[list[str | None]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([source] * len(rows), pa.string()), pa.array(rows, pa.list_(pa.string()))], names=["source", "fields"])
