"""Zipped monthly catalog extracts: listing members and reading their CSV records.

Each archive row (path, extract_month, content) is expanded inside one task
by ``mapInArrow``: the task opens the zip from the row's bytes, streams the
requested CSV member through Python's C-implemented ``csv`` reader and emits
Arrow batches of raw text records.  Python only unzips and tokenizes; typing,
validation and everything downstream are Spark expressions.  Archives are
independent and dealt out before they are opened, about one to a task, however
few files the listing has; a task holds one open archive at a time.  A single
archive is bounded by Spark's 2 GiB binary value limit.

CSV dialect: UTF-8, header row, comma separated, fields in double quotes may
hold commas, newlines and doubled quotes.  An empty unquoted field is NULL, a
quoted empty field is the empty string, and no text is trimmed.  Values bind
to columns by header name, so members whose columns come in another order
load the same.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonora.schemas import ARTIST_COLUMNS, TRACK_COLUMNS

# The functions below run in Python workers; shipping them by value means the
# workers need no copy of this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_SCHEMA = (
    "path string, extract_month date, member string, record bigint, "
    "n_fields int, n_header int, missing_columns int, fields array<string>, raw string"
)

MEMBER_SCHEMA = "path string, member string, bytes bigint, records bigint"

_BATCH_ROWS = 4096

MEMBER_COLUMNS = {"tracks.csv": TRACK_COLUMNS, "artists.csv": ARTIST_COLUMNS}


class _CapturingLines:
    """Line iterator that remembers the lines consumed since the last reset."""

    def __init__(self, lines: Iterator[str], capture: bool):
        self._lines = lines
        self._capture = capture
        self.taken: list[str] = []

    def __iter__(self):
        return self

    def __next__(self) -> str:
        line = next(self._lines)
        if self._capture:
            self.taken.append(line)
        return line

    def take(self) -> str | None:
        if not self._capture:
            return None
        text = "".join(self.taken)
        self.taken = []
        return text[:-1] if text.endswith("\n") else text


#: Longest field that the CSV reader accepts: any that fits into an archive.
LONGEST_FIELD = 2**31 - 1


def spread(archives: DataFrame) -> DataFrame:
    """Deal archives out one by one, so that their parsing spreads over tasks.

    A stream can't be counted; its batches are dealt over all cores.
    """
    if archives.isStreaming:
        return archives.repartition(archives.sparkSession.sparkContext.defaultParallelism)
    return archives.repartition(max(1, archives.count()))


def _archive_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One archive row at a time, so that only its content becomes a Python object."""
    csv.field_size_limit(LONGEST_FIELD)
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _open_csv(content: bytes, member: str, capture: bool):
    archive = zipfile.ZipFile(io.BytesIO(content))
    names = [i.filename for i in archive.infolist() if i.filename == member]
    if not names:
        return None
    text = io.TextIOWrapper(archive.open(names[0]), encoding="utf-8", newline="")
    lines = _CapturingLines(iter(text), capture)
    return lines, csv.reader(lines, quoting=csv.QUOTE_NOTNULL)


def _records_of_member(member: str, columns: list[str], capture: bool):
    """A mapInArrow function emitting one row per CSV data record of ``member``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: dict[str, list] = {k: [] for k in (
            "path", "extract_month", "member", "record", "n_fields", "n_header",
            "missing_columns", "fields", "raw",
        )}

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_pydict(
                out,
                schema=pa.schema([
                    ("path", pa.string()), ("extract_month", pa.date32()), ("member", pa.string()),
                    ("record", pa.int64()), ("n_fields", pa.int32()), ("n_header", pa.int32()),
                    ("missing_columns", pa.int32()), ("fields", pa.list_(pa.string())), ("raw", pa.string()),
                ]),
            )
            for v in out.values():
                v.clear()
            return batch

        for archive in _archive_rows(batches):
            opened = _open_csv(archive["content"], member, capture)
            if opened is None:
                continue
            lines, reader = opened
            header = next(reader, None)
            lines.take()
            if header is None:
                continue
            position = {name: i for i, name in enumerate(header) if name is not None}
            index = [position.get(c) for c in columns]
            missing = sum(1 for i in index if i is None)
            for n, row in enumerate(reader, start=1):
                out["path"].append(archive["path"])
                out["extract_month"].append(archive["extract_month"])
                out["member"].append(member)
                out["record"].append(n)
                out["n_fields"].append(len(row))
                out["n_header"].append(len(header))
                out["missing_columns"].append(missing)
                out["fields"].append([row[i] if i is not None and i < len(row) else None for i in index])
                out["raw"].append(lines.take())
                if len(out["path"]) >= _BATCH_ROWS:
                    yield flush()
        if out["path"]:
            yield flush()

    return run


def csv_records(archives: DataFrame, member: str, capture_raw: bool = False) -> DataFrame:
    """Raw CSV records of ``member`` in every archive, fields in the member's schema order.

    ``archives`` needs columns path, extract_month and content.  ``raw`` holds
    the record's original text when ``capture_raw`` is set, else NULL.
    """
    columns = [c for c, _ in MEMBER_COLUMNS[member]]
    source = archives.select("path", "extract_month", "content")
    return spread(source).mapInArrow(_records_of_member(member, columns, capture_raw), RECORD_SCHEMA)


def _numeric_ok(value: Column, sql_type: str) -> Column:
    return value.isNull() | (value == "") | value.try_cast(sql_type).isNotNull()


def record_problem(records: DataFrame, member: str) -> Column:
    """NULL for a loadable record, else ``field_count`` or ``bad_value``."""
    checks = [
        _numeric_ok(F.col("fields")[i], t)
        for i, (_, t) in enumerate(MEMBER_COLUMNS[member])
        if t != "string"
    ]
    values_ok = checks[0]
    for c in checks[1:]:
        values_ok = values_ok & c
    count_ok = (F.col("n_fields") == F.col("n_header")) & (F.col("missing_columns") == 0)
    return F.when(~count_ok, F.lit("field_count")).when(~values_ok, F.lit("bad_value"))


def typed_records(records: DataFrame, member: str, strict: bool = True) -> DataFrame:
    """Typed rows: the member's columns, then extract_month and path.

    With ``strict`` a record that cannot be loaded fails the job with the
    archive path and record number; otherwise such records must be removed
    beforehand (see ``record_problem``).
    """
    typed = []
    for i, (name, sql_type) in enumerate(MEMBER_COLUMNS[member]):
        v = F.col("fields")[i]
        if sql_type == "string":
            typed.append(v.alias(name))
        else:
            typed.append(F.when(v != "", v.try_cast(sql_type)).alias(name))
    checked = records
    if strict:
        problem = record_problem(records, member)
        message = F.concat(
            F.lit(f"unloadable {member} record "), F.col("record").cast("string"),
            F.lit(" in "), F.col("path"), F.lit(": "), problem,
        )
        checked = records.withColumn(
            "fields", F.when(problem.isNull(), F.col("fields")).otherwise(F.raise_error(message))
        )
    return checked.select(*typed, "extract_month", "path")


def _members_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("path", pa.string()), ("member", pa.string()), ("bytes", pa.int64()), ("records", pa.int64()),
    ])
    for row in _archive_rows(batches):
        out: dict[str, list] = {"path": [], "member": [], "bytes": [], "records": []}
        archive = zipfile.ZipFile(io.BytesIO(row["content"]))
        for info in archive.infolist():
            records = None
            if info.filename.endswith(".csv"):
                with io.TextIOWrapper(archive.open(info), encoding="utf-8", newline="") as text:
                    reader = csv.reader(text)
                    records = max(sum(1 for _ in reader) - 1, 0)
            out["path"].append(row["path"])
            out["member"].append(info.filename)
            out["bytes"].append(info.file_size)
            out["records"].append(records)
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def archive_members(archives: DataFrame) -> DataFrame:
    """Every member of every archive: path, member, uncompressed bytes, CSV record count."""
    return spread(archives.select("path", "content")).mapInArrow(_members_of, MEMBER_SCHEMA)


def month_from_path(path: Column) -> Column:
    """Extract month from a landing path holding a ``YYYY-MM`` folder, for raw file listings."""
    ym = F.regexp_extract(path, r"(\d{4}-\d{2})", 1)
    return F.to_date(F.concat(ym, F.lit("-01")))
