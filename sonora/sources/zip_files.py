"""CSV members of zip archives of any size, as a Spark data source.

``spark.read.format("zipped_csv")`` lists the archives in a file or folder and
gives every member a task of its own, which seeks to it and unpacks it as a
stream.  That task only cuts the text into blocks of whole records: a line end
lies between records exactly if the quotes before it are even in number.
Parsing, the greater part of the work, is then spread over all tasks.  Nothing
holds a whole archive or member, so both may be of any size.

CSV dialect: as for the monthly extracts, see ``sonora.sources.archives``.  A
field that holds a quote must itself be quoted.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from fnmatch import fnmatch
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from sonora.sources.archives import LONGEST_FIELD, MEMBER_COLUMNS, RECORD_SCHEMA, typed_records
from sonora.sources.split_csv import record_ends

#: Bytes of text in one block, unless a single record is longer.
BLOCK_BYTES = 8 << 20


def record_blocks(stream: BinaryIO, size: int = BLOCK_BYTES) -> Iterator[tuple[int, bytes]]:
    """(records before it, text) of each block of whole CSV records; a header counts as a record."""
    held, before, inside = [], 0, False
    while chunk := stream.read(size):
        ends = record_ends(chunk, inside)
        inside ^= chunk.count(b'"') % 2 == 1
        if len(ends):
            cut = int(ends[-1])
            yield before, b"".join([*held, chunk[:cut]])
            before, held = before + len(ends), []
            chunk = chunk[cut:]
        held.append(chunk)
    if any(held):
        yield before, b"".join(held)


@dataclass
class Member(InputPartition):
    """One member of one archive, and the file system that holds it."""

    files: FileSystem
    archive: str
    name: str


class ZippedCsv(DataSource):
    """Options: path of an archive or a folder of them; member, a file name pattern; blockbytes."""

    @classmethod
    def name(cls) -> str:
        return "zipped_csv"

    def schema(self) -> str:
        return "path string, member string, before bigint, header string, text string"

    def reader(self, schema: StructType) -> ZippedCsvReader:
        return ZippedCsvReader(self.options["path"], self.options.get("member", "*.csv"), int(self.options.get("blockbytes", BLOCK_BYTES)))


class ZippedCsvReader(DataSourceReader):
    def __init__(self, path: str, member: str, block_bytes: int):
        self._path, self._member, self._block_bytes = path, member, block_bytes

    def partitions(self) -> list[Member]:
        files, path = FileSystem.from_uri(self._path)
        info = files.get_file_info(path)
        if info.type == FileType.NotFound:
            raise FileNotFoundError(self._path)
        found = [info] if info.is_file else files.get_file_info(FileSelector(path, recursive=True))
        members = []
        for file in sorted(f.path for f in found if f.is_file and (info.is_file or f.path.endswith(".zip"))):
            with files.open_input_file(file) as packed, zipfile.ZipFile(packed) as archive:
                members += [Member(files, file, name) for name in archive.namelist() if fnmatch(name, self._member)]
        return members

    def read(self, partition: Member) -> Iterator[pa.RecordBatch]:
        """One batch a block: Spark would gather thousands of single rows, each a block, before it takes them."""
        with partition.files.open_input_file(partition.archive) as packed, zipfile.ZipFile(packed) as archive, archive.open(partition.name) as stream:
            header = None
            for before, text in record_blocks(stream, self._block_bytes):
                if header is None:
                    header, text = _header_and_rest(text)
                    before = 1
                block = {"path": partition.archive, "member": partition.name, "before": before - 1, "header": header, "text": text.decode()}
                yield pa.RecordBatch.from_pylist([block])


def _header_and_rest(text: bytes) -> tuple[str, bytes]:
    """A block's first record, and the others."""
    quotes = end = 0
    while (line := text.find(b"\n", end)) >= 0:
        quotes += text.count(b'"', end, line)
        end = line + 1
        if quotes % 2 == 0:
            return text[:end].decode(), text[end:]
    return text.decode(), b""


def _records(block: dict, columns: list[str]) -> dict[str, list]:
    """A block's records with their fields in the order of ``columns``, whatever the header's order."""
    header = next(csv.reader(io.StringIO(block["header"], newline="")), [])
    place = {name: at for at, name in enumerate(header)}
    places = [place.get(c) for c in columns]
    rows = list(csv.reader(io.StringIO(block["text"], newline=""), quoting=csv.QUOTE_NOTNULL))
    same = lambda value: [value] * len(rows)
    return {
        "path": same(block["path"]),
        "extract_month": same(None),
        "member": same(block["member"]),
        "record": list(range(block["before"] + 1, block["before"] + 1 + len(rows))),
        "n_fields": [len(row) for row in rows],
        "n_header": same(len(header)),
        "missing_columns": same(places.count(None)),
        "fields": [[row[at] if at is not None and at < len(row) else None for at in places] for row in rows],
        "raw": same(None),
    }


def zipped_records(spark: SparkSession, path: str, member: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Typed rows of a known member (tracks.csv or artists.csv) of all archives at ``path``; an unloadable record fails the job."""
    spark.dataSource.register(ZippedCsv)
    columns = MEMBER_COLUMNS[member]
    kinds = [pa.string(), pa.date32(), pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.string()), pa.string()]

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(LONGEST_FIELD)
        for batch in batches:
            for i in range(batch.num_rows):
                found = _records(batch.slice(i, 1).to_pylist()[0], [name for name, _ in columns])
                yield pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(found.values(), kinds)], names=list(found))

    blocks = spark.read.format("zipped_csv").option("member", member).option("blockbytes", block_bytes).load(path)
    # Each block is a group, so that a Python worker gets one at a time.
    records = blocks.groupBy("path", "member", "before").applyInArrow(parsed, RECORD_SCHEMA)
    return typed_records(records, member).select(*[name for name, _ in columns])
