"""Archives of CSV members: blocks of whole records, one task a member, values as they were written."""

from __future__ import annotations

import csv
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from sonora.schemas import ARTIST_COLUMNS
from sonora.sources import zip_files as zf

NAMES = [name for name, _ in ARTIST_COLUMNS]

# Made-up names with everything that CSV must quote, and very long ones.
ODD = ["plain", "", None, 'say "hi"', "two\nlines", "a,b", ' padded ', '"', "é日", "\r\n", "x" * 300, '",\n"' * 50]


def text_of(rows: list[dict], names: list[str], end: str = "\n") -> bytes:
    text = io.StringIO(newline="")
    writer = csv.DictWriter(text, names, lineterminator=end, quoting=csv.QUOTE_NOTNULL)
    writer.writeheader()
    writer.writerows(rows)
    return text.getvalue().encode()


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_blocks_hold_whole_records(end):
    rows = [{"id": f"i{i}", "name": ODD[i % len(ODD)]} for i in range(200)]
    text = text_of(rows, ["id", "name"], end)
    for size in (1, 7, 64, 1000, len(text) + 1):
        blocks = list(zf.record_blocks(io.BytesIO(text), size))
        assert b"".join(b for _, b in blocks) == text
        parsed = [list(csv.reader(io.StringIO(b.decode(), newline=""), quoting=csv.QUOTE_NOTNULL)) for _, b in blocks]
        assert [before for before, _ in blocks] == [sum(map(len, parsed[:i])) for i in range(len(parsed))]
        assert sum(parsed, [])[1:] == [[r["id"], r["name"]] for r in rows]


@pytest.fixture()
def folder(tmp_path):
    """Two archives of artists, one with its columns in reverse order, beside members and files of other kinds."""
    for number in (1, 2):
        rows = [{"id": f"{number}-{i}", "name": name, "followers": i * 1.5, "genres": "[]", "popularity": i} for i, name in enumerate(ODD * 20)]
        with zipfile.ZipFile(tmp_path / f"part {number}.zip", "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr("readme.txt", "not a table")
            archive.writestr("artists.csv", text_of(rows, NAMES[::-1] if number == 2 else NAMES))
            archive.writestr("tracks.csv", b"")
    (tmp_path / "notes.txt").write_text("not an archive")
    return tmp_path


def test_folder_of_archives(spark, folder):
    expected = sorted((f"{number}-{i}", i * 1.5, "[]", name, i) for number in (1, 2) for i, name in enumerate(ODD * 20))
    for path in (str(folder), folder.as_uri()):
        assert sorted(map(tuple, zf.zipped_records(spark, path, "artists.csv", block_bytes=500).collect())) == expected
    one = zf.zipped_records(spark, str(folder / "part 1.zip"), "artists.csv")
    assert sorted(map(tuple, one.collect())) == [r for r in expected if r[0].startswith("1-")]
    assert zf.zipped_records(spark, str(folder), "tracks.csv").count() == 0


def test_members_are_unpacked_by_tasks_of_their_own(spark, folder):
    spark.dataSource.register(zf.ZippedCsv)
    blocks = spark.read.format("zipped_csv").load(str(folder)).withColumn("task", F.spark_partition_id())
    assert blocks.select("path", "member", "task").distinct().groupBy("task").count().where("count > 1").isEmpty()
    assert blocks.rdd.getNumPartitions() == 4


def test_bad_records_and_missing_archives_fail(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "bad.zip", "w") as archive:
        archive.writestr("artists.csv", ",".join(NAMES) + "\na,1,[],n,5\nb,many,[],n,5\n")
    with pytest.raises(Exception, match="unloadable artists.csv record 2"):
        zf.zipped_records(spark, str(tmp_path), "artists.csv").collect()
    with pytest.raises(Exception, match="nowhere"):
        zf.zipped_records(spark, str(tmp_path / "nowhere.zip"), "artists.csv").collect()


def test_blocks_are_handed_over_one_by_one(folder):
    reader = zf.ZippedCsvReader(str(folder), "artists.csv", 500)
    blocks = [block for member in reader.partitions() for block in reader.read(member)]
    assert len(blocks) > 10 and {block.num_rows for block in blocks} == {1}
