"""CSV files cut into parts of any size hold the same records as whole ones."""

from __future__ import annotations

import csv
import io
import tracemalloc

import pytest

from sonora.sources import split_csv as sc

# Made-up fields with all that must be quoted, among them some that look like records of their own.
FIELDS = ["plain", "", None, 'say "hi"', "two\nlines", "a,b", " padded ", '"', '"\n"', "é日", "\r\n", '1,"x"\n2,"y"\n' * 20]


def text_of(header: list[str], rows: list[list], end: str = "\n") -> bytes:
    text = io.StringIO(newline="")
    csv.writer(text, lineterminator=end, quoting=csv.QUOTE_NOTNULL).writerows([header, *rows])
    return text.getvalue().encode()


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("closed", [True, False], ids=["line end at the end", "none"])
def test_each_record_begins_in_one_part(end, closed):
    rows = [[f"i{i}", FIELDS[i % len(FIELDS)]] for i in range(60)] + [["last", "x"]]
    text = text_of(["id", "name"], rows, end)
    if not closed:
        text = text.removesuffix(end.encode())
    file = io.BytesIO(text)
    assert sc.first_record(file) == f'"id","name"{end}'.encode()
    for size in (1, 2, 3, 10, 77, 500, len(text)):
        parts = [sc.records_of_part(file, at, min(at + size, len(text)), text[:at].count(b'"') % 2 == 1) for at in range(0, len(text), size)]
        assert b"".join(parts) == text, size


def test_folder_read_in_small_parts(spark, tmp_path):
    rows = [[f"i{i}", FIELDS[i % len(FIELDS)]] for i in range(200)]
    (tmp_path / "a.csv").write_bytes(text_of(["id", "name"], rows[:150]))
    (tmp_path / "b.csv").write_bytes(text_of(["name", "other", "id"], [[name, "z", i] for i, name in rows[150:]]))
    (tmp_path / "empty.csv").write_bytes(b"")
    (tmp_path / "_SUCCESS").write_bytes(b"x")
    for part_bytes in (97, 1 << 20):
        found = sc.csv_fields(spark, str(tmp_path), ["id", "name"], part_bytes)
        assert sorted((r.fields for r in found.collect()), key=lambda f: int(f[0][1:])) == rows
    (tmp_path / "c.csv").write_bytes(b"id\n1\n")
    with pytest.raises(Exception, match="lacks columns"):
        sc.csv_fields(spark, str(tmp_path), ["id", "name"]).collect()
    (tmp_path / "c.csv").write_bytes(b"id,name\n1\n")
    with pytest.raises(Exception, match="1 fields instead of 2"):
        sc.csv_fields(spark, str(tmp_path), ["id", "name"]).collect()


def test_record_ends_takes_little_memory():
    data = b'1,"two\n lines"\n' * (2 << 20)
    tracemalloc.start()
    ends = sc.record_ends(data, False)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(ends) == 2 << 20 and ends[-1] == len(data)
    assert peak < 3 * len(data)
