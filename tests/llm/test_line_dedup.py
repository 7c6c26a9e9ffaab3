"""Removed lines against a brute-force comparison of all lines."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from sonora.llm import line_dedup as ld


def shingles(line: str) -> frozenset:
    words = line.encode().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_force(texts: dict[int, str | None]) -> dict[int, tuple[int, str | None]]:
    earlier, result = [], {}
    for doc in sorted(texts):
        if texts[doc] is None:
            result[doc] = (0, None)
            continue
        kept, lines = [], texts[doc].split("\n")
        for line in lines:
            own = shingles(line)
            if not own or not any(5 * len(own & other) >= 4 * len(own | other) for other in earlier):
                kept.append(line)
            if own:
                earlier.append(own)
        result[doc] = (len(lines) - len(kept), "\n".join(kept))
    return result


def test_documents_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ld, "TOKEN_PART", 4)  # so that common tokens are cut into parts
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)]
    line = lambda n: " ".join(rng.choices(vocabulary, k=n))
    known = [line(rng.randint(1, 60)) for _ in range(12)]
    # Made-up odd texts: null, empty, blank lines, a line that repeats itself, white space that differs.
    texts = {0: None, 1: "", 2: "\n \n\n", 3: "a b c\na  b\tc\nA b c", 4: "again " * 3000, 5: "again " * 2999 + "\nagain"}
    for doc in range(6, 80):
        lines = []
        for _ in range(rng.randint(1, 6)):
            words = rng.choice([*known, line(rng.randint(0, 30))]).split()
            for _ in range(rng.randint(0, 2)):
                if words:
                    words[rng.randrange(len(words))] = rng.choice(vocabulary)
            lines.append(" ".join(words))
        texts[doc] = "\n".join(lines)
    rows = [(doc, text, 1) for doc, text in texts.items()]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string, line int").repartition(5)
    expected = brute_force(texts)
    assert {r.doc_id: (r.n_removed, r.text) for r in ld.remove_similar_lines(df).collect()} == expected
    assert sum(n for n, _ in expected.values()) > 50
    assert ld.remove_similar_lines(df.limit(0)).count() == 0


def test_rows_that_share_a_doc_id(spark):
    rows = [(1, "a b c\nd e f", "a"), (1, "a b c\nd e f", "b"), (2, "g h\ni j", "c"), (2, "k l\ng h", "d"), (3, "d e f\nm", "e"), (3, "d e f\nm", "f")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    got = {r.carried.source: (r.doc_id, r.n_removed, r.text) for r in ld.remove_similar_lines(df, ["source"]).collect()}
    both = {k: got.pop(k) for k in "cd"}  # only one of these texts keeps the line that they share
    assert got == {"a": (1, 0, rows[0][1]), "b": (1, 0, rows[0][1]), "e": (3, 1, "m"), "f": (3, 1, "m")}
    assert both in ({"c": (2, 0, "g h\ni j"), "d": (2, 1, "k l")}, {"c": (2, 1, "i j"), "d": (2, 0, "k l\ng h")})


def test_prefix_is_long_enough_for_any_similar_line():
    for size in range(1, 60):
        # A set that lacks all tokens of the prefix shares too few.
        prefix = int(ld.prefix_length(size))
        assert size - prefix < ld.SIMILARITY * size <= size - prefix + 1 + 1e-9


def test_sketches_leave_out_unrelated_lines_only():
    rng = np.random.default_rng(4)
    sets = []
    for size in [1, 2, 5, 9, 30, 60, 100, 900] * 6:
        own = rng.choice(1 << 31, size, replace=False).astype(np.int32) * rng.choice([-1, 1], size).astype(np.int32)
        changed = own[rng.integers(0, size // 5 + 1):]  # similar, or just not
        sets += [own, np.append(changed, np.int32(7)), changed]
    rows = pa.record_batch({"tokens": pa.array([s.tolist() for s in sets], pa.list_(pa.int32()))})
    (sketched,) = ld._sketches(iter([rows]))
    size = sketched["size"].to_numpy().astype(np.int64)
    sketch = np.frombuffer(b"".join(sketched["sketch"].to_pylist()), np.uint64).reshape(len(sets), -1)
    both = [frozenset(s.tolist()) for s in sets]
    kept = total = 0
    for a in range(len(sets)):
        for b in range(a):
            pair = [b, a]
            found = ld.may_be_similar(size[pair], sketch[pair], np.array([False, True]), np.array([2, 2])).tolist()
            assert found[0] == found[1]
            assert found[0] or 5 * len(both[a] & both[b]) < 4 * len(both[a] | both[b])
            assert not ld.may_be_similar(size[pair], sketch[pair], np.array([True, False]), np.array([2, 2])).any()
            kept, total = kept + found[0], total + 1
    assert kept < total / 10
