"""Phrases and their counts against a plain search over all texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sonora.llm import collocations as co


def brute_force(rows: list[tuple], least: int = 10, best: int = 2000) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        of = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in (1, 2, 3):
                of.update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, of in counts.items():
        frequent = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        covered = {part for p, a in frequent.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * of[part]}
        n, found = sum(a for p, a in of.items() if len(p) == 1), []
        for p, a in frequent.items():
            score, _, l, r = min((10**6 * a * a // (of[p[:k]] * of[p[k:]]), k, of[p[:k]], of[p[k:]]) for k in range(1, len(p)))
            if p not in covered:
                found.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, i + 1, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(found)[:best])]
    return sorted(result)


def texts(seed: int, n: int) -> list[tuple]:
    """Made-up texts with set phrases, all kinds of breaks and white space, and words that look alike."""
    rng = random.Random(seed)
    words = ["a", "b", "the", "The", "é", "É", "x\x1cy", "zero width", "|", "--", "new", "york", "city", "w" * 60] + [f"w{i}" for i in range(200)]
    phrases = ["new york city", "New York", "a b", "a b a", "a a a a"]
    rows = []
    for _ in range(n):
        parts = [rng.choice(phrases if rng.random() < 0.3 else words) for _ in range(rng.randint(0, 60))]
        text = "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ". ", ", ", "\n", "\r\n", "?!"]) for p in parts)
        rows.append((text, rng.choice(["en", "en", "en", "de", None, "und", "new"])))
    return rows


def test_phrases_against_a_plain_search(spark):
    rows = texts(1, 600) + [(None, "en"), ("", "en"), ("", "xx"), (" \t", None), ("again and " * 9000, "de"), ("far away. " * 4000, "fr")] * 2
    df = spark.createDataFrame([(*r, "p") for r in rows], "text string, lang string, phrase string").repartition(3)
    got = sorted(map(tuple, co.collocations(df).collect()))
    assert got == brute_force(rows)
    few = sorted(map(tuple, co.collocations(df, best=3).collect()))
    assert few == brute_force(rows, best=3)
    assert co.collocations(df.limit(0)).count() == 0


def test_full_buckets_lose_no_phrase(spark, monkeypatch):
    monkeypatch.setattr(co, "BUCKET_BITS", 17)
    monkeypatch.setattr(co, "_BLOCK_BITS", 8)
    rows = texts(2, 300)
    assert sorted(map(tuple, co.collocations(spark.createDataFrame(rows, "text string, lang string")).collect())) == brute_force(rows)


def test_texts_are_read_twice_however_many_phrases(spark, monkeypatch):
    monkeypatch.setattr(co, "PHRASES_PER_TRIE", 10)
    rows = texts(4, 300)
    parts = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    read = spark.sparkContext.accumulator(0)

    def noted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    found = co.collocations(parts.mapInArrow(noted, parts.schema)).collect()
    assert sorted(map(tuple, found)) == brute_force(rows)
    assert read.value == 2 * len(rows)


def test_known_phrases_are_counted(spark):
    rows = texts(5, 200)
    docs = spark.createDataFrame(rows, "text string, lang string")
    mined = {(r.lang, r.phrase): r.a for r in co.collocations(docs).collect()}
    known = spark.createDataFrame([*mined, ("en", "not there")], "lang string, phrase string")
    assert {(r.lang, r.phrase): r.a for r in co.occurrences(docs, known).where("a > 0").collect()} == mined


def test_trie_counts_many_phrases():
    rng = random.Random(3)
    phrases = sorted({" ".join(f"w{int(rng.paretovariate(0.5)) % 5000}" for _ in range(rng.randint(0, 3))) for _ in range(60_000)})
    trie = co.PhraseTrie.of(pa.array(phrases), ["en"] * len(phrases), np.arange(len(phrases)))
    text = [f"w{int(rng.paretovariate(0.5)) % 5000}" for _ in range(50_000)]
    counts = Counter(" ".join(text[i:i + n]) for n in (1, 2, 3) for i in range(len(text) - n + 1))
    counts[""] = len(text)
    assert trie.count(co.Text(pa.array([" ".join(text)]), ["en"])).tolist() == [counts[p] for p in phrases]


def test_tries_hold_a_bounded_number_of_phrases(monkeypatch):
    monkeypatch.setattr(co, "PHRASES_PER_TRIE", 100)
    batches = [pa.RecordBatch.from_pydict({"lang": ["en"] * 40, "phrase": [f"p{i} q{j}" for j in range(40)], "number": range(40 * i, 40 * i + 40)}) for i in range(6)]
    tries = [co.PhraseTrie.stored(row) for batch in co._tries(iter(batches)) for row in batch.to_pylist()]
    assert [len(trie.numbers) for trie in tries] == [80, 80, 80]
    text = co.Text(pa.array(["p0 q1 p3 q39 q1 p5 q0"]), ["en"])
    assert {int(n) for trie in tries for n in trie.numbers[trie.count(text) > 0]} == {1, 159, 200}


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(co, "BATCH_BYTES", 50)
    # Made up: long pieces, no break at all, breaks only.
    given = ["one two, three. " * 30, "x " * 200, ".,;" * 60, None, "a. " + "b " * 90 + "! c"]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(given, pa.string()), "lang": list("abcde")})
    parts = list(co._parts(iter([batch])))
    for text, lang in zip(given, "abcde"):
        mine = [t.as_py() for texts, langs in parts for t, of in zip(texts, langs) if of == lang]
        assert "".join(mine) == re.sub("[.,;!]", "\n", text or "")
        assert all(t.endswith("\n") for t in mine[:-1])
