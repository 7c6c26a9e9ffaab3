"""SimHash fingerprints and components against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from sonora.llm import simhash_dedup as sd


def plain_fingerprint(text: str) -> int:
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(bits: dict[int, int]) -> dict[int, int]:
    found = {}
    for doc in sorted(bits):
        if doc in found:
            continue
        found[doc], todo = doc, [doc]
        while todo:
            a = todo.pop()
            for b in bits:
                if b not in found and (bits[a] ^ bits[b]).bit_count() <= 3:
                    found[b] = doc
                    todo.append(b)
    return found


def test_fingerprints():
    for text in ["", " \n", "One", "one TWO", "ÉA b\tc\x0bd\x85e  f", "a b c d " * 50, "\x1ca b c"]:
        assert sd.fingerprint(text) == plain_fingerprint(text)


def test_links_between_all_near_fingerprints(monkeypatch):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(30)]
    bits = list({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(25)})
    links = sd.joining_links(np.zeros(len(bits), int), np.array(bits, np.uint64))
    parts = {i: i for i in range(len(bits))}
    for a, b in links:
        assert (bits[a] ^ bits[b]).bit_count() <= 3
        old, new = max(parts[a], parts[b]), min(parts[a], parts[b])
        parts = {i: new if p == old else p for i, p in parts.items()}
    assert parts == components(dict(enumerate(bits)))
    assert len(links) == len(bits) - len(set(parts.values()))


def test_documents_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(sd, "CELL_PART", 8)  # so that common cells are cut into parts
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = [(0, None, "a"), (1, "", "b"), (2, " \t ", "c"), (3, "tiny", "d"), (3, "tiny", "d"), (4, "long " * 50_000, None)]
    doc = 10
    for _ in range(12):
        base = rng.choices(vocabulary, k=400)
        for _ in range(12):
            words = base[:]
            for _ in range(rng.randint(0, 6)):
                words[rng.randrange(400)] = rng.choice(vocabulary)
            rows.append((doc, " ".join(words), "x"))
            doc += 1
    df = spark.createDataFrame(rows, "doc_id long, text string, bits string").repartition(5)
    got = sd.near_duplicates(df).collect()
    bits = {r[0]: plain_fingerprint(r[1] or "") for r in rows}
    assert len(got) == len(rows)
    assert {r.doc_id: r.fingerprint for r in got} == {d: f"{b:016x}" for d, b in bits.items()}
    expected = components(bits)
    assert {r.doc_id: r.component_id for r in got} == expected
    assert len(set(expected.values())) < len(bits)
    assert sd.near_duplicates(df.limit(0)).count() == 0
