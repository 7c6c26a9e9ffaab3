"""Removed passages against a brute-force search over all windows."""

from __future__ import annotations

import random

from sonora.llm import substring_dedup as sd


def brute_force(texts: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    seen, result = set(), {}
    for doc in sorted(texts):
        words = (texts[doc] or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - sd.WINDOW + 1):
            window = tuple(words[i:i + sd.WINDOW])
            if window in seen:
                gone[i:i + sd.WINDOW] = [True] * sd.WINDOW
            seen.add(window)
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        result[doc] = (len(words), sum(gone), kept)
    return result


def test_every_difference_lies_in_the_cover():
    assert {(a - b) % sd.PERIOD for a in sd.COVER for b in sd.COVER} == set(range(sd.PERIOD))


def test_documents_against_brute_force(spark):
    rng = random.Random(4)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passages = [fresh(n) for n in (19, 20, 21, 33, 60)]
    # Made-up odd texts: null, empty, a text that repeats itself, one word many times, characters that aren't white space.
    texts = {0: None, 1: "", 2: " \n\t ", 3: "again " * 5000, 4: " ".join(passages[4] * 3), 5: "a\x1cb\x85c\xa0d " * 30}
    for doc in range(6, 90):
        words = fresh(rng.randint(0, 80))
        for _ in range(rng.randint(0, 3)):
            words += rng.choice(passages) + fresh(rng.randint(0, 9))
        texts[doc] = rng.choice([" ", "\n", " \t"]).join(words)
    texts[90], texts[91] = texts[40], texts[40]
    rows = [(doc, text, "x") for doc, text in texts.items()]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(6)
    got = {r.doc_id: (r.n_words, r.n_removed, " ".join(w.decode() for w in (r.text or "").encode().split())) for r in sd.remove_repeats(df).collect()}
    assert got == brute_force(texts)
    assert sd.remove_repeats(df.limit(0)).count() == 0


def test_what_is_left_keeps_its_lines(spark):
    shared = " ".join(f"s{i}" for i in range(25))
    df = spark.createDataFrame([(1, shared), (2, f"one\ntwo {shared}\nthree\n\nfour"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in sd.remove_repeats(df).collect()}
    assert got == {1: shared, 2: "one\ntwo three\n\nfour", 3: None}


def test_rows_that_share_a_doc_id(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    shared, twice = words("s", 25), words("t", 30)
    rows = [
        (1, twice, "a"), (1, twice, "b"),  # one document on two rows
        (2, f"{shared} {words('u', 40)}", "c"), (2, f"{shared} end", "d"), (2, f"{words('v', 3)} {shared}", "e"),
        (3, f"{twice} rest", "f"), (3, f"{twice} rest", "g"), (4, None, "h"), (4, None, "i"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for parts in (1, 5):
        got = {r.carried.source: (r.doc_id, r.n_removed, r.text) for r in sd.remove_repeats(df.repartition(parts), ["source"]).collect()}
        assert got == {
            "a": (1, 0, twice), "b": (1, 0, twice), "c": (2, 0, rows[2][1]), "d": (2, 0, rows[3][1]), "e": (2, 25, "v0 v1 v2 "),
            "f": (3, 30, "rest"), "g": (3, 30, "rest"), "h": (4, 0, None), "i": (4, 0, None),
        }
