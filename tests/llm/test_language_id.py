"""Language identification on held-out documents and odd texts."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from sonora.llm import language_id as li
from sonora.sources.tables import load_table


def test_ngram_counts_equal_a_plain_count():
    text = "Añb, the\n\n2x The. é"
    words = [f"\x01{w}\x01" for w in ("añb", "the", "x", "the", "é")]
    expected = Counter(w[i:i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1) if w[i:i + n] != "\x01")
    grams, counts = li.GramCounter()(text)
    spelled = ["".join(chr(g >> s & 0x1FFFFF) for s in (0, 21, 42) if g >> s & 0x1FFFFF) for g in grams.tolist()]
    assert dict(zip(spelled, counts.tolist())) == expected


def test_long_texts_are_counted_in_parts(monkeypatch):
    count = li.GramCounter()
    for text in ("one two, three! " * 40, "unbroken" * 60, "...   " * 50, "a", "", "x  y"):
        monkeypatch.setattr(li, "_COUNTED_BYTES", 1 << 20)
        whole = count(text)
        for size in (1, 2, 3, 7, 100):
            monkeypatch.setattr(li, "_COUNTED_BYTES", size)
            assert all((a == b).all() for a, b in zip(count(text), whole, strict=True))


def test_distance_against_a_plain_computation():
    rng = np.random.default_rng(2)
    profiles = {lang: rng.permutation(60)[:20].tolist() for lang in ("b", "a", "c")}
    for _ in range(50):
        grams, counts = np.sort(rng.permutation(80)[:30]), rng.integers(1, 5, 30)
        own = sorted(range(30), key=lambda i: (-counts[i], grams[i]))[:20]
        distance = {lang: sum(abs(profile.index(grams[i]) - at) if grams[i] in profile else 20 for at, i in enumerate(own)) for lang, profile in profiles.items()}
        best = min(sorted(profiles), key=distance.__getitem__)
        assert li.ProfileDistance(profiles, 20)(grams, counts) == (best, 1 - distance[best] / 400)


def test_held_out_documents_get_their_language(spark, sf01):
    docs = load_table(spark, sf01, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = li.learn_profiles(docs.where(~held_out))
    assert sorted(profiles) == ["de", "en", "es", "fr"]
    found = li.identify_languages(docs.where(held_out), profiles).join(docs, "doc_id").where("lang IS NOT NULL")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    assert found.where("score < 0 OR score > 1").count() == 0


def test_profile_is_the_count_over_all_rows(spark):
    rows = [("ab ab", "x"), ("b", "x"), (None, "x"), ("zz", None), ("c", "y")]
    df = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    count = li.GramCounter()
    assert li.learn_profiles(df) == {lang: li._ranked(*count(text), 400).tolist() for lang, text in [("x", "ab ab b"), ("y", "c")]}


def test_null_empty_letterless_repeated_and_long_texts(spark):
    profiles = li.learn_profiles(spark.createDataFrame([("hello there", "en"), ("bonjour ça va", "fr")], "text string, lang string"))
    rows = [(1, None), (2, ""), (3, "12 !? 3"), (4, "hello"), (4, "hello"), (5, "ça " * 100_000), (6, "𝒳鿿"), (7, "\U00020021\U00020089")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang_pred", F.lit("xx")).withColumn("score", F.lit(9))
    got = sorted(tuple(r)[:2] for r in li.identify_languages(df, profiles).collect())
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (5, "fr"), (6, "en"), (7, "en")]
    assert li.identify_languages(df.limit(0), profiles).count() == 0
    assert {r.lang_pred for r in li.identify_languages(df, {}).collect()} == {"und"}
    assert np.isfinite([r.score for r in li.identify_languages(df, profiles).collect()]).all()
