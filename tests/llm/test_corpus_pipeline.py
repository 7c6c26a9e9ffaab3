"""Each stage's decisions on a small made-up corpus, and the whole run."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def corpus(spark):
    rng = random.Random(9)
    fresh = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    shared = fresh(60)
    article = [fresh(40) for _ in range(6)]
    texts = {
        1: None, 2: "123 !", 3: "", 4: fresh(50),
        5: "\n".join(article), 6: fresh(30) + "\n" + article[2] + "\n" + fresh(30), 7: article[0],
        8: f"{fresh(50)} {shared} {fresh(50)}", 9: f"{fresh(50)} {shared} {fresh(50)}",
    }
    rows = [(i, t, None if i % 4 == 0 else "en", None, len(t) if t else None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def test_stages_take_effect_one_after_the_other(spark, corpus, tmp_path):
    before = {r.doc_id: r for r in corpus.collect()}
    docs, seen = corpus, []
    for k, (_, stage) in enumerate(cp.STAGES[:-1]):
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        assert docs.columns == corpus.columns
        seen.append({r.doc_id: r for r in docs.collect()})
    known, lines, distinct, passages = seen
    assert known == {i: r for i, r in before.items() if i >= 4}
    assert sorted(lines) == [4, 5, 6, 8, 9]  # 7 repeats a line of 5 and has no other
    assert lines[6].text == "\n".join(before[6].text.split("\n")[::2]) and lines[6].n_chars == len(lines[6].text)
    assert sorted(distinct) == [4, 5, 6, 8, 9]
    assert passages[8] == distinct[8] and len(passages[9].text.split()) == 100
    rows = cp.packed(spark, docs, "").collect()
    assert sum(len(np.frombuffer(r.token_ids, "<u4")) for r in rows) == sum({r.doc_id: r.doc_tokens for r in rows}.values())


def test_one_of_repeated_rows_stays(spark, corpus):
    twice = corpus.where("doc_id IN (4, 5)").unionByName(corpus.where("doc_id = 5"))
    assert sorted(r.doc_id for r in cp.one_of_near_duplicates(spark, twice, "").collect()) == [4, 5]


def test_documents_without_languages_stay(spark, corpus):
    kept = cp.in_a_known_language(spark, corpus.withColumn("lang", F.lit(None).cast("string")), "")
    assert sorted(r.doc_id for r in kept.collect()) == [4, 5, 6, 7, 8, 9]


def test_whole_run_and_an_empty_table(spark, sf001, corpus):
    assert cp.run(spark, sf001).count() > 0
    empty = corpus.limit(0)
    for _, stage in cp.STAGES:
        assert stage(spark, empty, "").count() == 0
