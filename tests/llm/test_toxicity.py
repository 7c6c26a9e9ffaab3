"""Sentence-level toxicity learned from document labels only."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sonora.llm import toxicity as tx
from sonora.sources.tables import load_table


def test_held_out_documents_are_scored_right(spark, sf01):
    docs, labels = load_table(spark, sf01, "documents"), load_table(spark, sf01, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = tx.learn_sentences(docs, labels.where(~held_out))
    rows = tx.score_documents(docs, model).join(labels.where(held_out), "doc_id").collect()
    right = [(r.score >= 0.5) == (r.toxic == 1) for r in rows]
    assert np.mean(right) >= 0.93
    assert all(0 <= r.score <= 1 for r in rows)


def test_the_offending_sentence_is_located(spark):
    # Made-up documents: only whole documents are labelled, "grubnik" and words on "zarg-" are the offence.
    filler = ["you are a friend today", "we had bread and tea", "such a fine thing", "a letter came late"]
    rows, labels = [], []
    for i in range(120):
        toxic = i % 3 == 0
        said = [filler[(i + k) % 4] for k in range(4)]
        if toxic:
            said[i % 4] = ["you are a grubnik today", f"such a zarg{chr(97 + i % 26)}{chr(97 + i // 26)}o thing"][i % 2]
        rows.append((i, ". ".join(said) + "."))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = tx.learn_sentences(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    new = [(1, "Bread and tea. What a Grubnik! The river."), (2, "Zargooo is here\nwe had tea"), (3, "the river. bread"), (4, None), (5, ""), (5, "..!")]
    df = spark.createDataFrame(new, "doc_id long, text string").withColumn("score", F.lit("x"))
    got = sorted(tx.score_documents(df, model).collect(), key=lambda r: r.doc_id)
    said = {1: " What a Grubnik", 2: "Zargooo is here"}
    for r in got:
        spans = [dict((i, t) for i, t in new[:4])[r.doc_id][s.start:s.end] for s in r.offending]
        assert spans == ([said[r.doc_id]] if r.doc_id in said else [])
        assert (r.score >= 0.5) == (r.doc_id in said)
    assert [r.score for r in got[3:]] == [0, 0, 0]


def test_one_class_only_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int")
    model = tx.learn_sentences(docs, labels)
    assert [r.score for r in tx.score_documents(docs, model).collect()] == [0.0]
    assert tx.score_documents(docs.limit(0), model).count() == 0
