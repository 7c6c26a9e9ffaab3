"""Toxicity by multiple-instance learning: document labels teach sentence scores.

A document is toxic if any of its sentences is.  Each sentence gets a
probability from a logistic model over its words and their letter n-grams, and
noisy-or combines them: 1 - product(1 - p).  Only documents carry labels, so the
gradient of the document's score decides which sentences to blame; the same
sentence scores then locate the offending ones.

The classifier is fitted on a bounded sample: at most ``rows_per_class``
labelled documents of either class, those whose hashed ids are smallest.
Scoring reads every whole text.

Defined results: null, empty and wordless texts have score 0 and no offending
sentence; rows with a null label aren't learned from; without documents of both
classes every score is 0; repeated rows give repeated rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonora.llm.common import stored, text_slices

#: Labelled documents of either class that the classifier is fitted on, at most.
ROWS_PER_CLASS = 6000

#: Features of the model: those that speak most for toxic documents.
FEATURES = 1000

#: Sentences from this probability on are reported as offending.
OFFENDING = 0.5

_REMEMBERED_WORDS = 300_000
_GRAM = 5

_sentences = re.compile(r"[^.!?\n]+").finditer
_words = re.compile(r"[^\W\d_]+").findall


def word_features(word: str) -> set[str]:
    """The word itself and its letter n-grams, with marks for where it begins and ends."""
    marked = f"<{word}>"
    return {marked, *(marked[i:i + _GRAM] for i in range(len(marked) - _GRAM + 1))}


@dataclass(frozen=True)
class SentenceModel:
    """Log-odds of a sentence: ``bias`` plus the weights of its words' features."""

    bias: float
    weights: dict[str, float]


class SentenceScorer(dict):
    """Maps a word to its summed feature weights; remembers a bounded number of words."""

    def __init__(self, model: SentenceModel):
        super().__init__()
        self._model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        weight = self[word] = sum(map(self._model.weights.get, word_features(word) & self._model.weights.keys()))
        return weight

    def score(self, text: str) -> tuple[float, list[dict]]:
        """The document's noisy-or score and its offending sentences."""
        spans, odds = [], []
        for sentence in _sentences(text):
            if words := _words(sentence[0].lower()):
                spans.append(sentence.span())
                odds.append(sum(map(self.__getitem__, words)))
        if not odds or not self._model.weights:
            return 0.0, []
        z = np.array(odds) + self._model.bias
        innocent = -np.logaddexp(0, z)  # log(1 - p) of each sentence
        p = -np.expm1(innocent)
        blamed = [{"start": spans[i][0], "end": spans[i][1], "score": float(p[i])} for i in np.flatnonzero(p >= OFFENDING)]
        return float(-np.expm1(innocent.sum())), blamed


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of either class each feature occurs, summed over a partition."""
    seen = (Counter(), Counter())
    for batch in text_slices(batches):
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            found: set[str] = set()
            for word in set(_words((text or "").lower())):
                found |= word_features(word)
            seen[toxic].update(found)
    for toxic, counts in enumerate(seen):
        yield pa.RecordBatch.from_pydict({
            "feature": pa.array(counts.keys(), pa.string()),
            "toxic": pa.array([toxic] * len(counts), pa.int32()),
            "n": pa.array(counts.values(), pa.int64()),
        })


def _encode_sentences(known: dict[str, int]):
    """Per document, which known features each sentence has; sentences without any are only counted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sentences, plain = [], []
            for text in batch.column("text").to_pylist():
                rows = []
                for sentence in _sentences((text or "").lower()):
                    if words := _words(sentence[0]):
                        rows.append([known[f] for w in words for f in word_features(w) & known.keys()])
                sentences.append([r for r in rows if r])
                plain.append(sum(not r for r in rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(sentences, pa.list_(pa.list_(pa.int32()))), pa.array(plain, pa.int64())],
                names=["toxic", "sentences", "plain"],
            )

    return run


def fit_noisy_or(
    toxic: np.ndarray, sentences: list[list[list[int]]], plain: np.ndarray, features: int, share: float = 0.3, rounds: int = 300, rate: float = 0.1, decay: float = 1e-5
) -> tuple[float, np.ndarray]:
    """Bias and weights that maximize the likelihood of document labels, by Adam on all rows.

    ``share`` is the weight of all toxic documents together.
    """
    flat = [s for doc in sentences for s in doc]
    of_doc = np.repeat(np.arange(len(sentences)), [len(doc) for doc in sentences])
    of_sentence = np.repeat(np.arange(len(flat)), [len(s) for s in flat])
    ids = np.fromiter((f for s in flat for f in s), np.int64)
    weigh = np.where(toxic, share / toxic.sum(), (1 - share) / (~toxic).sum())
    theta = np.zeros(features + 1)
    theta[-1] = -6.0  # the bias: a sentence is innocent until something speaks against it
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        z = np.bincount(of_sentence, theta[ids], len(flat)) + theta[-1]
        innocent = np.bincount(of_doc, -np.logaddexp(0, z), len(sentences)) - plain * np.logaddexp(0, theta[-1])
        p = -np.expm1(np.minimum(innocent, -1e-12))
        slope = weigh * np.where(toxic, -(1 - p) / p, 1.0)  # of the loss, by the sum of -log(1 - p)
        blame = slope[of_doc] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(ids, blame[of_sentence], features), blame.sum() + (slope * plain).sum() / (1 + np.exp(-theta[-1])))
        gradient[:-1] += decay * theta[:-1]
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        theta -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return float(theta[-1]), theta[:-1]


def learn_sentences(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS, features: int = FEATURES) -> SentenceModel:
    """Fit the sentence model on (doc_id, text) with (doc_id, toxic 0 or 1)."""
    drawn = None
    for toxic in (0, 1):
        some = labels.where(F.col("toxic") == toxic).select("doc_id", F.col("toxic").cast("int")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
        drawn = some if drawn is None else drawn.unionByName(some)
    # At most 2 * rows_per_class pairs of numbers.
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic"), "toxicity-sample")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return SentenceModel(0.0, {})
    tasks = sample.sparkSession.sparkContext.defaultParallelism
    sample = sample.repartition(tasks)
    counts = sample.mapInArrow(_count_features, "feature string, toxic int, n long")
    share = lambda toxic: F.sum(F.when(F.col("toxic") == toxic, F.col("n")).otherwise(0)) / sizes[toxic]
    shares = counts.groupBy("feature").agg(share(1).alias("p"), share(0).alias("q"), F.sum("n").alias("n")).where("p > q AND n > 2")
    telling = shares.orderBy(F.desc(F.expr("(p - q) * (p - q) / (p + q)")), "feature").limit(features)
    known = {r.feature: i for i, r in enumerate(telling.select("feature").collect())}
    rows = sample.mapInArrow(_encode_sentences(known), "toxic int, sentences array<array<int>>, plain long").toArrow()
    bias, weights = fit_noisy_or(
        rows["toxic"].to_numpy().astype(bool), rows["sentences"].to_pylist(), rows["plain"].to_numpy(), len(known)
    )
    return SentenceModel(bias, {f: float(weights[i]) for f, i in known.items()})


def score_documents(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """(doc_id, score, offending): noisy-or score and the spans of offending sentences, in characters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = SentenceScorer(model)
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        for batch in text_slices(batches):
            found = [scorer.score(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.list_(span))],
                names=["doc_id", "score", "offending"],
            )

    columns = "doc_id long, score double, offending array<struct<start: int, end: int, score: double>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, columns)
