"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams, counted
over all labelled text.  A document's own list is compared with each profile by
out-of-place distance: how far every n-gram lies from its rank in the profile,
or the longest distance if the profile lacks it.

Defined results: text that is null or has no letter is ``und`` with score 0;
equal distances go to the language that sorts first; repeated rows give
repeated rows; without any labelled text everything is ``und``.  Only the
named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonora.llm.common import text_slices

UNDETERMINED = "und"

#: N-grams in a profile.
PROFILE_SIZE = 400

#: Text bytes counted at once, of many texts or of a long one; their n-grams take some fifty times as much memory.
_COUNTED_BYTES = 1 << 20

_CODE_BITS = 21  # of a Unicode code point
_BREAK = 1  # stands for everything between words


class GramCounter:
    """Counts the letter n-grams (one to three letters, word ends included) of a text."""

    def __init__(self) -> None:
        self._letters = np.array([chr(code).isalpha() for code in range(0x110000)])

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """N-grams as numbers, ascending, and how often each occurs."""
        text, held, found = text.lower(), np.array([_BREAK]), []
        for begin in range(0, len(text), _COUNTED_BYTES):
            part = np.frombuffer(text[begin:begin + _COUNTED_BYTES].encode("utf-32-le", "replace"), "<u4")
            last = begin + _COUNTED_BYTES >= len(text)
            codes = np.concatenate((held, np.where(self._letters[part], part, _BREAK), [_BREAK] if last else [])).astype(np.int64)
            inside = codes != _BREAK
            codes = codes[inside | np.concatenate(([True], inside[:-1]))]  # one break between words
            done = len(codes) if last else max(0, len(codes) - 2)  # n-grams that begin later need the next part
            found.append(np.unique(self._grams(codes, done), return_counts=True))
            held = codes[done:]
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        if len(found) == 1:
            return found[0]
        grams, place = np.unique(np.concatenate([grams for grams, _ in found]), return_inverse=True)
        return grams, np.bincount(place, np.concatenate([counts for _, counts in found])).astype(np.int64)

    @staticmethod
    def _grams(codes: np.ndarray, begins: int) -> np.ndarray:
        """The n-grams that begin at the first ``begins`` codes."""
        inside = codes != _BREAK
        pairs = codes[:-1] | codes[1:] << _CODE_BITS
        triples = pairs[:-1] | codes[2:] << 2 * _CODE_BITS
        return np.concatenate((
            codes[:begins][inside[:begins]],
            pairs[:begins][(inside[:-1] | inside[1:])[:begins]],
            triples[:begins][inside[1:-1][:begins]],
        ))


def _ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties to the smaller number."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums n-gram counts over a whole partition, so that few rows are shuffled."""
    count, sums = GramCounter(), {}
    for batch in text_slices(batches, limit=_COUNTED_BYTES):
        by_lang: dict[str, list[str]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            by_lang.setdefault(lang, []).append(text)
        for lang, texts in by_lang.items():
            grams, counts = count("\n".join(texts))
            if lang in sums:
                old, had = sums[lang]
                grams, place = np.unique(np.concatenate((old, grams)), return_inverse=True)
                counts = np.bincount(place, np.concatenate((had, counts))).astype(np.int64)
            sums[lang] = grams, counts
    for lang, (grams, counts) in sums.items():
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": counts})


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The profile of every non-null ``lang``, counted over all rows of (text, lang).

    The driver receives ``size`` numbers per language.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = rows.mapInArrow(_count_by_language, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).where(F.col("place") <= size)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r.lang, r.place)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


class ProfileDistance:
    """Finds the profile nearest to a document's n-grams."""

    def __init__(self, profiles: dict[str, list[int]], size: int):
        self._langs, self._size = sorted(profiles), size
        self._known = np.unique(np.concatenate([[0], *profiles.values()]).astype(np.int64))
        self._ranks = np.full((len(self._langs), len(self._known)), -1, np.int64)
        for row, lang in enumerate(self._langs):
            self._ranks[row, np.searchsorted(self._known, profiles[lang])] = np.arange(len(profiles[lang]))

    def __call__(self, grams: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        """(language, score): the score is 1 for equal lists and 0 for lists without a common n-gram."""
        if not len(grams) or not self._langs:
            return UNDETERMINED, 0.0
        own = _ranked(grams, counts, self._size)
        at = np.minimum(np.searchsorted(self._known, own), len(self._known) - 1)
        ranks = np.where(self._known[at] == own, self._ranks[:, at], -1)
        distance = np.where(ranks < 0, self._size, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(distance.argmin())
        return self._langs[best], 1.0 - float(distance[best]) / (self._size * len(own))


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> DataFrame:
    """(doc_id, lang_pred, score) for the whole text of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, nearest = GramCounter(), ProfileDistance(profiles, size)
        for batch in text_slices(batches, limit=_COUNTED_BYTES):
            found = [nearest(*count(text or "")) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
