"""Removal of repeated passages, found through difference-cover anchors.

A passage counts as repeated from ``WINDOW`` words on.  Instead of hashing every
window, only short anchors are hashed whose word position, modulo ``PERIOD``,
lies in a difference cover: whatever the positions of two equal windows, some
cover position lies equally far into both, so they share an anchor.  Windows
around anchors that occur more than once are then extended to full length and
compared; all others can't be repeated.

A word goes if a window covering it has the same words as one that starts
earlier: in a smaller doc_id, or earlier in the same document.  Windows are
judged on the input, not on what is left of it.  They are compared by 64-bit
hashes of their words.

Defined results: null text has no words and stays null; texts shorter than a
window stay as they are; rows of equal doc_id and text are one document, and
all of them get its result; where texts share a doc_id, a window that starts at
a smaller word position is earlier, and equal positions leave both; rows without
a doc_id are left out; an empty table gives an empty result.
Columns other than doc_id and text are ignored unless they are to be carried along.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonora.llm.common import carried_schema, for_each_document, text_slices, texts_to_cut, with_carried
from sonora.llm.words import WordTable, sequence_hashes

WINDOW = 20
PERIOD = 13
#: Every difference modulo 13 is one of two of these.
COVER = (0, 1, 3, 9)
#: An anchor starts up to PERIOD - 1 words into a window and must end within it.
ANCHOR = WINDOW - PERIOD + 1

_spans = re.compile(rb"[^ \t-\r]+").finditer


class Slice:
    """The words of several documents, one after the other."""

    def __init__(self, batch: pa.RecordBatch):
        table = WordTable(batch.column("text"))
        self.words, self.row = table.hash, table.text
        sizes = np.bincount(table.text, minlength=batch.num_rows)
        self.begin = np.cumsum(sizes) - sizes
        self.at = np.arange(len(self.words)) - self.begin[self.row]
        self.left = sizes[self.row] - self.at  # words up to the document's end
        self.doc = batch.column("doc_id").to_numpy(zero_copy_only=False)[self.row]
        # Several documents may share the id that decides which of them is earlier.
        self.shares = "shared_id" in batch.schema.names
        self.rank = batch.column("shared_id").to_numpy(zero_copy_only=False)[self.row] if self.shares else self.doc


def _spread(n: int) -> np.ndarray:
    """Keys that send rows anywhere, for rows whose answer is known already."""
    return np.random.default_rng(n).integers(-(1 << 63), 1 << 63, n, dtype=np.int64)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors at cover positions.  Those repeated within a slice are known to be; only the first still asks others."""
    for batch in text_slices(batches):
        part = Slice(batch)
        if len(part.words) < WINDOW:
            continue
        keys = sequence_hashes(part.words, ANCHOR).view(np.int64)
        places = np.flatnonzero((part.left >= ANCHOR) & (part.at + part.left >= WINDOW) & np.isin(part.at % PERIOD, COVER))
        keys = keys[places]
        _, first, which, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        again = np.ones(len(keys), bool)
        again[first] = False
        keys[again] = _spread(int(again.sum()))
        yield pa.RecordBatch.from_pydict({
            "key": keys, "at": part.at[places].astype(np.int32), "doc_id": part.doc[places], "known": count[which] > 1,
        })


def _candidate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Full windows around repeated anchors.

    Within a slice only the earliest of equal windows asks others; the rest are
    known to be repeats and go on as runs of starts.
    """
    for batch in text_slices(batches):
        part = Slice(batch)
        if len(part.words) < WINDOW:
            continue
        anchors = batch.column("anchors")
        rows = np.repeat(np.arange(batch.num_rows), anchors.value_lengths().to_numpy(zero_copy_only=False))
        anchor = part.begin[rows] + anchors.flatten().to_numpy()
        # A window holds the anchor if it starts at most WINDOW - ANCHOR words before it.
        change = np.zeros(len(part.words) + 1, np.int64)
        np.add.at(change, np.maximum(anchor - (WINDOW - ANCHOR), part.begin[rows]), 1)
        np.add.at(change, anchor + 1, -1)
        starts = np.flatnonzero((np.cumsum(change[:-1]) > 0) & (part.left >= WINDOW))
        starts = starts[np.lexsort((part.at[starts], part.rank[starts]))]
        keys = sequence_hashes(part.words, WINDOW).view(np.int64)[starts]
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        earliest = starts[first[which]]
        again = (part.rank[starts] != part.rank[earliest]) | (part.at[starts] != part.at[earliest])
        later = starts[again]
        fresh = np.append(True, (np.diff(later) != 1) | (np.diff(part.row[later]) != 0))[: len(later)]
        heads = np.flatnonzero(fresh)
        spans = np.diff(np.append(heads, len(later)))
        one, many = starts[~again], later[heads]
        place = np.concatenate((one, many))
        yield pa.RecordBatch.from_pydict({
            "key": np.concatenate((keys[~again], _spread(len(many)))),
            "start": part.at[place].astype(np.int32),
            "doc_id": part.doc[place],
            "span": np.concatenate((np.ones(len(one)), spans)).astype(np.int32),
            "known": np.arange(len(place)) >= len(one),
        } | ({"shared_id": part.rank[place]} if part.shares else {}))


def _cut(data: bytes, repeats: list[dict]) -> tuple[int, int, bytes]:
    """(words, words removed, what is left with its white space), given runs of repeated windows' starts."""
    if not repeats:
        return len(data.split()), 0, data
    begins = np.array([m.start() for m in _spans(data)] + [len(data)])
    n = len(begins) - 1
    change = np.zeros(n + 1, np.int64)
    for run in repeats:
        change[run["start"]] += 1
        change[run["start"] + run["span"] - 1 + WINDOW] -= 1
    gone = np.cumsum(change[:n]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([True], gone, [True]))))
    left = b"".join(data[begins[a]:begins[b]] for a, b in zip(edges[::2], edges[1::2]))
    return n, int(gone.sum()), left


def _remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        texts, repeats = batch.column("text").to_pylist(), batch.column("repeats").to_pylist()
        found = [_cut((t or "").encode("utf-8", "replace"), r) for t, r in zip(texts, repeats)]
        result = pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([f[0] for f in found], pa.int64()),
                pa.array([f[1] for f in found], pa.int64()),
                pa.array([None if t is None else f[2].decode() for t, f in zip(texts, found)], pa.string()),
            ],
            names=["doc_id", "n_words", "n_removed", "text"],
        )
        yield with_carried(result, batch)


def remove_repeats(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """(doc_id, n_words, n_removed, text): every document without the passages that occur earlier.

    Columns named in ``carried`` come along in a struct of that name.
    """
    return for_each_document(texts_to_cut(docs, carried), _without_repeats)


def _without_repeats(texts: DataFrame) -> DataFrame:
    shares = "shared_id" in texts.columns
    same = Window.partitionBy("key")
    anchors = texts.select("doc_id", "text").mapInArrow(_anchors, "key long, at int, doc_id long, known boolean")
    repeated = anchors.withColumn("n", F.count(F.lit(1)).over(same)).where("known OR n > 1")
    # Both joins below read the same shuffled texts.  In the rows that are
    # shuffled, what changes from row to row lies together and so compresses.
    dealt = texts.repartition("doc_id")
    around = repeated.groupBy("doc_id").agg(F.collect_list("at").alias("anchors"))
    windows = (
        dealt.join(around, "doc_id", "left")
        .where("anchors IS NOT NULL")
        .mapInArrow(_candidate_windows, "key long, start int, doc_id long, span int, known boolean" + ", shared_id long" * shares)
    )
    later = windows.withColumn("n", F.rank().over(same.orderBy("shared_id" if shares else "doc_id", "start"))).where("known OR n > 1")
    repeats = later.groupBy("doc_id").agg(F.collect_list(F.struct("start", "span")).alias("repeats"))
    return dealt.join(repeats, "doc_id", "left").mapInArrow(_remaining, "doc_id long, n_words long, n_removed long, text string" + carried_schema(texts))
