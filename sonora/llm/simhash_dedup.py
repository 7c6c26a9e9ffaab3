"""SimHash near-duplicates, searched with tables of distances to reference fingerprints.

Two fingerprints at most ``MOST_BITS`` apart can't differ more than that in
their distance to any third one.  So each fingerprint's distances to a list of
pivots are computed once; a pair whose largest coordinate difference is greater
is discarded by comparing small numbers, and the survivors are verified bit by bit.

To know which pairs to look at without comparing all, fingerprints are dealt
into cells: of five blocks of bits, two must be equal when at most three bits
differ, so each fingerprint goes into one cell per pair of blocks.  Equal
fingerprints are one point.  A large cell is cut into parts that meet pairwise
in separate tasks, and a task reports links that join what was apart, not all pairs.

Defined results: null and wordless texts have fingerprint zero, which is linked
like any other; repeated rows are copies of one another; an empty table gives
an empty result.  Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonora.llm.common import stored, text_slices
from sonora.operators.graph import connected_components

SHINGLE_WORDS = 3
MOST_BITS = 3

#: Reference fingerprints per table.
PIVOTS = 24

#: Fingerprints of one cell that a task holds from each of two parts.
CELL_PART = 4096

_BLOCK_ENDS = (0, 13, 26, 39, 52, 64)
_SEED = 42


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 values of all shingles; ASCII letters in lower case."""
    from xxhash import xxh64_intdigest

    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter((xxh64_intdigest(s, _SEED) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): the 64-bit fingerprint of every whole text, as a signed number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            bits = np.array([fingerprint(text or "", words) for text in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, bits long")


def _cells(points: DataFrame) -> DataFrame:
    """Points with the cells they fall into: one per pair of blocks, and per pair of parts if a cell is large."""
    block = lambda i: F.shiftrightunsigned("bits", _BLOCK_ENDS[i]).bitwiseAND((1 << _BLOCK_ENDS[i + 1] - _BLOCK_ENDS[i]) - 1)
    keys = [
        F.lit(n << 26) + F.shiftleft(block(i), 13) + block(j)
        for n, (i, j) in enumerate(combinations(range(len(_BLOCK_ENDS) - 1), 2))
    ]
    placed = points.select("doc_id", "bits", F.explode(F.array(*keys)).alias("cell"))
    shared = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / CELL_PART)
    own = F.pmod(F.xxhash64("bits"), parts)
    return (
        placed.join(shared, "cell")
        .select("doc_id", "bits", "cell", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"))
        .select("cell", F.least("own", "other").alias("part_a"), F.greatest("own", "other").alias("part_b"), "bits", "doc_id")
    )


def pivot_distances(bits: np.ndarray, pivots: int = PIVOTS) -> np.ndarray:
    """Hamming distances of fingerprints to the reference fingerprints, one column for each."""
    references = np.random.default_rng(_SEED).integers(0, 1 << 64, pivots, dtype=np.uint64)
    return np.bitwise_count(bits[:, None] ^ references).astype(np.int8)


def joining_links(cell: np.ndarray, bits: np.ndarray, most_bits: int = MOST_BITS) -> list[tuple[int, int]]:
    """Pairs of rows that share a cell, are near, and connect rows not connected by earlier pairs."""
    table = pivot_distances(bits)
    order = np.lexsort((table[:, 0], cell))
    cell, bits, table = cell[order], bits[order], table[order]
    group = np.arange(len(bits))
    links = []
    first, lag = np.arange(len(bits)), 0
    while len(first):
        lag += 1
        first = first[first + lag < len(bits)]
        # In the order of the first pivot, rows further on can only be further away.
        first = first[(cell[first] == cell[first + lag]) & (table[first + lag, 0] - table[first, 0] <= most_bits)]
        a = first[group[first] != group[first + lag]]
        for pivot in range(1, table.shape[1]):
            a = a[np.abs(table[a, pivot] - table[a + lag, pivot]) <= most_bits]
        a = a[np.bitwise_count(bits[a] ^ bits[a + lag]) <= most_bits]
        for i in a.tolist():
            one, two = group[i], group[i + lag]
            if one != two:
                links.append((order[i], order[i + lag]))
                group[group == two] = one
    return links


def _link_cells(most_bits: int):
    """Links within the cells of a sorted partition; a cell cut by a batch's end waits for the next batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(rows: pa.Table) -> pa.RecordBatch:
            keys = np.stack([rows[c].to_numpy() for c in ("cell", "part_a", "part_b")])
            number = np.cumsum(np.append(0, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
            docs = rows["doc_id"].to_numpy()
            pairs = np.array(joining_links(number, rows["bits"].to_numpy().view(np.uint64), most_bits), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_pydict({"src": docs[pairs[:, 0]], "dst": docs[pairs[:, 1]]})

        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held else rows
            keys = np.stack([held[c].to_numpy() for c in ("cell", "part_a", "part_b")])
            last = int(np.flatnonzero((keys != keys[:, -1:]).any(axis=0)).max(initial=-1)) + 1
            if last:
                yield linked(held.slice(0, last))
                held = held.slice(last)
        if held:
            yield linked(held)

    return run


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Documents whose fingerprints differ in at most ``most_bits`` bits, three at
    the most, are linked; component_id is the smallest doc_id that links reach.
    """
    if most_bits > MOST_BITS:
        raise ValueError(f"cells are complete for {MOST_BITS} bits at most")
    marked = stored(fingerprints(docs, words), "fingerprints")
    points = marked.groupBy("bits").agg(F.min("doc_id").alias("doc_id"))
    cells = _cells(points).repartition("cell", "part_a", "part_b").sortWithinPartitions("cell", "part_a", "part_b")
    links = stored(cells.mapInArrow(_link_cells(most_bits), "src long, dst long").distinct(), "fingerprint-links")
    linked = connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")), links)
    component = points.join(linked.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "bits", F.coalesce("component", "doc_id").alias("component_id")
    )
    return marked.join(component, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
