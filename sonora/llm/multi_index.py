"""Approximate nearest neighbours by inner product: an inverted multi-index.

Both halves of the vectors are quantised on their own, so that two small lists
of centroids span a fine grid of cells.  A query walks centroid pairs in order
of their summed inner product, with a heap, until the cells it has passed hold
a given share of all rows.  Those rows are then ranked by their true scores.

The centroids are fitted on a bounded sample (``SAMPLE`` rows, those with the
smallest hashed ids); every row is indexed.  ``VISITED`` trades time for
recall: for vectors without structure half of the rows must be looked at to find
nineteen in twenty neighbours, for clustered ones far fewer.

Defined results: vectors that are null, zero or hold a null or non-finite
component take no part; vectors of different lengths don't meet, and each length
has an index of its own; ties go to the smaller vec_id; a row is never its own neighbour; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonora.llm.common import stored
from sonora.llm.vectors import ROW_BLOCK, best_first, block, every_block, matrix, ranked, usable_vectors

#: Centroids of each half.
CENTROIDS = 64

#: Rows that the centroids are fitted on, at most.
SAMPLE = 20_000

#: Share of all rows that a query looks at.
VISITED = 0.5

#: Queries that meet a block of rows in one task, and of these how many are scored at once.
QUERY_BLOCK = 16384
SCORED_AT_ONCE = 512

_CELLS = "vec_id long, vector array<double>, first int, second int"


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centroids.T - np.square(centroids).sum(axis=1) / 2, axis=1)


def fit_centroids(vectors: np.ndarray, count: int = CENTROIDS, rounds: int = 12, seed: int = 1) -> np.ndarray:
    """k-means; a centroid that loses all its rows stays where it is."""
    centroids = vectors[np.random.default_rng(seed).permutation(len(vectors))[:count]].copy()
    for _ in range(rounds):
        nearest = nearest_centroid(vectors, centroids)
        held = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        centroids[held > 0] = sums[held > 0] / held[held > 0, None]
    return centroids


def visited_cells(first: np.ndarray, second: np.ndarray, held: np.ndarray, enough: int) -> Iterator[tuple[int, int]]:
    """Pairs of centroids by descending sum of their scores, until their cells hold ``enough`` rows."""
    one, two = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    a, b = first[one].tolist(), second[two].tolist()
    one, two, held = one.tolist(), two.tolist(), held.tolist()
    heap, passed = [(-a[0] - b[0], 0, 0)], 0
    while heap and passed < enough:
        _, i, j = heappop(heap)
        if n := held[one[i]][two[j]]:
            passed += n
            yield one[i], two[j]
        # Each pair has one predecessor only: a step along the second list, or from its start along the first.
        if j + 1 < len(b):
            heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heappush(heap, (-a[i + 1] - b[0], i + 1, 0))


def _assign(halves: tuple[np.ndarray, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = matrix(pa.chunked_array([batch.column("vector")]), "f8")
                middle = halves[0].shape[1]
                codes = [nearest_centroid(v, c).astype(np.int32) for v, c in zip((vectors[:, :middle], vectors[:, middle:]), halves)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, codes)], names=["vec_id", "vector", "first", "second"])

    return run


def _route(halves: tuple[np.ndarray, np.ndarray], held: np.ndarray, enough: int):
    """Per query and first centroid, the second centroids whose cells it visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("vector").to_pylist()):
                vector, middle = np.array(vector), halves[0].shape[1]
                lists: dict[int, list[int]] = {}
                for i, j in visited_cells(halves[0] @ vector[:middle], halves[1] @ vector[middle:], held, enough):
                    lists.setdefault(i, []).append(j)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([query_id] * len(lists), pa.int64()), pa.array([vector] * len(lists), pa.list_(pa.float64())), pa.array(lists.keys(), pa.int32()), pa.array(lists.values(), pa.list_(pa.int32()))],
                    names=["query_id", "vector", "first", "seconds"],
                )

    return run


def scores_of_visited(queries: np.ndarray, cells: list[list[int]], vectors: np.ndarray, second: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the rows of the cells that it visits and their scores; ``second`` must ascend.

    Cell by cell, only the queries that visit it are multiplied with its rows.
    """
    owner = np.repeat(np.arange(len(cells)), [len(some) for some in cells])
    visited = np.array([cell for some in cells for cell in some], np.int64)
    places, scores = [[] for _ in cells], [[] for _ in cells]
    codes, begin = np.unique(second, return_index=True)
    for code, a, b in zip(codes.tolist(), begin.tolist(), [*begin[1:].tolist(), len(second)]):
        visitors = owner[visited == code]
        for query, row in zip(visitors.tolist(), queries[visitors] @ vectors[a:b].T):
            places[query].append(np.arange(a, b))
            scores[query].append(row)
    for some, found in zip(places, scores):
        yield (np.concatenate(some), np.concatenate(found)) if some else (np.empty(0, np.int64), np.empty(0))


def _rerank(k: int):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = {"query_id": [np.empty(0, np.int64)], "vec_id": [np.empty(0, np.int64)], "score": [np.empty(0)]}
        rows = rows.sort_by("second")
        ids, second = rows["vec_id"].to_numpy(), rows["second"].to_numpy()
        vectors = matrix(rows["vector"], "f8") if rows.num_rows else None
        for start in range(0, queries.num_rows if rows.num_rows else 0, SCORED_AT_ONCE):
            part = queries.slice(start, SCORED_AT_ONCE)
            asked = matrix(part["vector"], "f8")
            for query_id, vector, (some, scores) in zip(part["query_id"].to_pylist(), asked, scores_of_visited(asked, part["seconds"].to_pylist(), vectors, second)):
                other = ids[some] != query_id
                some, scores = some[other], scores[other]
                if len(some) > k:  # what may belong to the best, rounding aside
                    least = np.partition(scores, len(scores) - k)[len(scores) - k]
                    some = some[scores >= least - 1e-9 * max(1.0, float(np.abs(scores).max()))]
                # A product with a matrix adds up in an order that depends on its shape; this order is always the same.
                exact = (vectors[some] * vector).sum(axis=1)
                best = best_first(exact, ids[some], k)
                found["query_id"].append(np.full(len(best), query_id))
                found["vec_id"].append(ids[some[best]])
                found["score"].append(exact[best])
        return pa.table({name: np.concatenate(parts) for name, parts in found.items()})

    return run


def nearest_approximately(table: DataFrame, is_query: Column, k: int = 20, visited: float = VISITED) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products found for each query.

    ``is_query`` is a condition on vec_id.
    """
    vectors = usable_vectors(table).where(F.exists("vector", lambda x: x != 0))
    lengths = sorted(row[0] for row in vectors.select(F.size("vector")).distinct().collect())
    found = vectors.select(F.col("vec_id").alias("query_id"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    for dimensions in lengths:
        found = found.unionByName(_found_neighbours(vectors.where(F.size("vector") == dimensions), dimensions, is_query, k, visited))
    return ranked(found, k)


def _found_neighbours(vectors: DataFrame, dimensions: int, is_query: Column, k: int, visited: float) -> DataFrame:
    """(query_id, vec_id, score) of the best rows in each visited part of an index over vectors of one length."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()["vector"]
    sample = matrix(sample, "f8")
    middle = dimensions // 2
    halves = fit_centroids(sample[:, :middle]), fit_centroids(sample[:, middle:])
    cells = stored(vectors.mapInArrow(_assign(halves), _CELLS), "multi-index")

    held = np.zeros((CENTROIDS, CENTROIDS), np.int64)
    for row in cells.groupBy("first", "second").count().collect():
        held[row["first"], row["second"]] = row["count"]
    enough = max(k + 1, int(visited * held.sum()))
    asked = cells.where(is_query)
    # A centroid with many rows has several blocks, and each query goes to all of them.
    row_blocks = F.element_at(F.array(*[F.lit(1 + int(n) // ROW_BLOCK) for n in held.sum(axis=1)]), F.col("first") + 1)
    query_blocks = 1 + asked.count() // QUERY_BLOCK
    queries = (
        asked.select("vec_id", "vector").mapInArrow(_route(halves, held, enough), "query_id long, vector array<double>, first int, seconds array<int>")
        .select("first", block("query_id", query_blocks).alias("query_block"), F.explode(F.sequence(F.lit(0), row_blocks - 1)).alias("row_block"), "query_id", "vector", "seconds")
    )
    rows = cells.select("first", every_block(query_blocks).alias("query_block"), F.pmod(F.xxhash64("vec_id"), row_blocks).cast("int").alias("row_block"), "vec_id", "vector", "second")
    cell = ["first", "query_block", "row_block"]
    return queries.groupBy(*cell).cogroup(rows.groupBy(*cell)).applyInArrow(_rerank(k), "query_id long, vec_id long, score double")
