"""Exact top-k search by inner product: branch and bound over vertical columns.

Vectors lie in columns, one per dimension.  For a query, partial scores grow
dimension block by block; what the rest can still add is at most the product
of both remaining lengths.  Rows that can't reach the k-th best lower bound any
more are dropped, and the columns of later blocks are read for the others only.

Queries and rows are dealt into blocks of bounded size, and every block of
queries meets every block of rows in a task of its own.

Defined results: vectors that are null or hold a null or non-finite component
take no part; vectors of different lengths don't meet; ties go to the smaller
vec_id; a row is never its own neighbour; an empty table gives an empty result.
Scores are exact while they fit into 63 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonora.llm.vectors import QUERY_BLOCK, ROW_BLOCK, best_first, block, every_block, matrix, ranked, usable_vectors

#: Dimensions added to the partial scores at once.
DIMENSIONS = 8

#: Integers up to here are exact in double precision.
_EXACT = 1 << 53


def remaining_lengths(vectors: np.ndarray) -> np.ndarray:
    """Length of what is left of each row from every dimension block on; the last column is zero."""
    squares = np.square(vectors.astype(float))
    blocks = np.add.reduceat(squares, np.arange(0, vectors.shape[1], DIMENSIONS), axis=1)
    return np.sqrt(np.append(np.cumsum(blocks[:, ::-1], axis=1)[:, ::-1], np.zeros((len(vectors), 1)), axis=1))


def search_columns(query: np.ndarray, query_left: np.ndarray, columns: np.ndarray, left: np.ndarray, alive: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, scores) of all rows that may be among the ``k`` best of ``alive``; ``columns`` has a line per dimension."""
    score = np.zeros(len(alive), columns.dtype)
    for step, at in enumerate(range(0, len(query), DIMENSIONS)):
        some = columns[at:at + DIMENSIONS]
        score = score + query[at:at + DIMENSIONS] @ (some if len(alive) == columns.shape[1] else some[:, alive])
        if len(alive) > k:
            slack = query_left[step + 1] * left[alive, step + 1] * (1 + 1e-12)
            least = np.partition(score - slack, len(alive) - k)[len(alive) - k]
            keep = score + slack >= least
            alive, score = alive[keep], score[keep]
    return alive, score


def _search(k: int):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and rows.num_rows:
            asked, vectors = matrix(queries["vector"], "i8"), matrix(rows["vector"], "i8")
            most = float(np.abs(asked.astype(float)).max()) * float(np.abs(vectors.astype(float)).max()) * asked.shape[1]
            kind = float if most < _EXACT else np.int64
            columns = np.ascontiguousarray(vectors.T.astype(kind))
            left, asked_left = remaining_lengths(vectors), remaining_lengths(asked)
            ids = rows["vec_id"].to_numpy()
            for i, query_id in enumerate(queries["query_id"].to_pylist()):
                alive, score = search_columns(asked[i].astype(kind), asked_left[i], columns, left, np.flatnonzero(ids != query_id), k)
                best = best_first(score, ids[alive], k)
                found["query_id"].append(np.full(len(best), query_id))
                found["vec_id"].append(ids[alive[best]])
                found["score"].append(score[best].astype(np.int64))
        return pa.table({name: np.concatenate([np.empty(0, np.int64), *parts]) for name, parts in found.items()})

    return run


def nearest_exactly(table: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of each query with any other row.

    Components x are compared as the integers floor(scale * x).  ``is_query``
    is a condition on vec_id.
    """
    vectors = usable_vectors(table).select("vec_id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"), F.size("vector").alias("dimensions"))
    asked = vectors.where(is_query)
    row_blocks, query_blocks = 1 + vectors.count() // ROW_BLOCK, 1 + asked.count() // QUERY_BLOCK
    queries = asked.select("dimensions", block("vec_id", query_blocks).alias("query_block"), every_block(row_blocks).alias("row_block"), F.col("vec_id").alias("query_id"), "vector")
    rows = vectors.select("dimensions", every_block(query_blocks).alias("query_block"), block("vec_id", row_blocks).alias("row_block"), "vec_id", "vector")
    cell = ["dimensions", "query_block", "row_block"]
    found = queries.groupBy(*cell).cogroup(rows.groupBy(*cell)).applyInArrow(_search(k), "query_id long, vec_id long, score long")
    return ranked(found, k)
