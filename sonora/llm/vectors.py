"""Helpers for searches over a table of vectors (vec_id, embedding)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries and searched rows that meet in one task at once, at most about so many of each.
QUERY_BLOCK = 1024
ROW_BLOCK = 8192


def usable_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, vector) in double precision, without null vectors and those holding a null or non-finite component."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return table.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(F.coalesce(finite & (F.size(vector) > 0), F.lit(False)))


def block(key: str, blocks: int) -> Column:
    """Deal rows evenly into ``blocks`` by a hash of their key."""
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def every_block(blocks: int) -> Column:
    """One row for each block."""
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def matrix(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(lists), -1)


def best_first(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, best first, ties to the smaller id."""
    if len(score) > k:
        least = np.partition(score, len(score) - k)[len(score) - k]
        some = np.flatnonzero(score >= least)
        return some[np.lexsort((ids[some], -score[some]))[:k]]
    return np.lexsort((ids, -score))


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of (query_id, vec_id, score) per query, with their ranks from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
