"""Arg-max per group: the item of the record with the largest measure in each group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def argmax_first_token(records: DataFrame, group_col: str, measure_col: str, tokens_col: str) -> DataFrame:
    """Per group, the first token of the record with the greatest measure.

    Records whose first token is NULL are dropped (an empty token is kept).
    Ties on the measure go to the greatest token in byte order, because the
    maximum is taken over (measure, token) pairs; ``max_by`` would break ties
    arbitrarily.  The maximum is a hash aggregation combined map-side, so a
    group holding most records costs one partial row per task.
    Output: ``group_col``, word, count (the winning measure).
    """
    word = F.get(F.col(tokens_col), 0)
    rows = records.select(group_col, F.col(measure_col).alias("m"), word.alias("word")).where(
        F.col("word").isNotNull()
    )
    best = rows.groupBy(group_col).agg(F.max(F.struct("m", "word")).alias("b"))
    return best.select(group_col, F.col("b.word").alias("word"), F.col("b.m").cast("bigint").alias("count"))
