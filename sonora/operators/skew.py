"""Joins whose hot keys are split.

A key that holds a large share of all rows would send them to one task.  Such
keys are found first, in one pass that keeps a bounded counter table per task;
only their rows are dealt over several pieces, and only their matches on the
other side are repeated, once for each piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(rows: DataFrame, key: str, share: float = 0.01) -> list:
    """Keys that hold ``share`` of the rows or more, and perhaps some others; at most 1 / share in all."""
    return [k for k in rows.freqItems([key], share).first()[0] if k is not None]


def join_with_hot_keys(rows: DataFrame, others: DataFrame, key: str, hot: list, spread_by: str, pieces: int = 256) -> DataFrame:
    """``rows`` joined to ``others`` on ``key``; rows of hot keys are dealt by a hash of ``spread_by``.

    Gives the rows of a plain inner join.
    """
    if not hot:
        return rows.join(others, key)
    is_hot = F.col(key).isin(hot)
    dealt = rows.withColumn("_piece", F.when(is_hot, F.pmod(F.xxhash64(spread_by), F.lit(pieces))).otherwise(0).cast("int"))
    every = F.when(is_hot, F.sequence(F.lit(0), F.lit(pieces - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(others.withColumn("_piece", F.explode(every)), [key, "_piece"]).drop("_piece")
