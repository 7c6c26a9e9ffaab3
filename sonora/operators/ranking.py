"""Top-k helpers.

``top_k`` ranks a whole table: Spark plans ``orderBy(...).limit(k)`` as a
TakeOrderedAndProject, which keeps k rows per partition and merges them, so no
full sort or single-partition window runs over the input.

``top_k_per_group`` ranks within groups (month, year, ...); Spark cuts each
group to k rows inside every map task before the shuffle, so a hot group
never reaches its reducer whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows by ``order`` with ``rank`` 1..k (a bigint) in front.

    ``order`` must break every tie, so ranks are deterministic.
    """
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select("rank", *df.columns)


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int) -> DataFrame:
    """The first k rows of each group by ``order``, with ``rank`` 1..k.

    Spark plans ``row_number() <= k`` as a partial WindowGroupLimit inside
    every map task and a final one after the shuffle, so a group holding a
    large share of all rows sends at most k rows per map task to its reducer.
    """
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(final).cast("bigint")).where(F.col("rank") <= k)


def with_positions(df: DataFrame, order: list[Column], pos_col: str = "pos") -> DataFrame:
    """``df`` in ``order`` with a 1-based position column, without one-task windows.

    The sort range-partitions the rows; the sorted rows are checkpointed so the
    partition layout is fixed, each partition's row count gives its offset
    (one small row per partition), and a row's position is its partition's
    offset plus its place inside the partition.
    """
    from sonora.session import cut_lineage

    sorted_rows = cut_lineage(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    sizes = sorted_rows.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row_id").alias("_first")
    )
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    joined = sorted_rows.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    pos = (F.col("_offset") + (F.col("_row_id") - F.col("_first")) + 1).cast("bigint")
    return joined.select(pos.alias(pos_col), *df.columns)
