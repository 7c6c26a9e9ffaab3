"""As-of joins: each row beside what was known of its key at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonora.functions.dates import utc_date


def asof_join(rows: DataFrame, updates: DataFrame, key: str, at: str, tie: str, values: list[str]) -> DataFrame:
    """``rows`` with ``found``: the newest update of the same key that isn't later, or NULL.

    Both sides have the columns ``key`` and ``at``; of updates at the same
    time the one with the greatest ``tie`` counts.  ``found`` holds ``at``,
    ``tie`` and ``values``.

    Rows and updates are merged in order of time instead of being matched in
    pairs.  Each key is cut into days, so one with a large share of all rows
    spreads over many tasks; a day starts with the newest update before it.
    """
    same = F.col(key).alias("key")
    asked = rows.select(same, F.col(at).alias("at"), F.lit(1).alias("side"), F.struct(*rows.columns).alias("row"))
    told = updates.where(F.col(key).isNotNull()).select(same, F.col(at).alias("at"), F.lit(0).alias("side"), F.struct(at, tie, *values).alias("found"))
    events = asked.unionByName(told, allowMissingColumns=True).withColumn("day", utc_date(F.col("at")))
    days = events.groupBy("key", "day").agg(F.max("found").alias("newest"))
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    openings = days.select("key", "day", F.last("newest", ignorenulls=True).over(earlier).alias("found")).where("found IS NOT NULL")
    merged = events.unionByName(openings, allowMissingColumns=True)
    upto = Window.partitionBy("key", "day").orderBy(F.asc_nulls_first("at"), "side", F.col("found")[tie]).rowsBetween(Window.unboundedPreceding, 0)
    return merged.withColumn("found", F.last("found", ignorenulls=True).over(upto)).where("side = 1").select("row.*", "found")
