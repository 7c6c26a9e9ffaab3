"""Column profiles kept as sketches, which merge over months without reading their rows again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonora.functions.missing import is_missing

#: Sizes of the sketches: distinct counts err by about 1 %, medians by less than half a percent of all ranks.
DISTINCT_BITS = 14
QUANTILE_SIZE = 800


def column_sketches(records: DataFrame, columns: list[tuple[str, str]], table: str) -> DataFrame:
    """One row per column: table_name, column_name, records, missing, and sketches of its other values."""

    def sketch(name: str, kind: str, of: str) -> Column:
        value = F.when(~is_missing(records, name), F.col(name))
        if kind != of:
            return F.lit(None).cast("binary")
        return (F.kll_sketch_agg_double if of == "double" else F.kll_sketch_agg_bigint)(value, QUANTILE_SIZE)

    found = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count(F.lit(1)).alias("records"),
            F.count_if(is_missing(records, name)).alias("missing"),
            F.hll_sketch_agg(F.when(~is_missing(records, name), F.xxhash64(name)), DISTINCT_BITS).alias("distinct_sketch"),
            sketch(name, kind, "bigint").alias("whole_sketch"),
            sketch(name, kind, "double").alias("real_sketch"),
        ).alias(name)
        for name, kind in columns
    ]
    return records.agg(*found).select(F.explode(F.array(*[F.col(name) for name, _ in columns])).alias("column")).select("column.*")


def merged_profiles(sketches: DataFrame, period: Column) -> DataFrame:
    """(period, table_name, column_name, records, missing, distinct_values, median) of sketches merged per period."""
    merged = sketches.groupBy(period.alias("period"), "table_name", "column_name").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("missing").cast("bigint").alias("missing"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).cast("double").alias("distinct_values"),
        F.kll_merge_agg_bigint("whole_sketch").alias("whole"),
        F.kll_merge_agg_double("real_sketch").alias("real"),
    )
    middle = lambda sketch, kind: F.when(
        getattr(F, f"kll_sketch_get_n_{kind}")(sketch) > 0, getattr(F, f"kll_sketch_get_quantile_{kind}")(sketch, F.lit(0.5)).cast("double")
    )
    median = F.coalesce(middle("whole", "bigint"), middle("real", "double")).alias("median")
    return merged.select("period", "table_name", "column_name", "records", "missing", "distinct_values", median)
