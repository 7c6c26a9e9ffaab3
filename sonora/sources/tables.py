"""Reading the catalog tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; Catalyst prunes and pushes down into it."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
