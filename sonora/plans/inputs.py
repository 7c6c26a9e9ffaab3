"""Loading the catalog tables for the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sonora.sources.tables import load_table


def tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "tracks")


def artists(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "artists")


def related_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "related_artists")


def popularity_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "popularity_readings")


def catalog_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "catalog_archives")
