"""Exports of the fact table and saving report results as tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sonora.plans.fact_reports import fact_of, top_artists_by_popularity
from sonora.schemas import FACT_SCHEMA
from sonora.session import new_run_dir
from sonora.sources import csv_io
from sonora.sources.sinks import save_new_table


def export_fact_job(fact: DataFrame, path: str, table: str) -> DataFrame:
    """Job: write the fact as headerless CSV and register it with the 23-column schema."""
    csv_io.write_headerless_csv(fact, path)
    return csv_io.register_csv_table(fact.sparkSession, table, path, FACT_SCHEMA)


def export_fact_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact read back through the external CSV table."""
    return export_fact_job(fact_of(spark, base_dir), new_run_dir(spark, "fact_csv"), "tracks_artists_external")


def export_fact_csv_single_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact exported as exactly one headerless CSV data file, read back."""
    path = new_run_dir(spark, "fact_csv_single")
    csv_io.write_one_csv_file(fact_of(spark, base_dir), path)
    return csv_io.read_large_csv_file(spark, path, FACT_SCHEMA)


def fact_csv_autodetect(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exported fact CSV registered with a detected schema and read back."""
    path = new_run_dir(spark, "fact_csv_detect")
    csv_io.write_headerless_csv(fact_of(spark, base_dir), path)
    return csv_io.register_csv_table_detected(spark, "tracks_artists_detected", path)


def save_table_no_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top artists by popularity saved as a new table (a fresh name each run) and read back."""
    table = f"top_artists_by_popularity_{uuid.uuid4().hex[:10]}"
    return save_new_table(top_artists_by_popularity(spark, base_dir), table)
