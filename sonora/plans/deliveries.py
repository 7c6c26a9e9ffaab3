"""Jobs over delivered files whose shape is found out on arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sonora.operators.fact import FACT_NAMES, build_fact
from sonora.plans import inputs
from sonora.session import new_run_dir
from sonora.sources.detected_csv import convert_detected
from sonora.sources.sinks import write_clustered_table
from sonora.sources.zip_files import zipped_records


def csv_detected_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """The schema of every CSV file in the archives, detected from its header and values."""
    return convert_detected(inputs.catalog_archives(spark, base_dir), new_run_dir(spark, "detected-csv"))


def reload_catalog(spark: SparkSession, archive: str, lake_dir: str, suffix: str = "") -> DataFrame:
    """Job: the whole catalog from one zip archive, or a folder of them, in place of the previous one.

    Writes the raw tables ``raw_tracks`` and ``raw_artists``, stored by popularity, and the fact
    ``catalog_fact``, stored by artist popularity, each name with ``suffix``; returns the fact.
    """
    loaded = [
        write_clustered_table(zipped_records(spark, archive, f"{name}.csv"), f"raw_{name}{suffix}", f"{lake_dir}/raw_{name}", "popularity", ["id"])
        for name in ("tracks", "artists")
    ]
    fact = write_clustered_table(build_fact(*loaded), f"catalog_fact{suffix}", f"{lake_dir}/fact", "artist_popularity", ["artist_id", "track_id"])
    return fact.select(*FACT_NAMES)
