"""Streaming ingest of landing archives: each new archive's tracks records appended once.

The archive listing is read as a file stream (oldest modification time
first); each micro-batch expands its archives on executors and appends typed
records to the raw table.  The checkpoint records which files were taken and
the file sink commits each batch once, so a restart neither skips nor
repeats an archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sonora.sources import archives as ar


def tracks_records_stream(archives: DataFrame) -> DataFrame:
    """Typed tracks records of streaming archive rows (path, extract_month, content)."""
    return ar.typed_records(ar.csv_records(archives, "tracks.csv"), "tracks.csv")


def landing_zip_stream(spark, folder: str) -> DataFrame:
    """Zip files landing under ``folder`` as a stream of archive rows, oldest first.

    Each file becomes one row (path, extract_month, content, ...), with the
    extract month taken from the ``YYYY-MM`` folder in its path; one file per
    micro-batch keeps batches small whatever the archive sizes.
    """
    from pyspark.sql import functions as F

    files = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", 1)
        .load(folder)
    )
    return files.select(
        "path",
        ar.month_from_path(F.col("path")).alias("extract_month"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )
