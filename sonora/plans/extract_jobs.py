"""Jobs over the zipped monthly catalog extracts.

Ingest loads every archive's tracks.csv or artists.csv into one typed raw
table stored clustered by popularity and registered in the catalog; the other
jobs derive current tables, change feeds, histories and monthly fact
snapshots from the same typed records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonora.operators import extracts as ex
from sonora.operators.fact import FACT_NAMES, build_fact
from sonora.operators.profiles import column_sketches, merged_profiles
from sonora.plans import inputs
from sonora.schemas import ARTIST_COLUMNS, TRACK_COLUMNS
from sonora.session import new_run_dir, path_exists
from sonora.sources import archives as ar
from sonora.sources.sinks import (
    clustered,
    publish,
    register_parquet_table,
    without_empty_partitions,
    write_clustered_table,
    write_partitions_replacing,
)

TRACK_NAMES = [c for c, _ in TRACK_COLUMNS]
ARTIST_NAMES = [c for c, _ in ARTIST_COLUMNS]
ARTIST_VALUES = [c for c in ARTIST_NAMES if c != "id"]


def extract_tracks(archives: DataFrame) -> DataFrame:
    """Typed tracks records of every archive; an unloadable record fails the job."""
    return ar.typed_records(ar.csv_records(archives, "tracks.csv"), "tracks.csv")


def extract_artists(archives: DataFrame) -> DataFrame:
    """Typed artists records of every archive; an unloadable record fails the job."""
    return ar.typed_records(ar.csv_records(archives, "artists.csv"), "artists.csv")


def ingest_job(records: DataFrame, table: str, path: str) -> DataFrame:
    """Write typed records as Parquet clustered by popularity and register them as a table.

    The write replaces the folder's previous content through Spark's output
    committer, so a rerun or a restart after a failure leaves one copy of
    each record; the table is registered over the written files, not copied.
    The parsed records are kept (memory, then disk) while the range
    boundaries are sampled, so archives are unzipped once.
    """
    parsed = records.persist()
    try:
        clustered(parsed, "popularity", ["id", "path"]).write.mode("overwrite").parquet(path)
    finally:
        parsed.unpersist()
    return register_parquet_table(records.sparkSession, table, path)


def ingest_catalog(spark: SparkSession, archives: DataFrame, lake_dir: str, database: str) -> dict[str, DataFrame]:
    """Job: archives to two raw tables, each published, registered and clustered.

    Per member (tracks, artists): the typed records are published as Parquet
    under ``lake_dir/raw/<name>``, registered as ``<name>_external_table``
    over those files, and copied into ``<name>_data`` stored clustered by
    popularity under ``lake_dir/<name>_data``.  Reruns replace every output.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    out = {}
    for name, records in (("tracks", extract_tracks(archives)), ("artists", extract_artists(archives))):
        raw_path = f"{lake_dir.rstrip('/')}/raw/{name}"
        publish(records, raw_path)
        external = register_parquet_table(spark, f"{database}.{name}_external_table", raw_path)
        out[name] = write_clustered_table(
            external, f"{database}.{name}_data", f"{lake_dir.rstrip('/')}/{name}_data", "popularity", ["id", "path"]
        )
    return out


def ingest_extract_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    records = extract_tracks(inputs.catalog_archives(spark, base_dir))
    return ingest_job(records, "tracks_data", new_run_dir(spark, "tracks_data"))


def ingest_extract_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    records = extract_artists(inputs.catalog_archives(spark, base_dir))
    return ingest_job(records, "artists_data", new_run_dir(spark, "artists_data"))


def archive_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return ar.archive_members(inputs.catalog_archives(spark, base_dir))


def validate_archives_job(archives: DataFrame, good_dir: str, quarantine_dir: str) -> DataFrame:
    """Job: load only loadable records, quarantine the others with their raw text.

    Returns the quarantine: path, member, record, reason, raw.
    """
    bad_parts = []
    for member in ("tracks.csv", "artists.csv"):
        records = ar.csv_records(archives, member, capture_raw=True)
        checked = records.withColumn("reason", ar.record_problem(records, member)).persist()
        good = ar.typed_records(checked.where(F.col("reason").isNull()), member, strict=False)
        good.write.mode("overwrite").parquet(f"{good_dir}/{member.removesuffix('.csv')}")
        bad_parts.append(checked.where(F.col("reason").isNotNull()).select("path", "member", "record", "reason", "raw"))
    bad_parts[0].unionByName(bad_parts[1]).write.mode("overwrite").parquet(quarantine_dir)
    return archives.sparkSession.read.parquet(quarantine_dir)


def validate_archive_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "archive_validation")
    bad = validate_archives_job(inputs.catalog_archives(spark, base_dir), f"{run}/good", f"{run}/quarantine")
    return bad.select("path", "member", "record", "reason")


def catalog_extract_month_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    archives = inputs.catalog_archives(spark, base_dir)
    return ex.month_counts(extract_tracks(archives), extract_artists(archives))


def upsert_current_job(
    spark: SparkSession, records: DataFrame, columns: list[str], current_path: str | None, output_path: str
) -> DataFrame:
    """Job: merge extract records into the current table at ``current_path`` (None for none yet).

    The merged table is written as a new version at ``output_path`` (a table
    cannot be replaced while it is being read); the caller then points
    readers at that version.  Rerunning a month gives an identical version.
    """
    current = spark.read.parquet(current_path) if current_path else None
    ex.upsert_latest(current, records, columns).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def catalog_upsert_latest_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    records = extract_tracks(inputs.catalog_archives(spark, base_dir))
    out = upsert_current_job(spark, records, TRACK_NAMES, None, new_run_dir(spark, "tracks_current"))
    return out.select(*TRACK_NAMES, "first_month", "last_month")


def catalog_upsert_latest_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    records = extract_artists(inputs.catalog_archives(spark, base_dir))
    out = upsert_current_job(spark, records, ARTIST_NAMES, None, new_run_dir(spark, "artists_current"))
    return out.select(*ARTIST_NAMES, "first_month", "last_month")


def extract_changes_job(track_records: DataFrame, path: str) -> DataFrame:
    """Job: write each month's changes into the change table, one partition per month."""
    write_partitions_replacing(ex.popularity_changes(track_records), path, "extract_month")
    return track_records.sparkSession.read.parquet(path)


def extract_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    records = extract_tracks(inputs.catalog_archives(spark, base_dir))
    table = extract_changes_job(records, new_run_dir(spark, "track_changes"))
    return table.select("extract_month", "id", "change", "old_popularity", "new_popularity")


def history_job(
    spark: SparkSession, month_records: DataFrame, history_path: str | None, output_path: str
) -> DataFrame:
    """Job: merge one extract month of artist records into the validity history.

    Changed artists get their current version closed at the month and a new
    current version; the merged history is written as a new version at
    ``output_path``.  Rerunning the latest month gives an identical version.
    """
    if history_path:
        history = spark.read.parquet(history_path)
    else:
        history = ex.validity_history(month_records.limit(0), ARTIST_VALUES)
    ex.merge_history(history, month_records, ARTIST_VALUES).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def months_of(archives: DataFrame) -> list:
    """The extract months at hand, in order; archives are filtered by them before any is opened."""
    return [row[0] for row in archives.select("extract_month").distinct().orderBy("extract_month").collect()]


def artist_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity history of artist values, merged month by month."""
    archives, run = inputs.catalog_archives(spark, base_dir), new_run_dir(spark, "artist_history")
    history = None
    for month in months_of(archives):
        records = extract_artists(archives.where(F.col("extract_month") == month))
        merged = f"{run}/{month}"
        history_job(spark, records, history, merged)
        history = merged
    return spark.read.parquet(history) if history else ex.validity_history(extract_artists(archives), ARTIST_VALUES)


def monthly_fact_job(track_records: DataFrame, artist_records: DataFrame, path: str) -> DataFrame:
    """Job: per extract month, the fact of that month's archives, in month partitions.

    Only months present in the input are replaced, so loading one month
    keeps the others and a rerun gives the same table.
    """
    fact = build_fact(track_records, artist_records, within="extract_month").withColumnRenamed(
        "extract_month", "snapshot_month"
    )
    loaded = track_records.select("extract_month").union(artist_records.select("extract_month")).toDF("snapshot_month")
    write_partitions_replacing(fact, path, "snapshot_month", loaded)
    table = without_empty_partitions(track_records.sparkSession.read.parquet(path), "snapshot_month")
    return table.select("snapshot_month", *FACT_NAMES)


def monthly_fact_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    archives = inputs.catalog_archives(spark, base_dir)
    return monthly_fact_job(extract_tracks(archives), extract_artists(archives), new_run_dir(spark, "fact_snapshots"))


PROFILE_SCHEMA = "period string, table_name string, column_name string, records bigint, missing bigint, distinct_values double, median double"


def profile_job(archives: DataFrame, path: str) -> DataFrame:
    """Job: keep a profile of every raw column for each month; months that have one aren't read again.

    Returns the profiles of all months kept at ``path``, and that of all of them together.
    """
    spark = archives.sparkSession
    for month in months_of(archives):
        if path_exists(spark, f"{path}/extract_month={month}/_SUCCESS"):
            continue
        own = archives.where(F.col("extract_month") == F.lit(month))
        tracks = column_sketches(extract_tracks(own), TRACK_COLUMNS, "tracks")
        artists = column_sketches(extract_artists(own), ARTIST_COLUMNS, "artists")
        tracks.unionByName(artists).coalesce(1).write.mode("overwrite").parquet(f"{path}/extract_month={month}")
    if not path_exists(spark, path):
        return spark.createDataFrame([], PROFILE_SCHEMA)
    kept = spark.read.parquet(path)
    return merged_profiles(kept, F.date_format("extract_month", "yyyy-MM")).unionByName(merged_profiles(kept, F.lit("all")))


def extract_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, missing and distinct values and the median of every raw column, per month and over all months."""
    return profile_job(inputs.catalog_archives(spark, base_dir), new_run_dir(spark, "column-profiles"))
