"""Jobs that bring the catalog up to date: latest readings, missing artists, monthly dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sonora.functions.dates import valid_release_date
from sonora.functions.lists import credit_pieces, quoted_items
from sonora.functions.missing import nan_to_null
from sonora.operators import readings as rd
from sonora.operators import reports
from sonora.operators.fact import FACT_NAMES, build_fact, explode_credits
from sonora.plans import inputs
from sonora.plans.extract_jobs import extract_artists, extract_tracks
from sonora.session import new_run_dir
from sonora.sources.sinks import clustered, write_clustered_table


def current_readings(readings: DataFrame, kind: str) -> DataFrame:
    """(id, popularity_now, followers_now): each entity's valid reading observed last."""
    valid = rd.snapshot_candidates(readings).where(F.col("kind") == kind)
    last = F.max(F.struct("observed_at", "reading_id", "popularity", "followers")).alias("last")
    return valid.groupBy(F.col("entity_id").alias("id")).agg(last).select(
        "id", F.col("last.popularity").alias("popularity_now"), nan_to_null(F.col("last.followers")).alias("followers_now")
    )


def refreshed_fact(tracks: DataFrame, artists: DataFrame, readings: DataFrame) -> DataFrame:
    """The fact with current popularity and followers.

    Readings meet the tracks and artists tables, not the far longer fact.
    """
    popularity = F.coalesce("popularity_now", "popularity")
    tracks_now = tracks.join(current_readings(readings, "track"), "id", "left").withColumn("popularity", popularity)
    artists_now = artists.join(current_readings(readings, "artist"), "id", "left").withColumns(
        {"popularity": popularity, "followers": F.coalesce("followers_now", "followers")}
    )
    return build_fact(tracks_now, artists_now)


def fact_current_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The refreshed fact, stored by artist popularity in place of the previous one."""
    fact = refreshed_fact(*(read(spark, base_dir) for read in (inputs.tracks, inputs.artists, inputs.popularity_readings)))
    table = write_clustered_table(fact, "tracks_artists_now", new_run_dir(spark, "tracks_artists_now"), "artist_popularity", ["artist_id", "track_id"])
    return table.select(*FACT_NAMES)


def unknown_artists(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """(id, name, tracks): credited ids without an artists row, with the name most of their tracks give them.

    A tracks row names its credits only if it has as many names as credits.
    """
    ids, names = credit_pieces(F.col("id_artists")), quoted_items(F.col("artists"))
    paired = F.when(F.size(ids) == F.size(names), names)
    credits = tracks.select(F.col("id").alias("track_id"), paired.alias("names"), F.posexplode(ids).alias("at", "id"))
    credits = credits.where("id != ''").select("id", "track_id", F.get("names", F.col("at")).alias("name")).distinct()
    unknown = credits.join(artists.select("id"), "id", "left_anti")
    named = unknown.where("name IS NOT NULL").groupBy("id", "name").agg(F.count(F.lit(1)).alias("n"))
    best = named.groupBy("id").agg(F.min(F.struct((-F.col("n")).alias("rank"), "name")).alias("best"))
    counted = unknown.groupBy("id", "track_id").agg(F.lit(1).alias("one")).groupBy("id").agg(F.count("one").cast("bigint").alias("tracks"))
    return counted.join(best, "id", "left").select("id", F.col("best.name").alias("name"), "tracks")


def completed_artists(artists: DataFrame, recovered: DataFrame) -> DataFrame:
    """The artists table with recovered ones added; ids that it has already are left alone."""
    new = recovered.select("id", "name").join(artists.select("id"), "id", "left_anti")
    return artists.unionByName(new, allowMissingColumns=True)


def unknown_artist_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artists missing from the artists table; the completed table is written beside them."""
    artists, run = inputs.artists(spark, base_dir), new_run_dir(spark, "recovered-artists")
    unknown_artists(inputs.tracks(spark, base_dir), artists).write.parquet(f"{run}/recovered")
    recovered = spark.read.parquet(f"{run}/recovered")
    completed_artists(artists, recovered).write.parquet(f"{run}/artists")
    return recovered


def release_cadence(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Per credited artist: how many days it released on, and the median gap between them."""
    text = F.col("release_date")
    day = F.when(valid_release_date(text) & (F.length(text) == 10), F.try_to_date(text, "yyyy-MM-dd"))
    days = explode_credits(tracks.select("id_artists", day.alias("day")), "artist_id").select("artist_id", "day").distinct()
    days = days.join(artists.select(F.col("id").alias("artist_id")), "artist_id", "left_semi")
    later = F.lead("day").over(Window.partitionBy("artist_id").orderBy("day"))
    return days.withColumn("gap", F.datediff(later, "day")).groupBy("artist_id").agg(
        F.count("day").cast("bigint").alias("release_dates"), F.median("gap").alias("median_gap_days")
    )


def artist_release_cadence(spark: SparkSession, base_dir: str) -> DataFrame:
    return release_cadence(inputs.tracks(spark, base_dir), inputs.artists(spark, base_dir))


def reading_gaps(snapshot: DataFrame) -> DataFrame:
    """Runs of months without a snapshot between two months of an entity that have one."""
    before = F.lag("month").over(Window.partitionBy("entity_type", "entity_id").orderBy("month"))
    months = F.months_between("month", "before").cast("bigint") - 1
    return snapshot.select("entity_type", "entity_id", "month", before.alias("before")).where(months > 0).select(
        "entity_type",
        "entity_id",
        F.add_months("before", 1).alias("first_missing"),
        F.add_months("month", -1).alias("last_missing"),
        months.alias("months"),
    )


def readings_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reading_gaps(rd.monthly_snapshot(inputs.popularity_readings(spark, base_dir)))


def refresh_month(archives: DataFrame, month: object, lake_dir: str) -> None:
    """Job: one month's raw tables, fact and dashboard tiles, each in a folder of that month; a rerun replaces them."""
    spark, own = archives.sparkSession, archives.where(F.col("extract_month") == F.lit(month))
    loaded = []
    for name, records in (("tracks", extract_tracks(own)), ("artists", extract_artists(own))):
        path = f"{lake_dir}/{name}/snapshot_month={month}"
        records.write.mode("overwrite").parquet(path)
        loaded.append(spark.read.parquet(path))
    path = f"{lake_dir}/fact/snapshot_month={month}"
    clustered(build_fact(*loaded), "artist_popularity", ["artist_id", "track_id"]).write.mode("overwrite").parquet(path)
    tiles = reports.long_report(reports.fact_tiles(spark.read.parquet(path)))
    tiles.write.mode("overwrite").parquet(f"{lake_dir}/tiles/snapshot_month={month}")


def monthly_dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """All eight dashboard tiles of every extract month."""
    archives, lake = inputs.catalog_archives(spark, base_dir), new_run_dir(spark, "monthly-dashboards")
    for row in archives.select("extract_month").distinct().orderBy("extract_month").collect():
        refresh_month(archives, row.extract_month, lake)
    tiles = spark.read.parquet(f"{lake}/tiles")
    return tiles.select(F.col("snapshot_month").cast("date"), "tile", "rank", "entity_id", "entity_name", "value")
