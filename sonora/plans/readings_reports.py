"""Queries over the popularity reading log: snapshots, lateness, trends, leaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonora.operators import readings as rd
from sonora.operators.asof import asof_join
from sonora.operators.catalog import artist_genres
from sonora.operators.fact import track_credits
from sonora.plans import inputs
from sonora.plans.catalog_profiles import ARTIST_GENRE_PAIRS_SQL
from sonora.plans.fact_reports import TRACK_ARTIST_ID_EXPLODE_SQL
from sonora.session import new_run_dir
from sonora.sources.sinks import clustered, write_partitions_replacing

# DuckDB SQL: deduplicated readings.
READINGS_DEDUP_SQL = "SELECT DISTINCT ON (reading_id) * FROM popularity_readings"

# DuckDB SQL: the monthly snapshot of valid readings.
READINGS_MONTHLY_SNAPSHOT_SQL = """
WITH c AS (
    SELECT lower(trim(entity_type)) AS kind, entity_id, popularity, followers, observed_at, reading_id,
           date_trunc('month', observed_at)::DATE AS month
    FROM (SELECT DISTINCT ON (reading_id) * FROM popularity_readings)
    WHERE lower(trim(entity_type)) IN ('track', 'artist') AND popularity BETWEEN 0 AND 100
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY kind, entity_id, month
                                 ORDER BY observed_at DESC, reading_id DESC) AS rn,
           count(*) OVER (PARTITION BY kind, entity_id, month) AS n
    FROM c
)
SELECT kind AS entity_type, entity_id, month, popularity, followers, n::BIGINT AS readings
FROM ranked WHERE rn = 1
"""

# DuckDB SQL: lateness per observed month.
READINGS_LATE_ARRIVALS_SQL = """
SELECT date_trunc('month', observed_at)::DATE AS month,
       count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE loaded_at - observed_at > INTERVAL 1 DAY)::BIGINT AS late_1d,
       count(*) FILTER (WHERE loaded_at >= date_trunc('month', observed_at) + INTERVAL 1 MONTH
                                          + INTERVAL 7 DAY)::BIGINT AS after_close,
       max(floor((epoch_us(loaded_at) - epoch_us(observed_at)) / 1000000))::BIGINT AS max_delay_s
FROM (SELECT DISTINCT ON (reading_id) * FROM popularity_readings)
GROUP BY 1
"""

_SNAPSHOT = READINGS_MONTHLY_SNAPSHOT_SQL

# DuckDB SQL: monthly top 10 artists.
TOP_ARTISTS_MONTHLY_SQL = f"""
SELECT month, rank, artist_id, popularity FROM (
    SELECT month, row_number() OVER (PARTITION BY month ORDER BY popularity DESC, entity_id)::BIGINT AS rank,
           entity_id AS artist_id, popularity
    FROM ({_SNAPSHOT}) WHERE entity_type = 'artist'
) WHERE rank <= 10
"""

# DuckDB SQL: yearly top 10 tracks by mean monthly popularity.
TOP_TRACKS_YEARLY_SQL = f"""
SELECT year, rank, track_id, avg_popularity, months FROM (
    SELECT year, row_number() OVER (PARTITION BY year ORDER BY avg_popularity DESC, entity_id)::BIGINT AS rank,
           entity_id AS track_id, avg_popularity, months
    FROM (SELECT year(month)::BIGINT AS year, entity_id, avg(popularity) AS avg_popularity,
                 count(*)::BIGINT AS months
          FROM ({_SNAPSHOT}) WHERE entity_type = 'track' GROUP BY 1, 2)
) WHERE rank <= 10
"""


def _trending_sql(kind: str, id_col: str) -> str:
    return f"""
SELECT month, rank, {id_col}, popularity, delta FROM (
    SELECT s.month, row_number() OVER (PARTITION BY s.month
               ORDER BY s.popularity - p.popularity DESC, s.popularity DESC, s.entity_id)::BIGINT AS rank,
           s.entity_id AS {id_col}, s.popularity, (s.popularity - p.popularity)::BIGINT AS delta
    FROM ({_SNAPSHOT}) s JOIN ({_SNAPSHOT}) p
      ON s.entity_type = p.entity_type AND s.entity_id = p.entity_id
     AND p.month = s.month - INTERVAL 1 MONTH
    WHERE s.entity_type = '{kind}'
) WHERE rank <= 10
"""


# DuckDB SQL: artists with the largest month-over-month gain.
TRENDING_ARTISTS_SQL = _trending_sql("artist", "artist_id")
# DuckDB SQL: tracks with the largest month-over-month gain.
TRENDING_TRACKS_SQL = _trending_sql("track", "track_id")

# DuckDB SQL: month-over-month follower change per artist.
FOLLOWERS_GROWTH_MONTHLY_SQL = f"""
SELECT s.entity_id AS artist_id, s.month, s.followers, p.followers AS prev_followers,
       s.followers - p.followers AS growth
FROM ({_SNAPSHOT}) s LEFT JOIN ({_SNAPSHOT}) p
  ON p.entity_type = 'artist' AND s.entity_id = p.entity_id AND p.month = s.month - INTERVAL 1 MONTH
WHERE s.entity_type = 'artist'
"""

# DuckDB SQL: readings failing validation, one row per failed rule.
READINGS_INVALID_QUARANTINE_SQL = """
WITH r AS (
    SELECT reading_id, lower(trim(entity_type)) AS kind, entity_id, popularity
    FROM (SELECT DISTINCT ON (reading_id) * FROM popularity_readings)
)
SELECT reading_id, 'bad_type' AS reason FROM r WHERE kind NOT IN ('track', 'artist')
UNION ALL
SELECT reading_id, 'bad_popularity' FROM r WHERE popularity IS NULL OR popularity < 0 OR popularity > 100
UNION ALL
SELECT reading_id, 'unknown_entity' FROM r
WHERE (kind = 'track' AND entity_id NOT IN (SELECT id FROM tracks WHERE id IS NOT NULL))
   OR (kind = 'artist' AND entity_id NOT IN (SELECT id FROM artists WHERE id IS NOT NULL))
"""


# DuckDB SQL: entities receiving at least 1% of all deduplicated readings, with exact shares.
APPROX_HEAVY_ENTITIES_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) entity_id FROM popularity_readings),
c AS (SELECT entity_id, count(*) AS n FROM r GROUP BY entity_id)
SELECT entity_id, n / (SELECT count(*) FROM r)::DOUBLE AS share
FROM c WHERE n >= 0.01 * (SELECT count(*) FROM r)
"""


def snapshot_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return rd.monthly_snapshot(inputs.popularity_readings(spark, base_dir))


def readings_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return rd.dedup_readings(inputs.popularity_readings(spark, base_dir))


def write_monthly_snapshot(readings: DataFrame, path: str) -> DataFrame:
    """Job: write the monthly snapshot partitioned by month, replacing only months in the input."""
    ordered = clustered(rd.monthly_snapshot(readings), "month", ["entity_type", "entity_id"])
    write_partitions_replacing(ordered, path, "month")
    return readings.sparkSession.read.parquet(path)


def readings_monthly_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The snapshot table written by month and read back."""
    path = new_run_dir(spark, "readings_snapshot")
    table = write_monthly_snapshot(inputs.popularity_readings(spark, base_dir), path)
    return table.select("entity_type", "entity_id", "month", "popularity", "followers", "readings")


def readings_late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return rd.late_arrivals(inputs.popularity_readings(spark, base_dir))


def quarantine_readings_job(
    readings: DataFrame, tracks: DataFrame, artists: DataFrame, passing_path: str, quarantine_path: str
) -> DataFrame:
    """Job: write passing readings onward and failing ones with their reasons."""
    checked = rd.reading_failures(readings, tracks, artists).persist()
    try:
        checked.where(F.size("reasons") == 0).drop("reasons", "kind").write.mode("overwrite").parquet(
            passing_path
        )
        checked.where(F.size("reasons") > 0).select(
            *readings.columns, F.explode("reasons").alias("reason")
        ).write.mode("overwrite").parquet(quarantine_path)
    finally:
        checked.unpersist()
    return readings.sparkSession.read.parquet(quarantine_path)


def readings_invalid_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "readings_validation")
    quarantined = quarantine_readings_job(
        inputs.popularity_readings(spark, base_dir),
        inputs.tracks(spark, base_dir),
        inputs.artists(spark, base_dir),
        f"{run}/passing",
        f"{run}/quarantine",
    )
    return quarantined.select("reading_id", "reason")


def approx_heavy_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    return rd.heavy_entities(inputs.popularity_readings(spark, base_dir))


def approx_distinct_entities_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return rd.distinct_entities_monthly(inputs.popularity_readings(spark, base_dir))


def trending_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    return rd.trending(snapshot_of(spark, base_dir), "artist", "artist_id")


def trending_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    return rd.trending(snapshot_of(spark, base_dir), "track", "track_id")


def top_artists_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return rd.monthly_leaders(snapshot_of(spark, base_dir), "artist", "artist_id")


def top_tracks_yearly(spark: SparkSession, base_dir: str) -> DataFrame:
    return rd.yearly_leaders(snapshot_of(spark, base_dir), "track", "track_id")


def followers_growth_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return rd.followers_growth(snapshot_of(spark, base_dir))


def artist_popularity_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per artist: next month's popularity from the trend of its monthly snapshots."""
    return rd.popularity_forecast(snapshot_of(spark, base_dir), "artist")


# DuckDB SQL: per genre and month, artists with a snapshot and their mean popularity.
GENRE_POPULARITY_TREND_SQL = f"""
SELECT g.genre, s.month, count(*)::BIGINT AS artists, avg(s.popularity) AS avg_popularity
FROM ({READINGS_MONTHLY_SNAPSHOT_SQL}) s JOIN ({ARTIST_GENRE_PAIRS_SQL}) g ON s.entity_id = g.artist_id
WHERE s.entity_type = 'artist'
GROUP BY g.genre, s.month
"""


def genre_popularity_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly mean popularity of each genre's artists, from the reading snapshots."""
    return rd.genre_popularity_trend(snapshot_of(spark, base_dir), artist_genres(inputs.artists(spark, base_dir)))


# DuckDB SQL: track readings with the newest reading of each credited artist up to then.
TRACK_READINGS_ARTIST_ASOF_SQL = f"""
WITH r AS (
    SELECT *, lower(trim(entity_type)) AS kind FROM (SELECT DISTINCT ON (reading_id) * FROM popularity_readings)
    WHERE lower(trim(entity_type)) IN ('track', 'artist') AND popularity BETWEEN 0 AND 100
), asked AS (
    SELECT r.reading_id, c.artist_ref AS artist_id, r.entity_id AS track_id, r.observed_at, r.popularity AS track_popularity
    FROM r JOIN (SELECT DISTINCT track_id, artist_ref FROM ({TRACK_ARTIST_ID_EXPLODE_SQL}) WHERE artist_ref != '') c
    ON r.kind = 'track' AND r.entity_id = c.track_id
), told AS (
    SELECT * FROM r WHERE kind = 'artist'
    QUALIFY row_number() OVER (PARTITION BY entity_id, observed_at ORDER BY reading_id DESC) = 1
)
SELECT asked.*, told.popularity AS artist_popularity, told.followers AS artist_followers, told.observed_at AS artist_observed_at
FROM asked ASOF LEFT JOIN told ON asked.artist_id = told.entity_id AND asked.observed_at >= told.observed_at
"""


def readings_with_artists(readings: DataFrame, tracks: DataFrame) -> DataFrame:
    """Every valid track reading, once per credited artist, with the artist's newest reading up to then."""
    valid = rd.snapshot_candidates(rd.dedup_readings(readings))
    credits = track_credits(tracks).where("artist_ref != ''").distinct()
    asked = valid.where("kind = 'track'").select("reading_id", F.col("entity_id").alias("track_id"), "observed_at", F.col("popularity").alias("track_popularity"))
    asked = asked.join(credits, "track_id").withColumnRenamed("artist_ref", "artist_id")
    told = valid.where("kind = 'artist'").select(F.col("entity_id").alias("artist_id"), "observed_at", "reading_id", "popularity", "followers")
    return asof_join(asked, told, "artist_id", "observed_at", "reading_id", ["popularity", "followers"]).select(
        "reading_id", "artist_id", "track_id", "observed_at", "track_popularity",
        F.col("found.popularity").alias("artist_popularity"),
        F.col("found.followers").alias("artist_followers"),
        F.col("found.observed_at").alias("artist_observed_at"),
    )


def track_readings_artist_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings_with_artists(inputs.popularity_readings(spark, base_dir), inputs.tracks(spark, base_dir))
