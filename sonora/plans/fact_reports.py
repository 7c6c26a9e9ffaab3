"""Fact-table job and the dashboard queries over it.

``build_fact_table`` is the flagship job: raw tracks and artists tables in,
the credit-grain fact table out, stored clustered by artist popularity.  The
tile queries build the fact plan from the raw tables and reduce it; Catalyst
prunes every column a tile does not read through the flatten and the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonora.functions.missing import is_missing
from sonora.operators import reports
from sonora.operators.fact import FACT_NAMES, build_fact, credited_artists, credited_tracks, filled_followers, known_artists, track_credits
from sonora.schemas import FACT_COLUMNS
from sonora.plans import inputs
from sonora.session import new_run_dir
from sonora.sources.sinks import write_clustered_table

# DuckDB SQL for the fact table over the raw `tracks` and `artists` views.
FACT_SQL = """
WITH credits AS (
    SELECT t.*, unnest(string_split(translate(t.id_artists, '''[] ', ''), ',')) AS credit
    FROM tracks t
    WHERE t.id_artists IS NOT NULL
)
SELECT c.id AS track_id, c.name AS track_name, c.popularity AS track_popularity,
       c.duration_ms, c.explicit, c.release_date, c.danceability, c.energy, c.key,
       c.loudness, c.mode, c.speechiness, c.acousticness, c.instrumentalness,
       c.liveness, c.valence, c.tempo, c.time_signature,
       a.id AS artist_id,
       CASE WHEN a.followers IS NULL OR isnan(a.followers) THEN 0.0 ELSE a.followers END AS followers,
       a.genres, a.name AS artist_name, a.popularity AS artist_popularity
FROM credits c JOIN artists a ON c.credit = a.id
"""

FACT_ROW_COUNT_SQL = f"SELECT count(*)::BIGINT AS rows FROM ({FACT_SQL})"

TOTAL_TRACKS_SQL = f"SELECT count(DISTINCT track_id)::BIGINT AS total_tracks FROM ({FACT_SQL})"

TOTAL_ARTISTS_SQL = f"SELECT count(DISTINCT artist_id)::BIGINT AS total_artists FROM ({FACT_SQL})"

TOTAL_FOLLOWERS_SQL = f"""
SELECT coalesce(sum(f), 0.0)::DOUBLE AS total_followers
FROM (SELECT artist_id, max(followers) AS f FROM ({FACT_SQL}) GROUP BY artist_id)
"""

TOP_TRACKS_SQL = f"""
SELECT row_number() OVER (ORDER BY track_popularity DESC NULLS LAST, track_id)::BIGINT AS rank,
       track_id, track_name, track_popularity
FROM (SELECT track_id, max(track_name) AS track_name, max(track_popularity) AS track_popularity
      FROM ({FACT_SQL}) GROUP BY track_id)
ORDER BY rank LIMIT 10
"""

TOP_ARTISTS_BY_FOLLOWERS_SQL = f"""
SELECT row_number() OVER (ORDER BY followers DESC NULLS LAST, artist_id)::BIGINT AS rank,
       artist_id, artist_name, followers
FROM (SELECT artist_id, max(artist_name) AS artist_name, max(followers) AS followers
      FROM ({FACT_SQL}) GROUP BY artist_id)
ORDER BY rank LIMIT 10
"""

TOP_ARTISTS_BY_POPULARITY_SQL = f"""
SELECT row_number() OVER (ORDER BY artist_popularity DESC NULLS LAST, artist_id)::BIGINT AS rank,
       artist_id, artist_name, artist_popularity
FROM (SELECT artist_id, max(artist_name) AS artist_name, max(artist_popularity) AS artist_popularity
      FROM ({FACT_SQL}) GROUP BY artist_id)
ORDER BY rank LIMIT 10
"""

POPULARITY_DISTRIBUTION_SQL = f"""
SELECT rank, artist_id, artist_name, artist_popularity,
       CASE WHEN sum(artist_popularity) OVER () = 0 THEN NULL
            ELSE round(artist_popularity / sum(artist_popularity) OVER (), 6) END::DOUBLE AS share
FROM ({TOP_ARTISTS_BY_POPULARITY_SQL})
"""

TOP_ARTISTS_BY_LOUDNESS_SQL = f"""
WITH pairs AS (
    SELECT artist_id, track_id, max(artist_name) AS artist_name,
           max(CASE WHEN isnan(loudness) THEN NULL ELSE loudness END) AS loudness
    FROM ({FACT_SQL}) GROUP BY artist_id, track_id
), per AS (
    SELECT artist_id, max(artist_name) AS artist_name, avg(loudness) AS avg_loudness
    FROM pairs GROUP BY artist_id
)
SELECT row_number() OVER (ORDER BY avg_loudness DESC NULLS LAST, artist_id)::BIGINT AS rank,
       artist_id, artist_name, avg_loudness
FROM per ORDER BY rank LIMIT 10
"""

TRACK_ARTIST_ID_EXPLODE_SQL = """
SELECT id AS track_id, unnest(string_split(translate(id_artists, '''[] ', ''), ',')) AS artist_ref
FROM tracks WHERE id_artists IS NOT NULL
"""

UNKNOWN_ARTIST_CREDITS_SQL = f"""
SELECT track_id, artist_ref AS artist_id, count(*)::BIGINT AS credits
FROM ({TRACK_ARTIST_ID_EXPLODE_SQL}) c
WHERE artist_ref <> '' AND artist_ref NOT IN (SELECT id FROM artists WHERE id IS NOT NULL)
GROUP BY track_id, artist_ref
"""


def _missing_profile_sql() -> str:
    """DuckDB SQL for the before/after-fill missing counts, one SELECT per fact column and stage."""
    floating = {c for c, t in FACT_COLUMNS if t == "double"}
    raw = FACT_SQL.replace(
        "CASE WHEN a.followers IS NULL OR isnan(a.followers) THEN 0.0 ELSE a.followers END AS followers",
        "a.followers AS followers",
    )
    parts = []
    for stage in ("before_fill", "after_fill"):
        for c in FACT_NAMES:
            if stage == "after_fill" and c == "followers":
                cond = "false"
            elif c in floating:
                cond = f"{c} IS NULL OR isnan({c})"
            else:
                cond = f"{c} IS NULL"
            parts.append(
                f"SELECT '{stage}' AS stage, '{c}' AS column_name, "
                f"count(*) FILTER (WHERE {cond})::BIGINT AS missing FROM raw"
            )
    return f"WITH raw AS ({raw})\n" + "\nUNION ALL\n".join(parts)


# DuckDB SQL: missing values per fact column before and after the followers fill.
MISSING_PROFILE_SQL = _missing_profile_sql()


def _tile_sql(tile: str, sql: str, id_col: str | None, name_col: str | None, value: str) -> str:
    if id_col is None:
        return (
            f"SELECT '{tile}' AS tile, 1::BIGINT AS rank, NULL::VARCHAR AS entity_id, "
            f"NULL::VARCHAR AS entity_name, {value}::DOUBLE AS value FROM ({sql})"
        )
    return (
        f"SELECT '{tile}' AS tile, rank, {id_col} AS entity_id, {name_col} AS entity_name, "
        f"{value}::DOUBLE AS value FROM ({sql})"
    )


# DuckDB SQL: all eight tiles as one long result.
DASHBOARD_REPORT_SQL = "\nUNION ALL\n".join([
    _tile_sql("total_tracks", TOTAL_TRACKS_SQL, None, None, "total_tracks"),
    _tile_sql("total_artists", TOTAL_ARTISTS_SQL, None, None, "total_artists"),
    _tile_sql("total_followers", TOTAL_FOLLOWERS_SQL, None, None, "total_followers"),
    _tile_sql("top_tracks", TOP_TRACKS_SQL, "track_id", "track_name", "track_popularity"),
    _tile_sql("top_artists_by_followers", TOP_ARTISTS_BY_FOLLOWERS_SQL, "artist_id", "artist_name", "followers"),
    _tile_sql("top_artists_by_popularity", TOP_ARTISTS_BY_POPULARITY_SQL, "artist_id", "artist_name", "artist_popularity"),
    _tile_sql("popularity_distribution", POPULARITY_DISTRIBUTION_SQL, "artist_id", "artist_name", "share"),
    _tile_sql("top_artists_by_loudness", TOP_ARTISTS_BY_LOUDNESS_SQL, "artist_id", "artist_name", "avg_loudness"),
])


def fact_of(spark: SparkSession, base_dir: str, fill_followers: bool = True) -> DataFrame:
    """The fact plan over the raw tables in ``base_dir`` (not materialized)."""
    return build_fact(inputs.tracks(spark, base_dir), inputs.artists(spark, base_dir), fill_followers)


def build_fact_table(
    spark: SparkSession, tracks_table: str, artists_table: str, output_table: str, path: str
) -> DataFrame:
    """Job: read two catalog tables, write the fact table clustered by artist_popularity.

    The previous table of that name is replaced; its files are stored at ``path``.
    """
    fact = build_fact(spark.table(tracks_table), spark.table(artists_table), split_hot=True)
    return write_clustered_table(
        fact, output_table, path, "artist_popularity", ["artist_id", "track_id"]
    )


def build_tracks_artists_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table written as a clustered catalog table and read back."""
    path = new_run_dir(spark, "tracks_artists_data")
    suffix = path.rsplit("-", 1)[-1]
    tracks_view, artists_view = f"raw_tracks_{suffix}", f"raw_artists_{suffix}"
    inputs.tracks(spark, base_dir).createOrReplaceTempView(tracks_view)
    inputs.artists(spark, base_dir).createOrReplaceTempView(artists_view)
    return build_fact_table(spark, tracks_view, artists_view, "tracks_artists_data", path)


def fact_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return fact_of(spark, base_dir).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def fact_sample_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Any five fact rows, for a look at the table's shape."""
    return fact_of(spark, base_dir).limit(5)


def missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per fact column before and after the followers fill.

    Both stages come from one scan: the unfilled fact is filled beside its own
    columns, and one aggregation counts every column; ``unpivot`` makes it long.
    """
    raw = fact_of(spark, base_dir, fill_followers=False)
    both = raw.withColumn("filled", filled_followers(F.col("followers")))
    counts = []
    for c in FACT_NAMES:
        counts.append(F.count_if(is_missing(both, c)).cast("bigint").alias(f"before_fill|{c}"))
        after = is_missing(both, "filled" if c == "followers" else c)
        counts.append(F.count_if(after).cast("bigint").alias(f"after_fill|{c}"))
    wide = both.agg(*counts)
    long = wide.unpivot([], [c for c in wide.columns], "key", "missing")
    parts = F.split(F.col("key"), r"\|")
    return long.select(
        parts[0].alias("stage"), parts[1].alias("column_name"), F.col("missing").cast("bigint")
    )


def total_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.total_tracks_tile(fact_of(spark, base_dir))


def credits_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (artist_id, track_id) credit, whether the artist is known or not."""
    return credited_tracks(inputs.tracks(spark, base_dir))


def artists_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per credited artist; equal to reducing the fact, without building it."""
    return credited_artists(inputs.tracks(spark, base_dir), inputs.artists(spark, base_dir))


def total_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.total_artists_tile(artists_of(spark, base_dir))


def total_followers(spark: SparkSession, base_dir: str) -> DataFrame:
    artists = artists_of(spark, base_dir)
    return reports.total_followers_tile(artists, artists)


def top_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_tracks_tile(fact_of(spark, base_dir))


def top_artists_by_followers(spark: SparkSession, base_dir: str) -> DataFrame:
    artists = artists_of(spark, base_dir)
    return reports.top_artists_by_followers_tile(artists, artists=artists)


def top_artists_by_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    artists = artists_of(spark, base_dir)
    return reports.top_artists_by_popularity_tile(artists, artists=artists)


def popularity_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    artists = artists_of(spark, base_dir)
    return reports.popularity_distribution_tile(artists, artists=artists)


def top_artists_by_loudness(spark: SparkSession, base_dir: str) -> DataFrame:
    loudness = reports.mean_loudness(credits_of(spark, base_dir))
    return reports.top_artists_by_loudness_tile(loudness, known_artists(inputs.artists(spark, base_dir)))


def dashboard_report_job(tracks: DataFrame, artists: DataFrame, output_dir: str, k: int = reports.DEFAULT_K) -> DataFrame:
    """Job: all eight tiles from one pass over the credits, one dataset per tile.

    Credits are reduced once to (artist_id, track_id) pairs, which every tile
    reads from a persisted copy; the long result is written partitioned by
    tile, giving one folder per tile for the dashboard.
    """
    pairs = credited_tracks(tracks).persist()
    known = known_artists(artists).persist()
    try:
        credited = known.join(pairs.select("artist_id").distinct(), "artist_id", "left_semi")
        with_artist = pairs.join(known.select("artist_id"), "artist_id", "left_semi")
        tiles = reports.dashboard_tiles(credited, reports.per_track(with_artist), reports.mean_loudness(pairs), k)
        reports.long_report(tiles).write.mode("overwrite").partitionBy("tile").parquet(output_dir)
    finally:
        pairs.unpersist()
        known.unpersist()
    spark = tracks.sparkSession
    return spark.read.parquet(output_dir).select("tile", "rank", "entity_id", "entity_name", "value")


def dashboard_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All eight tiles in one long result (tile, rank, entity_id, entity_name, value)."""
    return dashboard_report_job(inputs.tracks(spark, base_dir), inputs.artists(spark, base_dir), new_run_dir(spark, "dashboard"))


def track_artist_id_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per tracks row and credit piece of its id list, before any join."""
    return track_credits(inputs.tracks(spark, base_dir))


def unknown_artist_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credits naming an artist id absent from artists, with their occurrence count.

    Credits are first counted per (track, artist) pair, then an anti-join
    against the distinct artist ids keeps the unknown ones.
    """
    credits = track_credits(inputs.tracks(spark, base_dir)).where(F.col("artist_ref") != "")
    counted = credits.groupBy("track_id", F.col("artist_ref").alias("artist_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("credits")
    )
    known = inputs.artists(spark, base_dir).select(F.col("id").alias("artist_id")).distinct()
    return counted.join(known, "artist_id", "left_anti").select("track_id", "artist_id", "credits")
