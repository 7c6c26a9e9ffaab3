"""Queries profiling the raw catalog tables and the credits in the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonora.operators import catalog
from sonora.operators.ranking import with_positions
from sonora.plans import inputs
from sonora.plans.fact_reports import credits_of
from sonora.session import new_run_dir

# DuckDB SQL: one row per distinct artist id.
ARTISTS_DISTINCT_SQL = "SELECT DISTINCT ON (id) id, followers, genres, name, popularity FROM artists"

# DuckDB SQL: artists per popularity band.
ARTIST_POPULARITY_HISTOGRAM_SQL = """
SELECT least(floor(popularity / 10), 9)::BIGINT AS band, count(DISTINCT id)::BIGINT AS artists
FROM artists WHERE popularity IS NOT NULL GROUP BY 1
"""

# DuckDB SQL: the per-year profile of distinct tracks.
RELEASE_YEAR_PROFILE_SQL = """
WITH per AS (
    SELECT id, max(popularity) AS popularity, any_value(release_date) AS release_date,
           any_value(explicit) AS explicit, any_value(danceability) AS danceability,
           any_value(energy) AS energy, any_value(loudness) AS loudness
    FROM tracks GROUP BY id
), y AS (
    SELECT *, CASE WHEN regexp_full_match(substr(release_date, 1, 4), '[0-9]{4}')
                    AND substr(release_date, 1, 4) <> '0000'
                   THEN substr(release_date, 1, 4)::BIGINT END AS year
    FROM per
)
SELECT year, count(*)::BIGINT AS tracks, avg(popularity) AS avg_popularity,
       avg(explicit) AS explicit_share,
       avg(CASE WHEN isnan(danceability) THEN NULL ELSE danceability END) AS avg_danceability,
       avg(CASE WHEN isnan(energy) THEN NULL ELSE energy END) AS avg_energy,
       avg(CASE WHEN isnan(loudness) THEN NULL ELSE loudness END) AS avg_loudness
FROM y WHERE year IS NOT NULL GROUP BY year
"""

# DuckDB SQL: ids in two or more rows with their distinct versions.
REPEATED_TRACK_IDS_SQL = """
WITH v AS (
    SELECT id, count(*) AS n FROM tracks
    GROUP BY id, name, popularity, duration_ms, explicit, artists, id_artists, release_date,
             danceability, energy, key, loudness, mode, speechiness, acousticness,
             instrumentalness, liveness, valence, tempo, time_signature
)
SELECT id, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions FROM v GROUP BY id HAVING sum(n) >= 2
"""

# DuckDB SQL: per artist the most popular track.
MOST_POPULAR_TRACK_PER_ARTIST_SQL = """
WITH pairs AS (
    SELECT artist_id, track_id, max(track_popularity) AS p FROM ({fact}) GROUP BY 1, 2
)
SELECT artist_id, track_id, p::BIGINT AS track_popularity FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY p DESC, track_id) AS rn
    FROM pairs WHERE p IS NOT NULL
) WHERE rn = 1
"""

# DuckDB SQL: per credited artist its catalog statistics.
ARTIST_CATALOG_STATS_SQL = """
WITH pairs AS (
    SELECT artist_id, track_id, max(track_popularity) AS popularity,
           max(CASE WHEN regexp_full_match(substr(release_date, 1, 4), '[0-9]{{4}}')
                     AND substr(release_date, 1, 4) <> '0000'
                    THEN substr(release_date, 1, 4)::BIGINT END) AS year,
           max(explicit) AS explicit
    FROM ({fact}) GROUP BY 1, 2
)
SELECT artist_id, count(*)::BIGINT AS tracks, avg(popularity) AS avg_track_popularity,
       min(year) AS first_year, max(year) AS last_year,
       count(*) FILTER (WHERE explicit = 1)::BIGINT AS explicit_tracks
FROM pairs GROUP BY artist_id
"""


# DuckDB SQL: one row per artist and distinct genre of its quoted genre list.
ARTIST_GENRE_PAIRS_SQL = r"""
WITH a AS (SELECT DISTINCT ON (id) id, genres FROM artists),
parsed AS (
    SELECT id, regexp_extract_all(genres, '(''[^'']*''|"[^"]*")') AS raw
    FROM a
    WHERE regexp_full_match(genres, '\[\s*((''[^'']*''|"[^"]*")(\s*,\s*(''[^'']*''|"[^"]*"))*)?\s*\]')
),
items AS (
    SELECT id, pos, substr(item, 2, length(item) - 2) AS genre
    FROM (SELECT id, unnest(raw) AS item, generate_subscripts(raw, 1) AS pos FROM parsed)
)
SELECT id AS artist_id, genre, min(pos)::BIGINT AS position FROM items GROUP BY id, genre
"""

# DuckDB SQL: per genre, artists carrying it, their followers and mean popularity.
GENRE_ARTIST_STATS_SQL = f"""
WITH a AS (SELECT DISTINCT ON (id) id, followers, popularity FROM artists)
SELECT g.genre, count(*)::BIGINT AS artists,
       sum(CASE WHEN a.followers IS NULL OR isnan(a.followers) THEN 0.0 ELSE a.followers END)::DOUBLE AS total_followers,
       avg(a.popularity) AS avg_popularity
FROM ({ARTIST_GENRE_PAIRS_SQL}) g JOIN a ON g.artist_id = a.id
GROUP BY g.genre
"""

# DuckDB SQL: name keys shared by several artist ids.
ARTIST_NAME_COLLISIONS_SQL = r"""
SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name_key, count(DISTINCT id)::BIGINT AS artists
FROM artists WHERE name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""

# DuckDB SQL: tracks released several times under different ids by the same artists.
TRACK_DUPLICATE_RELEASES_SQL = r"""
WITH t AS (SELECT DISTINCT ON (id) id, name, id_artists FROM tracks),
k AS (
    SELECT id,
           lower(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS name_key,
           array_to_string(list_sort(list_distinct(list_filter(
               string_split(translate(id_artists, '''[] ', ''), ','), lambda p: p <> ''))), ',') AS artist_ids
    FROM t
)
SELECT name_key, artist_ids, count(*)::BIGINT AS releases, min(id) AS first_id
FROM k WHERE name_key IS NOT NULL AND name_key <> '' AND artist_ids IS NOT NULL AND artist_ids <> ''
GROUP BY 1, 2 HAVING count(*) >= 2
"""

# DuckDB SQL: raw tracks rows failing a rule, one row per failed rule.
VALIDATE_TRACKS_QUARANTINE_SQL = r"""
WITH t AS (SELECT id, id_artists, popularity, release_date FROM tracks)
SELECT id, 'no_artists' AS reason FROM t
WHERE id_artists IS NULL
   OR len(list_filter(string_split(translate(id_artists, '''[] ', ''), ','), lambda p: p <> '')) = 0
UNION ALL
SELECT id, 'bad_popularity' FROM t WHERE popularity IS NULL OR popularity < 0 OR popularity > 100
UNION ALL
SELECT id, 'bad_release_date' FROM t
WHERE release_date IS NULL
   OR NOT (
        regexp_full_match(release_date, '[1-9][0-9]{3}')
     OR regexp_full_match(release_date, '[1-9][0-9]{3}-(0[1-9]|1[0-2])')
     OR (regexp_full_match(release_date, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}')
         AND coalesce(strftime(try_strptime(release_date, '%Y-%m-%d'), '%Y-%m-%d') = release_date, false))
   )
"""

# DuckDB SQL: one-row missing-value profile of raw tracks.
MISSING_COUNTS_WIDE_SQL = """
SELECT count(*) FILTER (WHERE id IS NULL)::BIGINT AS id,
       count(*) FILTER (WHERE name IS NULL)::BIGINT AS name,
       count(*) FILTER (WHERE popularity IS NULL)::BIGINT AS popularity,
       count(*) FILTER (WHERE duration_ms IS NULL)::BIGINT AS duration_ms,
       count(*) FILTER (WHERE explicit IS NULL)::BIGINT AS explicit,
       count(*) FILTER (WHERE artists IS NULL)::BIGINT AS artists,
       count(*) FILTER (WHERE id_artists IS NULL)::BIGINT AS id_artists,
       count(*) FILTER (WHERE release_date IS NULL)::BIGINT AS release_date,
       count(*) FILTER (WHERE danceability IS NULL OR isnan(danceability))::BIGINT AS danceability,
       count(*) FILTER (WHERE energy IS NULL OR isnan(energy))::BIGINT AS energy,
       count(*) FILTER (WHERE key IS NULL)::BIGINT AS key,
       count(*) FILTER (WHERE loudness IS NULL OR isnan(loudness))::BIGINT AS loudness,
       count(*) FILTER (WHERE mode IS NULL)::BIGINT AS mode,
       count(*) FILTER (WHERE speechiness IS NULL OR isnan(speechiness))::BIGINT AS speechiness,
       count(*) FILTER (WHERE acousticness IS NULL OR isnan(acousticness))::BIGINT AS acousticness,
       count(*) FILTER (WHERE instrumentalness IS NULL OR isnan(instrumentalness))::BIGINT AS instrumentalness,
       count(*) FILTER (WHERE liveness IS NULL OR isnan(liveness))::BIGINT AS liveness,
       count(*) FILTER (WHERE valence IS NULL OR isnan(valence))::BIGINT AS valence,
       count(*) FILTER (WHERE tempo IS NULL OR isnan(tempo))::BIGINT AS tempo,
       count(*) FILTER (WHERE time_signature IS NULL)::BIGINT AS time_signature
FROM tracks
"""

# DuckDB SQL: raw tracks ordered by release date text, id and popularity.
TRACKS_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY release_date ASC NULLS LAST, id ASC NULLS LAST,
                                   popularity ASC NULLS LAST)::BIGINT AS pos,
       id, release_date, popularity
FROM tracks
"""


def _with_fact_sql(template: str) -> str:
    from sonora.plans.fact_reports import FACT_SQL

    return template.format(fact=FACT_SQL)


MOST_POPULAR_TRACK_PER_ARTIST_SQL = _with_fact_sql(MOST_POPULAR_TRACK_PER_ARTIST_SQL)
ARTIST_CATALOG_STATS_SQL = _with_fact_sql(ARTIST_CATALOG_STATS_SQL)

# DuckDB SQL: per genre, distinct tracks crediting an artist of it and their mean popularity.
GENRE_TRACK_STATS_SQL = f"""
WITH f AS ({_with_fact_sql("{fact}")}),
pop AS (SELECT track_id, max(track_popularity) AS p FROM f GROUP BY track_id),
tg AS (SELECT DISTINCT f.track_id, g.genre FROM f JOIN ({ARTIST_GENRE_PAIRS_SQL}) g ON f.artist_id = g.artist_id)
SELECT tg.genre, count(*)::BIGINT AS tracks, avg(pop.p) AS avg_popularity
FROM tg JOIN pop ON tg.track_id = pop.track_id GROUP BY tg.genre
"""


def artists_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.distinct_artists(inputs.artists(spark, base_dir))


def artist_genre_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.artist_genres(inputs.artists(spark, base_dir))


def genre_artist_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.genre_artist_stats(inputs.artists(spark, base_dir))


def genre_track_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.genre_track_stats(credits_of(spark, base_dir), inputs.artists(spark, base_dir))


def approx_distinct_tracks_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.approx_tracks_per_genre(credits_of(spark, base_dir), inputs.artists(spark, base_dir))


def release_year_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.release_year_profile(inputs.tracks(spark, base_dir))


def approx_popularity_percentiles_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.popularity_percentiles_by_year(inputs.tracks(spark, base_dir))


def artist_catalog_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.artist_catalog_stats(credits_of(spark, base_dir), inputs.artists(spark, base_dir))


def artist_popularity_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.popularity_histogram(inputs.artists(spark, base_dir))


def artist_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.artist_name_collisions(inputs.artists(spark, base_dir))


def repeated_track_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.repeated_track_ids(inputs.tracks(spark, base_dir))


def missing_counts_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.missing_counts_wide(inputs.tracks(spark, base_dir))


def tracks_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw tracks by release date text, then id, then popularity, with positions."""
    rows = inputs.tracks(spark, base_dir).select("id", "release_date", "popularity")
    order = [F.asc_nulls_last("release_date"), F.asc_nulls_last("id"), F.asc_nulls_last("popularity")]
    return with_positions(rows, order).select("pos", "id", "release_date", "popularity")


def validate_tracks_job(tracks: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Job: write passing rows to the clean table and failing rows, whole, with reasons."""
    clean, quarantine = catalog.validate_tracks(tracks)
    clean.write.mode("overwrite").parquet(clean_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return tracks.sparkSession.read.parquet(quarantine_path)


def validate_tracks_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of raw tracks failing a rule, one row per (row, rule): id, reason."""
    run = new_run_dir(spark, "tracks_validation")
    quarantined = validate_tracks_job(inputs.tracks(spark, base_dir), f"{run}/clean", f"{run}/quarantine")
    return quarantined.select("id", "reason")


def track_duplicate_releases(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.duplicate_releases(inputs.tracks(spark, base_dir))


def most_popular_track_per_artist(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.most_popular_track_per_artist(credits_of(spark, base_dir), inputs.artists(spark, base_dir))
