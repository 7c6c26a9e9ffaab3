"""Profiles of the raw catalog: genres, release years, duplicates, validation.

Each operator reduces to its entity first (one row per distinct track or
artist id) with a hash aggregation, so repeated rows and re-listings never
change a result and hot keys are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonora.functions.dates import release_year, valid_release_date
from sonora.functions.lists import credit_pieces, quoted_items
from sonora.functions.missing import is_missing, nan_to_null
from sonora.schemas import TRACK_COLUMNS

# Unicode-aware outer white space, for trimming names.
_OUTER_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE_RUN = r"(?U)\s+"


def distinct_artists(artists: DataFrame) -> DataFrame:
    """One row per artist id; rows sharing an id are identical copies."""
    return artists.dropDuplicates(["id"])


def artist_genres(artists: DataFrame) -> DataFrame:
    """(artist_id, genre, position): one row per distinct genre in an artist's list.

    ``position`` is the 1-based position of the genre's first occurrence.
    """
    items = F.array_distinct(quoted_items(F.col("genres")))
    return distinct_artists(artists).select(
        F.col("id").alias("artist_id"), F.posexplode(items).alias("pos", "genre")
    ).select("artist_id", "genre", (F.col("pos") + 1).cast("bigint").alias("position"))


def genre_artist_stats(artists: DataFrame) -> DataFrame:
    """Per genre: artists carrying it, their total followers (missing as 0), mean popularity."""
    pairs = distinct_artists(artists).select(
        F.coalesce(nan_to_null(F.col("followers")), F.lit(0.0)).alias("followers"),
        "popularity",
        F.explode(F.array_distinct(quoted_items(F.col("genres")))).alias("genre"),
    )
    return pairs.groupBy("genre").agg(
        F.count(F.lit(1)).cast("bigint").alias("artists"),
        F.sum("followers").cast("double").alias("total_followers"),
        F.avg("popularity").alias("avg_popularity"),
    )


def genre_track_stats(credits: DataFrame, artists: DataFrame) -> DataFrame:
    """Per genre: distinct tracks crediting an artist of the genre and their mean popularity.

    ``credits`` has one row per (artist_id, track_id) with track_popularity.  A
    track listed again with other artists may have another popularity there, so
    its greatest one is taken over all credits of known artists first.
    """
    known = artists.select(F.col("id").alias("artist_id")).distinct()
    popularity = credits.join(known, "artist_id", "left_semi").groupBy("track_id").agg(F.max("track_popularity").alias("popularity"))
    pairs = credits.select("artist_id", "track_id").join(artist_genres(artists).select("artist_id", "genre"), "artist_id")
    tracks = pairs.select("track_id", "genre").distinct().join(popularity, "track_id")
    return tracks.groupBy("genre").agg(
        F.count(F.lit(1)).cast("bigint").alias("tracks"), F.avg("popularity").alias("avg_popularity")
    )


def approx_tracks_per_genre(credits: DataFrame, artists: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per genre, a HyperLogLog++ estimate of distinct tracks (relative std ``rsd``).

    No distinct (track, genre) set is built: the sketches absorb repeats.
    """
    return (
        credits.join(artist_genres(artists).select("artist_id", "genre"), "artist_id")
        .groupBy("genre")
        .agg(F.approx_count_distinct("track_id", rsd).cast("double").alias("tracks"))
    )


def distinct_tracks(tracks: DataFrame) -> DataFrame:
    """One row per track id: popularity is the maximum over its rows, the rest from any row."""
    others = [c for c, _ in TRACK_COLUMNS if c not in ("id", "popularity")]
    return tracks.groupBy("id").agg(
        F.max("popularity").alias("popularity"), *[F.first(c, ignorenulls=True).alias(c) for c in others]
    )


def release_year_profile(tracks: DataFrame) -> DataFrame:
    """Per release year: tracks, mean popularity, explicit share and mean audio features."""
    per = distinct_tracks(tracks).withColumn("year", release_year(F.col("release_date")))
    return (
        per.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("tracks"),
            F.avg("popularity").alias("avg_popularity"),
            F.avg("explicit").alias("explicit_share"),
            F.avg(nan_to_null(F.col("danceability"))).alias("avg_danceability"),
            F.avg(nan_to_null(F.col("energy"))).alias("avg_energy"),
            F.avg(nan_to_null(F.col("loudness"))).alias("avg_loudness"),
        )
    )


def popularity_percentiles_by_year(tracks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per release year: exact track count and approximate median and 90th percentile."""
    per = tracks.groupBy("id").agg(
        F.max("popularity").alias("popularity"),
        F.max(release_year(F.col("release_date"))).alias("year"),
    )
    q = F.percentile_approx("popularity", [0.5, 0.9], accuracy)
    return (
        per.where(F.col("year").isNotNull() & F.col("popularity").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).cast("bigint").alias("tracks"), q.alias("q"))
        .select(
            "year",
            "tracks",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
        )
    )


def artist_catalog_stats(credits: DataFrame, artists: DataFrame) -> DataFrame:
    """Per credited artist: tracks, mean track popularity, first and last year, explicit tracks.

    ``credits`` has one row per (artist_id, track_id); only artists in ``artists`` are kept.
    """
    per = credits.groupBy("artist_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("tracks"),
        F.avg("track_popularity").alias("avg_track_popularity"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_if(F.col("explicit") == 1).cast("bigint").alias("explicit_tracks"),
    )
    return per.join(artists.select(F.col("id").alias("artist_id")), "artist_id", "left_semi")


def popularity_histogram(artists: DataFrame) -> DataFrame:
    """Artists per popularity band of ten points (100 joins band 9)."""
    band = F.least(F.floor(F.col("popularity") / 10), F.lit(9)).cast("bigint")
    return (
        distinct_artists(artists)
        .where(F.col("popularity").isNotNull())
        .groupBy(band.alias("band"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("artists"))
    )


def name_key(name: Column) -> Column:
    """Name with outer white space removed, lower-cased."""
    return F.lower(F.regexp_replace(name, _OUTER_SPACE, ""))


def artist_name_collisions(artists: DataFrame) -> DataFrame:
    """Name keys held by two or more distinct artist ids."""
    keyed = artists.where(F.col("name").isNotNull()).select(name_key(F.col("name")).alias("name_key"), "id")
    return (
        keyed.groupBy("name_key")
        .agg(F.count_distinct("id").cast("bigint").alias("artists"))
        .where(F.col("artists") >= 2)
    )


def repeated_track_ids(tracks: DataFrame) -> DataFrame:
    """Track ids in two or more rows, with row and distinct-version counts.

    Grouping on all columns treats NULL as equal to NULL and NaN to NaN.
    """
    cols = [c for c, _ in TRACK_COLUMNS]
    versions = tracks.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("id")
        .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("versions"))
        .where(F.col("rows") >= 2)
    )


def missing_counts_wide(df: DataFrame) -> DataFrame:
    """One row: per column the number of rows where it is missing (NULL, or NaN if floating)."""
    return df.agg(*[F.count_if(is_missing(df, c)).cast("bigint").alias(c) for c in df.columns])


TRACK_RULES = ["no_artists", "bad_popularity", "bad_release_date"]


def track_failures(tracks: DataFrame) -> Column:
    """Array of the rule names a raw tracks row fails (empty if it passes)."""
    pieces = credit_pieces(F.col("id_artists"))
    no_artists = F.col("id_artists").isNull() | ~F.exists(pieces, lambda p: p != "")
    pop = F.col("popularity")
    bad_pop = pop.isNull() | (pop < 0) | (pop > 100)
    bad_date = ~valid_release_date(F.col("release_date"))
    checks = [(no_artists, "no_artists"), (bad_pop, "bad_popularity"), (bad_date, "bad_release_date")]
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]), lambda x: x.isNotNull()
    )


def validate_tracks(tracks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw tracks into (clean rows, failing rows with one row per failed rule)."""
    checked = tracks.withColumn("_failures", track_failures(tracks))
    clean = checked.where(F.size("_failures") == 0).drop("_failures")
    quarantine = checked.where(F.size("_failures") > 0).select(
        *tracks.columns, F.explode("_failures").alias("reason")
    )
    return clean, quarantine


def duplicate_releases(tracks: DataFrame) -> DataFrame:
    """Tracks released several times under different ids by the same artists."""
    per = tracks.dropDuplicates(["id"]).select("id", "name", "id_artists")
    key = F.lower(F.regexp_replace(F.regexp_replace(F.col("name"), _OUTER_SPACE, ""), _INNER_SPACE_RUN, " "))
    credits = F.array_sort(F.array_distinct(F.filter(credit_pieces(F.col("id_artists")), lambda p: p != "")))
    keyed = per.select(
        "id", key.alias("name_key"), F.array_join(credits, ",").alias("artist_ids")
    ).where(
        F.col("name_key").isNotNull()
        & (F.col("name_key") != "")
        & F.col("artist_ids").isNotNull()
        & (F.col("artist_ids") != "")
    )
    return (
        keyed.groupBy("name_key", "artist_ids")
        .agg(F.count(F.lit(1)).cast("bigint").alias("releases"), F.min("id").alias("first_id"))
        .where(F.col("releases") >= 2)
    )


def most_popular_track_per_artist(credits: DataFrame, artists: DataFrame) -> DataFrame:
    """Per artist its most popular track, ties to the smallest track id; inputs as in ``artist_catalog_stats``."""
    rated = credits.where("track_popularity IS NOT NULL")
    best = rated.groupBy("artist_id").agg(F.min(F.struct((-F.col("track_popularity")).alias("neg"), "track_id")).alias("b"))
    return best.join(artists.select(F.col("id").alias("artist_id")), "artist_id", "left_semi").select(
        "artist_id", F.col("b.track_id").alias("track_id"), (-F.col("b.neg")).cast("bigint").alias("track_popularity")
    )
