"""The eight dashboard tiles, computed from the credit-grain fact table.

The fact has one row per credit, so plain counts and sums over it are
inflated.  Every tile first reduces to its entity (``per_artist``,
``per_track``, or one row per artist-track pair), grouping by id and never by
name, and aggregates after that.  These reductions are combined map-side, so a
hot artist costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonora.functions.missing import nan_to_null
from sonora.operators.ranking import top_k

DEFAULT_K = 10


def per_artist(fact: DataFrame) -> DataFrame:
    """One row per artist_id: followers, artist_popularity, artist_name (max over rows)."""
    return fact.groupBy("artist_id").agg(
        F.max("followers").alias("followers"),
        F.max("artist_popularity").alias("artist_popularity"),
        F.max("artist_name").alias("artist_name"),
    )


def per_track(fact: DataFrame) -> DataFrame:
    """One row per track_id: track_popularity and track_name (max over rows)."""
    return fact.groupBy("track_id").agg(
        F.max("track_popularity").alias("track_popularity"),
        F.max("track_name").alias("track_name"),
    )


def total_tracks_tile(fact: DataFrame) -> DataFrame:
    """Distinct tracks with at least one known artist."""
    return fact.agg(F.count_distinct("track_id").cast("bigint").alias("total_tracks"))


def total_artists_tile(fact: DataFrame) -> DataFrame:
    """Distinct credited artists."""
    return fact.agg(F.count_distinct("artist_id").cast("bigint").alias("total_artists"))


def total_followers_tile(fact: DataFrame, artists: DataFrame | None = None) -> DataFrame:
    """Sum of followers over distinct credited artists (each counted once)."""
    pa = artists if artists is not None else per_artist(fact)
    return pa.agg(F.coalesce(F.sum("followers"), F.lit(0.0)).cast("double").alias("total_followers"))


def top_tracks_tile(fact: DataFrame, k: int = DEFAULT_K, tracks: DataFrame | None = None) -> DataFrame:
    """The k most popular tracks: rank, track_id, track_name, track_popularity."""
    pt = tracks if tracks is not None else per_track(fact)
    return top_k(
        pt.select("track_id", "track_name", "track_popularity"),
        [F.desc_nulls_last("track_popularity"), F.asc("track_id")],
        k,
    )


def top_artists_by_followers_tile(
    fact: DataFrame, k: int = DEFAULT_K, artists: DataFrame | None = None
) -> DataFrame:
    """The k most followed artists: rank, artist_id, artist_name, followers."""
    pa = artists if artists is not None else per_artist(fact)
    return top_k(
        pa.select("artist_id", "artist_name", "followers"),
        [F.desc_nulls_last("followers"), F.asc("artist_id")],
        k,
    )


def top_artists_by_popularity_tile(
    fact: DataFrame, k: int = DEFAULT_K, artists: DataFrame | None = None
) -> DataFrame:
    """The k most popular artists: rank, artist_id, artist_name, artist_popularity."""
    pa = artists if artists is not None else per_artist(fact)
    return top_k(
        pa.select("artist_id", "artist_name", "artist_popularity"),
        [F.desc_nulls_last("artist_popularity"), F.asc("artist_id")],
        k,
    )


def popularity_distribution_tile(
    fact: DataFrame, k: int = DEFAULT_K, artists: DataFrame | None = None
) -> DataFrame:
    """Each top-k artist's share of the top-k popularity total, rounded to 6 places.

    The whole-frame sum runs over the k ranked rows only.
    """
    top = top_artists_by_popularity_tile(fact, k, artists)
    total = F.sum("artist_popularity").over(_whole())
    share = F.when(total != 0, F.round(F.col("artist_popularity") / total, 6))
    return top.withColumn("share", share.cast("double"))


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def mean_loudness(pairs: DataFrame) -> DataFrame:
    """(artist_id, avg_loudness) from rows of (artist_id, track_id, loudness), one per track of an artist."""
    return pairs.groupBy("artist_id").agg(F.avg("loudness").alias("avg_loudness"))


def top_artists_by_loudness_tile(loudness: DataFrame, artists: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k artists whose distinct tracks are loudest on average; both inputs have a row per artist."""
    return top_k(
        loudness.join(artists, "artist_id").select("artist_id", "artist_name", "avg_loudness"),
        [F.desc_nulls_last("avg_loudness"), F.asc("artist_id")],
        k,
    )


TILE_NAMES = [
    "total_tracks",
    "total_artists",
    "total_followers",
    "top_tracks",
    "top_artists_by_followers",
    "top_artists_by_popularity",
    "popularity_distribution",
    "top_artists_by_loudness",
]


def dashboard_tiles(artists: DataFrame, tracks: DataFrame, loudness: DataFrame, k: int = DEFAULT_K) -> dict[str, DataFrame]:
    """All eight tiles from one row per credited artist, per track with a known artist, and per artist's mean loudness."""
    return {
        "total_tracks": total_tracks_tile(tracks),
        "total_artists": total_artists_tile(artists),
        "total_followers": total_followers_tile(artists, artists),
        "top_tracks": top_tracks_tile(tracks, k, tracks),
        "top_artists_by_followers": top_artists_by_followers_tile(artists, k, artists),
        "top_artists_by_popularity": top_artists_by_popularity_tile(artists, k, artists),
        "popularity_distribution": popularity_distribution_tile(artists, k, artists),
        "top_artists_by_loudness": top_artists_by_loudness_tile(loudness, artists, k),
    }


def fact_tiles(fact: DataFrame, k: int = DEFAULT_K) -> dict[str, DataFrame]:
    """All eight tiles from a stored fact table."""
    pairs = fact.groupBy("track_id", "artist_id").agg(F.max(nan_to_null(F.col("loudness"))).alias("loudness"))
    return dashboard_tiles(per_artist(fact), per_track(fact), mean_loudness(pairs), k)


def long_report(tiles: dict[str, DataFrame]) -> DataFrame:
    """All tiles as one long result: tile, rank, entity_id, entity_name, value."""
    def total(name: str, col: str) -> DataFrame:
        return tiles[name].select(
            F.lit(name).alias("tile"),
            F.lit(1).cast("bigint").alias("rank"),
            F.lit(None).cast("string").alias("entity_id"),
            F.lit(None).cast("string").alias("entity_name"),
            F.col(col).cast("double").alias("value"),
        )

    def ranked(name: str, id_col: str, name_col: str, value: str) -> DataFrame:
        return tiles[name].select(
            F.lit(name).alias("tile"),
            F.col("rank").cast("bigint"),
            F.col(id_col).alias("entity_id"),
            F.col(name_col).alias("entity_name"),
            F.col(value).cast("double").alias("value"),
        )

    parts = [
        total("total_tracks", "total_tracks"),
        total("total_artists", "total_artists"),
        total("total_followers", "total_followers"),
        ranked("top_tracks", "track_id", "track_name", "track_popularity"),
        ranked("top_artists_by_followers", "artist_id", "artist_name", "followers"),
        ranked("top_artists_by_popularity", "artist_id", "artist_name", "artist_popularity"),
        ranked("popularity_distribution", "artist_id", "artist_name", "share"),
        ranked("top_artists_by_loudness", "artist_id", "artist_name", "avg_loudness"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
