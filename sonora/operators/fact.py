"""The credit-grain fact table: one row per track-artist credit that matches an artist.

Tracks hold their credited artist ids as list text.  The list is flattened
with the id-list rule (see ``functions.lists.credit_pieces``) and joined to the
artists table on the exact id.  Nothing is deduplicated: repeated track rows,
repeated credits and repeated artist rows all multiply fact rows, and a credit
naming no artist disappears.  Only ``followers`` is filled (NULL or NaN -> 0).

The single join is a plain equi-join, so Catalyst chooses the strategy: a
sort-merge join whose skewed partitions (a hot artist credited on a tenth of
all tracks) adaptive execution splits, or a broadcast-hash join when the
artists side measures below the adaptive broadcast threshold at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonora.functions.dates import release_year
from sonora.functions.lists import credit_pieces
from sonora.functions.missing import nan_to_null
from sonora.operators.skew import hot_keys, join_with_hot_keys
from sonora.schemas import ARTIST_COLUMNS, ARTIST_RENAMES, FACT_COLUMNS, TRACK_COLUMNS, TRACK_RENAMES

FACT_NAMES = [c for c, _ in FACT_COLUMNS]


def explode_credits(tracks: DataFrame, out: str = "artist_ref") -> DataFrame:
    """Append ``out`` with one row per credit piece of ``id_artists``; NULL lists give none."""
    return tracks.withColumn(out, F.explode(credit_pieces(F.col("id_artists"))))


def track_credits(tracks: DataFrame) -> DataFrame:
    """(track_id, artist_ref): one row per tracks row and credit piece, before any join."""
    return explode_credits(tracks.select("id", "id_artists")).select(
        F.col("id").alias("track_id"), "artist_ref"
    )


def prefixed_tracks(tracks: DataFrame) -> DataFrame:
    """Tracks with id, name, popularity renamed; list columns kept for flattening."""
    return tracks.withColumnsRenamed(TRACK_RENAMES)


def prefixed_artists(artists: DataFrame) -> DataFrame:
    """Artists with id, name, popularity renamed."""
    return artists.withColumnsRenamed(ARTIST_RENAMES)


def filled_followers(followers: Column) -> Column:
    """Followers with 0 for a missing count (NULL or NaN)."""
    return F.when(followers.isNull() | F.isnan(followers), F.lit(0.0)).otherwise(followers)


def build_fact(
    tracks: DataFrame,
    artists: DataFrame,
    fill_followers: bool = True,
    within: str | None = None,
    split_hot: bool = False,
) -> DataFrame:
    """The 23-column fact table from raw tracks and artists.

    ``fill_followers=False`` keeps followers as stored, for profiling the fill.
    ``within`` names a column both inputs carry (such as an extract month):
    credits then only match artists with the same value, and the column leads
    the output, so many snapshots build in one join.
    ``split_hot`` reads the credits once more to find artists with a large
    share of them, and deals their tracks over many tasks.
    """
    track_cols = [TRACK_RENAMES.get(c, c) for c, _ in TRACK_COLUMNS if c not in ("artists", "id_artists")]
    extra = [within] if within else []
    credits = explode_credits(prefixed_tracks(tracks).select(*extra, *track_cols, "id_artists"), "credit")
    artist_cols = [ARTIST_RENAMES.get(c, c) for c, _ in ARTIST_COLUMNS]
    arts = prefixed_artists(artists).select(
        *[F.col(within).alias("_within")] if within else [], *artist_cols
    )
    if split_hot and not within:
        hot = hot_keys(track_credits(tracks), "artist_ref")
        joined = join_with_hot_keys(credits.withColumnRenamed("credit", "artist_id"), arts, "artist_id", hot, "track_id")
        return _fact_columns(joined, extra, fill_followers)
    cond = credits["credit"] == arts["artist_id"]
    if within:
        cond = cond & (credits[within] == arts["_within"])
    return _fact_columns(credits.join(arts, cond, "inner"), extra, fill_followers)


def _fact_columns(joined: DataFrame, extra: list[str], fill_followers: bool) -> DataFrame:
    followers = filled_followers(F.col("followers")) if fill_followers else F.col("followers")
    return joined.select(
        *extra, *[followers.alias("followers") if c == "followers" else F.col(c) for c in FACT_NAMES]
    )


# Reports need one row per artist, or per artist and track.  Below, credits are
# reduced to that before they meet the artists table, so that an artist credited
# on a tenth of all tracks brings few rows to its join partition.


def known_artists(artists: DataFrame) -> DataFrame:
    """One row per artist id with the fact's artist columns (greatest values over its rows), followers filled."""
    return prefixed_artists(artists).groupBy("artist_id").agg(
        F.max(filled_followers(F.col("followers"))).alias("followers"),
        F.max("artist_popularity").alias("artist_popularity"),
        F.max("artist_name").alias("artist_name"),
    ).where("artist_id IS NOT NULL")


def credited_tracks(tracks: DataFrame) -> DataFrame:
    """One row per (artist_id, track_id) credit, known artist or not, with the greatest value of each track column used by reports."""
    credits = explode_credits(prefixed_tracks(tracks), "artist_id")
    return credits.groupBy("track_id", "artist_id").agg(
        F.max("track_popularity").alias("track_popularity"),
        F.max("track_name").alias("track_name"),
        F.max(nan_to_null(F.col("loudness"))).alias("loudness"),
        F.max(release_year(F.col("release_date"))).alias("year"),
        F.max("explicit").alias("explicit"),
    )


def credited_artists(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """The rows of ``known_artists`` that some track credits."""
    credited = track_credits(tracks).select(F.col("artist_ref").alias("artist_id")).distinct()
    return known_artists(artists).join(credited, "artist_id", "left_semi")
