"""Collaboration between artists credited on the same track.

Pairs come from a self-join of distinct (track_id, artist_id) credits on
track_id.  A track credits a handful of artists, so the join fans out by the
square of a small number per track; a hot artist appears in many tracks but
never makes one track's group large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collaboration_pairs(credits: DataFrame) -> DataFrame:
    """(artist_a, artist_b, tracks): unordered pairs sharing tracks, a < b, from distinct (track_id, artist_id)."""
    a = credits.select("track_id", F.col("artist_id").alias("artist_a"))
    b = credits.select("track_id", F.col("artist_id").alias("artist_b"))
    return (
        a.join(b, "track_id")
        .where(F.col("artist_a") < F.col("artist_b"))
        .groupBy("artist_a", "artist_b")
        .agg(F.count(F.lit(1)).cast("bigint").alias("tracks"))
    )


def collaboration_links(credits: DataFrame) -> DataFrame:
    """(src, dst): each artist of a track linked to the track's smallest artist id.

    These links connect the same artists as all pairs do, with one row per credit.
    """
    first = credits.groupBy("track_id").agg(F.min("artist_id").alias("dst"))
    return credits.join(first, "track_id").where("artist_id != dst").select(F.col("artist_id").alias("src"), "dst").distinct()


def top_collaborator(pairs: DataFrame) -> DataFrame:
    """Per artist the partner with the most shared tracks, ties to the smallest id."""
    both = pairs.select(
        F.col("artist_a").alias("artist_id"), F.col("artist_b").alias("partner"), "tracks"
    ).union(pairs.select(F.col("artist_b").alias("artist_id"), F.col("artist_a").alias("partner"), "tracks"))
    best = both.groupBy("artist_id").agg(F.min(F.struct((-F.col("tracks")).alias("neg"), "partner")).alias("b"))
    return best.select(
        "artist_id",
        F.col("b.partner").alias("collaborator_id"),
        (-F.col("b.neg")).cast("bigint").alias("shared_tracks"),
    )
