"""Related-artist recommendation lists: current lists, ranked edges, graph views.

A fetch row holds an artist's recommendation list as JSON text.  The latest
fetch per artist is current; its list flattens into ranked edges
(artist_id, rank, related_id).  Hot artists are recommended by very many
others, so every join on ``related_id`` is left to adaptive execution, which
splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonora.functions.lists import json_string_array


def distinct_fetches(related: DataFrame) -> DataFrame:
    """One row per (artist_id, fetched_at); rows sharing both are copies."""
    return related.dropDuplicates(["artist_id", "fetched_at"])


def current_lists(related: DataFrame) -> DataFrame:
    """Per artist the latest fetch, its list size (NULL if malformed) and fetch count."""
    per = distinct_fetches(related).groupBy("artist_id").agg(
        F.max(F.struct("fetched_at", "related")).alias("latest"),
        F.count(F.lit(1)).cast("bigint").alias("fetches"),
    )
    return per.select(
        "artist_id",
        F.col("latest.fetched_at").alias("fetched_at"),
        F.col("latest.related").alias("related"),
        F.size(json_string_array(F.col("latest.related"))).cast("bigint").alias("list_size"),
        "fetches",
    ).withColumn("list_size", F.when(F.col("list_size") >= 0, F.col("list_size")))


def upsert_lists(current: DataFrame | None, related: DataFrame) -> DataFrame:
    """Merge new fetches into a table of current lists (artist_id, fetched_at, related, times).

    The latest fetch of an artist wins.  ``times`` holds its distinct fetch
    times, so that loading a fetch again changes nothing.
    """
    fetched = related.select("artist_id", "fetched_at", "related", F.array("fetched_at").alias("times"))
    both = fetched if current is None else fetched.unionByName(current)
    merged = both.groupBy("artist_id").agg(
        F.max(F.struct("fetched_at", "related")).alias("latest"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("times")))).alias("times"),
    )
    return merged.select("artist_id", "latest.fetched_at", "latest.related", "times")


def list_report(current: DataFrame) -> DataFrame:
    """Current lists with their sizes (NULL if malformed) and how often they were fetched."""
    items = json_string_array(F.col("related"))
    return current.select(
        "artist_id", "fetched_at", "related",
        F.when(items.isNotNull(), F.size(items)).cast("bigint").alias("list_size"),
        F.size("times").cast("bigint").alias("fetches"),
    )


def malformed_fetches(related: DataFrame) -> DataFrame:
    """Fetches whose list is not a JSON array of strings."""
    return distinct_fetches(related).where(json_string_array(F.col("related")).isNull()).select(
        "artist_id", "fetched_at", "related"
    )


def ranked_edges(current: DataFrame) -> DataFrame:
    """(artist_id, rank, related_id) from current lists; malformed lists give none."""
    parsed = current.select("artist_id", json_string_array(F.col("related")).alias("items"))
    return parsed.select("artist_id", F.posexplode("items").alias("pos", "related_id")).select(
        "artist_id", (F.col("pos") + 1).cast("bigint").alias("rank"), "related_id"
    )


def graph_edges(edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs between different ids."""
    return (
        edges.where(F.col("artist_id") != F.col("related_id"))
        .select(F.col("artist_id").alias("src"), F.col("related_id").alias("dst"))
        .distinct()
    )


def best_pair_ranks(edges: DataFrame) -> DataFrame:
    """Per (artist_id, related_id) pair of different ids, its smallest rank."""
    return (
        edges.where(F.col("artist_id") != F.col("related_id"))
        .groupBy("artist_id", "related_id")
        .agg(F.min("rank").alias("rank"))
    )


def indegree(edges: DataFrame) -> DataFrame:
    """Per recommended artist: recommenders, best rank, mean of pair ranks."""
    return best_pair_ranks(edges).groupBy(F.col("related_id").alias("artist_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("recommenders"),
        F.min("rank").cast("bigint").alias("best_rank"),
        F.avg("rank").alias("avg_rank"),
    )


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs that list each other, with each side's best rank."""
    pairs = best_pair_ranks(edges)
    ab = pairs.where(F.col("artist_id") < F.col("related_id")).select(
        F.col("artist_id").alias("artist_a"), F.col("related_id").alias("artist_b"), F.col("rank").alias("rank_ab")
    )
    ba = pairs.where(F.col("artist_id") > F.col("related_id")).select(
        F.col("related_id").alias("artist_a"), F.col("artist_id").alias("artist_b"), F.col("rank").alias("rank_ba")
    )
    return ab.join(ba, ["artist_a", "artist_b"]).select(
        "artist_a", "artist_b", F.col("rank_ab").cast("bigint"), F.col("rank_ba").cast("bigint")
    )


def genre_affinity(edges: DataFrame, genres: DataFrame) -> DataFrame:
    """(from_genre, to_genre, edges): distinct edges counted by the genres at both ends."""
    e = graph_edges(edges)
    g_from = genres.select(F.col("artist_id").alias("src"), F.col("genre").alias("from_genre"))
    g_to = genres.select(F.col("artist_id").alias("dst"), F.col("genre").alias("to_genre"))
    return (
        e.join(g_from, "src")
        .join(g_to, "dst")
        .groupBy("from_genre", "to_genre")
        .agg(F.count(F.lit(1)).cast("bigint").alias("edges"))
    )
