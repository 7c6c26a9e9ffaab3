"""Queries over the recommendation graph and the collaboration graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonora.functions.missing import nan_to_null
from sonora.operators import collaboration as co
from sonora.operators import graph
from sonora.operators import recommendations as rec
from sonora.operators.catalog import artist_genres
from sonora.operators.fact import track_credits
from sonora.plans import inputs
from sonora.plans.catalog_profiles import ARTIST_GENRE_PAIRS_SQL
from sonora.session import new_run_dir

# DuckDB SQL: the current list per artist.
RELATED_ARTISTS_LATEST_SQL = """
WITH f AS (SELECT DISTINCT artist_id, fetched_at, related FROM related_artists),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC) AS rn,
           count(*) OVER (PARTITION BY artist_id) AS n
    FROM f
)
SELECT artist_id, fetched_at, related,
       CASE WHEN json_valid(related) AND json_type(related) = 'ARRAY'
                 AND json_array_length(related) = len(list_filter(
                     CAST(related::JSON AS JSON[]), lambda x: json_type(x) = 'VARCHAR'))
            THEN json_array_length(related) END::BIGINT AS list_size,
       n::BIGINT AS fetches
FROM ranked WHERE rn = 1
"""

# DuckDB SQL: ranked edges of current lists.
RELATED_ARTIST_EDGES_SQL = f"""
WITH cur AS ({RELATED_ARTISTS_LATEST_SQL})
SELECT artist_id, generate_subscripts(items, 1)::BIGINT AS rank, unnest(items) AS related_id
FROM (SELECT artist_id, CAST(related::JSON AS VARCHAR[]) AS items FROM cur WHERE list_size IS NOT NULL)
"""

# DuckDB SQL: how often and how high each artist is recommended.
RELATED_ARTIST_INDEGREE_SQL = f"""
WITH p AS (
    SELECT artist_id, related_id, min(rank) AS rank FROM ({RELATED_ARTIST_EDGES_SQL})
    WHERE artist_id <> related_id GROUP BY 1, 2
)
SELECT related_id AS artist_id, count(*)::BIGINT AS recommenders, min(rank)::BIGINT AS best_rank,
       avg(rank) AS avg_rank
FROM p GROUP BY related_id
"""

# DuckDB SQL: pairs that recommend each other.
RELATED_ARTIST_MUTUAL_PAIRS_SQL = f"""
WITH p AS (
    SELECT artist_id, related_id, min(rank) AS rank FROM ({RELATED_ARTIST_EDGES_SQL})
    WHERE artist_id <> related_id GROUP BY 1, 2
)
SELECT x.artist_id AS artist_a, x.related_id AS artist_b, x.rank::BIGINT AS rank_ab, y.rank::BIGINT AS rank_ba
FROM p x JOIN p y ON x.artist_id = y.related_id AND x.related_id = y.artist_id
WHERE x.artist_id < x.related_id
"""

# DuckDB SQL: fetches whose list is not a JSON array of strings.
MALFORMED_RELATED_LISTS_SQL = """
SELECT DISTINCT artist_id, fetched_at, related FROM related_artists
WHERE NOT CASE WHEN json_valid(related) AND json_type(related) = 'ARRAY'
               THEN json_array_length(related) = len(list_filter(
                        CAST(related::JSON AS JSON[]), lambda x: json_type(x) = 'VARCHAR'))
               ELSE false END
"""

_DISTINCT_EDGES_SQL = f"""
SELECT DISTINCT artist_id AS src, related_id AS dst FROM ({RELATED_ARTIST_EDGES_SQL}) WHERE artist_id <> related_id
"""

# DuckDB SQL: recommendation edges counted by the genres at both ends.
RELATED_GENRE_AFFINITY_SQL = f"""
WITH e AS ({_DISTINCT_EDGES_SQL}), g AS ({ARTIST_GENRE_PAIRS_SQL})
SELECT gf.genre AS from_genre, gt.genre AS to_genre, count(*)::BIGINT AS edges
FROM e JOIN g gf ON e.src = gf.artist_id JOIN g gt ON e.dst = gt.artist_id
GROUP BY 1, 2
"""

# DuckDB SQL: artist pairs credited on the same tracks.
COLLABORATION_PAIRS_SQL = """
WITH c AS (SELECT DISTINCT track_id, artist_id FROM ({fact}))
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*)::BIGINT AS tracks
FROM c a JOIN c b ON a.track_id = b.track_id AND a.artist_id < b.artist_id
GROUP BY 1, 2
"""


def _fact_sql(template: str) -> str:
    from sonora.plans.fact_reports import FACT_SQL

    return template.format(fact=FACT_SQL)


COLLABORATION_PAIRS_SQL = _fact_sql(COLLABORATION_PAIRS_SQL)

# DuckDB SQL: each artist's most frequent collaborator.
TOP_COLLABORATOR_PER_ARTIST_SQL = f"""
WITH p AS ({COLLABORATION_PAIRS_SQL}),
b AS (SELECT artist_a AS artist_id, artist_b AS partner, tracks FROM p
      UNION ALL SELECT artist_b, artist_a, tracks FROM p)
SELECT artist_id, partner AS collaborator_id, tracks::BIGINT AS shared_tracks FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY tracks DESC, partner) AS rn FROM b
) WHERE rn = 1
"""


def current_lists_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.current_lists(inputs.related_artists(spark, base_dir))


def edges_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.ranked_edges(current_lists_of(spark, base_dir))


def upsert_lists_job(related: DataFrame, current_path: str | None, output_path: str) -> DataFrame:
    """Job: merge fetches into the current-lists table at ``current_path`` (None for none yet), as a new version."""
    spark = related.sparkSession
    current = spark.read.parquet(current_path) if current_path else None
    rec.upsert_lists(current, related).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def related_artists_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current list per artist: latest fetch, list size, number of fetches."""
    table = upsert_lists_job(inputs.related_artists(spark, base_dir), None, new_run_dir(spark, "current_lists"))
    return rec.list_report(table)


def malformed_related_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.malformed_fetches(inputs.related_artists(spark, base_dir))


def related_edges_job(related: DataFrame, edges_path: str, quarantine_path: str) -> DataFrame:
    """Job: write the ranked edge table and quarantine artists whose current list is malformed."""
    current = rec.current_lists(related).persist()
    try:
        current.where(F.col("list_size").isNull()).write.mode("overwrite").parquet(quarantine_path)
        rec.ranked_edges(current).write.mode("overwrite").parquet(edges_path)
    finally:
        current.unpersist()
    return related.sparkSession.read.parquet(edges_path)


def related_artist_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "related_edges")
    edges = related_edges_job(inputs.related_artists(spark, base_dir), f"{run}/edges", f"{run}/malformed")
    return edges.select("artist_id", "rank", "related_id")


def related_artist_indegree(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.indegree(edges_of(spark, base_dir))


def related_artist_mutual_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.mutual_pairs(edges_of(spark, base_dir))


def related_genre_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.genre_affinity(edges_of(spark, base_dir), artist_genres(inputs.artists(spark, base_dir)))


def related_artist_components(spark: SparkSession, base_dir: str) -> DataFrame:
    edges = rec.graph_edges(edges_of(spark, base_dir))
    nodes = graph.graph_nodes(
        edges_of(spark, base_dir).select(F.col("artist_id").alias("src"), F.col("related_id").alias("dst"))
    )
    comp = graph.connected_components(nodes, edges)
    return comp.select(F.col("id").alias("artist_id"), "component")


def pagerank_job(edges: DataFrame, output_path: str) -> DataFrame:
    """Job: PageRank over the current recommendation graph, written as a table."""
    raw = edges.select(F.col("artist_id").alias("src"), F.col("related_id").alias("dst"))
    scores = graph.pagerank(graph.graph_nodes(raw), rec.graph_edges(edges))
    scores.select(F.col("id").alias("artist_id"), "score").write.mode("overwrite").parquet(output_path)
    return edges.sparkSession.read.parquet(output_path)


def related_artist_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    return pagerank_job(edges_of(spark, base_dir), new_run_dir(spark, "pagerank"))


def most_followed_artist(artists: DataFrame) -> DataFrame:
    """One row (id): the artist with the most followers, ties to the smallest id."""
    f = nan_to_null(F.col("followers"))
    return (
        artists.where(f.isNotNull())
        .orderBy(F.desc("followers"), F.asc("id"))
        .limit(1)
        .select("id")
    )


def related_artist_hops(spark: SparkSession, base_dir: str) -> DataFrame:
    seed = most_followed_artist(inputs.artists(spark, base_dir))
    hops = graph.bfs_hops(rec.graph_edges(edges_of(spark, base_dir)), seed)
    return hops.select(F.col("id").alias("artist_id"), "hops")


def known_credits_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (track_id, artist_id) credits of artists in the artists table."""
    credits = track_credits(inputs.tracks(spark, base_dir)).distinct().withColumnRenamed("artist_ref", "artist_id")
    return credits.join(inputs.artists(spark, base_dir).select(F.col("id").alias("artist_id")), "artist_id", "left_semi")


def collaboration_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return co.collaboration_pairs(known_credits_of(spark, base_dir))


def top_collaborator_per_artist(spark: SparkSession, base_dir: str) -> DataFrame:
    return co.top_collaborator(co.collaboration_pairs(known_credits_of(spark, base_dir)))


def collaboration_components(spark: SparkSession, base_dir: str) -> DataFrame:
    credits = known_credits_of(spark, base_dir)
    comp = graph.connected_components(credits.select(F.col("artist_id").alias("id")), co.collaboration_links(credits))
    return comp.select(F.col("id").alias("artist_id"), "component")
