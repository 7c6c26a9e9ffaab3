"""Iterative graph algorithms over edge DataFrames (src, dst).

Each algorithm is a loop of joins and aggregations; every round's state is
written to the shared folder, so plans stay small and a lost executor
recomputes at most one round.  The Spark driver only receives a few numbers per
round to decide when to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonora.session import RoundTables, new_run_dir


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Distinct ids occurring at either end of an edge, as ``id``."""
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def _stars(pairs: DataFrame) -> DataFrame:
    """One round of linking every node to a smaller one.

    ``pairs`` are (high, low) with high > low.  First each node's larger
    neighbours, then its smaller ones, are linked to the smallest node
    in its neighbourhood instead.
    """
    both = pairs.union(pairs.select(F.col("low"), F.col("high"))).toDF("node", "next")
    least = both.groupBy("node").agg(F.min("next").alias("least")).select("node", F.least("node", "least").alias("least"))
    large = both.where("next > node").join(least, "node").select(F.col("next").alias("high"), F.col("least").alias("low")).distinct()
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    small = large.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).where("high > low")
    return small.union(least.toDF("high", "low")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): the smallest id of each undirected connected component.

    Alternates two steps that replace links by links to smaller nodes until
    every component is a star around its smallest id and nothing changes.  Whole
    neighbourhoods move at once, so the number of rounds grows with the
    logarithm of a component's size, however its ids are ordered.
    """
    rounds = RoundTables(edges.sparkSession, "components")
    pairs = rounds.write(
        edges.where("src != dst").select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct()
    )
    seen = None
    while True:
        # Two independent sums tell whether the set of links has changed.
        state = pairs.agg(
            F.count(F.lit(1)),
            F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")),
            F.sum(F.xxhash64("low", "high").cast("decimal(38,0)")),
        ).first()
        if state == seen or not state[0]:
            break
        seen = state
        pairs = rounds.write(_stars(pairs))
    star = pairs.select(F.col("high").alias("id"), F.col("low").alias("component"))
    return nodes.select("id").distinct().join(star, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def bfs_hops(edges: DataFrame, seed: DataFrame) -> DataFrame:
    """(id, hops): fewest directed edges from the one-row ``seed`` (column ``id``), for all nodes it reaches.

    Each round appends its new nodes to one table, so that a round writes only
    what it found; the search ends when a round finds nothing.
    """
    spark = edges.sparkSession
    out = RoundTables(spark, "hop-edges").write(edges.select("src", "dst").where("src != dst").distinct())
    path = new_run_dir(spark, "hops")
    found = seed.select("id", F.lit(0).cast("bigint").alias("hops"))
    found.write.parquet(path)
    hops = 0
    while True:
        reached = spark.read.schema(found.schema).parquet(path)
        frontier = reached.where(F.col("hops") == hops).select(F.col("id").alias("src"))
        if frontier.isEmpty():
            return reached
        hops += 1
        fresh = out.join(frontier, "src").select(F.col("dst").alias("id")).distinct().join(reached.select("id"), "id", "left_anti")
        fresh.withColumn("hops", F.lit(hops).cast("bigint")).write.mode("append").parquet(path)


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 2e-5,
) -> DataFrame:
    """(id, score): PageRank with dangling mass spread evenly; scores sum to 1.

    Stops when no score changes by more than ``tol`` relative in a round,
    which bounds the remaining error by about ``tol / (1 - damping)``.  Changes
    shrink by ``damping`` every round, so that point is always reached.
    """
    fixed, rounds = RoundTables(nodes.sparkSession, "rank-graph"), RoundTables(nodes.sparkSession, "ranks")
    distinct_edges = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    out_degree = distinct_edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = fixed.write(
        distinct_edges.join(out_degree, "src").select("src", "dst", (1.0 / F.col("deg")).alias("w"))
    )
    base = nodes.select("id").distinct().join(
        out_degree.select(F.col("src").alias("id"), F.lit(False).alias("dangling")), "id", "left"
    ).select("id", F.coalesce(F.col("dangling"), F.lit(True)).alias("dangling"))
    base = fixed.write(base)
    n = base.count()
    if n == 0:
        return base.select("id", F.lit(0.0).alias("score"))
    ranks = base.withColumn("score", F.lit(1.0 / n))
    dangling_mass = ranks.where("dangling").agg(F.sum("score")).first()[0] or 0.0
    while True:
        contrib = (
            weighted.join(ranks.select("id", "score"), weighted["src"] == ranks["id"])
            .groupBy("dst")
            .agg(F.sum(F.col("score") * F.col("w")).alias("c"))
        )
        teleport = (1.0 - damping) / n + damping * dangling_mass / n
        updated = (
            ranks.join(contrib, ranks["id"] == contrib["dst"], "left")
            .select(
                "id",
                "dangling",
                (F.lit(teleport) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("score"),
                F.col("score").alias("old"),
            )
        )
        updated = rounds.write(updated)
        worst, dangling_mass = updated.agg(
            F.max(F.abs(F.col("score") - F.col("old")) / F.col("score")),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("score"))), F.lit(0.0)),
        ).first()
        ranks = updated.drop("old")
        if worst < tol:
            return ranks.select("id", "score")
