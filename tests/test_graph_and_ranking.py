"""Graph algorithms and ranking helpers against brute-force Python on small inputs."""

from __future__ import annotations

import random
from collections import defaultdict, deque

from pyspark.sql import functions as F

from sonora.operators import graph
from sonora.operators.ranking import top_k_per_group, with_positions


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def _random_graph(seed=3, n=40, m=60):
    rnd = random.Random(seed)
    ids = [f"n{i:02d}" for i in range(n)]
    return ids, [(rnd.choice(ids), rnd.choice(ids)) for _ in range(m)]


def test_components_match_union_find(spark):
    ids, pairs = _random_graph()
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for i in ids:
        groups[find(i)].append(i)
    expected = {i: min(g) for g in groups.values() for i in g}
    nodes = spark.createDataFrame([(i,) for i in ids], "id string")
    got = {r.id: r.component for r in graph.connected_components(nodes, _edges(spark, pairs)).collect()}
    assert got == expected


def test_bfs_matches_python(spark):
    ids, pairs = _random_graph(5, 30, 70)
    adj = defaultdict(set)
    for a, b in pairs:
        if a != b:
            adj[a].add(b)
    dist, todo = {ids[0]: 0}, deque([ids[0]])
    while todo:
        u = todo.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                todo.append(v)
    seed = spark.createDataFrame([(ids[0],)], "id string")
    got = {r.id: r.hops for r in graph.bfs_hops(_edges(spark, pairs), seed).collect()}
    assert got == dist


def test_pagerank_matches_power_iteration(spark):
    ids, pairs = _random_graph(7, 25, 50)
    edges = sorted({(a, b) for a, b in pairs if a != b})
    nodes = sorted({x for e in edges for x in e})
    out = defaultdict(list)
    for a, b in edges:
        out[a].append(b)
    n, d = len(nodes), 0.85
    s = {v: 1.0 / n for v in nodes}
    for _ in range(500):
        dangling = sum(s[v] for v in nodes if not out[v])
        new = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for u in nodes:
            for v in out[u]:
                new[v] += d * s[u] / len(out[u])
        s = new
    got = {r.id: r.score for r in graph.pagerank(graph.graph_nodes(_edges(spark, edges)), _edges(spark, edges)).collect()}
    assert set(got) == set(nodes)
    assert all(abs(got[v] - s[v]) / s[v] < 1e-3 for v in nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_top_k_per_group_matches_sort(spark):
    rnd = random.Random(1)
    rows = [(f"g{rnd.randint(0, 3)}", f"e{i:03d}", rnd.randint(0, 20)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, e string, v bigint")
    got = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("e")], 5)
    got = sorted((r.g, r.rank, r.e) for r in got.collect())
    expected = []
    for g in sorted({r[0] for r in rows}):
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        expected += [(g, i + 1, r[1]) for i, r in enumerate(ordered)]
    assert got == sorted(expected)


def test_positions_are_consecutive_and_ordered(spark):
    rows = [(f"k{i % 17:02d}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, i bigint").repartition(6)
    got = with_positions(df, [F.asc("k"), F.asc("i")]).orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, 501))
    assert [(r.k, r.i) for r in got] == sorted(rows)


def test_a_long_path_in_a_bad_order_is_one_component(spark):
    # Ids rise and fall along the path, so that the smallest one is many steps from most nodes.
    ids = [f"n{(i * 7919) % 300:03d}" for i in range(300)]
    pairs = list(zip(ids, ids[1:]))
    nodes = spark.createDataFrame([(i,) for i in ids], "id string")
    got = graph.connected_components(nodes, _edges(spark, pairs)).collect()
    assert len(got) == 300 and {r.component for r in got} == {"n000"}
