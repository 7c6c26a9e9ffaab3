"""Vector searches against brute force."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sonora.llm import exact_search, multi_index, vectors
from sonora.sources.tables import load_table

# Made-up odd vectors: null, empty, null and non-finite components, zero, another length.
ODD = [(9000, None), (9010, []), (9020, [1.0, None, 0.0, 0.0]), (9030, [math.nan] * 4), (9040, [math.inf, 0.0, 0.0, 0.0]), (9050, [0.0] * 4), (9060, [1.0] * 3)]
SCHEMA = "vec_id long, embedding array<float>, score string"


def neighbours(rows) -> dict[int, list[tuple]]:
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        assert r["rank"] == len(found[r.query_id]) + 1
        found[r.query_id].append((r.vec_id, r.score))
    return found


def brute_force(vecs: dict[int, list], ask, k: int) -> dict[int, list[tuple]]:
    score = lambda a, b: sum(x * y for x, y in zip(vecs[a], vecs[b]))
    same = lambda a, b: a != b and len(vecs[a]) == len(vecs[b])
    every = {a: sorted(((b, score(a, b)) for b in vecs if same(a, b)), key=lambda p: (-p[1], p[0]))[:k] for a in vecs if ask(a)}
    return {a: found for a, found in every.items() if found}


@pytest.fixture()
def small(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(300, 4)).round(1).astype(float)  # rounded, so that scores tie
    data[100:180] = data[100]  # a group of copies
    rows = [(i * 3, v.tolist(), "x") for i, v in enumerate(data)] + [(i, v, "x") for i, v in ODD]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_exact_search(small, monkeypatch):
    monkeypatch.setattr(exact_search, "ROW_BLOCK", 90)
    monkeypatch.setattr(exact_search, "QUERY_BLOCK", 7)
    monkeypatch.setattr(exact_search, "DIMENSIONS", 1)
    rows = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in small.collect() if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)}
    got = exact_search.nearest_exactly(small, F.col("vec_id") % 10 == 0).collect()
    assert neighbours(got) == brute_force(rows, lambda i: i % 10 == 0, 10)
    assert exact_search.nearest_exactly(small.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_exact_search_beyond_double_precision(spark):
    big = [(i, [float(2**20 + i), 1.0 + i, 2.0**19], "") for i in range(20)]
    df = spark.createDataFrame(big, SCHEMA)
    expected = brute_force({i: [math.floor(1024 * x) for x in v] for i, v, _ in big}, lambda i: i == 0, 10)
    assert neighbours(exact_search.nearest_exactly(df, F.col("vec_id") == 0).collect()) == expected


def test_walk_over_centroid_pairs_is_in_order():
    rng = np.random.default_rng(2)
    first, second, held = rng.normal(size=7), rng.normal(size=5), rng.integers(0, 4, (7, 5))
    cells = list(multi_index.visited_cells(first, second, held, 10**9))
    assert cells == sorted(((i, j) for i in range(7) for j in range(5) if held[i, j]), key=lambda c: -first[c[0]] - second[c[1]])


def test_all_rows_visited_gives_the_exact_result(small, monkeypatch):
    monkeypatch.setattr(multi_index, "ROW_BLOCK", 20)
    monkeypatch.setattr(multi_index, "QUERY_BLOCK", 7)
    rows = {r.vec_id: r.embedding for r in small.collect() if r.embedding and len(r.embedding) == 4 and any(r.embedding) and all(x is not None and math.isfinite(x) for x in r.embedding)}
    got = neighbours(multi_index.nearest_approximately(small, F.col("vec_id") % 10 == 0, visited=1.0).collect())
    expected = brute_force(rows, lambda i: i % 10 == 0, 20)
    assert got.keys() == expected.keys()
    for query, found in expected.items():
        assert [s for _, s in got[query]] == pytest.approx([s for _, s in found])
    assert multi_index.nearest_approximately(small.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_every_length_is_searched(spark):
    rng = np.random.default_rng(6)
    rows = {i: rng.normal(size=3 if i % 3 else 5).astype("f4").astype(float).tolist() for i in range(40)}
    table = spark.createDataFrame([(i, v, "") for i, v in rows.items()], SCHEMA)
    got = neighbours(multi_index.nearest_approximately(table, F.col("vec_id") < 4, visited=1.0).collect())
    expected = brute_force(rows, lambda i: i < 4, 20)
    assert {q: [i for i, _ in found] for q, found in got.items()} == {q: [i for i, _ in found] for q, found in expected.items()}


def test_only_visited_cells_are_scored():
    rng = np.random.default_rng(3)
    rows, queries, second = rng.normal(size=(50, 4)), rng.normal(size=(6, 4)), np.sort(rng.integers(0, 9, 50))
    cells = [[0, 3], [8], [], [1, 2, 3], [7], [40]]
    for query, some, (places, scores) in zip(queries, cells, multi_index.scores_of_visited(queries, cells, rows, second), strict=True):
        assert places.tolist() == np.flatnonzero(np.isin(second, some)).tolist()
        assert scores == pytest.approx(rows[places] @ query)


def test_copies_in_different_blocks_rank_by_id(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "ROW_BLOCK", 30)
    same = np.random.default_rng(4).normal(size=64).tolist()
    table = spark.createDataFrame([(i, same, "") for i in range(200)], SCHEMA)
    got = neighbours(multi_index.nearest_approximately(table, F.col("vec_id") < 3, visited=1.0).collect())
    assert {q: [i for i, _ in found] for q, found in got.items()} == {q: [i for i in range(21) if i != q][:20] for q in range(3)}


def test_recall(spark, sf01):
    table = load_table(spark, sf01, "embeddings")
    got = neighbours(multi_index.nearest_approximately(table, F.col("vec_id") % 5 == 0).collect())
    rows = vectors.usable_vectors(table).collect()
    ids, data = np.array([r.vec_id for r in rows]), np.array([r.vector for r in rows])
    hits = []
    for query in ids[ids % 5 == 0]:
        scores = np.where(ids == query, -np.inf, data @ data[ids == query][0])
        hits.append(len(set(ids[np.argsort(-scores)[:20]]) & {i for i, _ in got[query]}) / 20)
    assert np.mean(hits) >= 0.9
