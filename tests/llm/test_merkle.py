"""Merkle roots and proofs against a plain recursive tree."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from sonora.llm import merkle, queries


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over the leaves, and for each leaf what lies beside its path."""
    proofs, owners = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(i, min(i + 3, len(leaves))) for i in range(0, len(leaves), 3)]
        for run in runs:
            for i in run:
                for owner in owners[i]:
                    proofs[owner].append(("".join(leaves[j] for j in run if j < i), "".join(leaves[j] for j in run if j > i)))
        leaves, owners = [digest("".join(leaves[i] for i in run)) for run in runs], [sum((owners[i] for i in run), []) for run in runs]
    return leaves[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) of (doc_id, source, lang, n_chars, text) rows."""
    by_source: dict = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    members = [sorted(by_source[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))) for s in sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))]
    trees = [tree([leaf_of(r) for r in m]) for m in members]
    root, upper = tree([t[0] for t in trees])
    result = []
    for m, (subroot, proofs), above in zip(members, trees, upper):
        for row, proof in zip(m, proofs):
            path, text = proof + above, row[4]
            if text is not None and row[0] is not None and crc32(str(row[0]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            folded = leaf_of((*row[:4], text))
            for before, after in path:
                folded = digest(before + folded + after)
            result.append((row[0], leaf_of(row), subroot, root, digest("".join(b + a for b, a in path)), folded, folded == root))
    return sorted(result, key=str)


# Made-up documents: nulls, equal rows, an id on two texts, colons and dashes that could be taken for marks.
ODD = [
    (1, None, None, None, None), (None, None, "en", 2, "a\nb"), (2, "", "-", 1, "-"), (3, "é", "en", 4, "1:x\n"), (3, "é", "en", 4, "1:x\n"),
    (3, "é", "en", 5, "other"), (4, "z", None, 0, ""), (5, "z", "de", 9, "long " * 30_000 + "\n"),
]


@pytest.mark.parametrize("broadcast_rows", [0, 8192])
@pytest.mark.parametrize("rows", [
    ODD,
    ODD + [(i, "hot", "en", i, f"text {i}\nend") for i in range(2500)] + [(i, f"s{i % 40}", "en", 7, f"line\n{i}") for i in range(3000, 3100)],
    [(7, "one", "en", 3, "a\nb")],
], ids=["odd", "hot source", "single row"])
def test_manifest_against_a_plain_tree(spark, tmp_path, monkeypatch, rows, broadcast_rows):
    monkeypatch.setattr(merkle, "BROADCAST_ROWS", broadcast_rows)
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, root string")
    documents.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.manifest_proofs(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, source string, leaf string")
    result = merkle.prove(none)
    assert result.columns == ["doc_id", "source", "leaf", "subroot", "root", "proof"] and result.count() == 0


def test_other_columns_come_along_and_proofs_fold_to_the_root(spark):
    leaves = spark.range(30).select(F.col("id").alias("doc_id"), (F.col("id") % 4).cast("string").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"), F.lit(5).alias("size"), F.lit("mine").alias("up"))
    proved = merkle.prove(leaves)
    assert proved.where((merkle.folded(F.col("leaf"), F.col("proof")) == F.col("root")) & (F.col("size") == 5) & (F.col("up") == "mine")).count() == 30
