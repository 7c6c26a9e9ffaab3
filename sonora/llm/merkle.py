"""Merkle manifest of a dataset, with a proof for every row.

Rows become leaves; per source, and then over the sources, every few
consecutive nodes are hashed into one until a single root remains.  A row's
proof holds, level by level, the digests beside its path, so anyone can fold a
row into the root without the other rows.

Proofs are found by pointer jumping: each node starts with a pointer to its
parent and the digests beside it; joining the pointers with themselves doubles
the distance they cover and strings their digests together, so a tree over N
rows takes about log(log N) joins.  Trees grow in groups of bounded size, so no
source, however large, is held by one task.

Defined results: null values have a mark of their own in a leaf; rows without
source come first and form a source; rows that share source and doc_id are
ordered by their leaf, and equal rows have equal leaves in places of their own,
so each row keeps a valid proof; an empty table gives an empty result.  Other
columns of the leaves come along.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonora.llm.common import stored
from sonora.operators.ranking import with_positions

#: Consecutive nodes that become one.
RUN = 3

#: Levels that one task grows at once, from RUN ** LEVELS_AT_ONCE nodes at most.
LEVELS_AT_ONCE = 6

#: Nodes that are sent to all executors instead of being shuffled, at most.
BROADCAST_ROWS = 8192

# A node's number holds its level and the place of its first leaf.  Levels from _SOURCES on lie above the sources.
_LEVEL_BIT, _SOURCES = 48, 32

_GROWN = dict.fromkeys(("node", "up", "before", "after", "begin", "size", "above", "at", "digest"), pa.int64())
_GROWN |= dict.fromkeys(("before", "after", "digest"), pa.string())


def leaf_digest(*values: Column) -> Column:
    """Hash of a row: each value as text after its length in bytes, a null as a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, beside: F.sha2(F.concat(beside["before"], digest, beside["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """Hash of all digests in a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)


def _height(size: int) -> int:
    height = 0
    while size > 1:
        size, height = -(-size // RUN), height + 1
    return height


def _climber(lowest: int, level: int) -> Callable[[pa.Table], pa.Table]:
    """A function that grows consecutive nodes of one tree by some levels.

    It returns a row for every node that has a parent now, and one for each node without.
    """

    def number(height: int, begin: int, index: int) -> int:
        return lowest + height << _LEVEL_BIT | begin + index * RUN**height

    def climb(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        begin, size, above, at = (table.column(c)[0].as_py() for c in ("begin", "size", "above", "at"))
        digests, rows = table.column("digest").to_pylist(), []
        for height in range(level, level + LEVELS_AT_ONCE):
            if size == 1:
                break
            size, parents = -(-size // RUN), []
            for i in range(0, len(digests), RUN):
                run = digests[i:i + RUN]
                up = above if size == 1 and above is not None else number(height + 1, begin, (at + i) // RUN)
                rows += [(number(height, begin, at + i + j), up, "".join(run[:j]), "".join(run[j + 1:]), *[None] * 5) for j in range(len(run))]
                parents.append(sha256("".join(run).encode()).hexdigest())
            digests, at = parents, at // RUN
        rows += [(*[None] * 4, begin, size, above, at + i, digest) for i, digest in enumerate(digests)]
        return pa.table([pa.array(values, kind) for values, kind in zip(zip(*rows), _GROWN.values())], names=list(_GROWN))

    return climb


def _grow(nodes: DataFrame, largest: int, lowest: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Pointers inside the trees over ``nodes``, and the trees' roots; ``lowest`` is the level number of the nodes.

    nodes: begin (a tree's first place), size (its nodes), above (the number of its root
    in the tree above, if there is one), at (a node's index in its tree), digest.
    """
    pointers, roots, level = [], [nodes.where("size = 1")], 0
    schema = ", ".join(f"{name} {'string' if kind == pa.string() else 'long'}" for name, kind in _GROWN.items())
    while largest > 1:
        group = F.expr(f"at div {RUN**LEVELS_AT_ONCE}")
        grown = nodes.where("size > 1").groupBy("begin", group).applyInArrow(_climber(lowest, level), schema)
        grown = stored(grown, "merkle-levels")
        pointers.append(grown.where("node IS NOT NULL").select("node", "up", F.array(F.struct("before", "after")).alias("steps")))
        nodes = grown.where("node IS NULL").select(*nodes.columns)
        roots.append(nodes.where("size = 1"))
        level, largest = level + LEVELS_AT_ONCE, -(-largest // RUN**LEVELS_AT_ONCE)
    return pointers, roots


def _extended(rows: DataFrame, pointers: DataFrame, few: bool, root: int, own: str) -> DataFrame:
    """Let each row's ``up`` follow one more pointer; rows at the root stay there.

    As the root has no pointer, rows at it may be dealt anywhere, by their column ``own``.
    """
    further = pointers.select(F.col("node").alias("key"), F.col("up").alias("next"), F.col("steps").alias("more"))
    key = F.when(F.col("up") == root, -F.abs(F.xxhash64(own))).otherwise(F.col("up"))
    joined = rows.withColumn("key", key).join(F.broadcast(further) if few else further, "key", "left")
    more = F.coalesce("more", F.array().cast(further.schema["more"].dataType))
    return joined.select(*[c for c in rows.columns if c not in ("up", "steps")], F.coalesce("next", "up").alias("up"), F.concat("steps", more).alias("steps"))


def prove(leaves: DataFrame) -> DataFrame:
    """``leaves`` with subroot, root and proof, an array of (before, after) from the leaf up.

    Leaves have the columns source, doc_id and leaf, and any others.
    """
    order = [F.asc_nulls_first("row.source"), F.asc_nulls_first("row.doc_id"), F.asc("row.leaf")]
    whole = leaves.select(F.struct(*leaves.columns).alias("row"))
    placed = stored(with_positions(whole, order, "place"), "merkle-leaves")
    sizes = placed.groupBy(F.col("row.source").alias("source")).agg(F.min("place").alias("begin"), F.count(F.lit(1)).alias("size"))
    sources = stored(with_positions(sizes, [F.col("begin")], "number"), "merkle-sources")
    largest, count = sources.agg(F.coalesce(F.max("size"), F.lit(0)), F.count(F.lit(1))).first()

    def hinted(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if count <= BROADCAST_ROWS else table

    above = (F.lit(_SOURCES << _LEVEL_BIT) + F.col("number") - 1).alias("above")
    trees = sources.select(F.col("source").alias("own"), "begin", "size", above)
    members = placed.join(hinted(trees), F.col("row.source").eqNullSafe(F.col("own"))).drop("own")
    nodes = members.select("begin", "size", "above", (F.col("place") - F.col("begin")).alias("at"), F.col("row.leaf").alias("digest"))
    pointers, subroots = _grow(nodes, largest, 0)
    subroots = stored(reduce(DataFrame.unionByName, subroots), "merkle-subroots")
    top = subroots.select(
        F.lit(0).cast("long").alias("begin"), F.lit(count).cast("long").alias("size"), F.lit(None).cast("long").alias("above"),
        (F.col("above") - (_SOURCES << _LEVEL_BIT)).alias("at"), "digest",
    )
    upper, roots = _grow(top, count, _SOURCES)
    root = reduce(DataFrame.unionByName, roots).first()
    top_number = _SOURCES + _height(count) << _LEVEL_BIT

    none = F.array().cast("array<struct<before:string,after:string>>")
    start = F.when(F.col("size") == 1, F.col("above")).otherwise(F.col("place"))
    rows = members.select("row", "begin", start.alias("up"), none.alias("steps"))
    height, reached, step = _height(largest) + _height(count), 0, 1
    links = reduce(DataFrame.unionByName, pointers + upper) if height else None
    while reached < height:
        few = links.count() <= BROADCAST_ROWS
        rows = _extended(rows, links, few, top_number, "row.leaf")
        reached, step = reached + step, 2 * step
        if reached < height:  # what lies below the rows' pointers is needed no more
            higher = links.where(F.shiftright("node", _LEVEL_BIT) >= reached)
            links = stored(_extended(higher, links, few, top_number, "node"), "merkle-pointers")
    found = subroots.select("begin", F.col("digest").alias("subroot"))
    root = F.lit(root["digest"] if root else None).cast("string").alias("root")
    return rows.join(hinted(found), "begin").select("row.*", "subroot", root, F.col("steps").alias("proof"))
