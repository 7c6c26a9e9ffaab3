"""Near-duplicate lines by an exact set-similarity join.

A line's tokens are its shingles of five words (a shorter line is one token).
Tokens are ordered by rarity; two lines with Jaccard similarity of at least
``SIMILARITY`` must then share one among the first few, so only those are
joined.  Lines of equal token sets are one entry.  Lines that meet are filtered
by short sketches of their sets, by length and by the token's position, then
their whole sets are compared.

A line goes if an earlier one, in a smaller doc_id or higher up in the same
document, is similar.  Lines are judged on the input, not on what is left.

Rarity comes from shingle counts over all documents, kept for hashed groups of
shingles.  It decides the speed only; any common order gives the same result.

Defined results: null text has no lines and stays null; lines without a word
are never removed; rows of equal doc_id and text are one document, and all of
them get its result; different texts of one doc_id follow each other in a fixed
order; rows without a doc_id are left out; an empty table gives an empty result.
Columns other than doc_id and text are ignored unless they are to be carried along.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonora.llm.common import carried_schema, for_each_document, stored, text_slices, texts_to_cut, with_carried
from sonora.llm.words import WordTable, mixed, sequence_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8

#: Hashed groups that shingles are counted in.
RARITY_GROUPS = 1 << 16

#: Lines of one token that a task holds from each of two parts.
TOKEN_PART = 2048

#: Bits of a line's sketch.
SKETCH_BITS = 256

_NEW_LINE = ord("\n")
_HASH_BITS = 38
_TOKEN_BITS = 42


class Shingles:
    """The shingles of all lines that have words, and the line that each belongs to.

    row and line: the line's text in the batch and its number there; owner and
    hash: a column entry per shingle, repeats included.
    """

    def __init__(self, texts: pa.StringArray):
        table = WordTable(texts)
        breaks = np.flatnonzero(table.data == _NEW_LINE)
        above = np.searchsorted(breaks, table.start) - np.searchsorted(breaks, table.begin)[table.text]
        heads = np.flatnonzero(np.append(True, (np.diff(above) != 0) | (np.diff(table.text) != 0))[: len(above)])
        words = np.diff(np.append(heads, len(above)))
        self.row, self.line = table.text[heads], above[heads]
        # Where each line's shingles start: all runs of the full length, or the one run that a short line is.
        count = np.maximum(words - SHINGLE_WORDS + 1, 1)
        first = np.cumsum(count) - count
        self.owner = np.repeat(np.arange(len(heads)), count)
        starts = np.arange(len(self.owner)) + np.repeat(heads - first, count)
        self.hash = np.zeros(len(starts), np.uint64)
        full = np.flatnonzero((words >= SHINGLE_WORDS)[self.owner])
        if len(full):
            self.hash[full] = mixed(sequence_hashes(table.hash, SHINGLE_WORDS)[starts[full]])
        for at in range(SHINGLE_WORDS - 1):
            short = np.flatnonzero((words < SHINGLE_WORDS) & (words > at))
            self.hash[first[short]] = mixed(self.hash[first[short]] + table.hash[heads[short] + at])


class LineTokens:
    """The distinct tokens of every line that has words, ordered by line and within it by rarity.

    A token is a number: first how common its shingle's group is, in powers of
    two, then the shingle's hash.  begin: where each line's tokens start in
    ``tokens``; size: how many it has.
    """

    def __init__(self, texts: pa.StringArray, commonness: np.ndarray):
        shingles = Shingles(texts)
        self.row, self.line = shingles.row, shingles.line
        token = shingles.hash >> np.uint64(64 - _HASH_BITS) | commonness[shingles.hash % np.uint64(RARITY_GROUPS)] << np.uint64(_HASH_BITS)
        owner = shingles.owner.astype(np.uint64)
        if len(self.row) <= 1 << 64 - _TOKEN_BITS:
            both = np.sort(owner << np.uint64(_TOKEN_BITS) | token)  # one number per pair sorts many times faster
            owner, token = both >> np.uint64(_TOKEN_BITS), both & np.uint64((1 << _TOKEN_BITS) - 1)
        else:
            order = np.lexsort((token, owner))
            owner, token = owner[order], token[order]
        fresh = np.append(True, (owner[1:] != owner[:-1]) | (token[1:] != token[:-1]))[: len(token)]
        self.tokens = token[fresh]
        self.size = np.bincount(owner[fresh].astype(np.int64), minlength=len(self.row))
        self.begin = np.cumsum(self.size) - self.size


def _count_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(RARITY_GROUPS, np.int64)
    for batch in text_slices(batches):
        counts += np.bincount((Shingles(batch.column("text")).hash % np.uint64(RARITY_GROUPS)).astype(np.int64), minlength=RARITY_GROUPS)
    yield pa.RecordBatch.from_pydict({"place": np.arange(RARITY_GROUPS), "n": counts})


def shingle_commonness(texts: DataFrame) -> np.ndarray:
    """How common the shingles of each hashed group are: by how many powers of two above the rarest group."""
    sums = texts.mapInArrow(_count_groups, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(RARITY_GROUPS)
    counts[sums["place"].to_numpy()] = sums["n"].to_numpy()
    above = np.log2(np.maximum(counts, 1) / max(1, counts.min()))
    return np.minimum(above, (1 << _TOKEN_BITS - _HASH_BITS) - 1).astype(np.uint64)


def prefix_length(size: np.ndarray) -> np.ndarray:
    """Tokens among which a similar line must share one."""
    return size - np.ceil(SIMILARITY * size - 1e-9).astype(np.int64) + 1


def _line_prefixes(commonness: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            lines = LineTokens(batch.column("text"), commonness)
            if not len(lines.size):
                continue
            length = prefix_length(lines.size)
            ends = np.cumsum(length)
            places = np.repeat(lines.begin - (ends - length), length) + np.arange(ends[-1])
            yield pa.RecordBatch.from_pydict({
                "same": np.add.reduceat(mixed(lines.tokens), lines.begin).view(np.int64),
                "doc_id": batch.column("doc_id").to_numpy(zero_copy_only=False)[lines.row],
                "line": lines.line.astype(np.int32),
                "prefix": pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(lines.tokens[places].view(np.int64))),
            })

    return run


def short_tokens(tokens: np.ndarray) -> np.ndarray:
    """The last 32 bits of tokens: enough to tell apart those of two lines, in half the space."""
    return tokens.astype(np.uint32).view(np.int32)


def _wanted_lines(commonness: np.ndarray):
    """Whole token sets of the lines that a document is asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            lines = LineTokens(batch.column("text"), commonness)
            asked = {(row, line) for row, some in enumerate(batch.column("wanted").to_pylist()) for line in some}
            chosen = [i for i, key in enumerate(zip(lines.row.tolist(), lines.line.tolist())) if key in asked]
            docs = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(docs[lines.row[chosen]], pa.int64()),
                    pa.array(lines.line[chosen], pa.int32()),
                    pa.array([short_tokens(lines.tokens[lines.begin[i]:lines.begin[i] + lines.size[i]]) for i in chosen], pa.list_(pa.int32())),
                ],
                names=["doc_id", "line", "tokens"],
            )

    return run


def similar_to_earlier(token: int, places: list[tuple[int, int]], asked: list[bool], sets: list[np.ndarray]) -> list[int]:
    """Which of the lines asked for are similar to an earlier one that also holds ``token``; ``sets`` are ordered by rarity."""
    order = sorted(range(len(places)), key=places.__getitem__)
    size = np.array([len(sets[i]) for i in order])
    begin = np.cumsum(size) - size
    hits = np.flatnonzero(np.concatenate([sets[i] for i in order]) == token)
    position = hits[np.searchsorted(hits, begin)] - begin
    members: dict[int, frozenset] = {}

    def member(at: int) -> frozenset:
        if at not in members:
            members[at] = frozenset(sets[order[at]].tolist())
        return members[at]

    found = []
    for late in range(1, len(order)):
        if not asked[order[late]]:
            continue
        earlier, own = size[:late], size[late]
        # Tokens that both can still share, from this one on.
        room = np.minimum(earlier - position[:late], own - position[late]) + np.minimum(position[:late], position[late])
        need = SIMILARITY / (1 + SIMILARITY) * (earlier + own) - 1e-9
        for early in np.flatnonzero((np.minimum(earlier, own) >= SIMILARITY * np.maximum(earlier, own) - 1e-9) & (room >= need)).tolist():
            if len(member(early) & member(late)) >= need[early]:
                found.append(order[late])
                break
    return found


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows of a sorted partition and the places where each group of a token's lines begins.

    A group cut by a batch's end waits for the next batch.
    """

    def edges(rows: pa.Table) -> np.ndarray:
        keys = np.stack([rows[c].to_numpy() for c in ("token", "part_a", "part_b")])
        return np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, rows]) if held else rows
        begins = edges(held)
        if len(begins):
            yield held.slice(0, begins[-1]), np.append(0, begins[:-1])
            held = held.slice(begins[-1])
    if held:
        yield held, np.zeros(1, np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines with a few bits instead of their tokens: each tells if an odd number of tokens falls on it."""
    for batch in batches:
        tokens = batch.column("tokens")
        size = tokens.value_lengths().to_numpy(zero_copy_only=False)
        places = np.repeat(np.arange(len(size)) * SKETCH_BITS, size) + tokens.flatten().to_numpy() % SKETCH_BITS
        odd = np.bincount(places, minlength=len(size) * SKETCH_BITS).astype(np.uint8) & 1
        sketch = pa.FixedSizeBinaryArray.from_buffers(pa.binary(SKETCH_BITS // 8), len(size), [None, pa.py_buffer(np.packbits(odd))])
        others = [c for c in batch.schema.names if c != "tokens"]
        yield batch.select(others).append_column("size", pa.array(size, pa.int32())).append_column("sketch", sketch.cast(pa.binary()))


def may_be_similar(size: np.ndarray, sketch: np.ndarray, asked: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Lines that may be similar to another one of their group, where the later of the two is asked for.

    Lines are ordered by place, and ``end`` is where each one's group ends.
    Two sketches differ in no more bits than the sets in tokens, so no similar line is left out.
    """
    found = np.zeros(len(size), bool)
    early, apart = np.arange(len(size)), 1
    while len(early := early[early + apart < end[early]]):
        late = early + apart
        some = asked[late]
        a, b = early[some], late[some]
        differ = np.maximum(np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1, dtype=np.int64), np.abs(size[a] - size[b]))
        near = (1 + SIMILARITY) * differ <= (1 - SIMILARITY) * (size[a] + size[b]) + 1e-9
        found[a[near]] = found[b[near]] = True
        apart += 1
    return found


def _lines_to_compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, begins in _whole_groups(batches):
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(rows.num_rows, -1)
        ends = np.append(begins[1:], rows.num_rows)
        found = may_be_similar(rows["size"].to_numpy().astype(np.int64), sketch, rows["asked"].to_numpy(), np.repeat(ends, ends - begins))
        yield from rows.select(["token", "part_a", "part_b", "doc_id", "line", "asked"]).filter(pa.array(found)).to_batches()


def _compare_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the lines of each token in a sorted partition."""
    for rows, begins in _whole_groups(batches):
        tokens, docs, lines, asked = rows["token"].to_numpy(), rows["doc_id"].to_numpy(), rows["line"].to_numpy(), rows["asked"].to_pylist()
        sets = rows["tokens"].combine_chunks()
        ends, flat = sets.offsets.to_numpy(), sets.values.to_numpy()
        gone = []
        for a, b in zip(begins.tolist(), [*begins[1:].tolist(), rows.num_rows]):
            if b - a > 1:
                some = [flat[ends[i]:ends[i + 1]] for i in range(a, b)]
                gone += [a + i for i in similar_to_earlier(int(short_tokens(tokens[a:a + 1])[0]), list(zip(docs[a:b].tolist(), lines[a:b].tolist())), asked[a:b], some)]
        yield pa.RecordBatch.from_pydict({"doc_id": docs[gone], "line": lines[gone]})


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        texts = []
        for text, repeats in zip(batch.column("text").to_pylist(), batch.column("repeats").to_pylist()):
            if repeats:
                gone = set(repeats)
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
            texts.append(text)
        removed = [len(set(repeats or ())) for repeats in batch.column("repeats").to_pylist()]
        result = pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(removed, pa.int64()), pa.array(texts, pa.string())], names=["doc_id", "n_removed", "text"]
        )
        yield with_carried(result, batch)


def remove_similar_lines(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """(doc_id, n_removed, text): every document without the lines that are similar to an earlier one.

    Columns named in ``carried`` come along in a struct of that name.
    """
    return for_each_document(texts_to_cut(docs, carried), _without_similar_lines)


def _without_similar_lines(texts: DataFrame) -> DataFrame:
    commonness = shingle_commonness(texts.select("text"))
    lines = stored(
        texts.select("doc_id", "text").mapInArrow(_line_prefixes(commonness), "same long, doc_id long, line int, prefix array<long>"), "line-prefixes"
    )
    copies = lines.withColumn("n", F.row_number().over(Window.partitionBy("same").orderBy("doc_id", "line")))
    place, token = F.struct("doc_id", "line"), Window.partitionBy("token")
    shared = (
        copies.where("n = 1").select("doc_id", "line", F.explode("prefix").alias("token"))
        .select("*", F.count(F.lit(1)).over(token).alias("n"), F.min(place).over(token).alias("first"))
        .where("n > 1")
    )
    shared = stored(shared, "shared-tokens")

    # All joins with texts read the same shuffled ones, and all joins with sets the same sets.
    dealt = texts.repartition("doc_id")
    wanted = shared.groupBy("doc_id").agg(F.collect_set("line").alias("wanted"))
    sets = dealt.join(wanted, "doc_id", "left").where("wanted IS NOT NULL").mapInArrow(_wanted_lines(commonness), "doc_id long, line int, tokens array<int>")

    # Most similar lines already resemble the first line of a token they share.
    pairs = shared.where(place != F.col("first")).select("doc_id", "line", F.col("first.doc_id").alias("first_doc"), F.col("first.line").alias("first_line")).distinct()
    late, early = sets.alias("late"), sets.alias("early")
    common = F.size(F.array_intersect("late.tokens", "early.tokens"))
    alike = common >= SIMILARITY * (F.size("late.tokens") + F.size("early.tokens") - common) - 1e-9
    matched = (
        pairs.alias("pair")
        .join(late, (F.col("pair.doc_id") == F.col("late.doc_id")) & (F.col("pair.line") == F.col("late.line")))
        .join(early, (F.col("first_doc") == F.col("early.doc_id")) & (F.col("first_line") == F.col("early.line")))
        .select("pair.doc_id", "pair.line", alike.alias("alike"))
        .groupBy("doc_id", "line")
        .agg(F.max("alike").alias("similar"))
    )

    # The others are compared with all earlier lines of their tokens, large groups part by part.
    # Sketches tell most of them apart, so that few sets are sent to where a token's lines meet.
    rest = matched.where("NOT similar").select("doc_id", "line", F.lit(True).alias("asked"))
    members = shared.where("n > 2").join(rest, ["doc_id", "line"], "left")
    members = members.join(members.where("asked").select("token").distinct(), "token", "left_semi")
    sketched = (
        members.select("token", "doc_id", "line", F.coalesce("asked", F.lit(False)).alias("asked"), F.ceil(F.col("n") / TOKEN_PART).alias("parts"))
        .join(sets, ["doc_id", "line"])
        .select("token", "doc_id", "line", "asked", "parts", "tokens")
        .mapInArrow(_sketches, "token long, doc_id long, line int, asked boolean, parts long, size int, sketch binary")
    )
    own = F.pmod(F.xxhash64("doc_id", "line"), "parts")
    group = ["token", "part_a", "part_b"]
    met = (
        sketched.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
        .select("token", F.least("own", "other").alias("part_a"), F.greatest("own", "other").alias("part_b"), "doc_id", "line", "asked", "size", "sketch")
        .repartition(*group)
        .sortWithinPartitions(*group, "doc_id", "line")
        .mapInArrow(_lines_to_compare, "token long, part_a long, part_b long, doc_id long, line int, asked boolean")
    )
    compared = met.join(sets, ["doc_id", "line"]).select(*group, "doc_id", "line", "asked", "tokens").repartition(*group).sortWithinPartitions(*group)
    late = compared.mapInArrow(_compare_lines, "doc_id long, line int")

    # A later copy of a line goes in any case, so only first ones had to be compared.
    similar = matched.where("similar").select("doc_id", "line").unionByName(late.distinct())
    later = copies.where("n > 1").select("doc_id", "line").unionByName(similar).groupBy("doc_id").agg(F.collect_list("line").alias("repeats"))
    return dealt.join(later, "doc_id", "left").mapInArrow(_without_lines, "doc_id long, n_removed long, text string" + carried_schema(texts))
