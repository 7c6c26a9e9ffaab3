"""Phrases whose words occur together far more often than apart, for each language.

Mining takes two passes over the texts, however many phrases there are.  The
first counts all words and phrases in a fixed number of buckets; a phrase can
only be frequent if its bucket and those of all its parts are.  The second
counts the phrases that pass, in portions of the texts, and Spark adds these
counts up.

``occurrences`` counts phrases that are already known.  They are put into
double-array tries over words, of bounded size, which are broadcast; numpy
advances the states of all places in many texts at once, word by word, and
counts the states that accept.  A trie knows words by 64-bit hashes of word and
language.

Defined results: null texts hold no words; rows without a language count as
``UNDETERMINED``; repeated rows count each time; an empty table has no phrases.
Texts of any length are counted whole.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonora.llm.common import BATCH_BYTES, stored, text_slices
from sonora.llm.words import WordTable, mixed, sequence_hashes

#: The language of rows that name none.
UNDETERMINED = "und"

#: Words of the longest phrases.
LONGEST = 3

#: Buckets of the first pass, as a power of two.  More of them list fewer phrases in vain.
BUCKET_BITS = 27

#: Phrases in one trie, at most, and tries that are counted in one pass over the texts.
PHRASES_PER_TRIE = 1 << 18
TRIES_AT_ONCE = 3

_BLOCK_BITS = 16  # buckets that are added up together
_DIGITS = (16, 8, 0)  # a word's number is spelled in these bytes, each a step in the trie

_TRIE_ARRAYS = {"ends": np.int64, "words": np.int64, "base": np.int32, "check": np.int32, "accepts": np.int32, "numbers": np.int64}

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A"):ord("Z") + 1] += 32
_PLAIN[[ord(c) for c in ".,;:!?\x0b\x0c\r"]] = ord("\n")
_PLAIN[ord("\t")] = ord(" ")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.StringArray, list[str]]]:
    """(texts, languages) in bounded portions: lower case, with line breaks between pieces; long texts are cut there."""
    for batch in text_slices(batches, limit=BATCH_BYTES // 2):
        texts, langs = batch.column("text").fill_null("").cast(pa.binary()), batch.column("lang").to_pylist()
        whole = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = _PLAIN[whole[offsets[0]:offsets[-1]]].tobytes()
        offsets = offsets - offsets[0]
        if len(data) <= 2 * BATCH_BYTES:
            yield pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data)), langs
            continue
        for begin, end, lang in zip(offsets[:-1].tolist(), offsets[1:].tolist(), langs):
            while begin < end:
                cut = data.rfind(b"\n", begin, min(begin + BATCH_BYTES, end)) + 1 if end - begin > BATCH_BYTES else end
                cut = cut or data.find(b"\n", begin, end) + 1 or end
                yield pa.array([data[begin:cut]], pa.binary()).cast(pa.string()), [lang]
                begin = cut


class Text:
    """The words of many texts, known by hashes of word and language, and how far each piece goes on from them."""

    def __init__(self, texts: pa.StringArray, langs: list[str]):
        from xxhash import xxh64_intdigest

        self.words = WordTable(texts)
        self.langs = sorted(set(langs))
        self.seeds = np.array([xxh64_intdigest(lang) for lang in self.langs], np.uint64)
        self.lang = np.array([self.langs.index(lang) for lang in langs], np.int64)[self.words.text]
        self.keys = mixed(self.words.hash ^ self.seeds[self.lang]) if len(self.lang) else self.words.hash
        piece = np.cumsum(self.words.data == ord("\n"))[self.words.start] + self.words.text if len(self.lang) else self.lang
        self.left = np.searchsorted(piece, piece, "right") - np.arange(len(piece))

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Places at which a phrase of so many words begins, and the buckets of these phrases."""
        places = np.flatnonzero(self.left >= length)
        hashes = sequence_hashes(self.keys, length) if len(places) else self.keys
        return places, (mixed(hashes[places]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)

    def spelled(self, places: np.ndarray, length: int) -> pa.StringArray:
        """The phrases of so many words that begin at these places, with one space between words."""
        words = self.words
        begin, end = words.start[places], words.end[places + length - 1]
        size = end - begin
        letters = reduce(np.add, (words.end[places + i] - words.start[places + i] for i in range(length)))
        offsets = np.concatenate(([0], np.cumsum(size)))
        data = words.data[np.repeat(begin - offsets[:-1], size) + np.arange(offsets[-1])]
        result = pa.StringArray.from_buffers(len(places), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))
        if (size > letters + length - 1).any():
            result = pa.compute.replace_substring_regex(result, " +", " ")
        return result


def first_keys(phrases: pa.StringArray, langs: list[str]) -> tuple[Text, np.ndarray, np.ndarray]:
    """The phrases' words, where each phrase begins among them, and its first word's key; an empty one has its language's."""
    text = Text(phrases, langs)
    sizes = np.bincount(text.words.text, minlength=len(phrases))
    begin, filled, empty = np.cumsum(sizes) - sizes, np.flatnonzero(sizes), np.flatnonzero(sizes == 0)
    first = np.empty(len(phrases), np.int64)
    first[filled] = text.keys.view(np.int64)[begin[filled]]
    first[empty] = text.seeds.view(np.int64)[[text.langs.index(langs[i]) for i in empty]]
    return text, begin, first


def _hot_buckets(texts: DataFrame, least: int) -> np.ndarray:
    """One bit per bucket: whether words and phrases fall into it ``least`` times or more."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            text = Text(*part)
            found, counts = np.unique(np.concatenate([text.phrases(n)[1] for n in range(1, LONGEST + 1)]), return_counts=True)
            blocks, begins = np.unique(found >> _BLOCK_BITS, return_index=True)
            ends = np.append(begins[1:], len(found))
            low, few = (found & (1 << _BLOCK_BITS) - 1).astype(np.uint16), np.minimum(counts, least).astype(np.uint32)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(blocks, pa.int32()),
                "buckets": pa.array([low[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
                "counts": pa.array([few[a:b].astype(np.uint8 if least < 256 else np.uint32).tobytes() for a, b in zip(begins, ends)], pa.binary()),
            })

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 << _BLOCK_BITS, np.int64)
        for batch in batches:
            for buckets, counts in zip(batch.column("buckets"), batch.column("counts")):
                at = np.frombuffer(buckets.as_buffer(), np.uint16)
                sums[at] += np.frombuffer(counts.as_buffer(), np.uint8 if least < 256 else np.uint32)
            block = batch.column("block")[0]
        yield pa.RecordBatch.from_pydict({"block": pa.array([block.as_py()], pa.int32()), "bits": pa.array([np.packbits(sums >= least).tobytes()])})

    sums = texts.mapInArrow(counted, "block int, buckets binary, counts binary").groupBy("block").applyInArrow(added, "block int, bits binary")
    hot = np.zeros((1 << BUCKET_BITS - _BLOCK_BITS, (1 << _BLOCK_BITS) // 8), np.uint8)
    for block, bits in sums.toLocalIterator():
        hot[block] = np.frombuffer(bits, np.uint8)
    return hot.reshape(-1)


def _frequent_phrases(texts: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, a) of all that occur ``least`` times or more; an empty phrase has its language's number of words."""
    shared = texts.sparkSession.sparkContext.broadcast(_hot_buckets(texts, least))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot = shared.value
        for part in _parts(batches):
            text = Text(*part)
            langs, phrases = [np.arange(len(text.langs))], [pa.array([""] * len(text.langs), pa.string())]
            counts = [np.bincount(text.lang, minlength=len(text.langs))]
            shorter = np.ones(len(text.keys) + 1, bool)
            for length in range(1, LONGEST + 1):
                places, buckets = text.phrases(length)
                good = (hot[buckets >> 3] << (buckets & 7) & 128 > 0) & shorter[places] & shorter[places + (length > 1)]
                places, buckets = places[good], buckets[good]
                shorter = np.zeros(len(text.keys) + 1, bool)
                shorter[places] = True
                # Phrases that share a bucket in these texts may differ, so their full hashes tell them apart.
                full = sequence_hashes(text.keys, length)[places] if len(places) else buckets
                _, first, times = np.unique(full, return_index=True, return_counts=True)
                first = places[first]
                counts.append(times)
                langs.append(text.lang[first])
                phrases.append(text.spelled(first, length))
            names = pa.array(text.langs, pa.string()).take(pa.array(np.concatenate(langs)))
            yield pa.RecordBatch.from_pydict({"lang": names, "phrase": pa.concat_arrays(phrases), "a": np.concatenate(counts).astype(np.int64)})

    sums = texts.mapInArrow(counted, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    return sums.where((F.col("phrase") == "") | (F.col("a") >= least))


@dataclass(frozen=True)
class PhraseTrie:
    """A double-array trie: from a state, byte b leads to ``base[state] + b`` if ``check`` there names the state.

    A phrase's first word leads straight to the state of the word's number, its
    place in the sorted ``words``; ``ends`` has the lowest and the highest key of a first
    word, so that each place in a text is looked up in few tries.  ``accepts`` has the phrase that ends in a
    state, or -1; ``numbers`` has the phrases' own numbers.  An empty phrase's
    word is the language itself.
    """

    ends: np.ndarray
    words: np.ndarray
    base: np.ndarray
    check: np.ndarray
    accepts: np.ndarray
    numbers: np.ndarray

    @classmethod
    def stored(cls, row: dict[str, bytes]) -> PhraseTrie:
        """From the bytes of each array."""
        return cls(**{name: np.frombuffer(row[name], kind) for name, kind in _TRIE_ARRAYS.items()})

    @classmethod
    def of(cls, phrases: pa.StringArray, langs: list[str], numbers: np.ndarray) -> PhraseTrie:
        text, begin, first = first_keys(phrases, langs)
        sizes, keys = np.bincount(text.words.text, minlength=len(phrases)), text.keys.view(np.int64)
        words = np.unique(np.concatenate((keys, first)))
        codes = np.searchsorted(words, keys)
        node, nodes = np.searchsorted(words, first), len(words)
        parents, symbols = [], []
        for at in range(1, LONGEST):
            longer = np.flatnonzero(sizes > at)
            code = codes[begin[longer] + at]
            for shift in _DIGITS:
                edges, child = np.unique(node[longer] << 8 | code >> shift & 255, return_inverse=True)
                parents.append(edges >> 8)
                symbols.append(edges & 255)
                node[longer] = nodes + child
                nodes += len(edges)
        slot, base, check = _placed(np.concatenate(parents), np.concatenate(symbols), len(words))
        accepts = np.full(len(base), -1, np.int32)
        accepts[slot[node]] = np.arange(len(phrases))
        return cls(np.array([first.min(), first.max()]), words, base, check, accepts, numbers)

    def count(self, text: Text) -> np.ndarray:
        """Occurrences of each phrase."""
        seeds, keys = text.seeds.view(np.int64), text.keys.view(np.int64)
        known, root = self._codes(seeds)
        counts = self._accepted(root, np.bincount(text.lang, minlength=len(seeds))[known])
        place = np.flatnonzero((keys >= self.ends[0]) & (keys <= self.ends[1]))
        known, state = self._codes(keys[place])
        place = place[known]
        counts += self._accepted(state)
        for at in range(1, LONGEST):
            on = text.left[place] > at
            place, state = place[on], state[on]
            known, following = self._codes(keys[place + at])
            place, state = place[known], state[known]
            for shift in _DIGITS:
                after = self.base[state] + (following >> shift & 255)
                on = self.check[after] == state
                place, state, following = place[on], after[on], following[on]
            counts += self._accepted(state)
        return counts

    def _codes(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of these keys the trie has words for, and the numbers of those words."""
        code = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        known = np.flatnonzero(self.words[code] == keys)
        return known, code[known]

    def _accepted(self, states: np.ndarray, times: np.ndarray | None = None) -> np.ndarray:
        phrases = self.accepts[states]
        ends = phrases >= 0
        return np.bincount(phrases[ends], None if times is None else times[ends], len(self.numbers)).astype(np.int64)


def _placed(parent: np.ndarray, symbol: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of all nodes, and the base and check of all slots, for edges that lead to the nodes after ``words``.

    Nodes draw random bases until their children hit free slots only, those with many children first.
    """
    order = np.argsort(parent, kind="stable")
    sorted_symbols = symbol[order]
    nodes, begin, size = np.unique(parent[order], return_index=True, return_counts=True)
    slots = words + 3 * len(parent) // 2 + 1024
    base, taken, claim = np.zeros(words + len(parent), np.int64), np.arange(slots) < words, np.zeros(slots, np.int32)
    draw = np.random.default_rng(len(parent))
    for least in (128, 64, 32, 16, 8, 4, 2, 1):
        waiting = np.flatnonzero((size >= least) & (size < 2 * least if least < 128 else True))
        while len(waiting):
            count = size[waiting]
            heads = np.cumsum(count) - count
            owner = np.repeat(np.arange(len(waiting)), count)
            edge = np.arange(len(owner)) - heads[owner] + begin[waiting][owner]
            drawn = draw.integers(words, slots - 256, len(waiting))
            wanted = drawn[owner] + sorted_symbols[edge]
            claim[wanted] = owner
            free = np.logical_and.reduceat(~taken[wanted] & (claim[wanted] == owner), heads)
            taken[wanted[free[owner]]] = True
            base[nodes[waiting[free]]] = drawn[free]
            waiting = waiting[~free]
    slot = np.concatenate((np.arange(words), base[parent] + symbol))
    base_at, check = np.zeros(slots, np.int32), np.full(slots, -1, np.int32)
    base_at[slot] = base
    check[slot[words:]] = slot[parent]
    return slot, base_at, check


def _with_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = first_keys(batch.column("phrase"), batch.column("lang").to_pylist())[2]
        yield batch.append_column("first", pa.array(first))


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tries of phrases that come in the order of their first words' keys, each as one row of arrays."""
    held, size = [], 0
    for batch in chain(batches, [None]):
        if size and (batch is None or size + batch.num_rows > PHRASES_PER_TRIE):
            phrases, held, size = pa.Table.from_batches(held), [], 0
            names = phrases.column("phrase").combine_chunks(), phrases.column("lang").to_pylist()
            trie = PhraseTrie.of(*names, phrases.column("number").to_numpy())
            yield pa.RecordBatch.from_pydict({name: pa.array([getattr(trie, name).astype(kind, copy=False).tobytes()]) for name, kind in _TRIE_ARRAYS.items()})
        if batch is not None:
            held.append(batch)
            size += batch.num_rows


def _with_language(docs: DataFrame) -> DataFrame:
    return docs.select("text", F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"))


def occurrences(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Distinct ``phrases`` (lang, phrase) that occur, with ``a``, how often; written in lower case, one space between words.

    Tries are built by the executors; a few at a time are broadcast and counted in one pass.
    """
    spark, texts = docs.sparkSession, _with_language(docs)
    keyed = stored(phrases.mapInArrow(_with_first, "lang string, phrase string, first long"), "phrases")
    ordered = keyed.repartitionByRange("first", "phrase").sortWithinPartitions("first", "phrase")
    numbered = stored(ordered.withColumn("number", F.monotonically_increasing_id()), "numbered-phrases")
    arrays = ", ".join(f"{name} binary" for name in _TRIE_ARRAYS)
    built = stored(numbered.mapInArrow(_tries, arrays).withColumn("at", F.monotonically_increasing_id()), "phrase-tries")
    places, sums = [row.at for row in built.select("at").collect()], []
    for first in range(0, len(places), TRIES_AT_ONCE):
        shared = [spark.sparkContext.broadcast(built.where(F.col("at") == at).first().asDict()) for at in places[first:first + TRIES_AT_ONCE]]

        def summed(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            tries = [PhraseTrie.stored(row.value) for row in shared]
            totals = [np.zeros(len(trie.numbers), np.int64) for trie in tries]
            for part in _parts(batches):
                text = Text(*part)
                for trie, total in zip(tries, totals):
                    total += trie.count(text)
            for trie, total in zip(tries, totals):
                found = np.flatnonzero(total)
                yield pa.RecordBatch.from_pydict({"number": trie.numbers[found], "a": total[found].astype(np.int32)})

        sums.append(texts.mapInArrow(summed, "number long, a int"))
    if not sums:
        return phrases.select("lang", "phrase", F.lit(0).cast("long").alias("a"))
    total = reduce(DataFrame.unionByName, sums).groupBy("number").agg(F.sum("a").alias("a"))
    return numbered.join(total, "number").select("lang", "phrase", "a")


def _scored(counted: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of phrases of two words or more, at their lowest-scoring cut."""
    words = F.split("phrase", " ")
    joined = lambda part: F.array_join(part, " ")
    cuts = (
        counted.where(F.size(words) > 1)
        .select("lang", "phrase", "a", words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
        .select("lang", "phrase", "a", "k", joined(F.slice("words", F.lit(1), F.col("k"))).alias("first"),
                joined(F.slice("words", F.col("k") + 1, F.size("words"))).alias("rest"))
    )
    first = counted.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    rest = counted.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    exact = lambda name: f"CAST({name} AS DECIMAL(15, 0))"
    score = F.expr(f"(1000000 * {exact('a')} * {exact('a')}) div ({exact('l')} * {exact('r')})")
    cut = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).withColumn("score", score)
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return cut.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, least: int = 10, covered_percent: int = 50, best: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``best`` phrases of two or three words.

    A phrase occurs a times, ``least`` or more; cut in two, its parts occur l
    and r times, and its score is a * a / (l * r) in millionths, rounded down, at the cut
    that scores lowest.  n is the language's number of words.  A phrase gives way to a longer
    one around it that has at least ``covered_percent`` of its occurrences.
    """
    counted = stored(_frequent_phrases(_with_language(docs), least), "phrase-counts")
    words = F.split("phrase", " ")
    inner = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.size(words) - 1),
        lambda n: F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda at: F.array_join(F.slice(words, at, n), " ")),
    )))
    longer = counted.where(F.size(words) > 2).select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = _scored(counted).join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    totals = counted.where("phrase = ''").select("lang", F.col("a").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
