"""How many tokens each text has under a sentencepiece BPE model.

No piece of such a model holds white space after another character, so a text
falls into pre-tokens (spaces, then what follows up to the next space) that are
encoded each by itself.  Two tiers answer for a pre-token inside the map task
that reads the text: a compact hash table of the lengths of frequent
pre-tokens, broadcast once and looked up for a whole batch at a time, and
behind it a cache in every worker, whose misses go to the library.  Nothing is
shuffled.

Defined results: a null text counts as empty and has 0 tokens; one row comes
out per row in, repeated rows included; an empty table gives an empty result;
a text of any length is counted whole, in bounded memory even without a single
space.  Columns other than the id and the text are ignored.  Strings that look
like special tokens are ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonora.llm.bpe import sufficient_lookahead
from sonora.llm.common import text_slices
from sonora.llm.words import mixed

#: Texts whose pre-tokens fill the frequent tier, and their longest.  Which ones these are changes the speed, never a count.
SAMPLED_TEXTS = 2000
SAMPLED_BYTES = 1 << 14

#: Pre-tokens in the frequent tier, at most.
FREQUENT = 1 << 16

#: Pre-tokens that a worker remembers; it starts afresh beyond that.
REMEMBERED = 1 << 19

#: Characters that the library gets at once.
PIECE_CHARS = 1 << 18

_SPACE = "▁"  # how the models write a space
_KEY_BYTES = 15  # longer pre-tokens are never in the frequent tier
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)


@dataclass(frozen=True)
class PreTokens:
    """The pre-tokens of many texts, each without its first space: where they lie in ``data`` and in which text."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> PreTokens:
        texts = pa.compute.replace_substring(texts.fill_null(""), _SPACE, " ")
        sizes = pa.compute.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes)
        stored, first = texts.buffers()[2], np.frombuffer(texts.buffers()[1], np.int32)[texts.offset]
        data = np.zeros(int(sizes.sum()) + 16, np.uint8)  # room to read 16 bytes from any place
        if stored is not None:
            data[:-16] = np.frombuffer(stored, np.uint8)[first:first + len(data) - 16]
        filled = np.flatnonzero(sizes)
        begins = (ends - sizes)[filled]
        space = data[:-16] == ord(" ")
        breaks = space.copy()
        breaks[1:] &= ~space[:-1]
        breaks[begins] = False
        breaks = np.flatnonzero(breaks)
        start = np.sort(np.concatenate((begins, breaks + 1)), kind="stable")
        text = np.searchsorted(ends, np.sort(np.concatenate((begins, breaks)), kind="stable"), "right")
        end = np.append(start[1:] - 1, 0)
        last = np.append(text[1:] != text[:-1], True)[: len(text)]
        end = np.where(last, ends[text], end[: len(text)])
        return cls(data, start, end, text)

    @cached_property
    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Two numbers that hold the bytes and the length of each short pre-token; both are zero for longer ones."""
        eight = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        size = self.end - self.start
        short = size <= _KEY_BYTES
        low = eight[self.start] & _MASKS[np.minimum(size, 8)]
        high = eight[np.minimum(self.start + 8, len(eight) - 1)] & _MASKS[np.clip(size - 8, 0, 7)]
        return np.where(short, low, 0), np.where(short, high | (size + 1).astype(np.uint64) << np.uint64(56), 0)

    def __getitem__(self, at: int) -> bytes:
        return self.data[self.start[at]:self.end[at]].tobytes()


class FrequentLengths:
    """An open-addressing hash table from a pre-token's keys to its number of tokens."""

    def __init__(self, low: np.ndarray, high: np.ndarray, lengths: np.ndarray):
        slots = 1 << max(4, int(4 * len(low)).bit_length())
        self._low, self._high, self._lengths = np.zeros(slots, np.uint64), np.zeros(slots, np.uint64), np.zeros(slots, np.uint8)
        self._steps, waiting, at = 0, np.arange(len(low)), self._first(low, high)
        while len(waiting):
            taken = np.unique(at, return_index=True)[1]
            taken = taken[self._high[at[taken]] == 0]
            self._low[at[taken]], self._high[at[taken]], self._lengths[at[taken]] = low[waiting[taken]], high[waiting[taken]], lengths[waiting[taken]]
            left = np.delete(np.arange(len(waiting)), taken)
            waiting, at = waiting[left], at[left] + 1 & slots - 1
            self._steps += 1

    def _first(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return (mixed(low ^ mixed(high)) & np.uint64(len(self._low) - 1)).astype(np.int64)

    def __call__(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Numbers of tokens; -1 for what isn't in the table."""
        result = np.full(len(low), -1, np.int64)
        asked, at = np.flatnonzero(high), self._first(low, high)
        for _ in range(self._steps):
            slot = at[asked]
            found = (self._high[slot] == high[asked]) & (self._low[slot] == low[asked])
            result[asked[found]] = self._lengths[slot[found]]
            asked = asked[~found & (self._high[slot] != 0)]
            at[asked] = at[asked] + 1 & len(self._low) - 1
        return result


class PieceCounter(dict):
    """Number of tokens by pre-token; remembers a bounded number of them."""

    def __init__(self, model: bytes, remembered: int = REMEMBERED, at_once: int = PIECE_CHARS):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self._library = SentencePieceProcessor(model_proto=model)
        self._remembered, self._at_once = remembered, at_once

    def check(self) -> None:
        """Refuse models whose tokens can reach across a space, or that change white space."""
        pieces = map(self._library.id_to_piece, range(self._library.get_piece_size()))
        kept = "".join(self._library.encode(" a  b ", out_type=str)) == "▁▁a▁▁b▁"
        if not kept or any(_SPACE in piece.lstrip(_SPACE) for piece in pieces):
            raise ValueError("tokens of this model can't be counted word by word")

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self._remembered:
            self.clear()
        text = word.decode("utf-8", "replace")
        if not text:
            count = len(self._library.encode("\n ")) - len(self._library.encode("\n"))
        elif len(text) <= self._at_once:
            count = len(self._library.encode(text))
        else:
            return self._long(text)
        self[word] = count
        return count

    @cached_property
    def _lookahead(self) -> int:
        """Characters that must follow a token before nothing further can change it."""
        library = self._library
        ranked = [library.id_to_piece(i) for i in sorted(range(library.get_piece_size()), key=lambda i: -library.get_score(i))
                  if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        known = set(ranked)
        pairs = [(p[:i], p[i:]) for p in ranked for i in range(1, len(p)) if p[:i] in known and p[i:] in known]
        return sufficient_lookahead(pairs, "")

    def _long(self, text: str) -> int:
        """Count a long word part by part: tokens far enough from a part's end are final.

        A line break, which joins with nothing, keeps the library from putting a space in front of later parts.
        """
        count = begin = 0
        while begin < len(text):
            part = text[begin:begin + self._at_once]
            tokens = self._library.encode("\n" + part if begin else part, out_type=str)
            ends = np.cumsum([self._characters(token) for token in tokens]) - (2 if begin else 1)
            skipped = int(np.searchsorted(ends, 0, "right")) if begin else 0
            last = begin + len(part) == len(text)
            final = len(ends) if last else int(np.searchsorted(ends, len(part) - self._lookahead, "right"))
            count += final - skipped
            begin += len(part) if last else int(ends[final - 1])
        return count

    @staticmethod
    def _characters(token: str) -> int:
        """Characters that end in a token; of a character spelled in bytes, the first byte counts."""
        if len(token) == 6 and token.startswith("<0x"):
            return int(not 0x80 <= int(token[3:5], 16) < 0xC0)
        return len(token)


def frequent_lengths(docs: DataFrame, model: bytes) -> FrequentLengths:
    """Lengths of the most frequent pre-tokens of a bounded sample of texts."""
    sample = docs.select("text").where(F.octet_length("text") <= SAMPLED_BYTES).limit(SAMPLED_TEXTS).collect()
    words, counter = PreTokens.of(pa.array([row.text for row in sample], pa.string())), PieceCounter(model)
    counter.check()
    low, high = words.keys
    places = np.flatnonzero(high)
    _, first, count = np.unique(np.stack((low[places], high[places])), axis=1, return_index=True, return_counts=True)
    chosen = places[first[np.argsort(-count, kind="stable")[:FREQUENT]]]
    return FrequentLengths(low[chosen], high[chosen], np.array([counter[words[at]] for at in chosen], np.uint8))


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens): size in UTF-8 and number of tokens of every text."""
    with open(model_file, "rb") as file:
        model = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((frequent_lengths(docs, model), model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, model = shared.value
        remembered = PieceCounter(model)
        for batch in text_slices(batches):
            texts = batch.column("text")
            words = PreTokens.of(texts)
            lengths = frequent(*words.keys)
            missed = np.flatnonzero(lengths < 0)
            lengths[missed] = [remembered[words[at]] for at in missed]
            tokens = np.bincount(words.text, lengths, batch.num_rows).astype(np.int64)
            sizes = pa.compute.binary_length(texts).fill_null(0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(tokens)], names=["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
