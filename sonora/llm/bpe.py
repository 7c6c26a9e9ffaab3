"""Byte-pair encoding and decoding as streaming transducers.

A word's symbols are merged by the priority of a tokenizer file's merge list.
How far a later symbol can reach back is a property of that list:
``sufficient_lookahead`` computes it once.  A token that ends at least so many
symbols before the last one read is final, so the encoder emits it and forgets
its symbols; memory stays constant however long a word is.  Decoding runs
token bytes through an incremental UTF-8 state machine.

Defined results: null text has no tokens and decodes to the empty text; one
row comes out per row in, repeated rows included; an empty table gives an empty
result.  Columns other than the id and the text are ignored.  Characters that
Unicode added in the last few years may count as letters here and not in an
older tokenizer library.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sonora.llm.common import text_slices

#: How ByteLevel pre-tokenizers split unless the file gives a pattern of its own.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Distinct words whose ids a task remembers; it starts afresh beyond that.
REMEMBERED_WORDS = 400_000

_DECODED_AT_ONCE = 1 << 16
_LISTED_CHARS = 1 << 20


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]], word_end: str) -> int:
    """Symbols that must follow a token before nothing further can change it.

    A merge of (a, b) depends on symbols beyond b only through earlier merges:
    those that form a and b, and those that would take a or b away to either
    side.  In order of priority, each merge's reach is therefore the largest
    reach of those, counted from the end of b.
    """
    size = (lambda s: len(s.removesuffix(word_end))) if word_end else len
    formed, taken_right, taken_left = defaultdict(int), defaultdict(int), defaultdict(int)
    furthest = 0
    for a, b in merges:
        n = size(b)
        reach = max(0, formed[b], taken_right[b], taken_left[b], max(formed[a], taken_right[a], taken_left[a]) - n)
        formed[a + b] = max(formed[a + b], reach)
        taken_right[a] = max(taken_right[a], n + reach)
        taken_left[b] = max(taken_left[b], reach)
        furthest = max(furthest, reach)
    return furthest + max((size(a + b) for a, b in merges), default=1)


@dataclass(frozen=True)
class BpeRules:
    """What a tokenizer file says, in plain values that travel to the executors."""

    vocabulary: dict[str, int]
    merges: list[tuple[str, str]]
    special: dict[str, int]
    pattern: str
    compose: bool
    lower: bool
    word_end: str
    bytes_joined: bool

    @classmethod
    def from_file(cls, path: str) -> BpeRules:
        """Read a ``tokenizers`` JSON file of a byte-level BPE model."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        normal = spec["normalizer"] or {"type": "Sequence", "normalizers": []}
        steps = [step["type"] for step in normal.get("normalizers", [normal])]
        pre = spec["pre_tokenizer"]
        split = next((p for p in pre.get("pretokenizers", []) if p["type"] == "Split"), None)
        if model["type"] != "BPE" or not set(steps) <= {"NFC", "Replace", "Lowercase"} or "Replace" in steps and not split:
            raise ValueError(f"{path} isn't a byte-level BPE tokenizer of a supported kind")
        return cls(
            vocabulary=model["vocab"],
            merges=[tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]],
            special={t["content"]: t["id"] for t in spec["added_tokens"]},
            pattern=split["pattern"]["Regex"] if split else BYTE_LEVEL_PATTERN,
            compose="NFC" in steps,
            lower="Lowercase" in steps,
            word_end=model["end_of_word_suffix"] or "",
            bytes_joined=spec["decoder"] is not None,
        )


class WordEncoder(dict):
    """Maps a word to its token ids as little-endian 32-bit integers; remembers a bounded number of words."""

    def __init__(self, rules: BpeRules, remembered: int = REMEMBERED_WORDS):
        super().__init__()
        self._ids, self._end, self._remembered = rules.vocabulary, rules.word_end, remembered
        self._priority = {pair: rank for rank, pair in enumerate(rules.merges)}
        self._alphabet = byte_alphabet()
        self._lookahead = sufficient_lookahead(rules.merges, rules.word_end)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self._remembered:
            self.clear()
        symbols = map(self._alphabet.__getitem__, word.encode("utf-8", "replace"))
        packed = self[word] = b"".join([self._ids[token].to_bytes(4, "little") for token in self.tokens(symbols)])
        return packed

    def tokens(self, symbols: Iterator[str]) -> Iterator[str]:
        """Tokens of one word, emitted as soon as they are final."""
        most = 4 * self._lookahead
        held = list(islice(symbols, most))
        for symbol in symbols:
            held.append(symbol)
            if len(held) > most:
                final = len(held) - self._lookahead
                done = 0
                for token in self._merged(held):
                    if done + len(token) > final:
                        break
                    done += len(token)
                    yield token
                del held[:done]
        if held:
            held[-1] += self._end
            yield from self._merged(held)

    def _merged(self, symbols: list[str]) -> list[str]:
        """Merge the pair of highest priority, from the left, until none is in the list."""
        priority, none = self._priority.get, len(self._priority)
        symbols = symbols[:]
        ranks = [priority(pair, none) for pair in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            symbols[at] += symbols.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = priority((symbols[at - 1], symbols[at]), none)
            if at < len(ranks):
                ranks[at] = priority((symbols[at], symbols[at + 1]), none)
        return symbols


class TextEncoder:
    """Encodes whole texts: special tokens, normal form, words, then each word's tokens."""

    def __init__(self, rules: BpeRules):
        import regex

        self._rules, self._words = rules, WordEncoder(rules)
        self._pattern = regex.compile(rules.pattern)
        self._special = regex.compile("(" + "|".join(map(regex.escape, sorted(rules.special, key=len, reverse=True))) + ")") if rules.special else None

    def __call__(self, text: str) -> bytes:
        """Token ids as little-endian 32-bit integers."""
        if self._special is None or not any(s in text for s in self._rules.special):
            return self._plain(text)
        parts = self._special.split(text)
        return b"".join(
            np.array([self._rules.special[part]], "<u4").tobytes() if i % 2 else self._plain(part) for i, part in enumerate(parts)
        )

    def _plain(self, text: str) -> bytes:
        if self._rules.compose:
            text = unicodedata.normalize("NFC", text)
        if self._rules.lower:
            text = text.replace("Σ", "σ").lower()  # each letter by itself: no final sigma
        if len(text) < _LISTED_CHARS:
            return b"".join(map(self._words.__getitem__, self._pattern.findall(text)))
        packed = bytearray()  # the words of a long text aren't all held at once
        for word in self._pattern.finditer(text):
            packed += self._words[word[0]]
        return bytes(packed)


class TextDecoder:
    """Turns token ids into text, block by block.

    Between blocks it keeps the bytes of an unfinished character only.  A file
    without a decoder means that the vocabulary's own strings are joined by spaces.
    """

    def __init__(self, rules: BpeRules):
        to_byte = {char: byte for byte, char in enumerate(byte_alphabet())}
        plain = {i: s.encode() for s, i in rules.special.items()}
        spell = (lambda s: bytes(map(to_byte.__getitem__, s))) if rules.bytes_joined else str.encode
        self._pieces = {i: spell(s) for s, i in rules.vocabulary.items() if i not in plain} | plain
        self._between = b"" if rules.bytes_joined else b" "

    def __call__(self, ids: np.ndarray) -> str:
        state = codecs.getincrementaldecoder("utf-8")("replace")
        text = []
        for start in range(0, len(ids), _DECODED_AT_ONCE):
            block = self._between.join(map(self._pieces.__getitem__, ids[start:start + _DECODED_AT_ONCE].tolist()))
            text.append(state.decode(self._between + block if start else block))
        return "".join(text) + state.decode(b"", final=True)


def tokenize(texts: DataFrame, rules: BpeRules, key: str = "doc_id", decoded: bool = False) -> DataFrame:
    """(key, ids array<int>[, decoded]): the token ids of every text and, if asked for, the text they decode to."""
    kind = texts.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, decode = TextEncoder(rules), TextDecoder(rules) if decoded else None
        for batch in text_slices(batches):
            packed = [encode(text or "") for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))
            columns = [batch.column(key), ids]
            if decode:
                columns.append(pa.array([decode(np.frombuffer(p, "<u4")) for p in packed], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=[key, "ids", "decoded"][: len(columns)])

    return texts.select(key, "text").mapInArrow(run, f"{key} {kind}, ids array<int>" + ", decoded string" * decoded)
