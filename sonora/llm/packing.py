"""Packing tokenized documents into training sequences of one fixed length.

Every partition packs on its own, in one pass and in bounded space: whole
windows are cut off a document as they are, and its rest goes into the open
window that it fills best.  When no open window has room, the fullest is closed
and a fresh one takes its place.  The windows still open at the end of all
partitions are merged, a bounded number at a time, into full ones.

Defined results: null text counts as empty and is one piece holding only the
end token; repeated rows are packed once each; an empty table gives an empty
result.  Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonora.llm.bpe import REMEMBERED_WORDS, BpeRules, TextEncoder, byte_alphabet
from sonora.llm.common import stored, text_slices

#: Pieces from windows left open that one task merges.
MERGED_PIECES = 1 << 14

#: Set in the ids of sequences made by merging, so that they differ from all others.
_MERGED = 1 << 62

_PIECES = "doc_id long, start long, token_ids binary, doc_tokens long, sequence_id long, offset long, unfinished boolean"

_ID_BYTES = 4

#: Characters between single spaces that the library gets at once.  Its stack overflows on very long white space.
_LIBRARY_CHARS = 4096

#: Characters of a long text that are split at once.
_SPLIT_CHARS = 1 << 20

_SINGLE_SPACE = re.compile(r"(?<!\s) (?!\s)")


class SpacedTextEncoder(dict):
    """Byte-level BPE ids of texts, as little-endian 32-bit integers.

    Byte-level splits never cross a single space between two other characters,
    so a text is encoded space by space, and the dict remembers what follows one.
    """

    def __init__(self, rules: BpeRules, remembered: int = REMEMBERED_WORDS):
        import tiktoken

        super().__init__()
        if rules.word_end or rules.lower or rules.compose:
            raise ValueError("packing needs a byte-level tokenizer without a normal form")
        to_byte = {char: byte for byte, char in enumerate(byte_alphabet())}
        ranks = {bytes(map(to_byte.__getitem__, s)): i for s, i in rules.vocabulary.items() if s not in rules.special}
        self._library = tiktoken.Encoding("packing", pat_str=rules.pattern, mergeable_ranks=ranks, special_tokens=rules.special)
        self._special, self._remembered = set(rules.special), remembered
        self._rules = rules

    @cached_property
    def _long(self) -> TextEncoder:
        return TextEncoder(self._rules)

    def __missing__(self, part: str) -> bytes:
        if len(self) >= self._remembered:
            self.clear()
        packed = self[part] = self._packed(" " + part)
        return packed

    def _packed(self, text: str) -> bytes:
        if len(text) > _LIBRARY_CHARS:
            return self._long(text)
        if any(map(text.__contains__, self._special)):
            ids = self._library.encode(text, allowed_special=self._special, disallowed_special=())
        else:
            ids = self._library.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        packed, begin = bytearray(), 0
        while len(text) - begin > _SPLIT_CHARS and (space := _SINGLE_SPACE.search(text, begin + _SPLIT_CHARS)):
            packed += self._split(text[begin:space.start()])
            begin = space.start()
        return bytes(packed + self._split(text[begin:]))

    def _split(self, text: str) -> bytes:
        if not text:
            return b""
        # Runs of white space are split by rules of their own; they stay within a part.
        first, *rest = _SINGLE_SPACE.split(text) if re.search(r"\s\s", text) else text.split(" ")
        return self._packed(first) + b"".join(map(self.__getitem__, rest))


class OpenWindows:
    """A fixed number of partly filled windows."""

    def __init__(self, size: int, most: int):
        self._size, self._most = size, most
        self._windows: list[tuple[int, list]] = []  # (room left, pieces)

    def place(self, piece, length: int) -> list:
        """Put a piece where it leaves least room; returns the pieces of a window closed for it, if any."""
        closed: list = []
        fitting = [i for i, (room, _) in enumerate(self._windows) if room >= length]
        if fitting:
            at = min(fitting, key=lambda i: self._windows[i][0])
        else:
            if len(self._windows) == self._most:
                fullest = min(range(self._most), key=lambda i: self._windows[i][0])
                closed = self._windows.pop(fullest)[1]
            at = len(self._windows)
            self._windows.append((self._size, []))
        room, pieces = self._windows[at]
        self._windows[at] = (room - length, [*pieces, piece])
        return closed

    def rest(self) -> list[list]:
        """The pieces of each window that is still open."""
        return [pieces for _, pieces in self._windows]


def _placed(windows: Iterable[tuple[list, bool]], first_id: int) -> Iterator[tuple]:
    """Number windows from ``first_id`` and their pieces' places; rows as in _PIECES."""
    for number, (pieces, unfinished) in enumerate(windows):
        offset = 0
        for doc, start, ids, total in pieces:
            yield doc, start, ids, total, first_id + number, offset, unfinished
            offset += len(ids) // _ID_BYTES


def _row_batches(rows: Iterator[tuple], held: int = 4096) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
    names = [column.split()[0] for column in _PIECES.split(", ")]
    some: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], names=names)

    for row in rows:
        some.append(row)
        if len(some) == held:
            yield batch()
            some = []
    if some:
        yield batch()


def _pack_partition(rules: BpeRules, size: int, open_windows: int, end_id: int):
    whole = size * _ID_BYTES

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, bool]]:
        encoder, windows = SpacedTextEncoder(rules), OpenWindows(size, open_windows)
        end = end_id.to_bytes(_ID_BYTES, "little")
        for batch in text_slices(batches):
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.encode(text or "") + end
                total = len(ids) // _ID_BYTES
                cut = len(ids) - len(ids) % whole
                for at in range(0, cut, whole):
                    yield [(doc, at // _ID_BYTES, ids[at:at + whole], total)], False
                if cut < len(ids):
                    piece = (doc, cut // _ID_BYTES, ids[cut:], total)
                    if closed := windows.place(piece, total - piece[1]):
                        yield closed, False
        for pieces in windows.rest():
            yield pieces, True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _row_batches(_placed(windows(batches), TaskContext.get().partitionId() << 32))

    return run


def _merge_unfinished(size: int):
    """Lay pieces end to end and cut them where a window is full; only the last window keeps room."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, bool]]:
        held, room = [], size
        for batch in batches:
            for doc, start, ids, total in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "token_ids", "doc_tokens"))):
                while ids:
                    head, ids = ids[:room * _ID_BYTES], ids[room * _ID_BYTES:]
                    held.append((doc, start, head, total))
                    start += len(head) // _ID_BYTES
                    room -= len(head) // _ID_BYTES
                    if not room:
                        yield held, False
                        held, room = [], size
        if held:
            yield held, False

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _row_batches(_placed(windows(batches), _MERGED + (TaskContext.get().partitionId() << 32)))

    return run


def pack_documents(docs: DataFrame, rules: BpeRules, size: int = 1024, open_windows: int = 64, end_id: int = 0) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``size`` tokens.

    Columns: doc_id; start, the document's tokens before the piece; token_ids,
    little-endian unsigned 32-bit; doc_tokens, with the end token; sequence_id;
    offset within the sequence.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    packed = stored(texts.mapInArrow(_pack_partition(rules, size, open_windows, end_id), _PIECES), "packed-pieces")
    rest = packed.where("unfinished")
    tasks = 1 + rest.count() // MERGED_PIECES
    rest = rest.repartitionByRange(tasks, "sequence_id", "offset").sortWithinPartitions("sequence_id", "offset")
    merged = stored(rest.mapInArrow(_merge_unfinished(size), _PIECES), "merged-pieces")
    return packed.where("NOT unfinished").unionByName(merged).drop("unfinished")
