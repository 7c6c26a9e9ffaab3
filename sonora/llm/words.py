"""The words of many texts as columns: where they lie, and a 64-bit hash of each.

Words are runs of anything but ASCII white space.  All work is done on the
texts' UTF-8 bytes at once, without a Python object per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15  # an odd multiplier
_LONG_WORD = 48
#: What to keep of eight bytes of which the first few belong to a word.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words, by doubling: a run is two shorter ones side by side."""
    power = lambda n: np.uint64(pow(_BASE, n, 1 << 64))
    double, size, result, done = words, 1, None, 0
    while size <= length:
        if length & size:
            if result is None:
                result = double
            else:
                ahead = double[done:]
                result = result[: len(ahead)] * power(size) + ahead[: len(result)]
            done += size
        double, size = double[:-size] * power(size) + double[size:], 2 * size
    return result


class WordTable:
    """Columns for the words of a string array, text after text.

    text: which text a word belongs to; start and end: its bytes in ``data``;
    hash: of its bytes.  ``begin`` has the byte at which each text begins, and
    where the last one ends.
    """

    def __init__(self, texts: pa.StringArray):
        texts = texts.fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        stored = texts.buffers()[2]
        self.data = np.frombuffer(stored, np.uint8)[offsets[0]:offsets[-1]] if stored is not None else np.empty(0, np.uint8)
        self.begin = offsets - offsets[0]
        inside = (self.data - np.uint8(9) > 4) & (self.data != 32)
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = self.begin[(self.begin > 0) & (self.begin < len(self.data))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(self.start, self.begin)))
        self.hash = self._hashes()

    def _hashes(self) -> np.ndarray:
        from xxhash import xxh64_intdigest

        size = self.end - self.start
        values = size.astype(np.uint64)
        # Eight bytes at a time, read as one number from any place.
        eights = np.ndarray(len(self.data), "<u8", np.append(self.data, np.zeros(8, np.uint8)), strides=(1,))
        words = np.flatnonzero(size <= _LONG_WORD)
        for at in range(0, min(_LONG_WORD, int(size.max(initial=0))), 8):
            if at:
                words = words[size[words] > at]
            piece = eights[self.start[words] + at] & _FIRST_BYTES[np.minimum(size[words] - at, 8)]
            values[words] = mixed(values[words] * np.uint64(_BASE) + piece)
        for word in np.flatnonzero(size > _LONG_WORD):
            values[word] = xxh64_intdigest(self.data[self.start[word]:self.end[word]].tobytes())
        return mixed(values)
