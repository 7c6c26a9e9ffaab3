"""Word columns against bytes.split."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from sonora.llm import words as wt


def test_words_and_hashes():
    rng = random.Random(2)
    texts = [None, "", " ", "one", "two", "a b", " é\t\x0bü\r", "x" * 500, "x" * 501, "\x1ca\x85b", *("".join(rng.choices("ab \n", k=rng.randint(0, 60))) for _ in range(300))]
    for array in (pa.array(texts), pa.array(texts).slice(3, 200), pa.array([], pa.string()), pa.array([None], pa.string())):
        table = wt.WordTable(array)
        expected = [(i, word) for i, text in enumerate(array.to_pylist()) for word in (text or "").encode().split()]
        found = [table.data[a:b].tobytes() for a, b in zip(table.start, table.end)]
        assert list(zip(table.text.tolist(), found)) == expected
        by_word = dict(zip(found, table.hash.tolist()))
        assert [by_word[w] for w in found] == table.hash.tolist()
        assert len(set(by_word.values())) == len(by_word)


def test_sequence_hashes_tell_runs_apart():
    words = np.array([5, 7, 5, 7, 5, 9, 5, 7, 5, 7], np.uint64)
    for length in range(1, 6):
        runs = [tuple(words[i:i + length]) for i in range(len(words) - length + 1)]
        hashes = wt.sequence_hashes(words, length).tolist()
        assert len(hashes) == len(runs)
        assert all((runs[i] == runs[j]) == (hashes[i] == hashes[j]) for i in range(len(runs)) for j in range(i))


