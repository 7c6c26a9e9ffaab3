"""Token counts against the sentencepiece library on whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from sonora.llm import token_counts as tc

# Made-up texts: spaces in every place, special strings, rare scripts, control characters.
TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "  a  b ", " ", "a", "▁a▁ ▁b", "</s> <s> <unk> <0x0A>", "one\ntwo \n three\t \x00 x", "日本語 🙂🙂🏽 ​",
    "supercalifragilistic " * 3, "a" * 40, " " * 300, "\x00", "\x00\x00 \x00", "été ÉTÉ", "x ", "",
]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def random_texts(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    letters = ["ab ", "the of and ", "aeinrst  ,.\n", "é▁ 日本x", "  a"]
    return ["".join(rng.choices(rng.choice(letters), k=rng.randint(0, 60))) for _ in range(n)]


def test_every_text_against_the_library(spark, library, model_file):
    texts = TEXTS + random_texts(2000, 5) + ["word " * 300_000]
    rows = [(i, text, "x", 7) for i, text in enumerate(texts)] + [(3, "  ", "y", 8), (None, "no id", "z", 9)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, n_tokens long").repartition(3)
    got = sorted(map(tuple, tc.count_tokens(df, model_file).collect()), key=str)
    want = [(row[0], len((row[1] or "").encode()), len(library.encode(row[1] or ""))) for row in rows]
    assert got == sorted(want, key=str)
    assert tc.count_tokens(df.limit(0), model_file).count() == 0


def test_long_words_are_counted_part_by_part(library, model_file):
    with open(model_file, "rb") as file:
        counter = tc.PieceCounter(file.read(), at_once=5000)
    rng = random.Random(8)
    for letters in ("a", "=", "the", "aeinrst", "é日🙂a", "🙂\n", "0123", "-=_"):
        text = "".join(rng.choices(letters, k=31_000))
        assert counter[text.encode()] == len(library.encode(text)), letters
    assert not any(len(word) > 5000 for word in counter)


def test_frequent_tier_finds_what_it_holds_and_nothing_else():
    words = tc.PreTokens.of(pa.array([" ".join(f"w{i}" for i in range(3000)), "\x00 \x00\x00"]))
    low, high = words.keys
    half = np.arange(len(low)) % 2 == 0
    table = tc.FrequentLengths(low[half], high[half], (np.arange(len(low))[half] % 200).astype(np.uint8))
    assert (table(low, high) == np.where(half, np.arange(len(low)) % 200, -1)).all()
