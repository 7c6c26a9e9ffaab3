"""The streaming encoder and decoder give what the tokenizers library gives."""

from __future__ import annotations

import os
import random
from unicodedata import category

import numpy as np
import pytest
from tokenizers import Tokenizer

from sonora.llm import bpe


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return bpe.BpeRules.from_file(path), Tokenizer.from_file(path)


# Made-up texts: white space of many kinds, accents, special tokens, rare scripts and runs without a break.
TEXTS = [
    "", " ", "Hello, it's  a TEST\n\n of\tthings: 12345 'll", "été ΣΑΣ İx ß ǅ ²½ Ⅷ", "a<|endoftext|>b <|startoftext|>",
    "日本語のテキスト 🙂🙂🏽 ​﻿\x00\x1c", "a b c　d\x85e", "!!!???...''''s", "नमस्ते العربية",
    "x" * 3000, "ab" * 2500, "the" * 2000, "é" * 1500, "=" * 2500,
]


def random_texts(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    letters = ["abcdeinorst", "abcdefghijklmnopqrstuvwxyz'", "aeioué ,.\n", "".join(c for c in map(chr, range(32, 1400)) if category(c) != "Cn")]
    return ["".join(rng.choices(rng.choice(letters), k=rng.randint(1, 1500))) for _ in range(n)]


def test_same_ids_and_same_decoded_text(pair):
    rules, library = pair
    encode, decode = bpe.TextEncoder(rules), bpe.TextDecoder(rules)
    for text in TEXTS + random_texts(150, 7):
        expected = library.encode(text, add_special_tokens=False).ids
        ids = np.frombuffer(encode(text), "<u4")
        assert ids.tolist() == expected, text[:80]
        assert decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_a_final_token_is_never_changed_by_what_follows(pair):
    rules, _ = pair
    words = bpe.WordEncoder(rules)
    rng = random.Random(3)
    for letters in ("an", "aeinrst", "=-", "theandof"):
        symbols = rng.choices(letters, k=6 * words._lookahead)
        whole = words._merged([*symbols[:-1], symbols[-1] + rules.word_end])
        assert list(words.tokens(iter(symbols))) == whole


def test_rows_with_nulls_repeats_and_other_columns(spark, pair):
    rules, library = pair
    df = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (2, "Hi there", None), (3, "", "y")], "doc_id long, text string, ids string")
    got = sorted((r.doc_id, r.ids, r.decoded) for r in bpe.tokenize(df, rules, decoded=True).collect())
    ids = library.encode("Hi there", add_special_tokens=False).ids
    assert got == [(1, [], ""), (1, [], ""), (2, ids, library.decode(ids)), (3, [], "")]
    assert bpe.tokenize(df.limit(0), rules).count() == 0
