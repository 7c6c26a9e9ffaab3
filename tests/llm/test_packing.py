"""Packing keeps every token once, in order, and leaves little room."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sonora.llm import packing
from sonora.llm.bpe import BpeRules
from sonora.sources.tables import load_table


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_back(rows):
    """Ids by document and lengths by sequence; checks that places have no gap."""
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert ids
        docs[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, len(ids)))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
    return docs, [sum(n for _, n in p) for p in sequences.values()]


def test_ids_are_those_of_the_library(path):
    library, encoder = Tokenizer.from_file(path), packing.SpacedTextEncoder(BpeRules.from_file(path))
    # Made-up texts with runs of white space and special tokens.
    for text in ["", " ", "  ", " a", "a ", "a  b", "a \n b", "a\n\n b", "a \nb", "b\n c\t d", "it's <|endoftext|> x<|endoftext|>", "é  ü \x1c z", "=" * 999]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_very_long_texts(path, monkeypatch):
    library, encoder = Tokenizer.from_file(path), packing.SpacedTextEncoder(BpeRules.from_file(path))
    assert len(encoder.encode(" " * 2_000_000)) == 4 * 2_000_000
    monkeypatch.setattr(packing, "_SPLIT_CHARS", 50)
    # Made-up texts that are split many times, also beside white space.
    for text in ["two  words and\n more " * 90, " lead" * 200, "x" * 5000 + " y" * 60, "\n" * 9000 + " a " * 40, "a b " * 30 + "<|endoftext|>"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text[:20]


def test_every_token_is_packed_once_with_little_padding(spark, sf01, path):
    docs = load_table(spark, sf01, "documents").repartition(3)
    rows = packing.pack_documents(docs, BpeRules.from_file(path)).collect()
    found, lengths = read_back(rows)
    library = Tokenizer.from_file(path)
    for r in docs.select("doc_id", "text").collect():
        pieces = sorted(found.pop(r.doc_id))
        ids = [i for _, part, _ in pieces for i in part]
        assert ids == library.encode(r.text or "", add_special_tokens=False).ids + [0]
        assert [start for start, _, _ in pieces] == [sum(len(p) for _, p, _ in pieces[:k]) for k in range(len(pieces))]
        assert {total for _, _, total in pieces} == {len(ids)}
    assert not found and max(lengths) <= 1024
    assert sum(lengths) > 0.98 * 1024 * len(lengths)


def test_nulls_repeats_and_an_empty_table(spark, path):
    rules = BpeRules.from_file(path)
    df = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "same", "c"), (3, "same", "c")], "doc_id long, text string, start string")
    found, _ = read_back(packing.pack_documents(df, rules, size=2).collect())
    assert [ids for _, ids, _ in found[1]] == [[0]] and [ids for _, ids, _ in found[2]] == [[0]]
    assert sum(len(ids) for _, ids, _ in found[3]) == 4
    assert packing.pack_documents(df.where(F.lit(False)), rules).count() == 0
