"""The columns that the whole-table queries derive from their operators, against plain Python."""

from __future__ import annotations

import math
import os
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sonora.llm import queries, toxicity

PASSAGE = " ".join(f"word{i}" for i in range(24))

# Made-up documents: a repeated passage, nulls, an empty text, special strings and rare letters.
TEXTS = {
    1: f"{PASSAGE} end", 2: f"one\n\ttwo {PASSAGE} three", 3: None, 4: "", 5: "It's  a TEST\n<|endoftext|>", 6: "été 日本 🙂", 7: "the cat " * 2500,
    8: "ein Haus und ein Garten", 9: "a house and a garden", 10: "a garden", 11: "you are a grubnik", 12: "you are a friend",
}
DIGEST = lambda text: sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    rows = [(i, text, {8: "de", 9: "en", 10: "en"}.get(i), "s", len(text or "")) for i, text in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i == 11)) for i in TEXTS], "doc_id long, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    return str(path)


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_kept_words(spark, folder):
    got = {r.doc_id: tuple(r)[1:] for r in queries.repeated_passages_removed(spark, folder).collect()}
    for doc, text in TEXTS.items():
        words = (text or "").split()
        kept = {2: ["one", "two", "three"], 7: ["the", "cat"]}.get(doc, words)
        assert got[doc] == (len(words), len(words) - len(kept), DIGEST(" ".join(kept)))


def test_token_digests(spark, folder):
    tokens = library("word_bpe_49k.json")
    got = {r.doc_id: tuple(r)[1:] for r in queries.token_round_trip(spark, folder).collect()}
    for doc, text in TEXTS.items():
        ids = tokens.encode(text or "", add_special_tokens=False).ids
        assert got[doc] == (len(ids), DIGEST(" ".join(map(str, ids))), DIGEST(tokens.decode(ids, skip_special_tokens=False)))


def test_packed_pieces(spark, folder):
    tokens = library("byte_bpe_50k.json")
    ids = {doc: tokens.encode(text or "", add_special_tokens=False).ids + [0] for doc, text in TEXTS.items()}
    seen = dict.fromkeys(TEXTS, 0)
    for r in sorted(queries.packed_sequences(spark, folder).collect(), key=lambda r: (r.doc_id, r.start)):
        assert r.start == seen[r.doc_id] and r.doc_tokens == len(ids[r.doc_id]) and r.offset + r.length <= 1024
        assert r.ids_crc32 == crc32(np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes())
        seen[r.doc_id] += r.length
    assert seen == {doc: len(some) for doc, some in ids.items()}


def test_token_counts_and_limit(spark, folder):
    pieces = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r.doc_id: tuple(r)[1:] for r in queries.document_token_counts(spark, folder).collect()}
    counts = {doc: len(pieces.encode(text or "")) for doc, text in TEXTS.items()}
    assert got == {doc: (len((TEXTS[doc] or "").encode()), n, n > 4096) for doc, n in counts.items()}
    assert got[7][2]


def test_held_out_documents_and_predictions(spark, folder):
    languages = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    toxic = {r.doc_id: r for r in queries.toxicity_scores(spark, folder).collect()}
    assert languages.keys() == toxic.keys() == TEXTS.keys()
    for doc, text in TEXTS.items():
        fold = crc32(str(doc).encode())
        assert languages[doc].held_out == (fold % 4 == 2) and toxic[doc].held_out == (fold % 5 == 0)
        assert (languages[doc].lang_pred == "und") == (not text)
        assert toxic[doc].predicted == int(toxic[doc].score >= 0.5)


def test_noisy_or_against_a_plain_computation():
    model = toxicity.SentenceModel(-2.0, {feature: 0.7 for word in ("grubnik", "zarg") for feature in toxicity.word_features(word)})
    text = "You are a grubnik. We had tea! Zarg, zarg\nbread"
    chance = lambda said: 1 / (1 + math.exp(2.0 - 0.7 * sum(len(toxicity.word_features(w) & model.weights.keys()) for w in said.split())))
    innocent = math.prod(1 - chance(said) for said in ("you are a grubnik", "we had tea", "zarg zarg", "bread"))
    assert toxicity.SentenceScorer(model).score(text)[0] == pytest.approx(1 - innocent)
