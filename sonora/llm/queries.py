"""The operators applied to whole tables, with production parameters.

Each function takes the session and the folder that holds the tables, one
Parquet file or folder per table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sonora.llm import bpe, collocations, exact_search, language_id, line_dedup, merkle, multi_index, packing, simhash_dedup, substring_dedup, token_counts, toxicity
from sonora.sources.tables import load_table


#: Tokens that a document may have before it is marked as too long.
TOKEN_LIMIT = 4096


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth one."""
    return multi_index.nearest_approximately(load_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def nearest_vectors_exactly(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest vectors, in integer components, of every hundredth one."""
    return exact_search.nearest_exactly(load_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    return simhash_dedup.near_duplicates(load_table(spark, base_dir, "documents"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the last fifth is held out."""
    docs, labels = load_table(spark, base_dir, "documents"), load_table(spark, base_dir, "labels")
    model = toxicity.learn_sentences(docs, labels.where(fold("doc_id", 5) != 0))
    return toxicity.score_documents(docs, model).select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "offending",
    )


def repeated_passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the words that stay."""
    left = substring_dedup.remove_repeats(load_table(spark, base_dir, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = load_table(spark, base_dir, "documents")
    profiles = language_id.learn_profiles(docs.where(fold("doc_id", 4) != 2))
    found = language_id.identify_languages(docs, profiles)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def similar_lines_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that are similar to earlier ones."""
    return line_dedup.remove_similar_lines(load_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 1024."""
    rules = bpe.BpeRules.from_file(tokenizer_file("byte_bpe_50k.json"))
    packed = packing.pack_documents(load_table(spark, base_dir, "documents"), rules)
    return packed.select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("length"),
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's word-level BPE tokens and of the text that they decode to."""
    rules = bpe.BpeRules.from_file(tokenizer_file("word_bpe_49k.json"))
    tokens = bpe.tokenize(load_table(spark, base_dir, "documents"), rules, decoded=True)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document, and whether they are more than ``TOKEN_LIMIT``."""
    counts = token_counts.count_tokens(load_table(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def manifest_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merkle proofs of all documents, tried on copies of which about half lack their line breaks.

    A proof holds for a copy exactly if nothing was taken from it.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    docs = load_table(spark, base_dir, "documents")
    tampered = F.when(fold("doc_id", 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select(
        "doc_id", "source",
        merkle.leaf_digest(*fields, F.col("text")).alias("leaf"),
        merkle.leaf_digest(*fields, tampered).alias("copy"),
    )
    return merkle.prove(leaves).select(
        "doc_id", "leaf", "subroot", "root",
        merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
        merkle.folded(F.col("copy"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def common_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(load_table(spark, base_dir, "documents"))
