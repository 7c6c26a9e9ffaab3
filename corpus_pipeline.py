"""From raw documents to packed training sequences, one operator per stage.

Every stage reads what the one before it wrote, works on all of it, and hands on
a table with the columns of documents; the last one returns the sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonora.llm import bpe, language_id, line_dedup, packing, simhash_dedup, substring_dedup
from sonora.llm.common import CARRIED, stored
from sonora.llm.queries import tokenizer_file
from sonora.sources.tables import load_table


def in_a_known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose language can be told; texts that are null or have no letter go.

    If no document names its language, there is nothing to compare with, and all others stay.
    """
    profiles = language_id.learn_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_languages(docs, profiles)
    known = found.where(F.col("lang_pred") != language_id.UNDETERMINED).select("doc_id")
    return docs.join(known, "doc_id", "left_semi").select(*docs.columns)


def _with_cut_texts(docs: DataFrame, operator: Callable[..., DataFrame]) -> DataFrame:
    """Documents with the texts that an operator leaves, without those that it leaves no word of."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cut = operator(docs, others).where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    columns = {c: F.col(CARRIED)[c] for c in others} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    columns["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(columns["n_chars"])
    return cut.select(*[columns[c].alias(c) for c in docs.columns])


def without_similar_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without lines that are similar to earlier ones."""
    return _with_cut_texts(docs, line_dedup.remove_similar_lines)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document of the smallest id from each group of near-duplicates; of repeated rows, one."""
    first = simhash_dedup.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi").select(*docs.columns)
    repeated = docs.groupBy("doc_id").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def without_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages that occur earlier."""
    return _with_cut_texts(docs, substring_dedup.remove_repeats)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token sequences of one length for training."""
    return packing.pack_documents(docs, bpe.BpeRules.from_file(tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("language ID", in_a_known_language),
    ("line dedup", without_similar_lines),
    ("SimHash near-dedup", one_of_near_duplicates),
    ("substring dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = load_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), "corpus-stage")
    return docs
