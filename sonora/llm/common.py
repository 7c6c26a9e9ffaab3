"""Helpers shared by the text operators: shared storage and bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonora.session import new_run_dir

#: Name of the struct that carries a table's other columns through an operator.
CARRIED = "carried"

#: Text bytes that an operator's Python function holds at once.
BATCH_BYTES = 8 << 20


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into the session's shared folder and read it back.

    Later steps then start from files that outlive any executor, and what
    ``df`` computes is computed once.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of ``column``, one row at least."""
    for batch in batches:
        start = held = 0
        for row, length in enumerate(pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()):
            if held and held + length > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += length
        if start < batch.num_rows:
            yield batch.slice(start)


def texts_to_cut(docs: DataFrame, carried: Sequence[str]) -> DataFrame:
    """doc_id, text and a struct of the columns to carry along, without rows that lack an id."""
    others = [F.struct(*carried).alias(CARRIED)] if carried else []
    return docs.select(F.col("doc_id").cast("long"), "text", *others).where("doc_id IS NOT NULL")


def for_each_document(texts: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``operator``, which needs a doc_id of its own for every row, to rows that may share some.

    Rows of equal doc_id and text are one document, and each of them gets its
    result.  Where rows share a doc_id, the operator sees documents numbered in
    the order of their doc_id, which it finds in ``shared_id``.
    """
    if texts.groupBy("doc_id").count().where("count > 1").isEmpty():
        return operator(texts)
    rows = texts.withColumn("version", F.xxhash64("text"))
    versions = rows.select("doc_id", "version").distinct().orderBy("doc_id", "version")
    numbers = stored(versions.withColumn("number", F.monotonically_increasing_id()), "document-numbers")
    rows = stored(rows.join(numbers, ["doc_id", "version"]), "numbered-rows")
    documents = rows.groupBy("number").agg(F.first("doc_id").alias("shared_id"), F.first("text").alias("text"))
    result = operator(stored(documents.select(F.col("number").alias("doc_id"), "text", "shared_id"), "documents"))
    others = [c for c in result.columns if c != "doc_id"]
    carried = [CARRIED] if CARRIED in texts.columns else []
    return rows.select("number", "doc_id", *carried).join(result.withColumnRenamed("doc_id", "number"), "number").select("doc_id", *others, *carried)


def carried_schema(texts: DataFrame) -> str:
    """What ``with_carried`` adds to the schema of a Python function's result."""
    return f", {CARRIED} {texts.schema[CARRIED].dataType.simpleString()}" if CARRIED in texts.columns else ""


def with_carried(result: pa.RecordBatch, batch: pa.RecordBatch) -> pa.RecordBatch:
    """``result`` with the carried columns of the batch it was made from, row by row."""
    return result.append_column(CARRIED, batch.column(CARRIED)) if CARRIED in batch.schema.names else result
