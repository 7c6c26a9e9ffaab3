"""Session-level helpers: shared work folders and lineage cuts.

Jobs that must materialize intermediate results (iterative graph algorithms,
numbered outputs) write them under the checkpoint folder the cluster names in
``spark.checkpoint.dir``, which is shared storage on a real cluster.  Only when
a local session has none is one chosen under the SQL warehouse folder; a cluster
must name one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_sonora_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the work root for one job run."""
    return f"{work_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any storage that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def together(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run steps that don't need each other at the same time; returns their results in order.

    Steps of many short jobs mostly wait for the planning of the next one.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written in this session."""
    old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and return it.

    The input is cached while the checkpoint is written, so it is computed
    once (an unpersisted input would be computed for the count and again for
    the save); the cache is released once the files exist.  Reliable
    checkpoints survive the loss of an executor, unlike local ones.
    """
    work_root(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


class RoundTables:
    """Tables that an iterative algorithm writes round by round into the shared folder.

    Every round starts from files that outlive executors.  Only the newest
    ``kept`` tables stay; older ones, written by this object, are deleted.
    """

    def __init__(self, spark: SparkSession, label: str, kept: int = 2):
        self._spark, self._kept = spark, kept
        self._root = new_run_dir(spark, label)
        self._written: list[str] = []
        self._rounds = 0

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next round's table and return it read from there."""
        self._rounds += 1
        path = f"{self._root}/round-{self._rounds}"
        df.write.parquet(path)
        self._written.append(path)
        while len(self._written) > self._kept:
            delete_folder(self._spark, self._written.pop(0))
        return self._spark.read.schema(df.schema).parquet(path)


def configure_for_scale(spark: SparkSession, measured_broadcast_bytes: int = 64 * 1024 * 1024) -> None:
    """Session settings for large inputs: broadcast only sides measured at run time.

    Static size estimates are turned off for broadcasts (an estimate can
    undercount a flattened list), while adaptive execution may still switch a
    join to a broadcast once a shuffled side has *measured* below
    ``measured_broadcast_bytes``; skewed join partitions are split and small
    shuffle partitions coalesced.  Skewed join partitions are split even when
    the operator after the join needs the join's partitioning (a per-artist
    aggregation right after the credit join): the extra shuffle that costs
    carries partially aggregated rows, while a hot artist credited on a tenth
    of all tracks would otherwise be joined and aggregated by one task.
    Streaming session windows merge sessions inside each map partition before
    the shuffle, so one entity with very many readings in a micro-batch sends
    few rows to its reducer.
    """
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", str(measured_broadcast_bytes))
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
