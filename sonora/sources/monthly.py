"""Keyed tables that months are merged into, one after the other.

A table's rows are dealt to buckets by a hash of their key.  A month writes new
versions of the buckets that it changes into a folder of its own and leaves all
others alone; a table as of a month is, for every bucket, its newest version up
to then.  Files are never changed, so readers of earlier months are safe.

Once all of a month's tables are written, one small record names the buckets it
replaced.  What a stopped run left behind isn't in any record: nobody reads it,
and the next run of that month replaces it.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sonora.session import delete_folder, new_run_dir, path_exists

_RECORD = "table_name string, bucket int, merged_month date"


class MonthlyTables:
    """The tables under one folder, and which months are merged into them.

    Each bucket is written by one task, so ``buckets`` should grow with the
    tables; it must stay the same for a folder.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 8):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self._replaced: dict[date, dict[str, set[int]]] = {}
        self._held: list[str] = []
        if path_exists(spark, f"{self.root}/months"):
            for table, bucket, month in spark.read.schema(_RECORD).parquet(f"{self.root}/months").collect():
                of_month = self._replaced.setdefault(month, defaultdict(set))
                if table is not None:
                    of_month[table].add(bucket)

    def months(self) -> list[date]:
        """Months that are merged, in order."""
        return sorted(self._replaced)

    def begin(self, month: date) -> None:
        """Start to merge a month; it must be later than all that are merged."""
        if self._replaced and month <= max(self._replaced):
            raise ValueError(f"{month} can't be merged after {max(self._replaced)}")
        self._replaced[month] = defaultdict(set)

    def hold(self, df: DataFrame) -> DataFrame:
        """Write what several steps of a month read, and read it from there until the month is finished.

        Files show how little a month changes: steps then take as many tasks as the rows need, where
        cached rows would stay spread over all shuffle partitions.
        """
        path = new_run_dir(self.spark, "month-step")
        df.write.parquet(path)
        self._held.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def replaced(self, month: date, table: str, buckets: set[int]) -> None:
        self._replaced[month][table] |= buckets

    def finish(self, month: date) -> None:
        """Record a month as merged."""
        rows = [(table, bucket) for table, buckets in self._replaced[month].items() for bucket in sorted(buckets)]
        record = self.spark.createDataFrame(rows or [(None, None)], "table_name string, bucket int").coalesce(1)
        record.write.mode("overwrite").parquet(f"{self.root}/months/merged_month={month}")
        while self._held:
            delete_folder(self.spark, self._held.pop())

    def versions(self, table: str, as_of: date | None) -> dict[date, set[int]]:
        """Which buckets to read from which month's folder."""
        newest = {bucket: month for month in self.months() if as_of is None or month <= as_of for bucket in self._replaced[month][table]}
        found = defaultdict(set)
        for bucket, month in newest.items():
            found[month].add(bucket)
        return found


@dataclass(frozen=True)
class MonthlyTable:
    """One table: its columns as a schema string, its key column, and how the rows of a bucket are ordered."""

    tables: MonthlyTables
    name: str
    schema: str
    key: str
    order: list[str] = field(default_factory=list)

    @property
    def path(self) -> str:
        return f"{self.tables.root}/{self.name}"

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.tables.buckets)).cast("int")

    def rows(self, as_of: date | None = None, buckets: set[int] | None = None) -> DataFrame:
        """The table after a month, or after the newest; only the buckets asked for are read."""
        spark, parts = self.tables.spark, []
        for month, held in sorted(self.tables.versions(self.name, as_of).items()):
            wanted = sorted(held if buckets is None else held & buckets)
            if wanted:
                parts.append((F.col("merged_month") == F.lit(month)) & F.col("bucket").isin(wanted))
        if not parts or not path_exists(spark, self.path):
            return spark.createDataFrame([], self.schema)
        stored = spark.read.schema(f"{self.schema}, merged_month date, bucket int").parquet(self.path)
        return stored.where(reduce(Column.__or__, parts)).drop("merged_month", "bucket")

    def put(self, month: date, keys: DataFrame, rows: DataFrame) -> set[int]:
        """Replace all rows of these keys by ``rows``; returns the buckets that were written anew."""
        touched = {row[0] for row in keys.select(self.bucket()).distinct().collect()}
        if touched:
            kept = self.rows(buckets=touched).join(keys.select(self.key), self.key, "left_anti").select(*rows.columns)
            dealt = kept.unionByName(rows).withColumn("bucket", self.bucket()).repartition(len(touched), "bucket")
            ordered = dealt.sortWithinPartitions("bucket", *self.order)
            ordered.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/merged_month={month}")
        self.tables.replaced(month, self.name, touched)
        return touched
