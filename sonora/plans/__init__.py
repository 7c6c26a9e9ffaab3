"""End-to-end jobs and the named queries.

Every named query is a function ``(spark, base_dir) -> DataFrame`` that reads
the catalog tables from ``base_dir`` (one Parquet file per table) and returns
its result; the jobs underneath take DataFrames, table names and paths so a
caller can run them against any catalog or storage.
"""
