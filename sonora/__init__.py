"""sonora: batch and streaming analytics over a music catalog, built on Spark.

The package loads zipped or plain CSV catalog extracts into typed tables,
flattens list-valued text columns, joins tracks to their credited artists into
a credit-grain fact table, profiles missing values, and derives the report
datasets (catalog totals, top tracks and artists, monthly and yearly leaders,
trends, graph scores) as DataFrame plans that Catalyst optimizes and Spark runs
at cluster scale.

Layout:
    sources/    reading tables, zipped CSV extracts and CSV exports; table sinks
    functions/  column expressions (list text parsing, dates, missing values)
    operators/  DataFrame -> DataFrame building blocks (fact, reports, graphs, ...)
    plans/      end-to-end jobs and the named queries taking (spark, base_dir)
    streaming/  Structured Streaming versions of the reading and archive jobs
"""

__version__ = "0.1.0"
