"""ledgerflow: batch and streaming analytics for retail bank transactions on Apache Spark.

The package cleans raw transaction exports, reports on them, and loads a
star-schema warehouse. Every operator is a DataFrame -> DataFrame (or
Column -> Column) function built from Spark's own expressions, so the same
code runs in local mode and on a cluster.

Layout:
    functions/  Column expressions (text, time, money rules)
    operators/  DataFrame transformations (cleaning, reports, warehouse, ...)
    sources/    Reading and writing tables and snapshots
    plans/      Jobs over a folder of tables: (spark, data_dir) -> DataFrame
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
