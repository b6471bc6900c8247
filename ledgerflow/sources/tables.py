"""Input tables: a folder holding one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.operators.profiling import assert_required_columns


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<data_dir>/<name>.parquet``, a file or folder)."""
    return spark.read.parquet(table_path(data_dir, name))


def with_source_order(df: DataFrame, name: str = "_ingest_seq") -> DataFrame:
    """Attach an explicit source order to rows read from Parquet files.

    The order is the file's offset in sorted-path order plus the row's index in
    its file, so it does not depend on how Spark splits the input. Per-file row
    counts (one row per file) give the offsets. Spark can't tell how few they are, so
    they are broadcast; a shuffle by file would put all rows of a file in one task.
    """
    if name in df.columns:
        return df
    located = df.withColumn("_lf_file", F.col("_metadata.file_path")).withColumn(
        "_lf_row", F.col("_metadata.row_index"))
    per_file = located.groupBy("_lf_file").agg(F.count(F.lit(1)).alias("_lf_rows"))
    offsets = per_file.withColumn(
        "_lf_offset",
        F.coalesce(F.sum("_lf_rows").over(
            Window.orderBy("_lf_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_lf_file", "_lf_offset")
    ordered = located.join(F.broadcast(offsets), "_lf_file").withColumn(
        name, (F.col("_lf_offset") + F.col("_lf_row")).cast("bigint"))
    return ordered.select(name, *df.columns)


def read_split(spark: SparkSession, path: str) -> DataFrame:
    """Read one raw split, keeping or attaching its source order ``_ingest_seq``."""
    return with_source_order(spark.read.parquet(path))


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's raw split; raises when a required column is missing or mistyped."""
    raw = read_split(spark, table_path(data_dir, "raw_transactions"))
    assert_required_columns(raw.schema)
    return raw


def read_late(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "late_transactions")
