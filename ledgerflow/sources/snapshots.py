"""Parquet snapshots of the raw, sample and clean tables.

A snapshot folder is complete only when Spark's commit marker ``_SUCCESS`` exists;
a folder left by a stopped write counts as absent. A snapshot may also be a single
file, as single-machine tools write it.
"""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.schema import DERIVED_COLUMNS

FULL = "transactions_full"
SAMPLE = "transactions_sample"
CLEAN = "transactions_clean"
QUARANTINE = "transactions_quarantine"


def snapshot_path(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}.parquet"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_single_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed snapshot."""
    return is_single_file(spark, path) or path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the snapshot at ``path`` with ``df``."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a committed snapshot; fail when it is missing or partly written."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"no complete snapshot at {path}")
    if is_single_file(spark, path):
        return in_clean_types(read_nanosecond_parquet(spark, path, ["timestamp", "transaction_date"]))
    return spark.read.parquet(path)


def in_clean_types(df: DataFrame) -> DataFrame:
    """Derived columns in the types that cleaning gives them, whatever wrote the file."""
    kinds = {c: "date" if c == "transaction_date" else "int" for c in DERIVED_COLUMNS}
    if df.schema["timestamp"].dataType.typeName() == "timestamp":
        kinds["timestamp"] = "timestamp_ntz"
    return df.withColumns({c: F.col(c).cast(k) for c, k in kinds.items() if c in df.columns})


def publish(spark: SparkSession, df: DataFrame, building: str, path: str,
            partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` under ``building`` and move it to ``path`` when complete.

    Readers of ``path`` see all of its files or none. A folder that is there
    already was published by an earlier attempt and stays as it is.
    """
    if path_exists(spark, path):
        return
    write_snapshot(df, building, partition_by)
    move_folder(spark, building, path)


def move_folder(spark: SparkSession, source: str, path: str) -> None:
    """Rename a folder in one step."""
    fs, from_path = _fs_and_path(spark, source)
    if not fs.rename(from_path, _fs_and_path(spark, path)[1]):
        raise OSError(f"could not move {source} to {path}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none when it doesn't exist."""
    fs, hpath = _fs_and_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False when it is there already. Of several callers one succeeds."""
    fs, hpath = _fs_and_path(spark, path)
    try:
        fs.create(hpath, False).close()
        return True
    except Py4JJavaError:
        if fs.exists(hpath):
            return False
        raise


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (for example a staging copy)."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def read_nanosecond_parquet(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read Parquet whose ``columns`` hold nanosecond timestamps (as pandas may write them).

    Spark stores microseconds and rejects nanosecond Parquet timestamps, so
    they are read as 64-bit nanosecond counts and converted to
    ``timestamp_ntz``, dropping the sub-microsecond digits.
    """
    key = "spark.sql.legacy.parquet.nanosAsLong"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        df = spark.read.parquet(path)
        df = df.select(*[
            (F.timestamp_micros(F.floor(F.col(c) / F.lit(1000))).cast("timestamp_ntz").alias(c)
             if c in columns and df.schema[c].dataType == T.LongType() else F.col(c)) for c in df.columns])
        df.count()
        return df
    finally:
        spark.conf.set(key, before)
