"""Streaming upsert of the late feed into the clean table.

Each micro-batch reduces its valid records to the latest delivery per
transaction id and appends them to a change log, one folder per batch
(merge on read). Every ``compact_every`` batches the table is rewritten as a
new version: the previous version with the log applied. The current table is
the latest version with the newer log batches applied, latest delivery
winning per id, so a delivery never replaces a later one whatever batch it
arrives in. A replayed batch rewrites its own log folder and version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.late_feed import (
    KEY,
    UPSERT_COLUMNS,
    as_upsert_table,
    upsert,
    winning_records,
)
from ledgerflow.sources.snapshots import is_complete, path_exists, read_snapshot, write_snapshot
from ledgerflow.streaming.clean_ingest import BATCH, batch_path

VERSION = "version"


def _version_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{VERSION}={batch_id}"


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    """The newest complete table version (below ``before`` when given)."""
    if not path_exists(spark, table):
        return None
    versions = []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(f"{VERSION}="):
            v = int(name.split("=", 1)[1])
            if (before is None or v < before) and is_complete(spark, _version_path(table, v)):
                versions.append(v)
    return max(versions) if versions else None


def _newest_changes(changes: DataFrame) -> DataFrame:
    others = [c for c in UPSERT_COLUMNS if c != KEY]
    newest = changes.select(*UPSERT_COLUMNS).groupBy(KEY).agg(
        F.max_by(F.struct(*others), "delivered_at").alias("_lf_r"))
    return newest.select(KEY, *[F.col(f"_lf_r.{c}").alias(c) for c in others])


def current_table(spark: SparkSession, base: DataFrame, log: str, table: str | None = None,
                  upto: int | None = None) -> DataFrame:
    """The table as of batch ``upto`` (default: all batches written)."""
    start, version = base, None
    if table is not None:
        version = latest_version(spark, table, None if upto is None else upto + 1)
        if version is not None:
            start = read_snapshot(spark, _version_path(table, version))
    if not path_exists(spark, log):
        return as_upsert_table(start)
    changes = spark.read.option("basePath", log).parquet(f"{log.rstrip('/')}/{BATCH}=*")
    if version is not None:
        changes = changes.filter(F.col(BATCH) > version)
    if upto is not None:
        changes = changes.filter(F.col(BATCH) <= upto)
    return upsert(start, _newest_changes(changes.drop(BATCH)))


class ChangeLogWriter:
    """``foreachBatch`` function: log the batch's winning records; compact periodically."""

    def __init__(self, log: str, base: DataFrame | None = None, table: str | None = None,
                 compact_every: int | None = None):
        self.log = log
        self.base = base
        self.table = table
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        winning_records(batch).write.mode("overwrite").parquet(batch_path(self.log, batch_id))
        if self.compact_every and self.table and self.base is not None \
                and (batch_id + 1) % self.compact_every == 0:
            merged = current_table(spark, self.base, self.log, self.table, upto=batch_id)
            write_snapshot(merged, _version_path(self.table, batch_id))


def start_late_feed_upsert(spark: SparkSession, source: str, schema, log: str, checkpoint: str,
                           base: DataFrame | None = None, table: str | None = None,
                           compact_every: int | None = None) -> StreamingQuery:
    stream = spark.readStream.schema(schema).parquet(source)
    writer = ChangeLogWriter(log, base, table, compact_every)
    return (stream.writeStream.foreachBatch(writer)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def compact(spark: SparkSession, base: DataFrame, log: str, out_path: str,
            table: str | None = None) -> DataFrame:
    """Write the current table to ``out_path`` (not the base's own path) and return it."""
    write_snapshot(current_table(spark, base, log, table), out_path)
    return read_snapshot(spark, out_path)
