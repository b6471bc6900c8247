"""Streaming jobs over the folder's tables.

Each job receives its input table in ordered deliveries (raw rows by
``_ingest_seq``, the late feed by ``delivered_at``). After each delivery its
streams start from their checkpoints, take what is new and stop. The job
returns the final table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerflow.plans.common import clean_snapshot_table
from ledgerflow.session import new_run_dir
from ledgerflow.sources.tables import read_late, read_raw
from ledgerflow.streaming import clean_ingest, hourly, late_feed, velocity
from ledgerflow.streaming.replay import deliver

DELIVERIES = 3


def run_clean_ingest(spark: SparkSession, raw: DataFrame, run: str, deliveries: int = DELIVERIES,
                     then: Callable[[str, StructType], None] | None = None) -> str:
    """Stream ``raw`` in source order through the clean ingest; return the sink path.

    ``then`` gets the sink's batch folders and schema after each delivery, to run
    streams that read the clean rows.
    """
    source, sink = f"{run}/raw_stream", f"{run}/clean_sink"
    for _ in deliver(raw, source, "_ingest_seq", deliveries):
        clean_ingest.start_clean_ingest(spark, source, raw.schema, sink,
                                        f"{run}/ckpt_clean").awaitTermination()
        if then:
            then(f"{sink}/{clean_ingest.BATCH}=*", clean_ingest.read_sink(spark, sink).schema)
    return sink


def streaming_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-clean")
    return clean_ingest.read_sink(spark, run_clean_ingest(spark, read_raw(spark, data_dir), run))


def streaming_channel_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-hourly")
    out = f"{run}/hourly_counts"
    run_clean_ingest(spark, read_raw(spark, data_dir), run, then=lambda source, schema: (
        hourly.start_hourly_counts(spark, source, schema, out, f"{run}/ckpt_hourly")
        .awaitTermination()))
    return spark.read.parquet(out)


def streaming_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-velocity")
    alerts = f"{run}/alerts"
    run_clean_ingest(spark, read_raw(spark, data_dir), run, then=lambda source, schema: (
        velocity.start_velocity_alerts(spark, source, schema, f"{run}/velocity_state", alerts,
                                       f"{run}/ckpt_velocity").awaitTermination()))
    return velocity.current_alerts(spark, alerts)


def streaming_late_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-late")
    source, log, table = f"{run}/late_stream", f"{run}/change_log", f"{run}/table"
    late, base = read_late(spark, data_dir), clean_snapshot_table(spark, data_dir)
    for _ in deliver(late, source, "delivered_at", DELIVERIES):
        late_feed.start_late_feed_upsert(spark, source, late.schema, log, f"{run}/ckpt_late",
                                         base=base, table=table, compact_every=2).awaitTermination()
    return late_feed.compact(spark, base, log, f"{run}/transactions_merged", table)
