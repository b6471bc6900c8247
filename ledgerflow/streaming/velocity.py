"""Streaming burst alerts per account over the streamed clean rows.

A row alerts when its account has at least three rows in the ten minutes up
to and including its time. Rows may arrive days late, and a late row can
complete the window of a row seen earlier. So each micro-batch recounts the
(account, ten-minute slot) groups that its rows touch and appends an alert for
every row whose window gained a row: new alerts, and new versions of earlier
ones. Rows seen so far are kept by day, and a batch reads only the days it
touches. The final alert table keeps each transaction's latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerflow.functions.time import epoch_micros
from ledgerflow.operators.cleaning import clean_cte
from ledgerflow.operators.ordered import sums_within
from ledgerflow.sources.snapshots import path_exists, publish
from ledgerflow.streaming.clean_ingest import BATCH, batch_path, publish_batch

WINDOW_SECONDS = 600
MIN_ROWS = 3
_MICROS = WINDOW_SECONDS * 1_000_000
_SLOTS_A_DAY = 86_400 // WINDOW_SECONDS
DAY = "_lf_day"


def _with_slot(rows: DataFrame) -> DataFrame:
    slot = F.floor(F.col("_lf_us") / F.lit(_MICROS))
    return rows.withColumn("_lf_us", epoch_micros("timestamp")).withColumn("_lf_slot", slot)


def _with_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn(DAY, F.floor(F.col("_lf_slot") / F.lit(_SLOTS_A_DAY)))


class AlertBatchWriter:
    """``foreachBatch`` function: store the batch's rows, recount touched groups, append alerts."""

    def __init__(self, state: str, alerts: str):
        self.state = state
        self.alerts = alerts

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = _with_day(_with_slot(batch.filter(F.col("account_id").isNotNull()).select(
            "account_id", "transaction_id", "timestamp")))
        if not path_exists(spark, batch_path(self.state, batch_id)):
            publish(spark, rows.hint("rebalance", DAY), f"{self.state}/_building/{batch_id}",
                    batch_path(self.state, batch_id), partition_by=[DAY])
        stored = (spark.read.schema(rows.schema.add(BATCH, "long")).option("basePath", self.state)
                  .parquet(f"{self.state}/{BATCH}=*").filter(F.col(BATCH) <= batch_id))
        touched = _with_day(stored.filter(F.col(BATCH) == batch_id).select(
            "account_id", F.explode(F.array(*[F.col("_lf_slot") + i for i in (-1, 0, 1)]))
            .alias("_lf_slot")).distinct())
        days = [r[0] for r in touched.select(DAY).distinct().collect()]
        near = stored.filter(F.col(DAY).isin(days)).join(
            touched, ["account_id", "_lf_slot", DAY], "left_semi")
        counted = sums_within(near, ["account_id"], "_lf_us", _MICROS, {
            "rows_in_window": F.lit(1), "_lf_gained": (F.col(BATCH) == batch_id).cast("int")})
        alerts = counted.filter((F.col("rows_in_window") >= MIN_ROWS) & (F.col("_lf_gained") > 0))
        publish_batch(alerts.select("account_id", "transaction_id", "timestamp", "rows_in_window"),
                      self.alerts, batch_id)


def start_velocity_alerts(spark: SparkSession, source: str, schema: StructType, state: str,
                          alerts: str, checkpoint: str) -> StreamingQuery:
    stream = spark.readStream.schema(schema).parquet(source)
    return (stream.writeStream.foreachBatch(AlertBatchWriter(state, alerts))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """Each alerted transaction once, with its latest count."""
    written = spark.read.option("basePath", alerts).parquet(f"{alerts.rstrip('/')}/{BATCH}=*")
    latest = written.groupBy("transaction_id").agg(F.max_by(
        F.struct("account_id", "timestamp", "rows_in_window"), BATCH).alias("_lf_a"))
    return latest.select(F.col("_lf_a.account_id").alias("account_id"), "transaction_id",
                         F.col("_lf_a.timestamp").alias("timestamp"),
                         F.col("_lf_a.rows_in_window").alias("rows_in_window"))


# DuckDB SQL stating the final alerts: bursts over the streamed clean rows.
STREAMING_VELOCITY_ALERTS_SQL = clean_cte("row") + """
SELECT a.account_id, a.transaction_id, a."timestamp", count(*) AS rows_in_window
FROM clean_transactions a JOIN clean_transactions b
  ON a.account_id = b.account_id
 AND b."timestamp" BETWEEN a."timestamp" - INTERVAL 10 MINUTE AND a."timestamp"
GROUP BY a.account_id, a.transaction_id, a."timestamp"
HAVING count(*) >= 3
"""
