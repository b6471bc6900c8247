"""Hourly event-time counts per channel over the streamed clean rows.

A stateful aggregation over tumbling one-hour windows. No watermark is set:
rows that arrive days late still update their window, and the whole result
is rewritten each micro-batch (complete mode), so a replayed batch leaves
the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.cleaning import clean_cte


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Per one-hour window and channel: rows, amount total and fraud rows."""
    g = rows.groupBy(F.window("timestamp", "1 hour").alias("w"), "channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum("amount_ngn").alias("_lf_amount"),
        F.sum(F.col("fraud_flag").cast("int")).alias("_lf_fraud"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "channel", "rows",
                    F.coalesce(F.col("_lf_amount"), F.lit(0.0)).alias("amount_sum"),
                    F.coalesce(F.col("_lf_fraud"), F.lit(0)).cast("bigint").alias("fraud_rows"))


class ReplaceTable:
    """``foreachBatch`` function that replaces ``path`` with the batch's complete result."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(self.path)


def start_hourly_counts(spark: SparkSession, source: str, schema, out_path: str,
                        checkpoint: str) -> StreamingQuery:
    stream = spark.readStream.schema(schema).parquet(source)
    return (hourly_counts(stream).writeStream.outputMode("complete")
            .foreachBatch(ReplaceTable(out_path)).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


# DuckDB SQL stating what the hourly counts return once the stream has ended.
STREAMING_CHANNEL_HOURLY_COUNTS_SQL = clean_cte("row") + """
SELECT date_trunc('hour', "timestamp") AS window_start,
       date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end, channel,
       count(*) AS rows, coalesce(sum(amount_ngn), 0) AS amount_sum,
       count(*) FILTER (WHERE fraud_flag) AS fraud_rows
FROM clean_transactions GROUP BY 1, 2, 3
"""
