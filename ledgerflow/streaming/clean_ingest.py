"""Streaming clean ingest: raw rows in source order to a deduplicated clean table.

The amount rule is row-local (only ``amount_ngn > 0`` is kept), because a
stream cannot look at rows that have not arrived. The stream's keyed state
holds the valid row with the lowest ``_ingest_seq`` per transaction id, so a
micro-batch costs what its own rows cost, however large the sink is. Within a
micro-batch rows may come in any order and from many files; a later micro-batch
must hold later sequences, and its copies of known ids then change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerflow.operators.cleaning import (
    KEY,
    SEQ,
    clean_cte,
    drop_null_keys,
    finish,
    keep_positive,
    parse_rows,
)
from ledgerflow.sources.snapshots import path_exists, publish

BATCH = "batch_id"


def batch_path(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/{BATCH}={batch_id}"


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The sink's rows, without the batch id."""
    return spark.read.option("basePath", sink).parquet(f"{sink.rstrip('/')}/{BATCH}=*").drop(BATCH)


def publish_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Add a batch's rows to the sink once: a replay of a published batch changes nothing.

    A replay still evaluates the rows, because a stateful stream commits its
    state that way.
    """
    path = batch_path(sink, batch_id)
    if path_exists(df.sparkSession, path):
        df.write.format("noop").mode("overwrite").save()
    else:
        publish(df.sparkSession, df, f"{sink.rstrip('/')}/_building/{batch_id}", path)


def first_valid_rows(raw: DataFrame) -> DataFrame:
    """Streamed raw rows to clean rows, each id in the micro-batch that brings its first valid row.

    ``current_timestamp`` is one value per micro-batch, kept in the checkpoint.
    A row whose stored time is this batch's is new; other ids of the batch only
    met further copies.
    """
    valid = keep_positive(drop_null_keys(parse_rows(raw)), amount_rule="row")
    others = [c for c in valid.columns if c != KEY]
    first = valid.withColumn("_lf_met", F.current_timestamp()).groupBy(KEY).agg(
        F.min_by(F.struct(*others, "_lf_met"), SEQ).alias("_lf_row"))
    new = first.filter(F.col("_lf_row._lf_met") == F.current_timestamp())
    return finish(new.select(*[F.col(c) if c == KEY else F.col(f"_lf_row.{c}") for c in valid.columns]))


def start_clean_ingest(spark: SparkSession, source: str, schema: StructType, sink: str,
                       checkpoint: str) -> StreamingQuery:
    """Start the stream over Parquet files in ``source``; process what is new there and stop."""
    rows = first_valid_rows(spark.readStream.schema(schema).parquet(source))
    return (rows.writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: publish_batch(batch, sink, batch_id))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# DuckDB SQL stating what the streaming clean ingest returns: the clean rules
# with the row-local amount rule.
STREAMING_CLEAN_INGEST_SQL = clean_cte("row") + "SELECT * FROM clean_transactions"
