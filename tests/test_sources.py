"""Sources and sinks: source order, nanosecond Parquet, catalog warehouse tables."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from ledgerflow.sources.snapshots import read_nanosecond_parquet
from ledgerflow.sources.tables import read_raw, read_split


def test_source_order_attached_from_file_order(spark, small_dir, out_dir):
    raw = read_raw(spark, small_dir).orderBy("_ingest_seq")
    path = os.path.join(out_dir, "split.parquet")
    raw.drop("_ingest_seq").repartitionByRange(5, "transaction_id").write.parquet(path)
    got = read_split(spark, path)
    assert got.columns[0] == "_ingest_seq"
    n = got.count()
    assert got.select("_ingest_seq").distinct().count() == n
    assert got.agg(F.min("_ingest_seq"), F.max("_ingest_seq")).first() == (0, n - 1)
    files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    first_file = pd.read_parquet(os.path.join(path, files[0]))
    head = got.filter(F.col("_ingest_seq") < len(first_file)).orderBy("_ingest_seq")
    assert [r["transaction_id"] for r in head.collect()] == list(first_file["transaction_id"])
    again = read_split(spark, path)
    assert got.exceptAll(again).count() == 0


def test_nanosecond_timestamps_are_read(spark, out_dir):
    path = os.path.join(out_dir, "nanos.parquet")
    ts = pd.to_datetime(["2024-01-05 10:00:00.123456789", "2024-02-29 23:59:59.000000001", None])
    table = pa.table({"id": [1, 2, 3], "ts": pa.array(ts, type=pa.timestamp("ns"))})
    pq.write_table(table, path)
    df = read_nanosecond_parquet(spark, path, ["ts"])
    rows = {r["id"]: r["ts"] for r in df.collect()}
    assert str(rows[1]) == "2024-01-05 10:00:00.123456"
    assert str(rows[2]) == "2024-02-29 23:59:59"
    assert rows[3] is None
    assert df.schema["ts"].dataType.simpleString() == "timestamp_ntz"
