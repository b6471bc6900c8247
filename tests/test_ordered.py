"""Sliced and bucketed order helpers against plain pandas, on a made-up skewed table.

The rows are invented for the test: one hot account holds most of them,
several share a timestamp, and times cross many hour boundaries.
"""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.accounts import event_hour, velocity_bursts
from ledgerflow.operators.ordered import (
    dense_ids,
    previous_in_key,
    running_max_before,
    running_sum_in_key,
    sums_within,
)


def made_up_rows(n: int = 600, seed: int = 3) -> pd.DataFrame:
    rng = random.Random(seed)
    start = dt.datetime(2024, 3, 1, 22, 50)
    rows, t = [], start
    for seq in range(n):
        account = "HOT" if rng.random() < 0.7 else rng.choice(["A1", "A2", "A3", None])
        if rng.random() > 0.2:
            t = t + dt.timedelta(seconds=rng.choice([0, 30, 90, 400, 3000, 9000]))
        ts = t - dt.timedelta(seconds=rng.choice([0, 0, 0, 7200]))
        rows.append({"_ingest_seq": seq * 3 + rng.randint(0, 2), "account_id": account,
                     "transaction_id": f"T{seq}", "timestamp": ts,
                     "customer_id": rng.choice(["C1", "C2", None]),
                     "balance_after_ngn": rng.choice([1.0, 2.0, None])})
    return pd.DataFrame(rows)


@pytest.fixture(scope="module")
def frame(spark):
    pdf = made_up_rows()
    schema = ("_ingest_seq bigint, account_id string, transaction_id string, timestamp timestamp_ntz, "
              "customer_id string, balance_after_ngn double")
    return pdf, spark.createDataFrame(pdf, schema)


def _ordered(pdf):
    return pdf[pdf.account_id.notna()].sort_values(["account_id", "timestamp", "_ingest_seq"])


def test_previous_in_key_matches_shift(frame):
    pdf, df = frame
    got = previous_in_key(df.filter(F.col("account_id").isNotNull()), ["account_id"],
                          ["timestamp", "_ingest_seq"], ["transaction_id", "balance_after_ngn"],
                          event_hour())
    got = {r["transaction_id"]: (r["prev_transaction_id"], r["prev_exists"]) for r in got.collect()}
    o = _ordered(pdf)
    prev = o.groupby("account_id")["transaction_id"].shift(1)
    expected = {t: (p if isinstance(p, str) else None, isinstance(p, str))
                for t, p in zip(o.transaction_id, prev)}
    assert got == expected


def test_running_sum_matches_cumsum(frame):
    pdf, df = frame
    got = running_sum_in_key(df.filter(F.col("account_id").isNotNull()).withColumn("one", F.lit(1)),
                             ["account_id"], ["timestamp", "_ingest_seq"], "one", "n", event_hour())
    got = {r["transaction_id"]: r["n"] for r in got.collect()}
    o = _ordered(pdf).assign(one=1)
    expected = dict(zip(o.transaction_id, o.groupby("account_id")["one"].cumsum()))
    assert got == expected


@pytest.mark.parametrize("bucket_rows", [1, 5, 1_000_000])
def test_running_max_before_and_dense_ids(frame, bucket_rows):
    pdf, df = frame
    got = running_max_before(df, "_ingest_seq", "timestamp", "m", target_rows=bucket_rows)
    got = {r["_ingest_seq"]: r["m"] for r in got.collect()}
    o = pdf.sort_values("_ingest_seq")
    expected = dict(zip(o._ingest_seq, o.timestamp.cummax().shift(1)))
    assert {k: (None if pd.isna(v) else v) for k, v in expected.items()} == {
        k: v for k, v in got.items()}
    ids = dense_ids(df, "_ingest_seq", "i", 5, target_rows=bucket_rows)
    ids = {r["_ingest_seq"]: r["i"] for r in ids.collect()}
    assert ids == {s: i + 5 for i, s in enumerate(sorted(pdf._ingest_seq))}


def test_bursts_match_brute_force(frame):
    pdf, df = frame
    got = {r["transaction_id"]: r["rows_in_window"] for r in velocity_bursts(df).collect()}
    expected = {}
    for acc, g in pdf[pdf.account_id.notna()].groupby("account_id"):
        for t, ts in zip(g.transaction_id, g.timestamp):
            n = int(((g.timestamp >= ts - dt.timedelta(minutes=10)) & (g.timestamp <= ts)).sum())
            if n >= 3:
                expected[t] = n
    assert got == expected


def test_results_do_not_depend_on_the_session_time_zone(spark, frame):
    pdf, _ = frame
    # Made-up rows around a daylight-saving change in the session zone below.
    shifted = pdf.assign(timestamp=pdf.timestamp - (pdf.timestamp.min() - pd.Timestamp("2024-03-10 01:00")))
    schema = ("_ingest_seq bigint, account_id string, transaction_id string, timestamp timestamp_ntz, "
              "customer_id string, balance_after_ngn double")
    df = spark.createDataFrame(shifted, schema)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        utc = {r["transaction_id"]: r["rows_in_window"] for r in velocity_bursts(df).collect()}
        prev_utc = {r["transaction_id"]: r["prev_transaction_id"] for r in previous_in_key(
            df.filter(F.col("account_id").isNotNull()), ["account_id"], ["timestamp", "_ingest_seq"],
            ["transaction_id"], event_hour()).collect()}
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        local = {r["transaction_id"]: r["rows_in_window"] for r in velocity_bursts(df).collect()}
        prev_local = {r["transaction_id"]: r["prev_transaction_id"] for r in previous_in_key(
            df.filter(F.col("account_id").isNotNull()), ["account_id"], ["timestamp", "_ingest_seq"],
            ["transaction_id"], event_hour()).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == local and prev_utc == prev_local


def test_sums_within_match_brute_force(spark):
    draw = random.Random(7)
    rows = [(draw.choice(["a", "b", None]), draw.randrange(400), i) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, t bigint, id int").repartition(5)
    for own in (True, False):
        got = sums_within(df, ["k"], "t", 50, {"n": F.lit(1), "ids": F.col("id")}, own_time=own)
        want = set()
        for k, t, i in rows:
            near = [r[2] for r in rows if r[0] == k and t - 50 <= r[1] <= (t if own else t - 1)]
            want.add((k, t, i, len(near), sum(near)))
        assert {tuple(r) for r in got.collect()} == want
