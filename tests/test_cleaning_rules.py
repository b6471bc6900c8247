"""Cleaning and dimension rules on hand-made edge rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.money import round_even
from ledgerflow.functions.text import clean_category, clean_code, blank_to_unknown
from ledgerflow.functions.time import parse_timestamp
from ledgerflow.operators import cleaning as C
from ledgerflow.operators import warehouse as W
from ledgerflow.sources.tables import read_raw
from tests.edge_rows import edge_frame


def by_id(df):
    return {r["transaction_id"]: r for r in df.collect()}


def test_edge_rows_clean(spark):
    raw = edge_frame(spark)
    clean = C.clean(raw)
    rows = by_id(clean)
    assert sorted(rows, key=lambda t: int(t[1:])) == [
        "T1", "T5", "T9", "T10", "T11", "T12", "T13", "T14", "T15", "T16", "T17", "T18"]
    assert rows["T5"]["_ingest_seq"] == 6
    t1 = rows["T1"]
    assert (t1["transaction_type"], t1["channel"], t1["day_of_week"], t1["balance_integrity_ok"]) == (
        "DEBIT", "POS", 4, 1)
    assert (rows["T9"]["transaction_type"], rows["T9"]["day_of_week"], rows["T9"]["is_weekend"],
            rows["T9"]["balance_integrity_ok"]) == ("CREDIT", 5, 1, 1)
    assert (rows["T10"]["transaction_type"], rows["T10"]["channel"],
            rows["T10"]["balance_integrity_ok"]) == ("UNKNOWN", "", 1)
    assert rows["T11"]["balance_integrity_ok"] == 1
    assert rows["T12"]["balance_integrity_ok"] == 0
    assert rows["T13"]["balance_integrity_ok"] == 0
    assert (rows["T14"]["merchant_name"], rows["T14"]["merchant_category_code"],
            rows["T14"]["device_id"]) == ("UNKNOWN", "UNKNOWN", "UNKNOWN")
    assert (rows["T15"]["merchant_name"], rows["T15"]["location_lga"], rows["T15"]["device_id"]) == (
        None, None, None)
    assert rows["T16"]["merchant_name"] == " Shop"
    assert rows["T18"]["balance_integrity_ok"] == 0
    assert clean.filter("balance_integrity_ok = 0").count() == 3
    counts = C.drop_counts(raw).first()
    assert (counts["null_key_values"], counts["non_positive_amounts"], counts["duplicates"],
            counts["clean_rows"]) == (4, 1, 1, 12)


def test_edge_rows_dimensions(spark):
    clean = C.clean(edge_frame(spark))
    assert W.dim_customer(clean).count() == 2
    accounts = W.dim_account(clean).collect()
    assert [(r["account_id"], r["customer_id"]) for r in accounts] == [("A1", "C1")]
    merchants = {r["merchant_id"]: (r["merchant_name"], r["merchant_category_code"])
                 for r in W.dim_merchant(clean).collect()}
    assert merchants == {1: ("Shop", "5411"), 2: ("UNKNOWN", "UNKNOWN"), 3: (None, "5411"),
                         4: (" Shop", "5411")}
    locations = {r["location_id"]: (r["location_lga"], r["location_state"])
                 for r in W.dim_location(clean).collect()}
    assert locations == {1: ("North", "EAST"), 2: (None, "EAST")}
    fact = by_id(W.fact_transactions(clean))
    assert fact["T15"]["merchant_id"] == 3 and fact["T15"]["location_id"] == 2
    assert fact["T14"]["merchant_id"] == 2 and fact["T1"]["merchant_id"] == 1
    assert fact["T9"]["is_weekend"] is True and fact["T12"]["balance_integrity_ok"] is False


def test_amount_rule_depends_on_other_rows(spark):
    clean = C.clean(edge_frame(spark, skip=(5,)))
    rows = by_id(clean)
    assert len(rows) == 14
    assert rows["T8"]["amount_ngn"] is None and rows["T19"]["amount_ngn"] is None
    assert clean.filter("balance_integrity_ok = 0").count() == 5


def test_cleaning_is_idempotent(spark, small_dir):
    from ledgerflow.plans.common import clean_table
    once = clean_table(spark, small_dir)
    twice = C.clean(once)
    assert once.schema == twice.schema
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_repartitioning_changes_nothing(spark, odd_dir):
    from ledgerflow.sources.tables import read_raw
    raw = read_raw(spark, odd_dir)
    a = C.clean(raw)
    b = C.clean(raw.repartition(13))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_scalar_rules(spark):
    df = spark.createDataFrame(
        [(" ab\t", "2024-02-30 10:00:00", 1.015), (None, " 2024-01-01T10:00:00.5 ", 2.675),
         ("  ", "01/06/2024 10:00", 0.125), ("x ", "2024-01-01", -1.005)],
        "s string, t string, x double")
    out = df.select(clean_category("s").alias("cat"), clean_code("s").alias("code"),
                    blank_to_unknown("s").alias("name"), parse_timestamp("t").alias("ts"),
                    round_even("x", 2).alias("r")).collect()
    assert [r["cat"] for r in out] == ["AB", "UNKNOWN", "", "X"]
    assert [r["code"] for r in out] == ["AB", "UNKNOWN", "UNKNOWN", "X"]
    assert [r["name"] for r in out] == [" ab\t", None, "UNKNOWN", "x "]
    assert [r["ts"] for r in out] == [None, dt.datetime(2024, 1, 1, 10, 0, 0, 500000), None,
                                      dt.datetime(2024, 1, 1)]
    assert [r["r"] for r in out] == [1.01, 2.68, 0.12, -1.0]
    assert df.select(F.lit(1)).count() == 4
