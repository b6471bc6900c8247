"""Column rules on hand-picked values."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerflow.functions.money import balance_integrity_ok, is_close
from ledgerflow.functions.text import clean_code
from ledgerflow.functions.time import day_of_week, is_weekend, parse_timestamp

CASES = [
    ("2024-01-05 10:00:00", dt.datetime(2024, 1, 5, 10)),
    ("2024-01-05T10:00:00", dt.datetime(2024, 1, 5, 10)),
    ("2024-01-05 10:00:00.123456", dt.datetime(2024, 1, 5, 10, 0, 0, 123456)),
    ("2024-01-05 10:00:00.1", dt.datetime(2024, 1, 5, 10, 0, 0, 100000)),
    ("2024-01-05", dt.datetime(2024, 1, 5)),
    ("  2024-01-05 10:00:00\t", dt.datetime(2024, 1, 5, 10)),
    (" 2024-02-29 23:59:59　", dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("2024-01-05 10:00:00.1234567", None),
    ("2023-02-29 10:00:00", None),
    ("2024-02-30", None),
    ("2024-01-05 24:00:00", None),
    ("2024-01-05 10:60:00", None),
    ("05/01/2024 10:00", None),
    ("2024-1-05", None),
    ("2024-01-05  10:00:00", None),
    ("2024-01-05 10:00", None),
    ("not-a-date", None),
    ("", None),
    ("   ", None),
    (None, None),
]


def test_parse_timestamp(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, t string")
    got = {r["i"]: r["ts"] for r in df.select("i", parse_timestamp("t").alias("ts")).collect()}
    assert [got[i] for i in range(len(CASES))] == [e for _, e in CASES]


def test_parse_timestamp_with_explicit_format(spark):
    df = spark.createDataFrame([("05/01/2024 10:00",), ("31/02/2024 10:00",)], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t", "dd/MM/yyyy HH:mm")).collect()]
    assert got == [dt.datetime(2024, 1, 5, 10), None]


def test_calendar_flags(spark):
    days = [dt.datetime(2024, 1, d, 12) for d in range(1, 8)]
    df = spark.createDataFrame([(d,) for d in days], "ts timestamp_ntz")
    out = df.select(day_of_week("ts").alias("d"), is_weekend("ts").alias("w")).collect()
    assert [r["d"] for r in out] == [0, 1, 2, 3, 4, 5, 6]
    assert [r["w"] for r in out] == [0, 0, 0, 0, 0, 1, 1]


@pytest.mark.parametrize("value,expected", [("n/a", "N/A"), (" 5411", "5411"), ("", "UNKNOWN"),
                                            ("\t", "UNKNOWN"), (None, "UNKNOWN")])
def test_clean_code(spark, value, expected):
    df = spark.createDataFrame([(value,)], "c string")
    assert df.select(clean_code("c")).first()[0] == expected


def test_balance_check_tolerance(spark):
    rows = [("DEBIT", 100.0, 10.0, 91.0, 1), ("DEBIT", 100.0, 10.0, 91.01, 0),
            ("CREDIT", 100.0, 10.0, 109.0, 1), ("REVERSAL", 100.0, 10.0, 110.0, 0),
            ("UNKNOWN", 100.0, 10.0, 90.0, 1), ("DEBIT", None, 10.0, 90.0, 0),
            ("DEBIT", 100.0, None, 90.0, 0), ("DEBIT", 1e12, 10.0, 1e12 - 10.0 + 999.0, 1),
            ("DEBIT", 1e12, 10.0, 1e12 - 10.0 + 1002.0, 0)]
    df = spark.createDataFrame(rows, "t string, b double, a double, after double, ok int")
    got = [r[0] for r in df.select(balance_integrity_ok("t", "b", "a", "after")).collect()]
    assert got == [r[-1] for r in rows]
    inf = spark.createDataFrame([(float("inf"), float("inf")), (float("inf"), 1.0)], "a double, b double")
    assert [r[0] for r in inf.select(is_close("a", "b")).collect()] == [True, False]
