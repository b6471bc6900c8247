"""Hand-made transactions that each exercise one cleaning or dimension rule.

Row n has _ingest_seq n and transaction_id "Tn" unless changed; the base row
is a Friday debit of 10 from a balance of 100 to 90. All values are invented.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMA = (
    "_ingest_seq bigint, transaction_id string, account_id string, customer_id string, "
    "timestamp string, amount_ngn double, balance_before_ngn double, balance_after_ngn double, "
    "transaction_type string, channel string, status string, merchant_name string, "
    "merchant_category_code string, location_lga string, location_state string, "
    "device_id string, fraud_flag boolean, narration string"
)

BASE = dict(account_id="A1", customer_id="C1", timestamp="2024-01-05 10:00:00", amount_ngn=10.0,
            balance_before_ngn=100.0, balance_after_ngn=90.0, transaction_type="debit",
            channel="pos", status="success", merchant_name="Shop", merchant_category_code="5411",
            location_lga="North", location_state="east", device_id="d1", fraud_flag=False,
            narration=None)

CHANGES = {
    1: {},
    2: {"transaction_id": None},
    3: {"timestamp": "not-a-date"},
    4: {"transaction_id": None, "timestamp": None},
    5: {"amount_ngn": 0.0},
    6: {"transaction_id": "T5"},
    7: {"transaction_id": "T1", "amount_ngn": 99.0},
    8: {"amount_ngn": None},
    9: {"transaction_type": " credit ", "balance_after_ngn": 110.0, "timestamp": "2024-01-06 23:59:59"},
    10: {"transaction_type": None, "channel": "  "},
    11: {"balance_after_ngn": 91.0},
    12: {"balance_after_ngn": 91.01},
    13: {"balance_before_ngn": None},
    14: {"merchant_name": " ", "merchant_category_code": None, "device_id": ""},
    15: {"merchant_name": None, "location_lga": None, "device_id": None},
    16: {"merchant_name": " Shop"},
    17: {"customer_id": "C2"},
    18: {"status": "failed", "balance_after_ngn": 100.0},
    19: {"amount_ngn": math.nan},
}


def edge_rows(skip: tuple[int, ...] = ()) -> list[tuple]:
    cols = [c.split()[0] for c in RAW_SCHEMA.split(", ")]
    out = []
    for n, change in CHANGES.items():
        if n in skip:
            continue
        row = {"_ingest_seq": n, "transaction_id": f"T{n}", **BASE, **change}
        out.append(tuple(row[c] for c in cols))
    return out


def edge_frame(spark: SparkSession, skip: tuple[int, ...] = ()) -> DataFrame:
    return spark.createDataFrame(edge_rows(skip), RAW_SCHEMA)
