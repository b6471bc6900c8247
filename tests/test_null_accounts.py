"""Rows without an account number count as one account of their own."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerflow.operators.accounts import account_balance_chain_breaks, account_customer_history

DAY = dt.datetime(2024, 5, 1, 9)


@pytest.fixture(scope="module")
def clean(spark):
    rows = [(i, f"T{i}", account, customer, DAY + dt.timedelta(hours=i), "SUCCESS", before, after)
            for i, (account, customer, before, after) in enumerate([
                (None, "C1", 10.0, 20.0), ("A", "C1", 5.0, 6.0), (None, "C1", 20.0, 30.0),
                (None, None, 31.0, 40.0), ("A", "C1", 6.0, 7.0), (None, "C2", 40.0, 50.0)])]
    return spark.createDataFrame(rows, "_ingest_seq long, transaction_id string, account_id string, "
                                       "customer_id string, timestamp timestamp_ntz, status string, "
                                       "balance_before_ngn double, balance_after_ngn double")


def test_chain_breaks(clean):
    found = [tuple(r) for r in account_balance_chain_breaks(clean).collect()]
    assert found == [(None, "T3", "T2", 30.0, 31.0, 1.0)]


def test_customer_history(clean):
    found = {(r["account_id"], r["version"]): (r["customer_id"], r["rows"], r["valid_to"], r["is_current"])
             for r in account_customer_history(clean).collect()}

    def at(hours):
        return DAY + dt.timedelta(hours=hours)

    assert found == {(None, 1): ("C1", 2, at(3), False), (None, 2): (None, 1, at(5), False),
                     (None, 3): ("C2", 1, None, True), ("A", 1): ("C1", 2, None, True)}
