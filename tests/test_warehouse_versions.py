"""Published warehouse versions, loads that stop half way, and refreshes that keep ids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import warehouse as W
from ledgerflow.operators.late_feed import incremental_upsert
from ledgerflow.plans import refresh as R
from ledgerflow.plans import warehouse as P
from ledgerflow.schema import WAREHOUSE_TABLES


def tables(spark, n, broken=None):
    """Five made-up tables that all say which load they are from."""
    made = {t: spark.range(3).select(F.lit(n).alias("load"), "id") for t in WAREHOUSE_TABLES}
    if broken:
        made[broken] = made[broken].withColumn("load", F.raise_error(F.lit("stopped")).cast("int"))
    return made


def loads(warehouse):
    return {warehouse.read(t).first()["load"] for t in WAREHOUSE_TABLES}


def test_rollback_job(spark, tiny_dir):
    rows = {(r["version"], r["tbl"]): (r["cnt"], r["is_current"]) for r in P.warehouse_rollback(spark, tiny_dir).collect()}
    loaded = {r["tbl"]: r["cnt"] for r in P.load_warehouse(spark, tiny_dir).collect()}
    merged = P.consolidate_dimensions(spark, tiny_dir).where("id = kept_id").groupBy("dimension").count()
    kept = loaded | {f"dim_{r['dimension']}": r["count"] for r in merged.collect()}
    assert rows == {(1, t): (n, True) for t, n in loaded.items()} | {(2, t): (n, False) for t, n in kept.items()}


def test_new_pairs_follow_the_delivery(spark):
    dim = spark.createDataFrame([(4, "a", None)], "merchant_id int, merchant_name string, merchant_category_code string")
    rows = [("t9", "b", "1", "2024-05-02"), ("t2", "b", "1", "2024-05-09"), ("t1", "c", None, "2024-05-02"),
            ("t5", None, None, "2024-03-01"), ("t6", "a", None, "2024-01-01")]
    changes = spark.createDataFrame(rows, "transaction_id string, merchant_name string, merchant_category_code string, "
                                    "at string").withColumn("delivered_at", F.col("at").cast("timestamp_ntz"))
    found = R.with_new_pairs(dim, changes, W.MERCHANT_KEYS, "merchant_id").orderBy("merchant_id").collect()
    assert [tuple(r) for r in found] == [(4, "a", None), (5, None, None), (6, "c", None), (7, "b", "1")]
