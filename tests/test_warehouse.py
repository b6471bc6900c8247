"""Warehouse tables, checks and loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from ledgerflow.operators import warehouse as W
from ledgerflow.plans import warehouse as P
from ledgerflow.plans.common import clean_table


def test_dense_ids_with_many_buckets(spark, small_dir):
    clean = clean_table(spark, small_dir)
    pairs = W.first_seen_pairs(clean, W.MERCHANT_KEYS)
    from ledgerflow.operators.ordered import dense_ids
    few = {tuple(r[1:]): r[0] for r in dense_ids(pairs, "_lf_first", "i", 1).select(
        "i", *W.MERCHANT_KEYS).collect()}
    many = {tuple(r[1:]): r[0] for r in dense_ids(pairs, "_lf_first", "i", 1, target_rows=7).select(
        "i", *W.MERCHANT_KEYS).collect()}
    assert few == many and sorted(few.values()) == list(range(1, len(few) + 1))


def test_jdbc_round_trip_matches_parquet(spark, tiny_dir, out_dir):
    clean = clean_table(spark, tiny_dir)
    jdbc = {r["tbl"]: r["cnt"] for r in P.load_warehouse_jdbc_into(
        spark, clean, P.in_process_database_url(), {"driver": P.DERBY_DRIVER},
        string_type="CLOB").collect()}
    parquet = {r["tbl"]: r["cnt"] for r in P.load_warehouse_parquet(spark, clean, out_dir).collect()}
    assert jdbc == parquet


def test_reconciliation_matches(spark, tiny_dir):
    rows = P.warehouse_reconciliation(spark, tiny_dir).collect()
    assert len(rows) == 5 and all(r["matches"] for r in rows)


@pytest.mark.parametrize("job,key", [(P.merchant_dim_upsert, "merchant_id"),
                                     (P.location_dim_upsert, "location_id")])
def test_dimension_upsert_keeps_ids_and_is_stable(spark, small_dir, job, key):
    out = job(spark, small_dir)
    name = "merchant_registry" if key == "merchant_id" else "location_registry"
    from ledgerflow.sources.tables import read_table
    registry = read_table(spark, small_dir, name)
    kept = out.filter(~F.col("is_new")).drop("is_new")
    assert kept.exceptAll(registry).count() == 0 and registry.exceptAll(kept).count() == 0
    top = registry.agg(F.max(key)).first()[0]
    new_ids = sorted(r[0] for r in out.filter("is_new").select(key).collect())
    assert new_ids == list(range(top + 1, top + 1 + len(new_ids)))
    keys = W.MERCHANT_KEYS if key == "merchant_id" else W.LOCATION_KEYS
    again = W.extend_dimension(out.drop("is_new"), clean_table(spark, small_dir), keys, key)
    assert again.filter("is_new").count() == 0


def test_account_upsert(spark, small_dir):
    out = P.account_dim_upsert(spark, small_dir)
    assert out.select("account_id").distinct().count() == out.count()
    new = out.filter("is_new")
    assert new.filter("account_status <> 'ACTIVE'").count() == 0


def test_double_entries_are_merged_once(spark, out_dir):
    merchants = spark.createDataFrame(
        [(1, "Shop  One", "A"), (2, " shop\u00a0one", "A"), (3, "SHOP ONE", "B"), (4, None, "A"), (5, "", "A")],
        "merchant_id int, merchant_name string, merchant_category_code string")
    locations = spark.createDataFrame([(1, "Ikeja", "LAGOS"), (2, "IKEJA", "LAGOS")],
                                      "location_id int, location_lga string, location_state string")
    fact = spark.createDataFrame([("a", 1, 1), ("b", 2, 2), ("c", 2, 1), ("d", 4, 2), ("e", 5, 2)],
                                 "transaction_id string, merchant_id int, location_id int")
    found = {(r["dimension"], r["id"]): (r["rows"], r["kept_id"])
             for r in P.merge_doubles(merchants, locations, fact, f"{out_dir}/once").collect()}
    assert found == {("merchant", 1): (1, 2), ("merchant", 2): (2, 2), ("merchant", 3): (0, 3),
                     ("merchant", 4): (1, 4), ("merchant", 5): (1, 5),
                     ("location", 1): (2, 2), ("location", 2): (3, 2)}
    merged = [spark.read.parquet(f"{out_dir}/once/{t}") for t in ("dim_merchant", "dim_location", "fact_transactions")]
    assert {tuple(r) for r in merged[2].collect()} == {
        ("a", 2, 2), ("b", 2, 2), ("c", 2, 2), ("d", 4, 2), ("e", 5, 2)}
    again = P.merge_doubles(*merged, f"{out_dir}/twice")
    assert again.filter("id != kept_id").count() == 0 and again.count() == 5
