"""Physical plans: no Python in the hot path, no single-task steps over row-level data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import accounts as A
from ledgerflow.operators import cleaning as C
from ledgerflow.operators import reports as R
from ledgerflow.operators import warehouse as W
from ledgerflow.operators.ordered import previous_in_key, running_sum_in_key
from ledgerflow.plans.common import clean_table
from ledgerflow.sources.tables import read_raw, read_split


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange (\w+partitioning[^,\]]*|SinglePartition)", plan)


JOBS = {
    "clean": lambda c: c,
    "velocity_bursts": A.velocity_bursts,
    "account_balance_chain_breaks": A.account_balance_chain_breaks,
    "account_customer_history": A.account_customer_history,
    "daily_closing_balance": A.daily_closing_balance,
    "new_device_transactions": A.new_device_transactions,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_row_level_jobs_never_use_one_partition(spark, small_dir, name):
    plan = executed_plan(JOBS[name](clean_table(spark, small_dir)))
    assert "SinglePartition" not in plan, name
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_clean_shuffles_once_on_the_id(spark, small_dir):
    plan = executed_plan(clean_table(spark, small_dir))
    found = exchanges(plan)
    assert len(found) == 1 and "transaction_id" in found[0]
    assert "WindowGroupLimit" in plan


def test_reports_and_fact_stay_in_the_jvm(spark, small_dir):
    clean = clean_table(spark, small_dir)
    for df in (R.transaction_reports(clean), W.fact_transactions(clean)):
        plan = executed_plan(df)
        assert "EvalPython" not in plan


def test_accounts_are_reduced_before_any_sort(spark, small_dir):
    rows = clean_table(spark, small_dir).select(
        W.SEQ, "account_id", "customer_id", "timestamp").checkpoint()
    plan = executed_plan(W.dim_account(rows))
    first = plan.index("partial_min(_ingest_seq")
    assert "HashAggregate" in plan[plan.rindex("\n", 0, first):first]
    assert "Sort [" not in plan[first:]


def test_numbered_dimensions_read_the_raw_split_once(spark, small_dir):
    merchants = W.dim_merchant(clean_table(spark, small_dir))
    assert "raw_transactions" not in merchants._jdf.queryExecution().optimizedPlan().toString()
    assert "FileScan" not in executed_plan(merchants)


def test_labels_need_no_shuffle_once_repeated_ids_are_stored(spark, small_dir, out_dir):
    def store(ids):
        ids.write.parquet(f"{out_dir}/ids")
        return spark.read.parquet(f"{out_dir}/ids")

    raw = read_raw(spark, small_dir)
    rows = C.labelled(raw, store=store)
    assert exchanges(executed_plan(C.kept_rows(rows))) == []
    assert C.kept_rows(rows).count() == C.clean(raw).count()


def test_summaries_come_back_without_moving_the_rows_again(spark):
    rows = spark.range(20).selectExpr("cast(id % 3 as string) account", "id at", "id % 5 part")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in (previous_in_key(rows, ["account"], ["at"], ["at"], F.floor(F.col("at") / 4)),
                   running_sum_in_key(rows, ["account"], ["at"], "part", "total", F.floor(F.col("at") / 4))):
            # The rows, their summaries, these in order of the key, and back to their slices.
            assert len(exchanges(executed_plan(df))) == 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("files", [1, 3])
def test_source_order_is_attached_without_moving_the_rows(spark, out_dir, files):
    spark.range(0, 30, 1, files).write.parquet(f"{out_dir}/split")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # No table counts as small, as with the row counts of a large split.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Only the counts per file move: to their file's sum and to the running total.
        split = read_split(spark, f"{out_dir}/split")
        assert len(exchanges(executed_plan(split))) == 2
        assert sorted(r["_ingest_seq"] for r in split.collect()) == list(range(30))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
