"""Reports compared with DuckDB SQL over the same tables, on the regular and odd data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import cleaning as C
from ledgerflow.operators import reports as R
from ledgerflow.plans import reports as P
from tests.compare import assert_matches_sql

CASES = [
    (P.transaction_summary, R.TRANSACTION_SUMMARY_SQL),
    (P.mix_by_type, R.MIX_BY_TYPE_SQL),
    (P.mix_by_status, R.MIX_BY_STATUS_SQL),
    (P.mix_by_channel, R.MIX_BY_CHANNEL_SQL),
    (P.balance_integrity_counts, R.BALANCE_INTEGRITY_COUNTS_SQL),
    (P.fraud_rate_by_channel, R.FRAUD_RATE_BY_CHANNEL_SQL),
    (P.top_states_by_fraud, R.TOP_STATES_BY_FRAUD_SQL),
    (P.top_merchants_by_volume, R.TOP_MERCHANTS_BY_VOLUME_SQL),
    (P.failure_rate_by_channel_month, R.FAILURE_RATE_BY_CHANNEL_MONTH_SQL),
    (P.fraud_rate_by_hour_weekend, R.FRAUD_RATE_BY_HOUR_WEEKEND_SQL),
    (P.fraud_trend_monthly, R.FRAUD_TREND_MONTHLY_SQL),
    (P.merchant_category_mix, R.MERCHANT_CATEGORY_MIX_SQL),
    (P.volume_rollup_by_location, R.VOLUME_ROLLUP_BY_LOCATION_SQL),
    (P.channel_status_pivot, R.CHANNEL_STATUS_PIVOT_SQL),
    (P.top_customers_by_debit_per_month, R.TOP_CUSTOMERS_BY_DEBIT_PER_MONTH_SQL),
    (P.weekday_weekend_mix, R.WEEKDAY_WEEKEND_MIX_SQL),
    (P.volume_cube_state_channel_type, R.VOLUME_CUBE_STATE_CHANNEL_TYPE_SQL),
    (P.amount_band_distribution, R.AMOUNT_BAND_DISTRIBUTION_SQL),
    (P.daily_channel_volume, R.DAILY_CHANNEL_VOLUME_SQL),
    (P.monthly_state_volume, R.MONTHLY_STATE_VOLUME_SQL),
    (P.top_merchants_by_fraud_count, R.TOP_MERCHANTS_BY_FRAUD_COUNT_SQL),
    (P.transaction_reports, R.TRANSACTION_REPORTS_SQL),
    (P.balance_mismatch_rows, R.BALANCE_MISMATCH_ROWS_SQL),
    (P.merchant_risk_summary, R.MERCHANT_RISK_SUMMARY_SQL),
    (P.location_fraud_hotspots, R.LOCATION_FRAUD_HOTSPOTS_SQL),
    (P.merchant_fraud_velocity, R.MERCHANT_FRAUD_VELOCITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_matches_sql(job(spark, d), sql, d)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_clean_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    from ledgerflow.plans.common import clean_table
    assert_matches_sql(clean_table(spark, d), C.CLEAN_TRANSACTIONS_SQL, d)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_drop_counts_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    from ledgerflow.sources.tables import read_raw
    assert_matches_sql(C.drop_counts(read_raw(spark, d)), C.CLEANING_DROP_COUNTS_SQL, d)


def test_reports_consistent_with_single_reports(spark, small_dir):
    tagged = P.transaction_reports(spark, small_dir)
    mix = {r["label"]: r["rows"] for r in tagged.filter("report = 'mix_by_channel'").collect()}
    single = {r["channel"]: r["rows"] for r in P.mix_by_channel(spark, small_dir).collect()}
    assert mix == single


def test_restated_reports_hold_both_sides(spark, small_dir):
    clean = C.clean(spark.read.parquet(f"{small_dir}/raw_transactions.parquet")).cache()
    fewer = clean.filter("channel <> 'ATM'")
    found = {(r["report"], r["label"]): r for r in R.restated_reports(clean, fewer).collect()}
    both = [R.transaction_reports(side).collect() for side in (clean, fewer)]
    assert set(found) == {(r["report"], r["label"]) for side in both for r in side}
    for side, suffix in zip(both, ("before", "after")):
        for r in side:
            row = found[r["report"], r["label"]]
            assert (row[f"rows_{suffix}"], row[f"position_{suffix}"]) == (r["rows"], r["position"])


def test_merchant_hours_ignore_the_time_zone(spark):
    # In Los Angeles 02:00 to 03:00 of this night doesn't exist, and 01:00 to 02:00 of the other comes twice.
    times = ["2024-03-10 01:30:00", "2024-03-10 02:30:00", "2024-03-10 03:30:00", "2024-11-03 01:10:00",
             "2024-11-03 02:10:00"]
    rows = spark.createDataFrame([("m", "1", t, True) for t in times],
                                 "merchant_name string, merchant_category_code string, t string, fraud_flag boolean")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        found = R.merchant_fraud_velocity(rows.withColumn("timestamp", F.col("t").cast("timestamp_ntz")))
        hours = sorted((str(r["hour_start"]), r["rows"], r["fraud_rows_24h"]) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert hours == [(t[:14] + "00:00", 1, n) for t, n in zip(times, (1, 2, 3, 1, 2))]
