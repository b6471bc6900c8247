"""Report jobs: each cleans the folder's raw split and aggregates it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import reports as R
from ledgerflow.plans.common import clean_table
from ledgerflow.session import checkpoint_dir


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.transaction_summary(clean_table(spark, data_dir))


def mix_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.mix_by_type(clean_table(spark, data_dir))


def mix_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.mix_by_status(clean_table(spark, data_dir))


def mix_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.mix_by_channel(clean_table(spark, data_dir))


def fraud_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fraud_rate_by_channel(clean_table(spark, data_dir))


def top_states_by_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_states_by_fraud(clean_table(spark, data_dir))


def top_merchants_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_merchants_by_volume(clean_table(spark, data_dir))


def balance_integrity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.balance_integrity_counts(clean_table(spark, data_dir))


def transaction_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    return R.transaction_reports(clean_table(spark, data_dir))


def failure_rate_by_channel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.failure_rate_by_channel_month(clean_table(spark, data_dir))


def fraud_rate_by_hour_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fraud_rate_by_hour_weekend(clean_table(spark, data_dir))


def fraud_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fraud_trend_monthly(clean_table(spark, data_dir))


def merchant_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.merchant_category_mix(clean_table(spark, data_dir))


def volume_rollup_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.volume_rollup_by_location(clean_table(spark, data_dir))


def channel_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.channel_status_pivot(clean_table(spark, data_dir))


def top_customers_by_debit_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_customers_by_debit_per_month(clean_table(spark, data_dir))


def weekday_weekend_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekday_weekend_mix(clean_table(spark, data_dir))


def volume_cube_state_channel_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.volume_cube_state_channel_type(clean_table(spark, data_dir))


def amount_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.amount_band_distribution(clean_table(spark, data_dir))


def daily_channel_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_channel_volume(clean_table(spark, data_dir))


def monthly_state_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_state_volume(clean_table(spark, data_dir))


def top_merchants_by_fraud_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_merchants_by_fraud_count(clean_table(spark, data_dir))


def balance_mismatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.balance_mismatch_rows(clean_table(spark, data_dir))


def merchant_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.merchant_risk_summary(clean_table(spark, data_dir))


def location_fraud_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.location_fraud_hotspots(clean_table(spark, data_dir))


def merchant_fraud_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.merchant_fraud_velocity(clean_table(spark, data_dir))
