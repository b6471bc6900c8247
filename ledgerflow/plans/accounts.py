"""Account, customer and device jobs over the folder's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import accounts as A
from ledgerflow.plans.common import clean_snapshot_table, clean_table
from ledgerflow.sources.tables import read_table


def account_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.account_activity_summary(clean_table(spark, data_dir))


def customer_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.customer_activity_summary(clean_table(spark, data_dir))


def account_balance_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.account_balance_chain_breaks(clean_snapshot_table(spark, data_dir))


def daily_closing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_closing_balance(clean_table(spark, data_dir))


def account_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.account_monthly_statement(clean_table(spark, data_dir))


def account_customer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.account_customer_conflicts(clean_table(spark, data_dir))


def account_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.account_customer_history(clean_snapshot_table(spark, data_dir))


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.dormant_accounts(read_table(spark, data_dir, "account_registry"),
                              clean_table(spark, data_dir))


def unknown_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.unknown_accounts(read_table(spark, data_dir, "account_registry"),
                              clean_table(spark, data_dir))


def velocity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.velocity_bursts(clean_table(spark, data_dir))


def shared_device_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.shared_device_accounts(clean_table(spark, data_dir))


def new_device_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.new_device_transactions(clean_snapshot_table(spark, data_dir))


def device_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerflow.session import checkpoint_dir
    checkpoint_dir(spark)
    return A.device_account_rings(clean_snapshot_table(spark, data_dir))
