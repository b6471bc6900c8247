"""Approximate report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import approx as X
from ledgerflow.plans.common import clean_table
from ledgerflow.session import new_run_dir
from ledgerflow.sources import snapshots as S


def approx_distinct_accounts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_distinct_accounts_daily(clean_table(spark, data_dir))


def approx_amount_quantiles_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_amount_quantiles_by_channel(clean_table(spark, data_dir))


def approx_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_top_merchants(clean_table(spark, data_dir))


def quarterly_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily merchant sketches, then rank each quarter's merchants from them."""
    path = f"{new_run_dir(spark, 'sketches')}/merchants"
    S.write_snapshot(X.merchant_sketches(clean_table(spark, data_dir)), path)
    quarter = F.trunc("transaction_date", "quarter")
    return X.top_merchants_by_period(S.read_snapshot(spark, path), quarter).withColumnRenamed("period", "quarter")
