"""Profiling jobs over the raw split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import profiling
from ledgerflow.sources.tables import read_raw, read_table


def required_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.required_column_check(spark, read_table(spark, data_dir, "raw_transactions").schema)


def timestamp_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.timestamp_parse_failures(read_raw(spark, data_dir))


def category_value_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.category_value_map(read_raw(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.raw_column_profile(read_table(spark, data_dir, "raw_transactions"))


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_transaction_ids(read_raw(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.late_arrivals(read_raw(spark, data_dir))
