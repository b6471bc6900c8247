"""Shared inputs of the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.cleaning import clean
from ledgerflow.session import new_run_dir
from ledgerflow.sources import snapshots as S
from ledgerflow.sources.tables import read_raw


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean transaction table derived from the folder's raw split (lazy).

    Suits jobs that read it once: Spark prunes the raw scan to the columns
    the job needs.
    """
    return clean(read_raw(spark, data_dir))


def clean_snapshot_table(spark: SparkSession, data_dir: str, columns: Sequence[str] = ("*",)) -> DataFrame:
    """The clean table, or some ``columns`` of it, written once to a new folder and read back.

    Jobs whose plan reads the clean table in several branches use this, so
    the raw split is parsed and deduplicated once and every branch reads
    Parquet with column pruning instead of recomputing the cleaning.
    """
    path = S.snapshot_path(new_run_dir(spark, "clean"), S.CLEAN)
    S.write_snapshot(clean_table(spark, data_dir).select(*columns), path)
    return S.read_snapshot(spark, path)
