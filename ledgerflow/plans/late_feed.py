"""Late-feed jobs: newest versions, the merged table, the audit of changes and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import late_feed as L
from ledgerflow.operators import reports as R
from ledgerflow.plans.common import clean_snapshot_table
from ledgerflow.session import new_run_dir
from ledgerflow.sources import snapshots as S
from ledgerflow.sources.tables import read_late


def latest_late_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.latest_versions(read_late(spark, data_dir))


def merge_late_feed(spark: SparkSession, current: DataFrame, late: DataFrame, out_path: str) -> DataFrame:
    """Write the current table merged with the late feed to ``out_path``; return it.

    ``current`` must not be read from ``out_path``. Replaying the same feed on
    the result changes nothing.
    """
    S.write_snapshot(L.incremental_upsert(current, late), out_path)
    return S.read_snapshot(spark, out_path)


def incremental_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    out = f"{new_run_dir(spark, 'upsert')}/transactions_merged.parquet"
    return merge_late_feed(spark, clean_snapshot_table(spark, data_dir), read_late(spark, data_dir), out)


def restated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction reports before and after corrections and late postings."""
    clean = clean_snapshot_table(spark, data_dir)
    merged = L.incremental_upsert(clean, read_late(spark, data_dir))
    return R.restated_reports(clean, merged)


def corrected_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction reports after the late feed, from stored totals and the rows that changed.

    The merged table is read for its first and last date only.
    """
    out = new_run_dir(spark, "reports")
    clean = clean_snapshot_table(spark, data_dir)
    winners = L.winning_records(read_late(spark, data_dir))
    tables = {"totals": R.report_totals(clean), "changes": L.signed_changes(clean, winners),
              "merged": L.upsert(clean, winners)}
    for name, df in tables.items():
        S.write_snapshot(df, f"{out}/{name}")
    totals, changes, merged = (S.read_snapshot(spark, f"{out}/{name}") for name in tables)
    S.write_snapshot(R.add_totals(totals, R.report_totals(changes)), f"{out}/new_totals")
    return R.reports_from_totals(S.read_snapshot(spark, f"{out}/new_totals"), merged)


def corrections_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.corrections_audit(clean_snapshot_table(spark, data_dir), read_late(spark, data_dir))


def late_feed_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.delivery_latency(read_late(spark, data_dir))
