"""Warehouse jobs: build, validate and load the five tables; extend existing dimensions."""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import validation as V
from ledgerflow.operators import warehouse as W
from ledgerflow.plans.common import clean_snapshot_table, clean_table
from ledgerflow.schema import WAREHOUSE_TABLES
from ledgerflow.session import new_run_dir
from ledgerflow.sources import snapshots as S
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.warehouse import JdbcWarehouse, ParquetWarehouse

log = logging.getLogger(__name__)


def table_counts(target) -> DataFrame:
    """One row per warehouse table with its row count, read back from the target."""
    parts = [target.row_count(t).select(F.lit(t).alias("tbl"), F.col("cnt").cast("bigint"))
             for t in WAREHOUSE_TABLES]
    return reduce(lambda a, b: a.unionByName(b), parts)


def load_warehouse_into(spark: SparkSession, clean: DataFrame, target, stage_dir: str) -> DataFrame:
    """Validate and rebuild the warehouse from ``clean``; return the table counts.

    The counts are read back from the target once, after the load.

    The five tables are staged once as Parquet, the fact joined to the staged
    dimensions, so that nothing is computed twice. They are checked, converted to the
    warehouse types and only then written to ``target``, parents first.
    The fact must hold as many rows as the clean table, before and after writing; a
    load that fails leaves the earlier warehouse as it was.
    """
    staged: dict[str, DataFrame] = {}

    def stage(name: str, df: DataFrame) -> None:
        path = f"{stage_dir.rstrip('/')}/{name}"
        S.write_snapshot(df, path)
        staged[name] = S.read_snapshot(spark, path)

    stage("dim_customer", W.dim_customer(clean))
    stage("dim_account", W.dim_account(clean))
    stage("dim_merchant", W.dim_merchant(clean))
    stage("dim_location", W.dim_location(clean))
    stage("fact_transactions", W.fact_rows(clean, staged["dim_merchant"], staged["dim_location"]))
    V.assert_loadable(staged)
    expected = clean.count()
    V.assert_fact_rows(staged["fact_transactions"].count(), expected)
    target.replace({name: W.conform(df, name) for name, df in staged.items()}, expected)
    S.remove_own_folder(spark, stage_dir)
    counts = table_counts(target)
    rows = {r["tbl"]: r["cnt"] for r in counts.collect()}
    log.info("warehouse loaded: %s", rows)
    return spark.createDataFrame(list(rows.items()), counts.schema)


def load_warehouse_parquet(spark: SparkSession, clean: DataFrame, root: str) -> DataFrame:
    stage = f"{new_run_dir(spark, 'warehouse-stage')}"
    return load_warehouse_into(spark, clean, ParquetWarehouse(spark, root), stage)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse built from the folder's raw split into a new Parquet folder."""
    root = new_run_dir(spark, "warehouse")
    return load_warehouse_parquet(spark, clean_snapshot_table(spark, data_dir), root)


DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def in_process_database_url() -> str:
    """A new in-memory database inside this Spark JVM (no server, no port)."""
    return f"jdbc:derby:memory:ledgerflow_{uuid.uuid4().hex[:12]};create=true"


def load_warehouse_jdbc_into(spark: SparkSession, clean: DataFrame, url: str,
                             properties: dict[str, str], string_type: str | None = None) -> DataFrame:
    target = JdbcWarehouse(spark, url, properties, string_type=string_type)
    return load_warehouse_into(spark, clean, target, new_run_dir(spark, "warehouse-stage"))


def load_warehouse_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load into a database over JDBC; here an in-process database serves as the target.

    It takes Spark's null texts only as CLOB, so that is the type of the staging
    tables' text columns; the warehouse tables have the declared types.
    """
    return load_warehouse_jdbc_into(
        spark, clean_snapshot_table(spark, data_dir), in_process_database_url(),
        {"driver": DERBY_DRIVER}, string_type="CLOB")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.dim_customer(clean_table(spark, data_dir))


def dim_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.dim_account(clean_table(spark, data_dir))


def dim_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.dim_merchant(clean_table(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.dim_location(clean_table(spark, data_dir))


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.fact_transactions(clean_snapshot_table(spark, data_dir))


def warehouse_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.key_violations(W.build_tables(clean_snapshot_table(spark, data_dir)).as_dict())


def warehouse_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.orphans(W.build_tables(clean_snapshot_table(spark, data_dir)).as_dict())


def warehouse_conformance_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.conformance_violations(
        W.build_tables(clean_snapshot_table(spark, data_dir)).as_dict())


def reconcile(clean: DataFrame, fact: DataFrame) -> DataFrame:
    """Counts and totals of the clean table against the loaded fact."""
    def measures(df: DataFrame, failed) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).cast("double").alias("rows"),
            # Added as decimals, so that large totals keep their kobo whatever the order of rows.
            F.coalesce(F.sum(F.col("amount_ngn").cast("decimal(14,2)")).cast("double"), F.lit(0.0)).alias("amount_sum"),
            F.count_if(F.col("fraud_flag")).cast("double").alias("fraud_rows"),
            F.count_if(failed).cast("double").alias("integrity_failures"),
            F.count_distinct("account_id").cast("double").alias("accounts"))

    names = ["rows", "amount_sum", "fraud_rows", "integrity_failures", "accounts"]
    c = measures(clean, F.col("balance_integrity_ok") == 0)
    f = measures(fact, ~F.col("balance_integrity_ok"))
    def stack(df: DataFrame, side: str) -> DataFrame:
        pairs = [F.struct(F.lit(n).alias("measure"), F.col(n).alias(side)) for n in names]
        return df.select(F.explode(F.array(*pairs)).alias("m")).select("m.*")

    joined = stack(c, "clean_value").join(stack(f, "fact_value"), "measure")
    return joined.withColumn(
        "matches", F.coalesce(F.abs(F.col("clean_value") - F.col("fact_value")) <= 0.01,
                              F.lit(False)))


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse into a new folder and compare its fact with the clean table."""
    root = new_run_dir(spark, "warehouse")
    clean = clean_snapshot_table(spark, data_dir)
    load_warehouse_parquet(spark, clean, root)
    return reconcile(clean, ParquetWarehouse(spark, root).read("fact_transactions"))


def _write_and_read(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = f"{new_run_dir(spark, label)}/{label}"
    S.write_snapshot(df, path)
    return S.read_snapshot(spark, path)


def merge_doubles(merchants: DataFrame, locations: DataFrame, fact: DataFrame, out_dir: str) -> DataFrame:
    """Merge dimension entries that differ only in case or white space.

    Writes both dimensions with the kept entries and the fact with their ids to
    ``out_dir``, a new folder. Returns every earlier entry with the id kept for it.
    """
    found = []
    for dim, name, keys in ((merchants, "merchant", W.MERCHANT_KEYS), (locations, "location", W.LOCATION_KEYS)):
        id_col = f"{name}_id"
        path = f"{out_dir}/kept_{name}"
        S.write_snapshot(W.kept_ids(dim, fact, keys, id_col), path)
        kept = S.read_snapshot(fact.sparkSession, path)
        S.write_snapshot(kept.filter(F.col(id_col) == F.col("kept_id")).select(*dim.columns),
                         f"{out_dir}/dim_{name}")
        fact = W.move_to_kept(fact, kept, id_col)
        found.append(kept.select(F.lit(name).alias("dimension"), F.col(id_col).alias("id"),
                                 F.col(keys[0]).alias("name"), "rows", "kept_id"))
    S.write_snapshot(fact, f"{out_dir}/fact_transactions")
    return found[0].unionByName(found[1])


def consolidate_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse's tables into a new folder and merge double merchants and locations."""
    clean = clean_snapshot_table(spark, data_dir)
    merchants = _write_and_read(spark, W.dim_merchant(clean), "dim_merchant")
    locations = _write_and_read(spark, W.dim_location(clean), "dim_location")
    fact = _write_and_read(spark, W.fact_transactions(clean, merchants, locations), "fact_transactions")
    return merge_doubles(merchants, locations, fact, new_run_dir(spark, "consolidated"))


def publish_merged(warehouse: ParquetWarehouse) -> int:
    """Merge double merchants and locations of the current version and publish the result."""
    spark, now = warehouse.spark, warehouse.at()
    out = new_run_dir(spark, "consolidated")
    merge_doubles(now.read("dim_merchant"), now.read("dim_location"), now.read("fact_transactions"), out)
    merged = {t: S.read_snapshot(spark, f"{out}/{t}") for t in ("dim_merchant", "dim_location", "fact_transactions")}
    unchanged = {t: now.read(t) for t in ("dim_customer", "dim_account")}
    return warehouse.publish(unchanged | merged, now.read("fact_transactions").count())


def version_counts(warehouse: ParquetWarehouse) -> DataFrame:
    """Row count of every table in every version, and whether readers see that version now."""
    current = warehouse.current()
    return reduce(DataFrame.union, [
        table_counts(warehouse.at(v)).select(F.lit(v).alias("version"), "tbl", "cnt",
                                             F.lit(v == current).alias("is_current"))
        for v in warehouse.versions()])


def warehouse_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the loaded warehouse, then one with merged dimensions, and take the second back."""
    root = new_run_dir(spark, "warehouse")
    load_warehouse_parquet(spark, clean_snapshot_table(spark, data_dir), root)
    warehouse = ParquetWarehouse(spark, root)
    publish_merged(warehouse)
    warehouse.take_back()
    return version_counts(warehouse)


def merchant_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    registry = read_table(spark, data_dir, "merchant_registry")
    out = W.extend_dimension(registry, clean_table(spark, data_dir), W.MERCHANT_KEYS, "merchant_id")
    return _write_and_read(spark, out, "dim_merchant")


def location_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    registry = read_table(spark, data_dir, "location_registry")
    out = W.extend_dimension(registry, clean_table(spark, data_dir), W.LOCATION_KEYS, "location_id")
    return _write_and_read(spark, out, "dim_location")


def account_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    registry = read_table(spark, data_dir, "account_registry")
    out = W.extend_accounts(registry, clean_table(spark, data_dir))
    return _write_and_read(spark, out, "account_master")
