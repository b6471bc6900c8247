"""Bringing a published warehouse up to date with the late feed, keeping its ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.time import epoch_micros
from ledgerflow.operators import validation as V
from ledgerflow.operators import warehouse as W
from ledgerflow.operators.cleaning import KEY
from ledgerflow.operators.late_feed import as_upsert_table, winning_records
from ledgerflow.operators.ordered import dense_ids, join_same
from ledgerflow.plans.common import clean_snapshot_table
from ledgerflow.session import new_run_dir
from ledgerflow.sources import snapshots as S
from ledgerflow.sources.tables import read_late, read_table
from ledgerflow.sources.warehouse import FACT, ParquetWarehouse

DELIVERED = "delivered_at"
# New dimension entries are numbered per day of delivery.
DAY_MICROS = 86_400_000_000


def first_delivered() -> Column:
    """Order of late records: by delivery, then by transaction id."""
    return F.struct(DELIVERED, KEY)


def with_new_pairs(dim: DataFrame, changes: DataFrame, keys: tuple[str, str], id_col: str) -> DataFrame:
    """``dim`` and the pairs that only ``changes`` have, with the next ids in order of delivery."""
    pairs = changes.groupBy(*keys).agg(F.min(first_delivered()).alias("_lf_seen"))
    new = join_same(pairs, dim.select(*keys), list(keys), "left_anti").select(
        *keys, epoch_micros(F.col(f"_lf_seen.{DELIVERED}")).alias("_lf_at"), F.col(f"_lf_seen.{KEY}").alias("_lf_key"))
    top = dim.agg(F.max(id_col)).first()[0] or 0
    return dim.unionByName(dense_ids(new, "_lf_at", id_col, int(top) + 1, DAY_MICROS, ("_lf_key",)).select(
        *dim.columns))


def with_new_accounts(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """``accounts`` and those that only ``changes`` have, with the customer delivered first."""
    seen = changes.where("account_id is not null").groupBy("account_id").agg(
        F.min_by("customer_id", first_delivered()).alias("customer_id"), F.lit("ACTIVE").alias("account_status"),
        F.to_date(F.min("timestamp")).alias("opened_on"))
    return accounts.unionByName(seen.join(accounts, "account_id", "left_anti").select(*accounts.columns))


def with_new_customers(customers: DataFrame, *tables: DataFrame) -> DataFrame:
    for table in tables:
        customers = customers.union(table.select("customer_id"))
    return customers.dropna().distinct()


def fact_with_ids(rows: DataFrame, merchants: DataFrame, locations: DataFrame) -> DataFrame:
    """Transactions with the ids of their merchants and locations; a pair with several ids has the lowest."""
    for dim, keys, id_col in ((merchants, W.MERCHANT_KEYS, "merchant_id"), (locations, W.LOCATION_KEYS, "location_id")):
        rows = W.lookup_id(rows, dim.groupBy(*keys).agg(F.min(id_col).alias(id_col)), keys, id_col)
    return rows.select(*W.FACT_COLUMNS, DELIVERED)


def publish_checked(warehouse: ParquetWarehouse, dims: dict[str, DataFrame], changed: DataFrame,
                    kept: DataFrame | None = None) -> int:
    """Publish the dimensions and the fact of ``kept`` and ``changed`` rows as a new version.

    The changed rows and the dimensions are checked for widths and money first; if a value
    doesn't fit, nothing is published.
    """
    V.assert_loadable(dims | {FACT: changed}, checks=("conformance",))
    fact = W.conform(changed, FACT, DELIVERED)
    return warehouse.publish(dims | {FACT: fact if kept is None else kept.unionByName(fact)})


def refresh(warehouse: ParquetWarehouse, late: DataFrame) -> int:
    """Apply a late feed to the current version and return the number of the version that is then current.

    Per transaction the valid record delivered last wins, unless the fact already has a later
    one. Merchants, locations, accounts and customers that the warehouse lacks are added behind
    those it has, which keep their ids. A feed that was applied before publishes nothing.
    """
    spark, now = warehouse.spark, warehouse.at()
    path = f"{new_run_dir(spark, 'late-winners')}/changes"
    have = now.read(FACT).select(KEY, F.col(DELIVERED).alias("_lf_have"))
    newer = F.col("_lf_have").isNull() | (F.col(DELIVERED) > F.col("_lf_have"))
    S.write_snapshot(winning_records(late).join(have, KEY, "left").where(newer).drop("_lf_have"), path)
    changes = S.read_snapshot(spark, path)
    if changes.isEmpty():
        return now.version
    accounts = with_new_accounts(now.read("dim_account"), changes)
    dims = {
        "dim_merchant": with_new_pairs(now.read("dim_merchant"), changes, W.MERCHANT_KEYS, "merchant_id"),
        "dim_location": with_new_pairs(now.read("dim_location"), changes, W.LOCATION_KEYS, "location_id"),
        "dim_account": accounts,
        "dim_customer": with_new_customers(now.read("dim_customer"), accounts, changes)}
    dims = {name: _written(spark, df, name) for name, df in dims.items()}
    return publish_checked(
        warehouse, dims, fact_with_ids(changes, dims["dim_merchant"], dims["dim_location"]),
        now.read(FACT).join(changes.select(KEY), KEY, "left_anti"))


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'dimensions')}/{name}"
    S.write_snapshot(df, path)
    return S.read_snapshot(spark, path)


def publish_earlier(warehouse: ParquetWarehouse, clean: DataFrame, merchants: DataFrame, locations: DataFrame,
                    accounts: DataFrame) -> int:
    """Publish a warehouse of clean rows whose dimensions continue existing ones."""
    spark = warehouse.spark
    accounts = W.extend_accounts(accounts, clean).drop("is_new")
    dims = {"dim_merchant": W.extend_dimension(merchants, clean, W.MERCHANT_KEYS, "merchant_id").drop("is_new"),
            "dim_location": W.extend_dimension(locations, clean, W.LOCATION_KEYS, "location_id").drop("is_new"),
            "dim_account": accounts,
            "dim_customer": with_new_customers(clean.select("customer_id"), accounts)}
    dims = {name: _written(spark, df, name) for name, df in dims.items()}
    return publish_checked(warehouse, dims, fact_with_ids(
        as_upsert_table(clean), dims["dim_merchant"], dims["dim_location"]))


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the late feed to a warehouse that continues the folder's registries; return the fact."""
    warehouse = ParquetWarehouse(spark, new_run_dir(spark, "warehouse"))
    publish_earlier(warehouse, clean_snapshot_table(spark, data_dir), *[
        read_table(spark, data_dir, f"{name}_registry") for name in ("merchant", "location", "account")])
    refresh(warehouse, read_late(spark, data_dir))
    return warehouse.at().read(FACT).select(*W.FACT_COLUMNS)
