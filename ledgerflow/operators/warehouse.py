"""Warehouse building: dimensions, surrogate keys, key lookups and the fact table.

Dimensions come from partially aggregated group-bys, so a hot merchant or
state is reduced before the shuffle. Surrogate ids number each dimension's
rows by first appearance (lowest ``_ingest_seq``) with the bucketed numbering
of :mod:`ledgerflow.operators.ordered`, never in one task. The fact joins the
clean rows to the merchant and location dimensions with null-safe equality
(a null merchant name is a normal key); Spark chooses the join method from
the dimension's measured size, and adaptive execution splits skewed join
partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import loose_key
from ledgerflow.operators.cleaning import CLEAN_CTE as _C
from ledgerflow.operators.ordered import dense_ids
from ledgerflow.schema import WAREHOUSE_DDL, spark_type
from ledgerflow.session import checkpoint_dir

SEQ = "_ingest_seq"


def dim_customer(clean: DataFrame) -> DataFrame:
    """Distinct customer ids (a null id, if present, is one row)."""
    return clean.select("customer_id").distinct()


def owned_accounts(clean: DataFrame, **sums: Column) -> DataFrame:
    """One row per account with the customer on its first clean row.

    ``customers`` counts the customers named on its rows (null is one), ``since`` is its
    earliest time and ``sums`` are counts or sums over its rows. Rows are first
    reduced to one per account and customer, which needs no sort; picking a text by its
    sequence at once would sort every row before the shuffle.
    """
    pairs = clean.groupBy("account_id", "customer_id").agg(
        F.min(SEQ).alias("_lf_first"), F.min("timestamp").alias("since"), *[total.alias(name) for name, total in sums.items()])
    return pairs.groupBy("account_id").agg(
        F.min_by("customer_id", "_lf_first").alias("customer_id"),
        F.count(F.lit(1)).alias("customers"), F.min("since").alias("since"),
        *[F.sum(name).alias(name) for name in sums])


def dim_account(clean: DataFrame) -> DataFrame:
    return owned_accounts(clean).select("account_id", "customer_id")


def first_seen_pairs(clean: DataFrame, keys: tuple[str, str]) -> DataFrame:
    """Distinct key pairs with the lowest ``_ingest_seq`` on which each appears.

    They are checkpointed: numbering them reads them more than once, and the clean
    rows behind them should be read only once.
    """
    checkpoint_dir(clean.sparkSession)
    return clean.groupBy(*keys).agg(F.min(SEQ).alias("_lf_first")).checkpoint()


def numbered_dimension(clean: DataFrame, keys: tuple[str, str], id_col: str,
                       start: int = 1) -> DataFrame:
    """Distinct pairs numbered ``start, start+1, ...`` by first appearance."""
    pairs = first_seen_pairs(clean, keys)
    return dense_ids(pairs, "_lf_first", id_col, start).select(id_col, *keys)


MERCHANT_KEYS = ("merchant_name", "merchant_category_code")
LOCATION_KEYS = ("location_lga", "location_state")


def dim_merchant(clean: DataFrame) -> DataFrame:
    return numbered_dimension(clean, MERCHANT_KEYS, "merchant_id")


def dim_location(clean: DataFrame) -> DataFrame:
    return numbered_dimension(clean, LOCATION_KEYS, "location_id")


def lookup_id(df: DataFrame, dim: DataFrame, keys: tuple[str, ...], id_col: str) -> DataFrame:
    """Attach ``id_col`` from ``dim`` by null-safe equality on ``keys`` (left join)."""
    d = dim.select(id_col, *[F.col(k).alias(f"_lf_d_{k}") for k in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_lf_d_{k}"))
        cond = c if cond is None else cond & c
    return df.join(d, cond, "left").drop(*[f"_lf_d_{k}" for k in keys])


def kept_ids(dim: DataFrame, fact: DataFrame, keys: tuple[str, str], id_col: str) -> DataFrame:
    """``dim`` with its number of fact ``rows`` and the ``kept_id`` of entries that are the same.

    Entries are the same when their texts differ only in case or white space. The one
    with the most fact rows is kept, the lowest id on a tie.
    """
    rows = fact.groupBy(id_col).agg(F.count(F.lit(1)).alias("rows"))
    counted = dim.join(rows, id_col, "left").fillna(0, ["rows"])
    same = Window.partitionBy(*[loose_key(k) for k in keys]).orderBy(F.desc("rows"), id_col)
    return counted.withColumn("kept_id", F.first(id_col).over(same))


def move_to_kept(fact: DataFrame, kept: DataFrame, id_col: str) -> DataFrame:
    """``fact`` with every id replaced by the one that is kept for it."""
    moved = kept.filter(F.col("kept_id") != F.col(id_col)).select(id_col, F.col("kept_id").alias("_lf_kept"))
    return fact.join(moved, id_col, "left").withColumn(
        id_col, F.coalesce("_lf_kept", id_col)).select(*fact.columns)


FACT_COLUMNS = [name for name, _ in WAREHOUSE_DDL["fact_transactions"]]


def fact_rows(clean: DataFrame, merchants: DataFrame, locations: DataFrame) -> DataFrame:
    """Clean rows with surrogate ids, before conversion to warehouse types."""
    with_ids = lookup_id(lookup_id(clean, merchants, MERCHANT_KEYS, "merchant_id"),
                         locations, LOCATION_KEYS, "location_id")
    return with_ids.select(*FACT_COLUMNS)


def conform(df: DataFrame, table: str, *others: str) -> DataFrame:
    """Cast to the warehouse column types (money to decimal(14,2), flags to boolean).

    ``others`` are kept behind the table's own columns as they are.

    Run the conformance checks first: a value that does not fit raises here.
    """
    out = []
    for name, sql_type in WAREHOUSE_DDL[table]:
        out.append(F.col(name).cast(spark_type(sql_type)).alias(name))
    return df.select(*out, *others)


def fact_transactions(clean: DataFrame, merchants: DataFrame | None = None,
                      locations: DataFrame | None = None) -> DataFrame:
    merchants = dim_merchant(clean) if merchants is None else merchants
    locations = dim_location(clean) if locations is None else locations
    return conform(fact_rows(clean, merchants, locations), "fact_transactions")


@dataclass
class WarehouseTables:
    """The five tables about to be loaded; the fact still holds clean types."""
    dim_customer: DataFrame
    dim_account: DataFrame
    dim_merchant: DataFrame
    dim_location: DataFrame
    fact_transactions: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "dim_customer": self.dim_customer,
            "dim_account": self.dim_account,
            "dim_merchant": self.dim_merchant,
            "dim_location": self.dim_location,
            "fact_transactions": self.fact_transactions,
        }


def build_tables(clean: DataFrame) -> WarehouseTables:
    merchants = dim_merchant(clean)
    locations = dim_location(clean)
    return WarehouseTables(dim_customer(clean), dim_account(clean), merchants, locations,
                           fact_rows(clean, merchants, locations))


def extend_dimension(registry: DataFrame, clean: DataFrame, keys: tuple[str, str],
                     id_col: str) -> DataFrame:
    """Keep every registry row; add clean pairs it lacks with ids after its greatest id.

    Pairs compare exactly with null equal to null. New ids continue from the
    registry's greatest id without gaps, in order of first appearance.
    """
    top = registry.agg(F.max(id_col)).first()[0] or 0
    pairs = first_seen_pairs(clean, keys)
    cond = None
    for k in keys:
        c = pairs[k].eqNullSafe(registry[k])
        cond = c if cond is None else cond & c
    new_pairs = pairs.join(registry, cond, "left_anti")
    added = dense_ids(new_pairs, "_lf_first", id_col, int(top) + 1).select(
        id_col, *keys, F.lit(True).alias("is_new"))
    kept = registry.select(F.col(id_col).cast("int").alias(id_col), *keys,
                           F.lit(False).alias("is_new"))
    return kept.unionByName(added)


def extend_accounts(registry: DataFrame, clean: DataFrame) -> DataFrame:
    """Keep every registry account; add clean accounts missing from it as ACTIVE."""
    seen = owned_accounts(clean.filter(F.col("account_id").isNotNull())).withColumn(
        "opened_on", F.to_date("since"))
    new = seen.join(registry.select("account_id"), "account_id", "left_anti").select(
        "account_id", "customer_id", F.lit("ACTIVE").alias("account_status"), "opened_on",
        F.lit(True).alias("is_new"))
    kept = registry.select("account_id", "customer_id", "account_status", "opened_on",
                           F.lit(False).alias("is_new"))
    return kept.unionByName(new)


# DuckDB SQL stating what the dimension and fact queries return.

DIM_CUSTOMER_SQL = _C + "SELECT DISTINCT customer_id FROM clean_transactions"

DIM_ACCOUNT_SQL = _C + """
SELECT account_id, arg_min_null(customer_id, _ingest_seq) AS customer_id
FROM clean_transactions GROUP BY account_id
"""

DIM_MERCHANT_SQL = _C + """
SELECT CAST(row_number() OVER (ORDER BY min(_ingest_seq)) AS INTEGER) AS merchant_id,
       merchant_name, merchant_category_code
FROM clean_transactions GROUP BY merchant_name, merchant_category_code
"""

DIM_LOCATION_SQL = _C + """
SELECT CAST(row_number() OVER (ORDER BY min(_ingest_seq)) AS INTEGER) AS location_id,
       location_lga, location_state
FROM clean_transactions GROUP BY location_lga, location_state
"""

_DIMS_CTE = """
, dim_merchant AS (""" + DIM_MERCHANT_SQL.replace(_C, "") + """)
, dim_location AS (""" + DIM_LOCATION_SQL.replace(_C, "") + """)
, fact_rows AS (
  SELECT c.transaction_id, c.account_id, m.merchant_id, l.location_id, c."timestamp",
         c.transaction_date, c.amount_ngn, c.balance_before_ngn, c.balance_after_ngn,
         c.transaction_type, c.channel, c.status, c.device_id, c.fraud_flag, c.tx_year,
         c.tx_quarter, c.tx_month, c.tx_hour, c.day_of_week, c.is_weekend, c.balance_integrity_ok
  FROM clean_transactions c
  LEFT JOIN dim_merchant m ON c.merchant_name IS NOT DISTINCT FROM m.merchant_name
       AND c.merchant_category_code IS NOT DISTINCT FROM m.merchant_category_code
  LEFT JOIN dim_location l ON c.location_lga IS NOT DISTINCT FROM l.location_lga
       AND c.location_state IS NOT DISTINCT FROM l.location_state
)
"""

WAREHOUSE_CTE = _C + _DIMS_CTE

FACT_TRANSACTIONS_SQL = WAREHOUSE_CTE + """
SELECT transaction_id, account_id, merchant_id, location_id, "timestamp", transaction_date,
       CAST(amount_ngn AS DECIMAL(14,2)) AS amount_ngn,
       CAST(balance_before_ngn AS DECIMAL(14,2)) AS balance_before_ngn,
       CAST(balance_after_ngn AS DECIMAL(14,2)) AS balance_after_ngn,
       transaction_type, channel, status, device_id, fraud_flag, tx_year, tx_quarter, tx_month,
       tx_hour, day_of_week, is_weekend = 1 AS is_weekend,
       balance_integrity_ok = 1 AS balance_integrity_ok
FROM fact_rows
"""


def _extend_sql(registry: str, keys: tuple[str, str], id_col: str) -> str:
    a, b = keys
    return _C + f"""
, _pairs AS (SELECT {a}, {b}, min(_ingest_seq) AS first_seq FROM clean_transactions GROUP BY 1, 2)
, _new AS (
  SELECT * FROM _pairs p WHERE NOT EXISTS (
    SELECT 1 FROM {registry} r WHERE r.{a} IS NOT DISTINCT FROM p.{a} AND r.{b} IS NOT DISTINCT FROM p.{b}))
SELECT CAST({id_col} AS INTEGER) AS {id_col}, {a}, {b}, false AS is_new FROM {registry}
UNION ALL
SELECT CAST((SELECT max({id_col}) FROM {registry}) + row_number() OVER (ORDER BY first_seq) AS INTEGER),
       {a}, {b}, true FROM _new
"""


MERCHANT_DIM_UPSERT_SQL = _extend_sql("merchant_registry", MERCHANT_KEYS, "merchant_id")
LOCATION_DIM_UPSERT_SQL = _extend_sql("location_registry", LOCATION_KEYS, "location_id")

ACCOUNT_DIM_UPSERT_SQL = _C + """
SELECT account_id, customer_id, account_status, opened_on, false AS is_new FROM account_registry
UNION ALL
SELECT account_id, arg_min_null(customer_id, _ingest_seq), 'ACTIVE', CAST(min("timestamp") AS DATE), true
FROM clean_transactions c
WHERE account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM account_registry r WHERE r.account_id = c.account_id)
GROUP BY account_id
"""
