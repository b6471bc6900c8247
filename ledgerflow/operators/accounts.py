"""Account, customer and device analytics over the clean table.

Per-account questions that depend on row order (previous balance, customer
changes, bursts) are answered without a window over a whole account: an
account may be very busy, so rows are processed in (account, time slice)
groups with small per-slice summaries (see :mod:`ledgerflow.operators.ordered`).
First and last rows per group come from ``min_by``/``max_by`` aggregations,
which Spark combines map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.time import epoch_micros
from ledgerflow.operators.cleaning import CLEAN_CTE as _C
from ledgerflow.operators.components import connected_components
from ledgerflow.operators.ordered import (
    join_same,
    previous_in_key,
    running_sum_in_key,
    sums_within,
)
from ledgerflow.operators.warehouse import owned_accounts

SEQ = "_ingest_seq"
ORDER = ["timestamp", SEQ]


def event_hour() -> Column:
    return F.floor(epoch_micros("timestamp") / F.lit(3_600_000_000))


def _order_key() -> Column:
    return F.struct(F.col("timestamp"), F.col(SEQ))


def usable_device() -> Column:
    return F.col("device_id").isNotNull() & (F.col("device_id") != "UNKNOWN")


def distinct_with_null(c: str) -> Column:
    """Distinct values of ``c`` with null counted as one more value when present."""
    return F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))


def account_activity_summary(clean: DataFrame) -> DataFrame:
    credit = F.col("transaction_type") == "CREDIT"
    return clean.filter(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("status") == "SUCCESS").cast("bigint").alias("success_rows"),
        F.coalesce(F.sum(F.when(credit, F.col("amount_ngn"))), F.lit(0.0)).alias("credit_amount"),
        F.coalesce(F.sum(F.when(~credit, F.col("amount_ngn"))), F.lit(0.0)).alias("debit_amount"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_distinct(F.when(usable_device(), F.col("device_id"))).cast("bigint").alias("devices"),
        F.count_if(F.col("fraud_flag")).cast("bigint").alias("fraud_rows"))


def customer_activity_summary(clean: DataFrame) -> DataFrame:
    """Activity per owning customer, reaching customers through the account dimension.

    Rows are first reduced to one summary per account with the customer that the
    account dimension gives it.
    """
    per_account = owned_accounts(clean, rows=F.count(F.lit(1)), amount=F.sum("amount_ngn"),
                                 fraud=F.count_if(F.col("fraud_flag")))
    return per_account.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount_sum"),
        F.sum("fraud").cast("bigint").alias("fraud_rows"))


def account_balance_chain_breaks(clean: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Successful rows whose opening balance does not continue the previous closing balance.

    Rows without an account form one chain.
    """
    ok = clean.filter(F.col("status") == "SUCCESS").select(
        "account_id", "transaction_id", "timestamp", SEQ, "balance_before_ngn", "balance_after_ngn")
    linked = previous_in_key(ok, ["account_id"], ORDER, ["transaction_id", "balance_after_ngn"],
                             event_hour())
    gap = F.col("balance_before_ngn") - F.col("prev_balance_after_ngn")
    return linked.filter(F.col("prev_exists") & (F.abs(gap) > tolerance)).select(
        "account_id", "transaction_id", F.col("prev_transaction_id"),
        F.col("prev_balance_after_ngn").alias("prev_balance_after"), "balance_before_ngn",
        gap.alias("gap"))


def daily_closing_balance(clean: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("balance_after_ngn", "transaction_id"), _order_key())
    g = clean.groupBy("account_id", "transaction_date").agg(
        last.alias("_last"), F.count(F.lit(1)).cast("bigint").alias("rows"))
    return g.select("account_id", "transaction_date",
                    F.col("_last.balance_after_ngn").alias("closing_balance"),
                    F.col("_last.transaction_id").alias("last_transaction_id"), "rows")


def account_monthly_statement(clean: DataFrame) -> DataFrame:
    ok = F.col("status") == "SUCCESS"
    success_order = F.when(ok, _order_key())
    credit = ok & (F.col("transaction_type") == "CREDIT")
    debit = ok & (F.col("transaction_type") != "CREDIT")
    g = clean.filter(F.col("account_id").isNotNull()).groupBy(
        "account_id", "tx_year", "tx_month").agg(
        F.min_by(F.struct("balance_before_ngn"), success_order).alias("_open"),
        F.max_by(F.struct("balance_after_ngn"), success_order).alias("_close"),
        F.coalesce(F.sum(F.when(credit, F.col("amount_ngn"))), F.lit(0.0)).alias("credits"),
        F.coalesce(F.sum(F.when(debit, F.col("amount_ngn"))), F.lit(0.0)).alias("debits"),
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    return g.select("account_id", "tx_year", "tx_month",
                    F.col("_open.balance_before_ngn").alias("opening_balance"),
                    F.col("_close.balance_after_ngn").alias("closing_balance"),
                    "credits", "debits", "rows")


def account_customer_conflicts(clean: DataFrame) -> DataFrame:
    """Accounts whose rows name several customers (null is one), with the customer kept for them."""
    return owned_accounts(clean, rows=F.count(F.lit(1))).filter(F.col("customers") >= 2).select(
        "account_id", F.col("customer_id").alias("kept_customer_id"), "customers", "rows")


def account_customer_history(clean: DataFrame) -> DataFrame:
    """Versions of the customer named on each account's rows, with validity intervals.

    Rows without an account have a history of their own.
    """
    rows = clean.select("account_id", "customer_id", "timestamp", SEQ)
    linked = previous_in_key(rows, ["account_id"], ORDER, ["customer_id"], event_hour())
    change = (~F.col("prev_exists") | ~F.col("customer_id").eqNullSafe(F.col("prev_customer_id")))
    flagged = linked.withColumn("_lf_change", change.cast("int"))
    versioned = running_sum_in_key(flagged, ["account_id"], ORDER, "_lf_change", "version",
                                   event_hour())
    versions = versioned.groupBy("account_id", "version").agg(
        F.min_by("customer_id", _order_key()).alias("customer_id"),
        F.min("timestamp").alias("valid_from"),
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    nxt = versions.select("account_id", (F.col("version") - 1).alias("version"),
                          F.col("valid_from").alias("valid_to"))
    latest = versions.groupBy("account_id").agg(F.max("version").alias("_lf_last"))
    out = join_same(join_same(versions, nxt, ["account_id", "version"], "left"), latest, ["account_id"])
    return out.select("account_id", F.col("version").cast("int"), "customer_id", "valid_from",
                      "valid_to", "rows", (F.col("version") == F.col("_lf_last")).alias("is_current"))


def dormant_accounts(registry: DataFrame, clean: DataFrame,
                     as_of: dt.datetime = dt.datetime(2025, 1, 1), days: int = 90) -> DataFrame:
    """ACTIVE registry accounts with no clean transaction in the ``days`` before ``as_of``."""
    cutoff = as_of - dt.timedelta(days=days)
    last = clean.groupBy("account_id").agg(F.max("timestamp").alias("last_transaction"))
    active = registry.filter(F.col("account_status") == "ACTIVE")
    joined = active.join(last, "account_id", "left")
    dormant = joined.filter(F.col("last_transaction").isNull()
                            | (F.col("last_transaction") < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")))
    return dormant.select(
        "account_id", "customer_id", "last_transaction",
        F.datediff(F.lit(as_of.date()), F.to_date("last_transaction")).cast("int")
        .alias("days_inactive"))


def unknown_accounts(registry: DataFrame, clean: DataFrame) -> DataFrame:
    seen = clean.filter(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        distinct_with_null("customer_id").cast("bigint").alias("customers"))
    return seen.join(registry.select("account_id"), "account_id", "left_anti")


def velocity_bursts(clean: DataFrame, min_rows: int = 3, window_seconds: int = 600) -> DataFrame:
    """Rows that complete ``min_rows`` or more on one account within ``window_seconds``.

    The count is a running sum (see :func:`sums_within`), so it stays linear for an
    account with very many rows in one window.
    """
    rows = clean.filter(F.col("account_id").isNotNull()).select(
        "account_id", "transaction_id", "timestamp", epoch_micros("timestamp").alias("_lf_us"))
    counted = sums_within(rows, ["account_id"], "_lf_us", window_seconds * 1_000_000,
                          {"rows_in_window": F.lit(1)})
    return counted.filter(F.col("rows_in_window") >= min_rows).drop("_lf_us")


def shared_device_accounts(clean: DataFrame) -> DataFrame:
    g = clean.filter(usable_device()).groupBy("device_id").agg(
        F.count_distinct("account_id").cast("bigint").alias("accounts"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    return g.filter(F.col("accounts") >= 2)


def new_device_transactions(clean: DataFrame) -> DataFrame:
    """Rows on a device the account had not used before, after its first usable device.

    The first use of each (account, device) pair and each account's first row
    with a usable device come from ``min_by`` aggregations; a first use that
    is not the account's first usable row is a new device.
    """
    rows = clean.filter(F.col("account_id").isNotNull() & usable_device())
    first_use = rows.groupBy("account_id", "device_id").agg(
        F.min(_order_key()).alias("_lf_at"),
        F.min_by(F.struct("transaction_id", "timestamp", "fraud_flag"), _order_key()).alias("_lf_row"))
    first_any = rows.groupBy("account_id").agg(F.min(_order_key()).alias("_lf_first"))
    joined = first_use.join(first_any, "account_id").filter(F.col("_lf_at") > F.col("_lf_first"))
    return joined.select("account_id", F.col("_lf_row.transaction_id").alias("transaction_id"),
                         "device_id", F.col("_lf_row.timestamp").alias("timestamp"),
                         F.col("_lf_row.fraud_flag").alias("fraud_flag"))


def device_account_rings(clean: DataFrame) -> DataFrame:
    """Connected components of accounts linked through shared usable devices.

    Every account of a shared device is linked to the device's smallest
    account, so a device used by many accounts adds one link for each.
    """
    uses = clean.filter(usable_device() & F.col("account_id").isNotNull()).select(
        "account_id", "device_id").distinct()
    shared = uses.groupBy("device_id").agg(
        F.min("account_id").alias("first_account"), F.count(F.lit(1)).alias("_n")).filter("_n >= 2")
    rings = connected_components(uses.join(shared, "device_id").select("account_id", "first_account"))
    sizes = rings.groupBy("component").agg(F.count(F.lit(1)).alias("ring_size"))
    return rings.join(sizes, "component").select(
        F.col("node").alias("account_id"), F.col("component").alias("ring_id"), "ring_size")


# DuckDB SQL stating what the account queries return, over raw_transactions
# and account_registry.

ACCOUNT_ACTIVITY_SUMMARY_SQL = _C + """
SELECT account_id, count(*) AS rows, count(*) FILTER (WHERE status = 'SUCCESS') AS success_rows,
       coalesce(sum(amount_ngn) FILTER (WHERE transaction_type = 'CREDIT'), 0) AS credit_amount,
       coalesce(sum(amount_ngn) FILTER (WHERE transaction_type <> 'CREDIT'), 0) AS debit_amount,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(DISTINCT device_id) FILTER (WHERE device_id <> 'UNKNOWN') AS devices,
       count(*) FILTER (WHERE fraud_flag) AS fraud_rows
FROM clean_transactions WHERE account_id IS NOT NULL GROUP BY account_id
"""

CUSTOMER_ACTIVITY_SUMMARY_SQL = _C + """
, dim_account AS (SELECT account_id, arg_min_null(customer_id, _ingest_seq) AS customer_id
                  FROM clean_transactions GROUP BY account_id)
SELECT d.customer_id, count(DISTINCT d.account_id) + max(CASE WHEN d.account_id IS NULL THEN 1 ELSE 0 END)
         AS accounts,
       count(*) AS rows, coalesce(sum(c.amount_ngn), 0) AS amount_sum,
       count(*) FILTER (WHERE c.fraud_flag) AS fraud_rows
FROM clean_transactions c JOIN dim_account d ON c.account_id IS NOT DISTINCT FROM d.account_id
GROUP BY d.customer_id
"""

ACCOUNT_BALANCE_CHAIN_BREAKS_SQL = _C + """
, s AS (
  SELECT account_id, transaction_id, balance_before_ngn,
         lag(transaction_id) OVER w AS prev_transaction_id,
         lag(balance_after_ngn) OVER w AS prev_balance_after,
         row_number() OVER w AS rn
  FROM clean_transactions WHERE status = 'SUCCESS'
  WINDOW w AS (PARTITION BY account_id ORDER BY "timestamp", _ingest_seq)
)
SELECT account_id, transaction_id, prev_transaction_id, prev_balance_after, balance_before_ngn,
       balance_before_ngn - prev_balance_after AS gap
FROM s WHERE rn > 1 AND abs(balance_before_ngn - prev_balance_after) > 0.01
"""

DAILY_CLOSING_BALANCE_SQL = _C + """
SELECT account_id, transaction_date, balance_after_ngn AS closing_balance,
       transaction_id AS last_transaction_id, rows FROM (
  SELECT *, count(*) OVER (PARTITION BY account_id, transaction_date) AS rows,
         row_number() OVER (PARTITION BY account_id, transaction_date
                            ORDER BY "timestamp" DESC, _ingest_seq DESC) AS rn
  FROM clean_transactions)
WHERE rn = 1
"""

ACCOUNT_MONTHLY_STATEMENT_SQL = _C + """
, s AS (
  SELECT account_id, tx_year, tx_month, balance_before_ngn, balance_after_ngn,
         row_number() OVER (PARTITION BY account_id, tx_year, tx_month ORDER BY "timestamp", _ingest_seq)
           AS first_rn,
         row_number() OVER (PARTITION BY account_id, tx_year, tx_month
                            ORDER BY "timestamp" DESC, _ingest_seq DESC) AS last_rn
  FROM clean_transactions WHERE status = 'SUCCESS' AND account_id IS NOT NULL
), m AS (
  SELECT account_id, tx_year, tx_month,
         coalesce(sum(amount_ngn) FILTER (WHERE status = 'SUCCESS' AND transaction_type = 'CREDIT'), 0)
           AS credits,
         coalesce(sum(amount_ngn) FILTER (WHERE status = 'SUCCESS' AND transaction_type <> 'CREDIT'), 0)
           AS debits,
         count(*) AS rows
  FROM clean_transactions WHERE account_id IS NOT NULL GROUP BY ALL
)
SELECT m.account_id, m.tx_year, m.tx_month, o.balance_before_ngn AS opening_balance,
       c.balance_after_ngn AS closing_balance, m.credits, m.debits, m.rows
FROM m
LEFT JOIN s o ON o.account_id = m.account_id AND o.tx_year = m.tx_year AND o.tx_month = m.tx_month
     AND o.first_rn = 1
LEFT JOIN s c ON c.account_id = m.account_id AND c.tx_year = m.tx_year AND c.tx_month = m.tx_month
     AND c.last_rn = 1
"""

ACCOUNT_CUSTOMER_CONFLICTS_SQL = _C + """
SELECT account_id, arg_min_null(customer_id, _ingest_seq) AS kept_customer_id,
       count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS customers,
       count(*) AS rows
FROM clean_transactions GROUP BY account_id
HAVING count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) >= 2
"""

ACCOUNT_CUSTOMER_HISTORY_SQL = _C + """
, o AS (
  SELECT account_id, customer_id, "timestamp",
         CASE WHEN row_number() OVER w = 1
                   OR customer_id IS DISTINCT FROM lag(customer_id) OVER w THEN 1 ELSE 0 END AS chg,
         "timestamp" AS ts, _ingest_seq
  FROM clean_transactions
  WINDOW w AS (PARTITION BY account_id ORDER BY "timestamp", _ingest_seq)
), v AS (
  SELECT *, sum(chg) OVER (PARTITION BY account_id ORDER BY "timestamp", _ingest_seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM o
), g AS (
  SELECT account_id, version, arg_min_null(customer_id, (ts, _ingest_seq)) AS customer_id,
         min(ts) AS valid_from, count(*) AS rows
  FROM v GROUP BY account_id, version
)
SELECT account_id, CAST(version AS INTEGER) AS version, customer_id, valid_from,
       lead(valid_from) OVER (PARTITION BY account_id ORDER BY version) AS valid_to, rows,
       version = max(version) OVER (PARTITION BY account_id) AS is_current
FROM g
"""

DORMANT_ACCOUNTS_SQL = _C + """
, l AS (SELECT account_id, max("timestamp") AS last_transaction FROM clean_transactions GROUP BY 1)
SELECT r.account_id, r.customer_id, l.last_transaction,
       CAST(date_diff('day', CAST(l.last_transaction AS DATE), DATE '2025-01-01') AS INTEGER)
         AS days_inactive
FROM account_registry r LEFT JOIN l ON l.account_id = r.account_id
WHERE r.account_status = 'ACTIVE'
  AND (l.last_transaction IS NULL OR l.last_transaction < TIMESTAMP '2024-10-03 00:00:00')
"""

UNKNOWN_ACCOUNTS_SQL = _C + """
SELECT account_id, count(*) AS rows, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS customers
FROM clean_transactions c
WHERE account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM account_registry r WHERE r.account_id = c.account_id)
GROUP BY account_id
"""

VELOCITY_BURSTS_SQL = _C + """
SELECT a.account_id, a.transaction_id, a."timestamp", count(*) AS rows_in_window
FROM clean_transactions a JOIN clean_transactions b
  ON a.account_id = b.account_id
 AND b."timestamp" BETWEEN a."timestamp" - INTERVAL 10 MINUTE AND a."timestamp"
GROUP BY a.account_id, a.transaction_id, a."timestamp"
HAVING count(*) >= 3
"""

SHARED_DEVICE_ACCOUNTS_SQL = _C + """
SELECT device_id, count(DISTINCT account_id) AS accounts, count(DISTINCT customer_id) AS customers,
       count(*) AS rows, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM clean_transactions WHERE device_id IS NOT NULL AND device_id <> 'UNKNOWN'
GROUP BY device_id HAVING count(DISTINCT account_id) >= 2
"""

NEW_DEVICE_TRANSACTIONS_SQL = _C + """
, u AS (
  SELECT account_id, transaction_id, device_id, "timestamp", fraud_flag,
         row_number() OVER (PARTITION BY account_id, device_id ORDER BY "timestamp", _ingest_seq) AS dn,
         row_number() OVER (PARTITION BY account_id ORDER BY "timestamp", _ingest_seq) AS an
  FROM clean_transactions
  WHERE account_id IS NOT NULL AND device_id IS NOT NULL AND device_id <> 'UNKNOWN'
)
SELECT account_id, transaction_id, device_id, "timestamp", fraud_flag FROM u WHERE dn = 1 AND an > 1
"""
