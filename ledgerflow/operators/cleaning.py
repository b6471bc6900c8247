"""Cleaning: parse, filter, deduplicate, normalise and enrich raw transactions.

The steps run in a fixed order, each on the survivors of the one before:

1. parse the event time (text that does not parse becomes null) and treat NaN
   money as null;
2. drop rows whose ``transaction_id`` or parsed time is null;
3. the amount rule: if any remaining row has ``amount_ngn <= 0``, keep only rows
   with ``amount_ngn > 0`` (null amounts go too); otherwise keep every row.
   ``amount_rule="row"`` applies ``amount_ngn > 0`` unconditionally, which needs
   no global look at the data and suits streams;
4. keep the row with the lowest ``_ingest_seq`` per ``transaction_id``;
5. normalise category text and add calendar parts and the balance check.

Step 4 is a ``row_number`` window that Spark plans with a partial
``WindowGroupLimit`` before the shuffle, so a transaction id repeated many
times sends one row per input partition, not all of its copies, to one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.money import balance_integrity_ok, nan_to_null
from ledgerflow.functions.text import (
    UNICODE_WHITESPACE,
    blank_to_unknown,
    clean_category,
    clean_code,
)
from ledgerflow.functions.time import TIMESTAMP_PATTERN, day_of_week, is_weekend, parse_timestamp
from ledgerflow.schema import CATEGORY_COLUMNS, DERIVED_COLUMNS, MONEY_COLUMNS

SEQ = "_ingest_seq"
KEY = "transaction_id"


def parsed_time(df: DataFrame, column: str = "timestamp", fmt: str | None = None) -> Column:
    """The event time as ``timestamp_ntz``, whatever type the column holds."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return F.col(column)
    if isinstance(dtype, T.TimestampType):
        return F.col(column).cast("timestamp_ntz")
    return parse_timestamp(F.col(column), fmt)


def parse_rows(df: DataFrame, fmt: str | None = None) -> DataFrame:
    """Step 1: parse ``timestamp`` in place and turn NaN money into null."""
    return df.withColumns({
        "timestamp": parsed_time(df, "timestamp", fmt),
        **{c: nan_to_null(c) for c in MONEY_COLUMNS if c in df.columns},
    })


def key_present() -> Column:
    return F.col(KEY).isNotNull() & F.col("timestamp").isNotNull()


def drop_null_keys(df: DataFrame, cols: tuple[str, ...] = (KEY, "timestamp")) -> DataFrame:
    """Step 2: drop rows with a null id or a null parsed time.

    Plain ``IS NOT NULL`` predicates, so the id check reaches the Parquet scan.
    """
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def has_non_positive_amount(df: DataFrame, column: str = "amount_ngn") -> bool:
    """Whether any row has a non-positive amount (NaN and null do not count).

    The predicate reaches the Parquet scan, so row groups whose statistics
    exclude non-positive amounts are skipped, and the scan stops at the
    first match.
    """
    return not df.filter(F.col(column) <= 0).isEmpty()


def keep_positive(df: DataFrame, column: str = "amount_ngn", amount_rule: str = "reference",
                  applies: bool | None = None) -> DataFrame:
    """Step 3, the amount rule.

    ``"reference"``: filter ``amount > 0`` only when some row is non-positive
    (``applies`` may pass that fact in when it is already known). ``"row"``:
    always filter, so null amounts always go.
    """
    if amount_rule == "row":
        return df.filter(F.col(column) > 0)
    if amount_rule != "reference":
        raise ValueError(f"unknown amount_rule {amount_rule!r}")
    if applies is None:
        applies = has_non_positive_amount(df, column)
    return df.filter(F.col(column) > 0) if applies else df


def dedup_first(df: DataFrame, keys: tuple[str, ...] = (KEY,), order: str = SEQ) -> DataFrame:
    """Step 4: keep the first row per key in ``order``."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn("_lf_rn", F.row_number().over(w)).filter("_lf_rn = 1").drop("_lf_rn")


def normalise(df: DataFrame) -> DataFrame:
    """Category text rules (see ``ledgerflow.functions.text``)."""
    cols = {c: clean_category(c) for c in CATEGORY_COLUMNS}
    cols["merchant_category_code"] = clean_code("merchant_category_code")
    cols["merchant_name"] = blank_to_unknown("merchant_name")
    cols["device_id"] = blank_to_unknown("device_id")
    return df.withColumns(cols)


def enrich(df: DataFrame) -> DataFrame:
    """Calendar parts of the event time and the balance check flag."""
    ts = F.col("timestamp")
    return df.withColumns({
        "transaction_date": F.to_date(ts),
        "tx_year": F.year(ts),
        "tx_quarter": F.quarter(ts),
        "tx_month": F.month(ts),
        "tx_hour": F.hour(ts),
        "day_of_week": day_of_week(ts),
        "is_weekend": is_weekend(ts),
        "balance_integrity_ok": balance_integrity_ok(
            "transaction_type", "balance_before_ngn", "amount_ngn", "balance_after_ngn"),
    })


def finish(df: DataFrame) -> DataFrame:
    """Step 5 on deduplicated rows: normalise, enrich, order the columns."""
    out = enrich(normalise(df))
    base = [c for c in out.columns if c not in DERIVED_COLUMNS]
    return out.select(*base, *DERIVED_COLUMNS)


def amount_rule_applies(raw: DataFrame, fmt: str | None = None) -> bool:
    """Whether a row with a key, a parsed time and ``amount_ngn <= 0`` exists in ``raw``.

    Tested on the raw amount column, where ``<= 0`` is false for NaN and null
    just as after cleaning, so the predicate reaches the Parquet scan and row
    groups holding only positive amounts are skipped.
    """
    candidates = raw.filter((F.col("amount_ngn") <= 0) & F.col(KEY).isNotNull())
    return not candidates.filter(parsed_time(candidates, "timestamp", fmt).isNotNull()).isEmpty()


def clean(raw: DataFrame, amount_rule: str = "reference", fmt: str | None = None) -> DataFrame:
    """Raw transactions to the clean table (all five steps).

    Cleaning is idempotent: clean rows cleaned again come back unchanged.
    """
    survivors = drop_null_keys(parse_rows(raw, fmt))
    applies = amount_rule_applies(raw, fmt) if amount_rule == "reference" else None
    survivors = keep_positive(survivors, amount_rule=amount_rule, applies=applies)
    return finish(dedup_first(survivors))


DROP_COUNT_SCHEMA = (
    "raw_rows bigint, raw_columns int, null_key_values bigint, after_null_filter bigint, "
    "non_positive_amounts bigint, after_amount_filter bigint, duplicates bigint, clean_rows bigint"
)


def drop_counts(raw: DataFrame, amount_rule: str = "reference", fmt: str | None = None) -> DataFrame:
    """Row accounting of :func:`clean` in one row.

    One aggregation per transaction id (partial aggregation runs before the
    shuffle), then one global aggregation of those per-id counts.
    """
    parsed = parse_rows(raw, fmt)
    keyed = key_present()
    positive = keyed & (F.col("amount_ngn") > 0)
    non_positive = keyed & (F.col("amount_ngn") <= 0)
    per_id = parsed.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("timestamp").isNull()).alias("null_ts"),
        F.count_if(keyed).alias("keyed"),
        F.count_if(positive).alias("pos"),
        F.count_if(non_positive).alias("nonpos"),
    )
    totals = per_id.agg(
        F.sum("n").alias("raw_rows"),
        (F.coalesce(F.sum(F.when(F.col(KEY).isNull(), F.col("n"))), F.lit(0))
         + F.coalesce(F.sum("null_ts"), F.lit(0))).alias("null_key_values"),
        F.coalesce(F.sum("keyed"), F.lit(0)).alias("after_null_filter"),
        F.coalesce(F.sum("nonpos"), F.lit(0)).alias("non_positive_amounts"),
        F.coalesce(F.sum("pos"), F.lit(0)).alias("_pos"),
        F.count_if(F.col("keyed") > 0).alias("_ids_keyed"),
        F.count_if(F.col("pos") > 0).alias("_ids_pos"),
    )
    if amount_rule == "row":
        applies = F.lit(True)
    else:
        applies = F.col("non_positive_amounts") > 0
    after_amount = F.when(applies, F.col("_pos")).otherwise(F.col("after_null_filter"))
    ids = F.when(applies, F.col("_ids_pos")).otherwise(F.col("_ids_keyed"))
    return totals.select(
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.lit(len(raw.columns)).cast("int").alias("raw_columns"),
        F.col("null_key_values").cast("bigint").alias("null_key_values"),
        F.col("after_null_filter").cast("bigint").alias("after_null_filter"),
        F.col("non_positive_amounts").cast("bigint").alias("non_positive_amounts"),
        after_amount.cast("bigint").alias("after_amount_filter"),
        (after_amount - ids).cast("bigint").alias("duplicates"),
        ids.cast("bigint").alias("clean_rows"),
    )


KEPT = "kept"


def labelled(raw: DataFrame, amount_rule: str = "reference", fmt: str | None = None,
             store: Callable[[DataFrame], DataFrame] = lambda ids: ids) -> DataFrame:
    """Every raw row after parsing, with what cleaning does with it.

    Adds ``timestamp_text`` (the time as delivered), ``kept_seq`` (the surviving row of a
    transaction id that several rows have) and ``outcome``: ``kept``, ``null_key``, ``amount``
    or ``duplicate``. Only the repeated ids, with their surviving sequence from a partially
    aggregated ``min``, are joined back. ``store`` may keep them in a table of their own: Spark
    then knows how few they are, and the rows themselves need not be shuffled.
    """
    parsed = parse_rows(raw.withColumn("timestamp_text", F.col("timestamp").cast("string")), fmt)
    applies = amount_rule == "row" or amount_rule_applies(raw, fmt)
    passes = F.coalesce(F.col("amount_ngn") > 0, F.lit(False)) if applies else F.lit(True)
    repeated = store(parsed.filter(key_present() & passes).groupBy(KEY).agg(
        F.min(SEQ).alias("kept_seq"), F.count(F.lit(1)).alias("_lf_rows")).filter("_lf_rows > 1").drop("_lf_rows"))
    outcome = (F.when(~key_present(), "null_key").when(~passes, "amount")
               .when(F.col(SEQ) != F.col("kept_seq"), "duplicate").otherwise(KEPT))
    return parsed.join(repeated, KEY, "left").select(*parsed.columns, "kept_seq", outcome.alias("outcome"))


def kept_rows(rows: DataFrame) -> DataFrame:
    """The clean table from the rows of :func:`labelled`."""
    return finish(rows.filter(F.col("outcome") == KEPT).drop("timestamp_text", "kept_seq", "outcome"))


def rejected_rows(rows: DataFrame) -> DataFrame:
    """The quarantine table from the rows of :func:`labelled`."""
    return rows.filter(F.col("outcome") != KEPT).select(
        F.col(SEQ).cast("bigint").alias(SEQ), KEY, "timestamp_text", F.col("outcome").alias("reason"),
        F.when(F.col("outcome") == "duplicate", F.col("kept_seq")).cast("bigint").alias("kept_seq"))


def outcome_counts(rows: DataFrame, raw_columns: int) -> DataFrame:
    """The row accounting of :func:`drop_counts` from the rows of :func:`labelled`."""
    outcome = F.col("outcome")
    return rows.agg(
        F.count(F.lit(1)).alias("raw_rows"), F.lit(raw_columns).alias("raw_columns"),
        (F.count_if(F.col(KEY).isNull()) + F.count_if(F.col("timestamp").isNull())).alias("null_key_values"),
        F.count_if(outcome != "null_key").alias("after_null_filter"),
        F.count_if((outcome == "amount") & (F.col("amount_ngn") <= 0)).alias("non_positive_amounts"),
        F.count_if(outcome.isin(KEPT, "duplicate")).alias("after_amount_filter"),
        F.count_if(outcome == "duplicate").alias("duplicates"),
        F.count_if(outcome == KEPT).alias("clean_rows"))


def quarantine(raw: DataFrame, amount_rule: str = "reference", fmt: str | None = None) -> DataFrame:
    """Every raw row that :func:`clean` drops, with the step that dropped it.

    ``reason`` is ``null_key``, ``amount`` or ``duplicate``; ``kept_seq`` is the
    surviving row of a duplicate.
    """
    return rejected_rows(labelled(raw, amount_rule, fmt))


# DuckDB SQL stating what clean() returns, over a view named raw_transactions.
# CLEAN_CTE defines clean_transactions (and the intermediate steps) for reuse
# by the SQL of other queries; whitespace is the same 29-character set.
def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


WHITESPACE_SQL = _sql_text(UNICODE_WHITESPACE)
TIMESTAMP_SQL_PATTERN = _sql_text(TIMESTAMP_PATTERN)
_WS = WHITESPACE_SQL
_TS_RE = TIMESTAMP_SQL_PATTERN

def sql_parse(source: str) -> str:
    """DuckDB SELECT parsing the time and nulling NaN money of ``source``."""
    return f"""
  SELECT * REPLACE (
    CASE WHEN regexp_matches(trim(CAST("timestamp" AS VARCHAR), {_WS}), {_TS_RE})
         THEN TRY_CAST(trim(CAST("timestamp" AS VARCHAR), {_WS}) AS TIMESTAMP) END AS "timestamp",
    CASE WHEN isnan(amount_ngn) THEN NULL ELSE amount_ngn END AS amount_ngn,
    CASE WHEN isnan(balance_before_ngn) THEN NULL ELSE balance_before_ngn END AS balance_before_ngn,
    CASE WHEN isnan(balance_after_ngn) THEN NULL ELSE balance_after_ngn END AS balance_after_ngn)
  FROM {source}"""


def sql_normalise(source: str) -> str:
    """DuckDB SELECT applying the category text rules to ``source``."""
    return f"""
  SELECT * REPLACE (
    upper(trim(coalesce(CAST(transaction_type AS VARCHAR), 'UNKNOWN'), {_WS})) AS transaction_type,
    upper(trim(coalesce(CAST(channel AS VARCHAR), 'UNKNOWN'), {_WS})) AS channel,
    upper(trim(coalesce(CAST(status AS VARCHAR), 'UNKNOWN'), {_WS})) AS status,
    upper(trim(coalesce(CAST(location_state AS VARCHAR), 'UNKNOWN'), {_WS})) AS location_state,
    coalesce(nullif(upper(trim(CAST(merchant_category_code AS VARCHAR), {_WS})), ''), 'UNKNOWN')
      AS merchant_category_code,
    CASE WHEN trim(merchant_name, {_WS}) = '' THEN 'UNKNOWN' ELSE merchant_name END AS merchant_name,
    CASE WHEN trim(device_id, {_WS}) = '' THEN 'UNKNOWN' ELSE device_id END AS device_id)
  FROM {source}"""


def sql_derive(source: str) -> str:
    """DuckDB SELECT adding calendar parts and the balance check to ``source``."""
    expected = ("balance_before_ngn + (CASE WHEN transaction_type = 'CREDIT' THEN 1 ELSE -1 END)"
                " * amount_ngn")
    return f"""
  SELECT *,
    CAST("timestamp" AS DATE) AS transaction_date,
    CAST(year("timestamp") AS INTEGER) AS tx_year,
    CAST(quarter("timestamp") AS INTEGER) AS tx_quarter,
    CAST(month("timestamp") AS INTEGER) AS tx_month,
    CAST(hour("timestamp") AS INTEGER) AS tx_hour,
    CAST(isodow("timestamp") - 1 AS INTEGER) AS day_of_week,
    CASE WHEN isodow("timestamp") IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN coalesce(balance_after_ngn = {expected}
                       OR abs(balance_after_ngn - ({expected})) <= 1.0 + 1e-9 * abs({expected}),
                       false) THEN 1 ELSE 0 END AS balance_integrity_ok
  FROM {source}"""


def clean_cte(amount_rule: str = "reference", source: str = "raw_transactions") -> str:
    """DuckDB WITH clause defining ``clean_transactions`` from ``source``."""
    amount = ("amount_ngn > 0 OR NOT EXISTS (SELECT 1 FROM _lf_keyed WHERE amount_ngn <= 0)"
              if amount_rule == "reference" else "amount_ngn > 0")
    return f"""
WITH _lf_parsed AS ({sql_parse(source)}
), _lf_keyed AS (
  SELECT * FROM _lf_parsed WHERE transaction_id IS NOT NULL AND "timestamp" IS NOT NULL
), _lf_amount AS (
  SELECT * FROM _lf_keyed WHERE {amount}
), _lf_first AS (
  SELECT * FROM _lf_amount
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_seq) = 1
), _lf_norm AS ({sql_normalise("_lf_first")}
), clean_transactions AS ({sql_derive("_lf_norm")}
)
"""


CLEAN_CTE = clean_cte()

CLEAN_TRANSACTIONS_SQL = CLEAN_CTE + "SELECT * FROM clean_transactions"

CLEANING_DROP_COUNTS_SQL = CLEAN_CTE + """
SELECT
  (SELECT count(*) FROM raw_transactions) AS raw_rows,
  (SELECT count(*) FROM (DESCRIBE raw_transactions))::INTEGER AS raw_columns,
  (SELECT count(*) FILTER (WHERE transaction_id IS NULL)
        + count(*) FILTER (WHERE "timestamp" IS NULL) FROM _lf_parsed) AS null_key_values,
  (SELECT count(*) FROM _lf_keyed) AS after_null_filter,
  (SELECT count(*) FILTER (WHERE amount_ngn <= 0) FROM _lf_keyed) AS non_positive_amounts,
  (SELECT count(*) FROM _lf_amount) AS after_amount_filter,
  (SELECT count(*) - count(DISTINCT transaction_id) FROM _lf_amount) AS duplicates,
  (SELECT count(*) FROM clean_transactions) AS clean_rows
"""

QUARANTINE_REJECTED_ROWS_SQL = CLEAN_CTE + """
, _lf_kept AS (SELECT transaction_id, min(_ingest_seq) AS kept FROM _lf_amount GROUP BY 1)
SELECT p._ingest_seq, p.transaction_id, CAST(r."timestamp" AS VARCHAR) AS timestamp_text,
       CASE WHEN p.transaction_id IS NULL OR p."timestamp" IS NULL THEN 'null_key'
            WHEN a._ingest_seq IS NULL THEN 'amount'
            ELSE 'duplicate' END AS reason,
       CASE WHEN a._ingest_seq IS NOT NULL THEN k.kept END AS kept_seq
FROM _lf_parsed p
JOIN raw_transactions r ON r._ingest_seq = p._ingest_seq
LEFT JOIN _lf_amount a ON a._ingest_seq = p._ingest_seq
LEFT JOIN _lf_kept k ON k.transaction_id = p.transaction_id
WHERE NOT EXISTS (SELECT 1 FROM clean_transactions c WHERE c._ingest_seq = p._ingest_seq)
"""
