"""Checks and profiles of the raw split, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.text import clean_category, clean_code, is_blank
from ledgerflow.functions.time import epoch_micros, parse_timestamp
from ledgerflow.operators.cleaning import KEY, SEQ, parsed_time
from ledgerflow.operators.cleaning import TIMESTAMP_SQL_PATTERN as _RE
from ledgerflow.operators.cleaning import WHITESPACE_SQL as _W
from ledgerflow.operators.ordered import running_max_before
from ledgerflow.schema import REQUIRED_COLUMNS, type_is_usable


class SchemaError(ValueError):
    """The raw split lacks a required column or holds it in an unusable type."""


def required_column_check(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per required column: present, its type as read, and whether it is usable."""
    fields = {f.name: f.dataType for f in schema.fields}
    rows = []
    for name, family in REQUIRED_COLUMNS.items():
        dtype = fields.get(name)
        rows.append((name, dtype is not None, dtype.simpleString() if dtype is not None else None,
                     dtype is not None and type_is_usable(family, dtype)))
    out_schema = T.StructType([
        T.StructField("column_name", T.StringType(), False),
        T.StructField("present", T.BooleanType(), False),
        T.StructField("actual_type", T.StringType(), True),
        T.StructField("usable", T.BooleanType(), False),
    ])
    return spark.createDataFrame(rows, out_schema)


def assert_required_columns(schema: T.StructType) -> None:
    """Raise :class:`SchemaError` when a required column is missing or unusable."""
    fields = {f.name: f.dataType for f in schema.fields}
    bad = [name for name, family in REQUIRED_COLUMNS.items()
           if name not in fields or not type_is_usable(family, fields[name])]
    if bad:
        raise SchemaError(f"raw split is missing or mistypes required columns: {bad}")


def timestamp_parse_failures(raw: DataFrame) -> DataFrame:
    """Distinct non-null time texts that do not parse, with their row count and first sequence."""
    text = F.col("timestamp").cast("string")
    failing = raw.filter(text.isNotNull() & parse_timestamp(text).isNull())
    return failing.groupBy(text.alias("timestamp_text")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min(SEQ).cast("bigint").alias("first_seq"))


CATEGORY_RULES = {
    "transaction_type": clean_category,
    "channel": clean_category,
    "status": clean_category,
    "location_state": clean_category,
    "merchant_category_code": clean_code,
}


def category_value_map(raw: DataFrame) -> DataFrame:
    """Each raw value of the cleaned category columns, its clean value and its row count.

    The five columns are unpivoted into (column, value) pairs and counted; the
    clean value is computed once per distinct pair, after aggregation.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_value"))
        for c in CATEGORY_RULES]))
    counted = (raw.select(pairs.alias("p")).select("p.*")
               .groupBy("column_name", "raw_value")
               .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))
    clean_value = None
    for name, rule in CATEGORY_RULES.items():
        expr = rule(F.col("raw_value"))
        clean_value = (F.when(F.col("column_name") == name, expr) if clean_value is None
                       else clean_value.when(F.col("column_name") == name, expr))
    return counted.select("column_name", "raw_value", clean_value.alias("clean_value"), "rows")


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Nulls, blanks, NaNs and exact distinct counts for every column of ``raw``.

    Values are unpivoted into (column, value-as-text) pairs and grouped, so the
    exact distinct counts of all columns come from one shuffle of distinct
    pairs (partial aggregation removes repeats before it). Text keeps distinct
    values apart exactly; a double's text is its shortest round-trip form, and
    NaN is one value.
    """
    parts = []
    for field in raw.schema.fields:
        c = F.col(f"`{field.name}`")
        value = c.cast("string")
        blank = is_blank(c) if isinstance(field.dataType, T.StringType) else F.lit(False)
        nan = (F.isnan(c) if isinstance(field.dataType, (T.DoubleType, T.FloatType))
               else F.lit(False))
        parts.append(F.struct(F.lit(field.name).alias("column_name"), value.alias("value"),
                              F.coalesce(blank, F.lit(False)).alias("blank"),
                              F.coalesce(nan, F.lit(False)).alias("nan")))
    pairs = raw.select(F.explode(F.array(*parts)).alias("p")).select("p.*")
    per_value = pairs.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.max("blank").alias("blank"), F.max("nan").alias("nan"))
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("blank"), F.col("n"))), F.lit(0)).cast("bigint").alias("blanks"),
        F.coalesce(F.sum(F.when(F.col("nan"), F.col("n"))), F.lit(0)).cast("bigint").alias("nans"),
        F.count("value").cast("bigint").alias("distinct_values"))
    counted = [c for c in profile.columns if c != "column_name"]
    columns = raw.sparkSession.createDataFrame([(c,) for c in raw.columns], "column_name string")
    return columns.join(profile, "column_name", "left").fillna(0, counted)


def duplicate_transaction_ids(raw: DataFrame) -> DataFrame:
    """Ids delivered more than once; ``identical`` when all copies agree outside ``_ingest_seq``.

    Rows are grouped by id and every other column (grouping treats null as
    equal to null and NaN as equal to NaN), so each id's distinct versions
    are counted without comparing rows pairwise.
    """
    others = [c for c in raw.columns if c not in (SEQ, KEY)]
    versions = raw.filter(F.col(KEY).isNotNull()).groupBy(KEY, *[f"`{c}`" for c in others]).agg(
        F.count(F.lit(1)).alias("n"), F.min(SEQ).alias("lo"), F.max(SEQ).alias("hi"))
    per_id = versions.groupBy(KEY).agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.min("lo").cast("bigint").alias("first_seq"),
        F.max("hi").cast("bigint").alias("last_seq"),
        (F.count(F.lit(1)) == 1).alias("identical"))
    return per_id.filter(F.col("copies") >= 2)


def late_arrivals(raw: DataFrame, tolerance_seconds: int = 3600) -> DataFrame:
    """Rows whose event time is more than ``tolerance_seconds`` behind the latest earlier one."""
    timed = raw.select(SEQ, KEY, parsed_time(raw).alias("event_time"))
    with_max = running_max_before(timed.filter(F.col("event_time").isNotNull()), SEQ,
                                  "event_time", "max_seen_before")
    lateness = (epoch_micros("max_seen_before") - epoch_micros("event_time")) / F.lit(1e6)
    return (with_max.withColumn("lateness_seconds", lateness)
            .filter(F.col("lateness_seconds") > tolerance_seconds)
            .select(F.col(SEQ).cast("bigint"), KEY, "event_time", "max_seen_before",
                    "lateness_seconds"))


# DuckDB SQL stating what the profiling queries return, over raw_transactions.

_PARSE = (f"CASE WHEN regexp_matches(trim(CAST(\"timestamp\" AS VARCHAR), {_W}), {_RE}) "
          f"THEN TRY_CAST(trim(CAST(\"timestamp\" AS VARCHAR), {_W}) AS TIMESTAMP) END")

TIMESTAMP_PARSE_FAILURES_SQL = f"""
SELECT CAST("timestamp" AS VARCHAR) AS timestamp_text, count(*) AS rows, min(_ingest_seq) AS first_seq
FROM raw_transactions
WHERE "timestamp" IS NOT NULL AND ({_PARSE}) IS NULL
GROUP BY 1
"""

CATEGORY_VALUE_MAP_SQL = f"""
WITH v AS (
  SELECT 'transaction_type' AS column_name, transaction_type AS raw_value FROM raw_transactions
  UNION ALL SELECT 'channel', channel FROM raw_transactions
  UNION ALL SELECT 'status', status FROM raw_transactions
  UNION ALL SELECT 'location_state', location_state FROM raw_transactions
  UNION ALL SELECT 'merchant_category_code', merchant_category_code FROM raw_transactions
)
SELECT column_name, raw_value,
       CASE WHEN column_name = 'merchant_category_code'
            THEN coalesce(nullif(upper(trim(raw_value, {_W})), ''), 'UNKNOWN')
            ELSE upper(trim(coalesce(raw_value, 'UNKNOWN'), {_W})) END AS clean_value,
       count(*) AS rows
FROM v GROUP BY column_name, raw_value
"""

DUPLICATE_TRANSACTION_IDS_SQL = """
WITH v AS (
  SELECT transaction_id, count(*) AS n, min(_ingest_seq) AS lo, max(_ingest_seq) AS hi
  FROM raw_transactions WHERE transaction_id IS NOT NULL
  GROUP BY transaction_id, account_id, customer_id, "timestamp", amount_ngn, balance_before_ngn,
           balance_after_ngn, transaction_type, channel, status, merchant_name,
           merchant_category_code, location_lga, location_state, device_id, fraud_flag, narration
)
SELECT transaction_id, sum(n)::BIGINT AS copies, min(lo) AS first_seq, max(hi) AS last_seq,
       count(*) = 1 AS identical
FROM v GROUP BY transaction_id HAVING sum(n) >= 2
"""

LATE_ARRIVALS_SQL = f"""
WITH t AS (
  SELECT _ingest_seq, transaction_id, {_PARSE} AS event_time FROM raw_transactions
), m AS (
  SELECT *, max(event_time) OVER (ORDER BY _ingest_seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_before
  FROM t WHERE event_time IS NOT NULL
)
SELECT _ingest_seq, transaction_id, event_time, max_seen_before,
       (epoch_us(max_seen_before) - epoch_us(event_time)) / 1e6 AS lateness_seconds
FROM m WHERE (epoch_us(max_seen_before) - epoch_us(event_time)) / 1e6 > 3600
"""
