"""The late feed: corrections and late postings delivered after the raw split.

A late record is cleaned by the rules of the clean table; it is valid when
its time parses and its amount is positive. Per transaction id the valid
record delivered last wins, and it replaces the current row unless that row
already carries a later delivery. All per-id choices are ``max_by``
aggregations, combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.time import epoch_micros
from ledgerflow.operators.cleaning import CLEAN_CTE as _C
from ledgerflow.operators.cleaning import KEY, finish, parse_rows, parsed_time, sql_derive
from ledgerflow.operators.cleaning import sql_normalise, sql_parse

LATE_SOURCE_COLUMNS = [
    "account_id", "customer_id", "timestamp", "amount_ngn", "balance_before_ngn",
    "balance_after_ngn", "transaction_type", "channel", "status", "merchant_name",
    "merchant_category_code", "location_lga", "location_state", "device_id", "fraud_flag",
]

UPSERT_COLUMNS = [
    KEY, "account_id", "customer_id", "timestamp", "amount_ngn", "balance_before_ngn",
    "balance_after_ngn", "transaction_type", "channel", "status", "merchant_name",
    "merchant_category_code", "location_lga", "location_state", "device_id", "fraud_flag",
    "transaction_date", "tx_year", "tx_quarter", "tx_month", "tx_hour", "day_of_week",
    "is_weekend", "balance_integrity_ok", "delivered_at",
]


def latest_versions(late: DataFrame) -> DataFrame:
    """The newest delivered record per transaction id, as delivered, with its version count."""
    others = [c for c in late.columns if c != KEY]
    g = late.groupBy(KEY).agg(
        F.max_by(F.struct(*others), "delivered_at").alias("_lf_row"),
        F.count_distinct("delivered_at").cast("bigint").alias("versions"))
    return g.select(KEY, *[F.col(f"_lf_row.{c}").alias(c) for c in others], "versions")


def clean_late(late: DataFrame) -> DataFrame:
    """Late records cleaned like the clean table; only valid ones (time parses, amount > 0)."""
    parsed = parse_rows(late)
    valid = parsed.filter(F.col("timestamp").isNotNull() & (F.col("amount_ngn") > 0))
    return finish(valid)


def winning_records(late: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per transaction id, the valid cleaned late record delivered last, with ``extra`` columns."""
    cleaned = clean_late(late)
    others = [c for c in (*UPSERT_COLUMNS, *extra) if c != KEY]
    g = cleaned.groupBy(KEY).agg(F.max_by(F.struct(*others), "delivered_at").alias("_lf_row"))
    return g.select(KEY, *[F.col(f"_lf_row.{c}").alias(c) for c in others])


def as_upsert_table(clean: DataFrame) -> DataFrame:
    """The clean table in upsert layout: no ``_ingest_seq``/``narration``, plus ``delivered_at``."""
    if "delivered_at" not in clean.columns:
        clean = clean.withColumn("delivered_at", F.lit(None).cast("timestamp_ntz"))
    return clean.select(*UPSERT_COLUMNS)


def upsert(current: DataFrame, winners: DataFrame) -> DataFrame:
    """Replace or add rows by transaction id; a delivery never replaces a later one."""
    others = [c for c in UPSERT_COLUMNS if c != KEY]
    old = as_upsert_table(current).select(KEY, F.struct(*others).alias("_lf_old"))
    new = winners.select(KEY, F.struct(*others).alias("_lf_new"))
    old_at, new_at = F.col("_lf_old.delivered_at"), F.col("_lf_new.delivered_at")
    newer = F.col("_lf_new").isNotNull() & (old_at.isNull() | (new_at > old_at))
    row = F.when(newer, F.col("_lf_new")).otherwise(F.col("_lf_old"))
    return old.join(new, KEY, "full_outer").select(KEY, row.alias("_lf_row")).select(KEY, "_lf_row.*")


def signed_changes(current: DataFrame, winners: DataFrame) -> DataFrame:
    """The rows that :func:`upsert` takes out of ``current`` (``sign`` -1) and puts in (1)."""
    columns = F.struct(*[c for c in UPSERT_COLUMNS if c != KEY])
    old = as_upsert_table(current).select(KEY, columns.alias("_lf_old"))
    both = winners.select(KEY, columns.alias("_lf_new")).join(old, KEY, "left")
    old_at, new_at = F.col("_lf_old.delivered_at"), F.col("_lf_new.delivered_at")
    sides = F.array(*[F.struct(F.lit(sign).alias("sign"), F.col(row).alias("row"))
                      for sign, row in ((-1, "_lf_old"), (1, "_lf_new"))])
    return both.filter(old_at.isNull() | (new_at > old_at)).select(KEY, F.explode(sides).alias("side")).filter(
        F.col("side.row").isNotNull()).select(KEY, "side.sign", "side.row.*")


def incremental_upsert(clean: DataFrame, late: DataFrame) -> DataFrame:
    return upsert(clean, winning_records(late))


def double_text(c: Column) -> Column:
    """A double as its shortest round-trip decimal text, without exponent notation."""
    plain = F.regexp_replace(F.regexp_replace(c.cast("decimal(38,18)").cast("string"), "0+$", ""),
                             "[.]$", ".0")
    text = c.cast("string")
    return F.when(c.isNull(), F.lit(None)).when(text.contains("E"), plain).otherwise(text)


AUDITED = ("amount_ngn", "balance_after_ngn", "transaction_type", "channel", "status", "fraud_flag")


def corrections_audit(clean: DataFrame, late: DataFrame) -> DataFrame:
    """Fields the winning late record changes for ids already in the clean table."""
    winners = winning_records(late, ("change_reason",))
    old = clean.select(KEY, *[F.col(c).alias(f"_lf_old_{c}") for c in AUDITED])
    both = old.join(winners.select(KEY, "delivered_at", "change_reason", *AUDITED), KEY)
    parts = []
    for c in AUDITED:
        old_c, new_c = F.col(f"_lf_old_{c}"), F.col(c)
        changed = ~old_c.eqNullSafe(new_c)
        parts.append(F.struct(
            F.lit(c).alias("column_name"), changed.alias("changed"),
            (double_text(old_c) if c in ("amount_ngn", "balance_after_ngn") else old_c.cast("string"))
            .alias("old_value"),
            (double_text(new_c) if c in ("amount_ngn", "balance_after_ngn") else new_c.cast("string"))
            .alias("new_value")))
    exploded = both.select(KEY, "change_reason", "delivered_at",
                           F.explode(F.array(*parts)).alias("d"))
    return exploded.filter("d.changed").select(
        KEY, F.col("d.column_name").alias("column_name"), F.col("d.old_value").alias("old_value"),
        F.col("d.new_value").alias("new_value"), "change_reason", "delivered_at")


def delivery_latency(late: DataFrame) -> DataFrame:
    """Daily volume of the late feed and the delay from event time to delivery, in hours."""
    ts = parsed_time(late)
    delay = (epoch_micros("delivered_at") - epoch_micros(ts)) / F.lit(3.6e9)
    g = late.withColumn("_lf_delay", delay).groupBy(F.to_date("delivered_at").alias("delivery_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_distinct(KEY).cast("bigint").alias("distinct_ids"),
        F.count("_lf_delay").cast("bigint").alias("parsed_records"),
        F.avg("_lf_delay").alias("mean_delay_hours"),
        F.max("_lf_delay").alias("max_delay_hours"))
    return g


# DuckDB SQL stating what the late-feed queries return, over raw_transactions
# and late_transactions.
_UPSERT_COLS = ", ".join(f'"{c}"' for c in UPSERT_COLUMNS)

LATEST_LATE_VERSIONS_SQL = f"""
WITH v AS (SELECT transaction_id, count(DISTINCT delivered_at) AS versions
           FROM late_transactions GROUP BY 1)
SELECT l.transaction_id, l.delivered_at, l.change_reason, {", ".join("l." + c for c in LATE_SOURCE_COLUMNS)},
       v.versions
FROM late_transactions l JOIN v USING (transaction_id)
QUALIFY row_number() OVER (PARTITION BY l.transaction_id ORDER BY l.delivered_at DESC) = 1
"""

LATE_WINNERS_CTE = _C + f"""
, _late_p AS ({sql_parse("late_transactions")}
), _late_v AS (SELECT * FROM _late_p WHERE "timestamp" IS NOT NULL AND amount_ngn > 0
), _late_n AS ({sql_normalise("_late_v")}
), _late_d AS ({sql_derive("_late_n")}
), late_winners AS (
  SELECT * FROM _late_d
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY delivered_at DESC) = 1
)
"""

INCREMENTAL_FACT_UPSERT_SQL = LATE_WINNERS_CTE + f"""
SELECT {_UPSERT_COLS.replace('"delivered_at"', 'CAST(NULL AS TIMESTAMP) AS delivered_at')}
FROM clean_transactions c
WHERE NOT EXISTS (SELECT 1 FROM late_winners w WHERE w.transaction_id = c.transaction_id)
UNION ALL
SELECT {_UPSERT_COLS} FROM late_winners
"""

LATE_FEED_DELIVERY_LATENCY_SQL = f"""
WITH p AS ({sql_parse("late_transactions")})
SELECT CAST(delivered_at AS DATE) AS delivery_date, count(*) AS records,
       count(DISTINCT transaction_id) AS distinct_ids, count("timestamp") AS parsed_records,
       avg((epoch_us(delivered_at) - epoch_us("timestamp")) / 3.6e9) AS mean_delay_hours,
       max((epoch_us(delivered_at) - epoch_us("timestamp")) / 3.6e9) AS max_delay_hours
FROM p GROUP BY 1
"""
