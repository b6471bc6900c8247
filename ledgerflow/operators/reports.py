"""Reports over the clean transaction table.

Each report is one aggregation: Spark runs a partial aggregate before the
shuffle, so a hot group (one state may hold a third of all rows) is reduced
map-side and never reaches one task whole. Rankings over groups keep only
their top rows: ``orderBy().limit(k)`` plans as a distributed top-k and a
``row_number() <= k`` filter as a partial ``WindowGroupLimit``. Ordering
every group of a report numbers the groups in one task; those reports have
one row per category value, not per transaction.

Failed transactions are included everywhere unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import expected_balance, round_even
from ledgerflow.functions.time import epoch_micros, hours_from_epoch
from ledgerflow.operators.cleaning import CLEAN_CTE as _C

AMOUNT = "amount_ngn"


def amount_total() -> Column:
    """Sum of non-null amounts, 0 when there are none."""
    return F.coalesce(F.sum(AMOUNT), F.lit(0.0))


def fraud_share() -> Column:
    """Share of true among non-null fraud flags; null when all are null."""
    return F.avg(F.col("fraud_flag").cast("int"))


def fraud_count() -> Column:
    return F.count_if(F.col("fraud_flag"))


def _position(*order: Column) -> Column:
    return F.row_number().over(Window.orderBy(*order)).cast("int")


def transaction_summary(clean: DataFrame) -> DataFrame:
    """Row count and the first and last transaction time."""
    return clean.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def mix_by_type(clean: DataFrame) -> DataFrame:
    """Count, total and mean amount per transaction type, rounded to 2 places."""
    g = clean.groupBy("transaction_type").agg(
        F.count(AMOUNT).alias("tx_count"), amount_total().alias("_sum"))
    return g.select(
        "transaction_type",
        F.col("tx_count").cast("bigint").alias("tx_count"),
        round_even("_sum", 2).alias("amount_sum"),
        round_even(F.try_divide(F.col("_sum"), F.col("tx_count")), 2).alias("amount_mean"),
    )


def count_by(clean: DataFrame, column: str) -> DataFrame:
    return clean.groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def mix_by_status(clean: DataFrame) -> DataFrame:
    return count_by(clean, "status")


def mix_by_channel(clean: DataFrame) -> DataFrame:
    return count_by(clean, "channel")


def balance_integrity_counts(clean: DataFrame) -> DataFrame:
    return count_by(clean, "balance_integrity_ok")


def fraud_rate_by_channel(clean: DataFrame) -> DataFrame:
    """Fraud rate per channel; ordered on the unrounded rate, then rounded to 4 places."""
    g = clean.groupBy("channel").agg(fraud_share().alias("_rate"))
    return g.select(
        _position(F.col("_rate").desc_nulls_last(), F.col("channel").asc()).alias("position"),
        "channel",
        round_even("_rate", 4).alias("fraud_rate"),
    )


def top_states_by_fraud(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k states with the highest fraud rate, rounded to 4 places before ranking."""
    g = clean.groupBy("location_state").agg(round_even(fraud_share(), 4).alias("fraud_rate"))
    order = (F.col("fraud_rate").desc_nulls_last(), F.col("location_state").asc())
    top = g.orderBy(*order).limit(k)
    return top.select(_position(*order).alias("position"), "location_state", "fraud_rate")


def top_merchants_by_volume(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k merchant names with the most rows; null names are left out."""
    g = count_by(clean.filter(F.col("merchant_name").isNotNull()), "merchant_name")
    order = (F.col("rows").desc(), F.col("merchant_name").asc())
    top = g.orderBy(*order).limit(k)
    return top.select(_position(*order).alias("position"), "merchant_name", "rows")


def reports_by_name(clean: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    """The eight reports as separate DataFrames, keyed by report name."""
    return {
        "transaction_summary": transaction_summary(clean),
        "mix_by_type": mix_by_type(clean),
        "mix_by_status": mix_by_status(clean),
        "mix_by_channel": mix_by_channel(clean),
        "fraud_rate_by_channel": fraud_rate_by_channel(clean),
        "top_states_by_fraud": top_states_by_fraud(clean, k),
        "top_merchants_by_volume": top_merchants_by_volume(clean, k),
        "balance_integrity_counts": balance_integrity_counts(clean),
    }


REPORT_NAMES = (
    "transaction_summary", "mix_by_type", "mix_by_status", "mix_by_channel",
    "fraud_rate_by_channel", "top_states_by_fraud", "top_merchants_by_volume",
    "balance_integrity_counts",
)


REPORT_FIELDS = ("transaction_type", "status", "channel", "location_state", "merchant_name",
                 "balance_integrity_ok")


def _report_value(name: str) -> Column:
    return F.col(name).cast("string") if name == "balance_integrity_ok" else F.col(name)


def transaction_reports(clean: DataFrame, k: int = 10, checkpoint: bool = True) -> DataFrame:
    """The eight reports as one tagged table, from a single pass over ``clean``.

    One grouping-sets aggregation computes every group of every report in one
    scan and one shuffle. Its result (one row per category value) is
    checkpointed, so the eight per-report branches that rank and round it
    read it instead of each recomputing the aggregation; this needs the
    session's checkpoint folder and runs the aggregation when called.
    """
    staged = clean.select(*[_report_value(name).alias(name) for name in REPORT_FIELDS],
                          AMOUNT, "fraud_flag", "timestamp")
    names = list(REPORT_FIELDS)
    agg = staged.groupingSets([[n] for n in names] + [[]], *names).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.count(AMOUNT).alias("n_amount"),
        F.sum(AMOUNT).alias("amount"),
        fraud_share().alias("rate"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return _ranked_reports(agg.checkpoint() if checkpoint else agg, k)


def _grouping(name: str | None) -> int:
    """The grouping id of the groups by one report field, or of the grand total."""
    every = (1 << len(REPORT_FIELDS)) - 1
    return every if name is None else every ^ (1 << (len(REPORT_FIELDS) - 1 - REPORT_FIELDS.index(name)))


def _ranked_reports(agg: DataFrame, k: int) -> DataFrame:
    """The eight reports from the groups of all report fields."""
    def level(name: str) -> Column:
        return F.col("gid") == _grouping(name)

    total = agg.filter(F.col("gid") == _grouping(None))
    out_cols = ["report", "position", "label", "rows", "amount_sum", "amount_mean",
                "fraud_rate", "first_ts", "last_ts"]

    def shape(df: DataFrame, report: str, **cols: Column) -> DataFrame:
        base = {
            "report": F.lit(report), "position": F.lit(None).cast("int"),
            "label": F.lit(None).cast("string"), "rows": F.lit(None).cast("bigint"),
            "amount_sum": F.lit(None).cast("double"), "amount_mean": F.lit(None).cast("double"),
            "fraud_rate": F.lit(None).cast("double"),
            "first_ts": F.lit(None).cast("timestamp_ntz"),
            "last_ts": F.lit(None).cast("timestamp_ntz"),
        }
        base.update(cols)
        return df.select(*[base[c].alias(c) for c in out_cols])

    def by_rows(name: str, report: str) -> DataFrame:
        g = agg.filter(level(name))
        order = (F.col("n").desc(), F.col(name).asc())
        return shape(g, report, position=_position(*order), label=F.col(name),
                     rows=F.col("n").cast("bigint"))

    summary = shape(total, "transaction_summary", position=F.lit(1),
                    rows=F.col("n").cast("bigint"), first_ts=F.col("first_ts"),
                    last_ts=F.col("last_ts"))
    types = agg.filter(level("transaction_type"))
    mix_type = shape(
        types, "mix_by_type", position=_position(F.col("transaction_type").asc()),
        label=F.col("transaction_type"), rows=F.col("n_amount").cast("bigint"),
        amount_sum=round_even(F.coalesce(F.col("amount"), F.lit(0.0)), 2),
        amount_mean=round_even(
            F.try_divide(F.coalesce(F.col("amount"), F.lit(0.0)), F.col("n_amount")), 2))
    channels = agg.filter(level("channel"))
    fraud_channel = shape(
        channels, "fraud_rate_by_channel",
        position=_position(F.col("rate").desc_nulls_last(), F.col("channel").asc()),
        label=F.col("channel"), fraud_rate=round_even("rate", 4))
    states = agg.filter(level("location_state")).withColumn("_r", round_even("rate", 4))
    state_order = (F.col("_r").desc_nulls_last(), F.col("location_state").asc())
    top_states = shape(states.orderBy(*state_order).limit(k), "top_states_by_fraud",
                       position=_position(*state_order), label=F.col("location_state"),
                       fraud_rate=F.col("_r"))
    merchants = agg.filter(level("merchant_name") & F.col("merchant_name").isNotNull())
    merchant_order = (F.col("n").desc(), F.col("merchant_name").asc())
    top_merchants = shape(merchants.orderBy(*merchant_order).limit(k), "top_merchants_by_volume",
                          position=_position(*merchant_order), label=F.col("merchant_name"),
                          rows=F.col("n").cast("bigint"))
    parts = [summary, mix_type, by_rows("status", "mix_by_status"),
             by_rows("channel", "mix_by_channel"), fraud_channel, top_states, top_merchants,
             by_rows("balance_integrity_ok", "balance_integrity_counts")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DATE = "transaction_date"
_TOTALS = ("n", "n_amount", "amount", "labelled", "fraud")


def report_totals(rows: DataFrame) -> DataFrame:
    """What the eight reports need to know of ``rows``, in a form that can be added up.

    One row per report field and value, and per date. A column ``sign`` of 1 and -1 marks rows
    that come and rows that go; without it all come. Amounts are added as decimals,
    so that what goes takes away exactly what came.
    """
    sign = F.col("sign") if "sign" in rows.columns else F.lit(1)
    fields = F.array(*[F.struct(F.lit(name).alias("field"), _report_value(name).cast("string").alias("value"))
                       for name in (*REPORT_FIELDS, DATE)])
    counted = rows.select(F.explode(fields).alias("f"), sign.cast("long").alias("sign"), "fraud_flag",
                          F.col(AMOUNT).cast("decimal(24,4)").alias("amount"))
    return counted.groupBy("f.field", "f.value").agg(
        F.sum("sign").alias("n"),
        F.coalesce(F.sum(F.when(F.col("amount").isNotNull(), F.col("sign"))), F.lit(0)).alias("n_amount"),
        F.coalesce(F.sum(F.when(F.col("sign") > 0, F.col("amount")).otherwise(-F.col("amount"))),
                   F.lit(0)).cast("decimal(38,4)").alias("amount"),
        F.coalesce(F.sum(F.when(F.col("fraud_flag").isNotNull(), F.col("sign"))), F.lit(0)).alias("labelled"),
        F.coalesce(F.sum(F.when(F.col("fraud_flag"), F.col("sign"))), F.lit(0)).alias("fraud"))


def add_totals(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Totals after changes; values that no row has any more are gone."""
    return totals.unionByName(changes).groupBy("field", "value").agg(
        *[F.sum(c).alias(c) for c in _TOTALS]).withColumn(
        "amount", F.col("amount").cast("decimal(38,4)")).filter(F.col("n") > 0)


def reports_from_totals(totals: DataFrame, current: DataFrame, k: int = 10) -> DataFrame:
    """The eight reports from stored totals, as :func:`transaction_reports` gives them for ``current``.

    Of ``current`` only the rows of the first and the last date are read, for the times of the
    first and last transaction.
    """
    dates = totals.filter(F.col("field") == DATE)
    span = dates.agg(F.min("value"), F.max("value")).first()
    edges = current.filter(F.col(DATE).isin([F.lit(d).cast("date") for d in span if d is not None])).agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    whole = dates.agg(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("value"),
                      *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _TOTALS])
    groups = totals.filter(F.col("field") != DATE).unionByName(whole).crossJoin(F.broadcast(edges))
    gid = F.lit(_grouping(None))
    for name in REPORT_FIELDS:
        gid = F.when(F.col("field") == name, _grouping(name)).otherwise(gid)
    return _ranked_reports(groups.select(
        *[F.when(F.col("field") == name, F.col("value")).alias(name) for name in REPORT_FIELDS],
        gid.alias("gid"), "n", "n_amount", F.col("amount").cast("double").alias("amount"),
        F.try_divide(F.col("fraud").cast("double"), F.col("labelled")).alias("rate"), "first_ts", "last_ts"), k)


def failure_rate_by_channel_month(clean: DataFrame) -> DataFrame:
    g = clean.groupBy("tx_year", "tx_month", "channel").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("status") == "FAILED").alias("failed_rows"))
    return g.select(
        "tx_year", "tx_month", "channel",
        F.col("rows").cast("bigint"), F.col("failed_rows").cast("bigint"),
        (F.col("failed_rows") / F.col("rows")).alias("failure_rate"))


def _fraud_counts(keys: list[str], clean: DataFrame) -> DataFrame:
    g = clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("fraud_flag").alias("labelled_rows"),
        fraud_count().alias("fraud_rows"))
    return g.select(
        *keys, F.col("rows").cast("bigint"), F.col("labelled_rows").cast("bigint"),
        F.col("fraud_rows").cast("bigint"),
        F.try_divide(F.col("fraud_rows").cast("double"), F.col("labelled_rows")).alias("fraud_rate"))


def fraud_rate_by_hour_weekend(clean: DataFrame) -> DataFrame:
    return _fraud_counts(["tx_hour", "is_weekend"], clean)


def fraud_trend_monthly(clean: DataFrame) -> DataFrame:
    g = clean.groupBy("tx_year", "tx_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("fraud_flag").alias("labelled_rows"),
        fraud_count().alias("fraud_rows"),
        F.coalesce(F.sum(F.when(F.col("fraud_flag"), F.col(AMOUNT))), F.lit(0.0)).alias("fraud_amount"))
    return g.select(
        "tx_year", "tx_month", F.col("rows").cast("bigint"),
        F.col("labelled_rows").cast("bigint"), F.col("fraud_rows").cast("bigint"),
        F.try_divide(F.col("fraud_rows").cast("double"), F.col("labelled_rows")).alias("fraud_rate"),
        "fraud_amount")


def merchant_category_mix(clean: DataFrame) -> DataFrame:
    g = clean.groupBy("merchant_category_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        amount_total().alias("amount_sum"),
        F.count_distinct("merchant_name").cast("bigint").alias("merchants"),
        fraud_share().alias("fraud_rate"))
    return g


def volume_rollup_by_location(clean: DataFrame) -> DataFrame:
    """Count and value per (state, LGA), per state and in total."""
    g = clean.rollup("location_state", "location_lga").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        amount_total().alias("amount_sum"))
    level = (F.when(F.col("gid") == 0, "lga").when(F.col("gid") == 1, "state")
             .otherwise("total"))
    return g.select(level.alias("level"), "location_state", "location_lga", "rows", "amount_sum")


MAIN_STATUSES = ("SUCCESS", "FAILED", "PENDING", "REVERSED")


def channel_status_pivot(clean: DataFrame) -> DataFrame:
    """Channel by status counts, one column per main status plus the rest."""
    status = F.col("status")
    cells = [F.count_if(status == s).cast("bigint").alias(f"{s.lower()}_rows") for s in MAIN_STATUSES]
    other = F.count_if(~status.isin(*MAIN_STATUSES) | status.isNull()).cast("bigint")
    return clean.groupBy("channel").agg(
        *cells, other.alias("other_rows"), F.count(F.lit(1)).cast("bigint").alias("total_rows"))


def top_customers_by_debit_per_month(clean: DataFrame, k: int = 5) -> DataFrame:
    """The k customers with the largest successful outgoing amounts in each month."""
    rows = clean.filter((F.col("status") == "SUCCESS") & (F.col("transaction_type") != "CREDIT")
                        & F.col("customer_id").isNotNull())
    g = rows.groupBy("tx_year", "tx_month", "customer_id").agg(
        amount_total().alias("debit_amount")).filter(F.col("debit_amount") > 0)
    w = Window.partitionBy("tx_year", "tx_month").orderBy(
        F.col("debit_amount").desc(), F.col("customer_id").asc())
    ranked = g.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("tx_year", "tx_month", "rank", "customer_id", "debit_amount")


def weekday_weekend_mix(clean: DataFrame) -> DataFrame:
    g = clean.groupBy("is_weekend", "transaction_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        amount_total().alias("amount_sum"),
        F.count(AMOUNT).alias("_n"))
    return g.select("is_weekend", "transaction_type", "rows", "amount_sum",
                    F.try_divide(F.col("amount_sum"), F.col("_n")).alias("amount_mean"))


def volume_cube_state_channel_type(clean: DataFrame) -> DataFrame:
    """Counts and amounts for all 8 subsets of (state, channel, type)."""
    g = clean.cube("location_state", "channel", "transaction_type").agg(
        F.grouping("location_state").alias("_gs"), F.grouping("channel").alias("_gc"),
        F.grouping("transaction_type").alias("_gt"),
        F.count(F.lit(1)).cast("bigint").alias("rows"), amount_total().alias("amount_sum"))
    return g.select(
        (F.col("_gs") == 0).alias("by_state"), (F.col("_gc") == 0).alias("by_channel"),
        (F.col("_gt") == 0).alias("by_type"), "location_state", "channel", "transaction_type",
        "rows", "amount_sum")


def amount_band(c: Column | str) -> Column:
    """The integer b with 10^b <= amount < 10^(b+1); null for null or non-positive amounts."""
    x = F.col(c) if isinstance(c, str) else c
    b = F.floor(F.log10(x))
    b = (F.when(F.pow(F.lit(10.0), b) > x, b - 1)
         .when(F.pow(F.lit(10.0), b + 1) <= x, b + 1).otherwise(b))
    return F.when(x > 0, b).cast("int")


def amount_band_distribution(clean: DataFrame) -> DataFrame:
    banded = clean.withColumn("band", amount_band(AMOUNT))
    return banded.groupBy("transaction_type", "band").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), amount_total().alias("amount_sum"))


def daily_channel_volume(clean: DataFrame) -> DataFrame:
    return clean.groupBy("transaction_date", "channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        amount_total().alias("amount_sum"),
        fraud_count().cast("bigint").alias("fraud_rows"),
        F.count_if(F.col("status") == "FAILED").cast("bigint").alias("failed_rows"))


def monthly_state_volume(clean: DataFrame) -> DataFrame:
    return clean.groupBy("tx_year", "tx_month", "location_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        amount_total().alias("amount_sum"),
        F.count_distinct("account_id").cast("bigint").alias("accounts"))


def top_merchants_by_fraud_count(clean: DataFrame, k: int = 10) -> DataFrame:
    named = clean.filter(F.col("merchant_name").isNotNull())
    g = named.groupBy("merchant_name", "merchant_category_code").agg(
        fraud_count().cast("bigint").alias("fraud_rows"),
        F.count(F.lit(1)).cast("bigint").alias("rows")).filter(F.col("fraud_rows") > 0)
    order = (F.col("fraud_rows").desc(), F.col("rows").desc(), F.col("merchant_name").asc(),
             F.col("merchant_category_code").asc())
    top = g.orderBy(*order).limit(k)
    return top.select(_position(*order).alias("position"), "merchant_name",
                      "merchant_category_code", "fraud_rows", "rows")


def balance_mismatch_rows(clean: DataFrame) -> DataFrame:
    """Clean rows failing the balance check, with the expected balance and the gap."""
    expected = expected_balance("transaction_type", "balance_before_ngn", AMOUNT)
    return clean.filter(F.col("balance_integrity_ok") == 0).select(
        "transaction_id", "account_id", "transaction_type", "status", "balance_before_ngn",
        AMOUNT, "balance_after_ngn", expected.alias("expected_balance"),
        (F.col("balance_after_ngn") - expected).alias("difference"))


def merchant_risk_summary(clean: DataFrame) -> DataFrame:
    """Per merchant (name, code): volume, value, fraud, and how many accounts and devices use it."""
    night = (F.col("tx_hour") < 6) | (F.col("tx_hour") >= 22)
    usable = F.col("device_id").isNotNull() & (F.col("device_id") != "UNKNOWN")
    return clean.filter(F.col("merchant_name").isNotNull()).groupBy(
        "merchant_name", "merchant_category_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        amount_total().alias("amount_sum"),
        F.count("fraud_flag").cast("bigint").alias("labelled_rows"),
        fraud_count().cast("bigint").alias("fraud_rows"),
        fraud_share().alias("fraud_rate"),
        F.count_distinct("account_id").cast("bigint").alias("accounts"),
        F.count_distinct(F.when(usable, F.col("device_id"))).cast("bigint").alias("devices"),
        F.avg(night.cast("double")).alias("night_share"))


def location_fraud_hotspots(clean: DataFrame, per_state: int = 3, min_labelled: int = 20) -> DataFrame:
    """The LGAs with the highest fraud rate in each state, among LGAs with enough labelled rows.

    Rows are first reduced to one per (state, LGA); the ranking window then
    holds one row per LGA of a state, however busy the state is.
    """
    g = clean.groupBy("location_state", "location_lga").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count("fraud_flag").cast("bigint").alias("labelled_rows"),
        fraud_count().cast("bigint").alias("fraud_rows"),
        fraud_share().alias("fraud_rate")).filter(F.col("labelled_rows") >= min_labelled)
    w = Window.partitionBy("location_state").orderBy(
        F.col("fraud_rate").desc(), F.col("labelled_rows").desc(), F.col("location_lga").asc_nulls_last())
    ranked = g.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= per_state)
    return ranked.select("location_state", "rank", "location_lga", "rows", "labelled_rows",
                         "fraud_rows", "fraud_rate")


def merchant_fraud_velocity(clean: DataFrame, hours: int = 24) -> DataFrame:
    """Fraud per merchant and clock hour, with the rate over the last ``hours`` hours.

    Rows are first reduced to one per merchant and hour, so the running sums
    handle at most one row per hour however busy the merchant is.
    """
    merchant = ["merchant_name", "merchant_category_code"]
    hour = F.floor(epoch_micros("timestamp") / F.lit(3_600_000_000)).cast("int")
    hourly = clean.filter(F.col("merchant_name").isNotNull()).groupBy(
        *merchant, hour.alias("_hour")).agg(
        F.count(F.lit(1)).alias("rows"), fraud_count().cast("bigint").alias("fraud_rows"),
        F.count("fraud_flag").alias("_labelled"))
    recent = Window.partitionBy(*merchant).orderBy("_hour").rangeBetween(1 - hours, 0)
    summed = hourly.withColumns({
        "labelled_rows_24h": F.sum("_labelled").over(recent),
        "fraud_rows_24h": F.sum("fraud_rows").over(recent)})
    rate = F.when(F.col("labelled_rows_24h") > 0, F.col("fraud_rows_24h") / F.col("labelled_rows_24h"))
    return summed.select(*merchant, hours_from_epoch("_hour").alias("hour_start"), "rows", "fraud_rows",
                         "labelled_rows_24h", "fraud_rows_24h", rate.alias("fraud_rate_24h"))


def restated_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """The eight transaction reports over two versions of the clean table, side by side.

    One row per report and label on either side; what a side lacks is null.
    """
    sides = []
    for rows, suffix in ((before, "before"), (after, "after")):
        report = transaction_reports(rows)
        sides.append(report.withColumnsRenamed({c: f"{c}_{suffix}" for c in report.columns}))
    old, new = sides
    same = ((F.col("report_before") == F.col("report_after"))
            & F.col("label_before").eqNullSafe(F.col("label_after")))
    values = ["position", "rows", "amount_sum", "amount_mean", "fraud_rate", "first_ts", "last_ts"]
    return old.join(new, same, "full").select(
        F.coalesce("report_before", "report_after").alias("report"),
        F.coalesce("label_before", "label_after").alias("label"),
        *[f"{v}_{side}" for v in values for side in ("before", "after")])


# DuckDB SQL stating what each report returns, over a view named raw_transactions.
# Rounding half to even at k places is round_even(x * 10^k, 0) / 10^k.

TRANSACTION_SUMMARY_SQL = _C + """
SELECT count(*) AS rows, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM clean_transactions
"""

MIX_BY_TYPE_SQL = _C + """
SELECT transaction_type, count(amount_ngn) AS tx_count,
       round_even(coalesce(sum(amount_ngn), 0) * 100, 0) / 100 AS amount_sum,
       round_even(sum(amount_ngn) / nullif(count(amount_ngn), 0) * 100, 0) / 100 AS amount_mean
FROM clean_transactions GROUP BY transaction_type
"""

MIX_BY_STATUS_SQL = _C + "SELECT status, count(*) AS rows FROM clean_transactions GROUP BY status"

MIX_BY_CHANNEL_SQL = _C + "SELECT channel, count(*) AS rows FROM clean_transactions GROUP BY channel"

BALANCE_INTEGRITY_COUNTS_SQL = _C + """
SELECT balance_integrity_ok, count(*) AS rows FROM clean_transactions GROUP BY balance_integrity_ok
"""

FRAUD_RATE_BY_CHANNEL_SQL = _C + """
SELECT CAST(row_number() OVER (ORDER BY rate DESC NULLS LAST, channel) AS INTEGER) AS position,
       channel, round_even(rate * 10000, 0) / 10000 AS fraud_rate
FROM (SELECT channel, avg(CAST(fraud_flag AS INTEGER)) AS rate
      FROM clean_transactions GROUP BY channel)
"""

TOP_STATES_BY_FRAUD_SQL = _C + """
SELECT CAST(row_number() OVER (ORDER BY fraud_rate DESC NULLS LAST, location_state) AS INTEGER)
         AS position, location_state, fraud_rate
FROM (SELECT location_state,
             round_even(avg(CAST(fraud_flag AS INTEGER)) * 10000, 0) / 10000 AS fraud_rate
      FROM clean_transactions GROUP BY location_state)
ORDER BY fraud_rate DESC NULLS LAST, location_state LIMIT 10
"""

TOP_MERCHANTS_BY_VOLUME_SQL = _C + """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, merchant_name) AS INTEGER) AS position,
       merchant_name, rows
FROM (SELECT merchant_name, count(*) AS rows FROM clean_transactions
      WHERE merchant_name IS NOT NULL GROUP BY merchant_name)
ORDER BY rows DESC, merchant_name LIMIT 10
"""

FAILURE_RATE_BY_CHANNEL_MONTH_SQL = _C + """
SELECT tx_year, tx_month, channel, count(*) AS rows,
       count(*) FILTER (WHERE status = 'FAILED') AS failed_rows,
       count(*) FILTER (WHERE status = 'FAILED') / count(*) AS failure_rate
FROM clean_transactions GROUP BY tx_year, tx_month, channel
"""

FRAUD_RATE_BY_HOUR_WEEKEND_SQL = _C + """
SELECT tx_hour, is_weekend, count(*) AS rows, count(fraud_flag) AS labelled_rows,
       count(*) FILTER (WHERE fraud_flag) AS fraud_rows,
       count(*) FILTER (WHERE fraud_flag) / nullif(count(fraud_flag), 0) AS fraud_rate
FROM clean_transactions GROUP BY tx_hour, is_weekend
"""

FRAUD_TREND_MONTHLY_SQL = _C + """
SELECT tx_year, tx_month, count(*) AS rows, count(fraud_flag) AS labelled_rows,
       count(*) FILTER (WHERE fraud_flag) AS fraud_rows,
       count(*) FILTER (WHERE fraud_flag) / nullif(count(fraud_flag), 0) AS fraud_rate,
       coalesce(sum(amount_ngn) FILTER (WHERE fraud_flag), 0) AS fraud_amount
FROM clean_transactions GROUP BY tx_year, tx_month
"""

MERCHANT_CATEGORY_MIX_SQL = _C + """
SELECT merchant_category_code, count(*) AS rows, coalesce(sum(amount_ngn), 0) AS amount_sum,
       count(DISTINCT merchant_name) AS merchants, avg(CAST(fraud_flag AS INTEGER)) AS fraud_rate
FROM clean_transactions GROUP BY merchant_category_code
"""

VOLUME_ROLLUP_BY_LOCATION_SQL = _C + """
SELECT CASE grouping(location_state, location_lga) WHEN 0 THEN 'lga' WHEN 1 THEN 'state'
            ELSE 'total' END AS level,
       location_state, location_lga, count(*) AS rows, coalesce(sum(amount_ngn), 0) AS amount_sum
FROM clean_transactions GROUP BY ROLLUP (location_state, location_lga)
"""

CHANNEL_STATUS_PIVOT_SQL = _C + """
SELECT channel,
       count(*) FILTER (WHERE status = 'SUCCESS') AS success_rows,
       count(*) FILTER (WHERE status = 'FAILED') AS failed_rows,
       count(*) FILTER (WHERE status = 'PENDING') AS pending_rows,
       count(*) FILTER (WHERE status = 'REVERSED') AS reversed_rows,
       count(*) FILTER (WHERE status NOT IN ('SUCCESS', 'FAILED', 'PENDING', 'REVERSED')
                        OR status IS NULL) AS other_rows,
       count(*) AS total_rows
FROM clean_transactions GROUP BY channel
"""

TOP_CUSTOMERS_BY_DEBIT_PER_MONTH_SQL = _C + """
SELECT tx_year, tx_month, CAST(rank AS INTEGER) AS rank, customer_id, debit_amount FROM (
  SELECT tx_year, tx_month, customer_id, debit_amount,
         row_number() OVER (PARTITION BY tx_year, tx_month
                            ORDER BY debit_amount DESC, customer_id) AS rank
  FROM (SELECT tx_year, tx_month, customer_id, coalesce(sum(amount_ngn), 0) AS debit_amount
        FROM clean_transactions
        WHERE status = 'SUCCESS' AND transaction_type <> 'CREDIT' AND customer_id IS NOT NULL
        GROUP BY tx_year, tx_month, customer_id)
  WHERE debit_amount > 0)
WHERE rank <= 5
"""

WEEKDAY_WEEKEND_MIX_SQL = _C + """
SELECT is_weekend, transaction_type, count(*) AS rows, coalesce(sum(amount_ngn), 0) AS amount_sum,
       coalesce(sum(amount_ngn), 0) / nullif(count(amount_ngn), 0) AS amount_mean
FROM clean_transactions GROUP BY is_weekend, transaction_type
"""

VOLUME_CUBE_STATE_CHANNEL_TYPE_SQL = _C + """
SELECT grouping(location_state) = 0 AS by_state, grouping(channel) = 0 AS by_channel,
       grouping(transaction_type) = 0 AS by_type, location_state, channel, transaction_type,
       count(*) AS rows, coalesce(sum(amount_ngn), 0) AS amount_sum
FROM clean_transactions GROUP BY CUBE (location_state, channel, transaction_type)
"""

AMOUNT_BAND_DISTRIBUTION_SQL = _C + """
SELECT transaction_type,
       CAST(CASE WHEN amount_ngn > 0 THEN
         CASE WHEN pow(10.0, floor(log10(amount_ngn))) > amount_ngn THEN floor(log10(amount_ngn)) - 1
              WHEN pow(10.0, floor(log10(amount_ngn)) + 1) <= amount_ngn
                THEN floor(log10(amount_ngn)) + 1
              ELSE floor(log10(amount_ngn)) END END AS INTEGER) AS band,
       count(*) AS rows, coalesce(sum(amount_ngn), 0) AS amount_sum
FROM clean_transactions GROUP BY ALL
"""

DAILY_CHANNEL_VOLUME_SQL = _C + """
SELECT transaction_date, channel, count(*) AS rows, coalesce(sum(amount_ngn), 0) AS amount_sum,
       count(*) FILTER (WHERE fraud_flag) AS fraud_rows,
       count(*) FILTER (WHERE status = 'FAILED') AS failed_rows
FROM clean_transactions GROUP BY transaction_date, channel
"""

MONTHLY_STATE_VOLUME_SQL = _C + """
SELECT tx_year, tx_month, location_state, count(*) AS rows,
       coalesce(sum(amount_ngn), 0) AS amount_sum, count(DISTINCT account_id) AS accounts
FROM clean_transactions GROUP BY tx_year, tx_month, location_state
"""

TOP_MERCHANTS_BY_FRAUD_COUNT_SQL = _C + """
SELECT CAST(row_number() OVER (ORDER BY fraud_rows DESC, rows DESC, merchant_name,
                                        merchant_category_code) AS INTEGER) AS position,
       merchant_name, merchant_category_code, fraud_rows, rows
FROM (SELECT merchant_name, merchant_category_code,
             count(*) FILTER (WHERE fraud_flag) AS fraud_rows, count(*) AS rows
      FROM clean_transactions WHERE merchant_name IS NOT NULL
      GROUP BY merchant_name, merchant_category_code)
WHERE fraud_rows > 0
ORDER BY fraud_rows DESC, rows DESC, merchant_name, merchant_category_code LIMIT 10
"""

TRANSACTION_REPORTS_SQL = _C + """
, _counts AS (
  SELECT 'mix_by_status' AS report, status AS label, count(*) AS rows FROM clean_transactions GROUP BY 2
  UNION ALL
  SELECT 'mix_by_channel', channel, count(*) FROM clean_transactions GROUP BY 2
  UNION ALL
  SELECT 'balance_integrity_counts', CAST(balance_integrity_ok AS VARCHAR), count(*)
  FROM clean_transactions GROUP BY 2
), _states AS (
  SELECT location_state,
         round_even(avg(CAST(fraud_flag AS INTEGER)) * 10000, 0) / 10000 AS fraud_rate
  FROM clean_transactions GROUP BY location_state
), _merchants AS (
  SELECT merchant_name, count(*) AS rows FROM clean_transactions
  WHERE merchant_name IS NOT NULL GROUP BY merchant_name
), _channels AS (
  SELECT channel, avg(CAST(fraud_flag AS INTEGER)) AS rate FROM clean_transactions GROUP BY channel
)
SELECT 'transaction_summary' AS report, 1 AS position, CAST(NULL AS VARCHAR) AS label,
       count(*) AS rows, CAST(NULL AS DOUBLE) AS amount_sum, CAST(NULL AS DOUBLE) AS amount_mean,
       CAST(NULL AS DOUBLE) AS fraud_rate, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM clean_transactions
UNION ALL
SELECT 'mix_by_type', CAST(row_number() OVER (ORDER BY transaction_type) AS INTEGER),
       transaction_type, count(amount_ngn),
       round_even(coalesce(sum(amount_ngn), 0) * 100, 0) / 100,
       round_even(sum(amount_ngn) / nullif(count(amount_ngn), 0) * 100, 0) / 100, NULL, NULL, NULL
FROM clean_transactions GROUP BY transaction_type
UNION ALL
SELECT report, CAST(row_number() OVER (PARTITION BY report ORDER BY rows DESC, label) AS INTEGER),
       label, rows, NULL, NULL, NULL, NULL, NULL
FROM _counts
UNION ALL
SELECT 'fraud_rate_by_channel',
       CAST(row_number() OVER (ORDER BY rate DESC NULLS LAST, channel) AS INTEGER), channel, NULL,
       NULL, NULL, round_even(rate * 10000, 0) / 10000, NULL, NULL
FROM _channels
UNION ALL
SELECT * FROM (
  SELECT 'top_states_by_fraud',
         CAST(row_number() OVER (ORDER BY fraud_rate DESC NULLS LAST, location_state) AS INTEGER),
         location_state, NULL, NULL, NULL, fraud_rate, NULL, NULL
  FROM _states ORDER BY fraud_rate DESC NULLS LAST, location_state LIMIT 10)
UNION ALL
SELECT * FROM (
  SELECT 'top_merchants_by_volume',
         CAST(row_number() OVER (ORDER BY rows DESC, merchant_name) AS INTEGER), merchant_name, rows,
         NULL, NULL, NULL, NULL, NULL
  FROM _merchants ORDER BY rows DESC, merchant_name LIMIT 10)
"""

BALANCE_MISMATCH_ROWS_SQL = _C + """
SELECT transaction_id, account_id, transaction_type, status, balance_before_ngn, amount_ngn,
       balance_after_ngn,
       balance_before_ngn + (CASE WHEN transaction_type = 'CREDIT' THEN 1 ELSE -1 END) * amount_ngn
         AS expected_balance,
       balance_after_ngn - (balance_before_ngn
         + (CASE WHEN transaction_type = 'CREDIT' THEN 1 ELSE -1 END) * amount_ngn) AS difference
FROM clean_transactions WHERE balance_integrity_ok = 0
"""

MERCHANT_RISK_SUMMARY_SQL = _C + """
SELECT merchant_name, merchant_category_code, count(*) AS rows,
       coalesce(sum(amount_ngn), 0) AS amount_sum, count(fraud_flag) AS labelled_rows,
       count(*) FILTER (WHERE fraud_flag) AS fraud_rows, avg(CAST(fraud_flag AS INTEGER)) AS fraud_rate,
       count(DISTINCT account_id) AS accounts,
       count(DISTINCT device_id) FILTER (WHERE device_id <> 'UNKNOWN') AS devices,
       avg(CASE WHEN tx_hour < 6 OR tx_hour >= 22 THEN 1.0 ELSE 0.0 END) AS night_share
FROM clean_transactions WHERE merchant_name IS NOT NULL
GROUP BY merchant_name, merchant_category_code
"""

LOCATION_FRAUD_HOTSPOTS_SQL = _C + """
SELECT location_state, CAST(rank AS INTEGER) AS rank, location_lga, rows, labelled_rows, fraud_rows,
       fraud_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY location_state
                               ORDER BY fraud_rate DESC, labelled_rows DESC, location_lga NULLS LAST)
              AS rank
  FROM (SELECT location_state, location_lga, count(*) AS rows, count(fraud_flag) AS labelled_rows,
               count(*) FILTER (WHERE fraud_flag) AS fraud_rows,
               avg(CAST(fraud_flag AS INTEGER)) AS fraud_rate
        FROM clean_transactions GROUP BY location_state, location_lga)
  WHERE labelled_rows >= 20)
WHERE rank <= 3
"""

MERCHANT_FRAUD_VELOCITY_SQL = _C + """
, h AS (
  SELECT merchant_name, merchant_category_code, CAST(date_trunc('hour', "timestamp") AS TIMESTAMP) AS hour_start,
         count(*) AS rows, count(*) FILTER (WHERE fraud_flag) AS fraud_rows, count(fraud_flag) AS labelled
  FROM clean_transactions WHERE merchant_name IS NOT NULL GROUP BY ALL
)
SELECT a.merchant_name, a.merchant_category_code, a.hour_start, a.rows, a.fraud_rows,
       CAST(sum(b.labelled) AS BIGINT) AS labelled_rows_24h,
       CAST(sum(b.fraud_rows) AS BIGINT) AS fraud_rows_24h,
       sum(b.fraud_rows) / nullif(sum(b.labelled), 0) AS fraud_rate_24h
FROM h a JOIN h b ON a.merchant_name = b.merchant_name
 AND a.merchant_category_code IS NOT DISTINCT FROM b.merchant_category_code
 AND b.hour_start BETWEEN a.hour_start - INTERVAL 23 HOUR AND a.hour_start
GROUP BY ALL
"""
