"""Approximate reports: distinct counts, quantiles and heavy hitters.

Sketches merge map-side, so each group costs a fixed-size state whatever its
row count: HyperLogLog for distinct accounts and Greenwald-Khanna summaries
for quantiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct_accounts_daily(clean: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct non-null accounts per date, from one sketch of 2**precision cells each."""
    sketch = F.hll_sketch_agg("account_id", precision)
    return clean.groupBy("transaction_date").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("approx_accounts"))


def approx_amount_quantiles_by_channel(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of amounts per channel.

    The rank error is at most ``1 / accuracy`` of the channel's amount count.
    """
    q = F.percentile_approx("amount_ngn", [0.5, 0.9, 0.99], accuracy)
    g = clean.groupBy("channel").agg(
        F.count("amount_ngn").cast("bigint").alias("amounts"), q.alias("_lf_q"))
    return g.select("channel", "amounts",
                    F.col("_lf_q")[0].alias("p50"), F.col("_lf_q")[1].alias("p90"),
                    F.col("_lf_q")[2].alias("p99"))


def approx_top_merchants(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchant names holding more than ``share`` of named transactions, with their counts.

    Counts come from a two-phase hash aggregation (partial counts per task,
    then one row per distinct name), so they are exact and no name is
    missed; the threshold compares them with ``share`` of the named total.
    """
    named = clean.filter(F.col("merchant_name").isNotNull())
    counts = named.groupBy("merchant_name").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = named.count()
    return counts.filter(F.col("approx_rows") > F.lit(total * share)).select(
        "merchant_name", F.col("approx_rows").cast("bigint"))


TRACKED = 4096


def merchant_sketches(clean: DataFrame, tracked: int = TRACKED) -> DataFrame:
    """One heavy-hitter sketch of merchant names per date, with the number of named ``rows``.

    Sketches have a bounded size whatever the day's volume. Stored once, they answer for any
    range of dates, and sketches of several deliveries can be put together.
    """
    return clean.filter(F.col("merchant_name").isNotNull()).groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.expr(f"approx_top_k_accumulate(merchant_name, {int(tracked)})").alias("sketch"))


def top_merchants_by_period(sketches: DataFrame, period: Column, k: int = 10,
                            tracked: int = TRACKED) -> DataFrame:
    """The ``k`` most frequent merchant names of each ``period``, from daily sketches alone.

    ``tracked`` is that of the sketches. ``approx_rows`` is off by at most ``max_error``, which is
    3.5 times the period's named rows divided by ``tracked``, so no merchant with more rows than
    the last one listed plus twice that error is missed. Equal counts are ordered by name.
    """
    merged = sketches.groupBy(period.alias("period")).agg(
        F.sum("rows").alias("named_rows"), F.expr(f"approx_top_k_combine(sketch, {int(tracked)})").alias("sketch"))
    found = merged.select("period", "named_rows", F.explode(
        F.expr(f"approx_top_k_estimate(sketch, {int(tracked)})")).alias("top"))
    order = Window.partitionBy("period").orderBy(F.desc("top.count"), "top.item")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "period", "rank", F.col("top.item").alias("merchant_name"), F.col("top.count").alias("approx_rows"),
        F.floor(F.col("named_rows") * 3.5 / tracked).alias("max_error"))
