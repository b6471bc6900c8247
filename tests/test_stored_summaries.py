"""Summaries that are stored per day or delivery and merged later."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import approx as X
from ledgerflow.operators import reports as R
from ledgerflow.operators.late_feed import incremental_upsert, signed_changes, winning_records
from ledgerflow.operators.sampling import merged_sample, sample_exact, sample_part
from ledgerflow.plans import approx as P
from ledgerflow.plans.common import clean_table
from ledgerflow.plans.late_feed import corrected_reports
from ledgerflow.sources.tables import read_late
from tests.compare import assert_same_rows


def test_sketches_stay_within_their_error(spark):
    draw = random.Random(8)
    names = [f"m{k}" for k in range(2000)]
    rows = [(f"2024-0{1 + k % 4}-0{1 + k % 7}", n)
            for k, n in enumerate(draw.choices(names, [1 / (k + 1) for k in range(len(names))], k=40_000))]
    clean = spark.createDataFrame(rows + [("2024-01-01", None)] * 9, "d string, merchant_name string").withColumn(
        "transaction_date", F.col("d").cast("date"))
    sketches = X.merchant_sketches(clean, tracked=256)
    for period, key in ((F.trunc("transaction_date", "month"), lambda d: d[:7] + "-01"), (F.lit("all"), lambda d: "all")):
        exact: dict[str, Counter] = {}
        for d, n in rows:
            exact.setdefault(key(d), Counter())[n] += 1
        found = X.top_merchants_by_period(sketches, period, k=5, tracked=256).collect()
        assert len(found) == 5 * len(exact)
        for r in found:
            counts = exact[str(r["period"])]
            assert r["max_error"] == int(counts.total() * 3.5 / 256)
            assert abs(r["approx_rows"] - counts[r["merchant_name"]]) <= r["max_error"]
        listed = {(str(r["period"]), r["merchant_name"]) for r in found}
        for name, counts in exact.items():
            last = min(r["approx_rows"] for r in found if str(r["period"]) == name)
            assert all((name, m) in listed for m, n in counts.items() if n > last + 2 * int(counts.total() * 3.5 / 256))


def test_quarters_with_few_merchants_are_exact(spark, small_dir):
    found = P.quarterly_top_merchants(spark, small_dir)
    exact = clean_table(spark, small_dir).where("merchant_name is not null").groupBy(
        F.trunc("transaction_date", "quarter").alias("quarter"), "merchant_name").agg(F.count("*").alias("approx_rows"))
    assert found.select(*exact.columns).exceptAll(exact).isEmpty()
    assert found.groupBy("quarter").count().where("count <> 10").isEmpty()


@pytest.mark.parametrize("sizes", [(1, 0, 30), (4000, 10, 900), (5000, 5000)])
def test_sample_grows_with_each_delivery(spark, sizes):
    parts, start, everything = [], 0, None
    for n in sizes:
        delivery = spark.range(start, start + n).select((F.col("id") * 3).alias("_ingest_seq"), F.lit("x").alias("v"))
        start += n
        everything = delivery if everything is None else everything.union(delivery)
        parts.append(sample_part(delivery))
        wanted = sample_exact(everything)
        found = merged_sample(parts)
        assert found.exceptAll(wanted).isEmpty() and found.count() == wanted.count()
    if max(sizes) > 1000:
        assert sum(p.kept.count() for p in parts) < 0.2 * sum(sizes)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_corrected_reports_equal_a_full_run(spark, request, which):
    d = request.getfixturevalue(which)
    merged = incremental_upsert(clean_table(spark, d), read_late(spark, d))
    assert_same_rows(corrected_reports(spark, d).toPandas(), R.transaction_reports(merged).toPandas())


def test_totals_forget_rows_that_go(spark, tiny_dir):
    clean, late = clean_table(spark, tiny_dir), read_late(spark, tiny_dir)
    changes = R.report_totals(signed_changes(clean, winning_records(late)))
    after = R.add_totals(R.report_totals(clean), changes)
    back = changes.select("field", "value", *[(-F.col(c)).alias(c) for c in ("n", "n_amount", "amount", "labelled", "fraud")])
    again, first = R.add_totals(after, back), R.report_totals(clean)
    assert again.exceptAll(first).isEmpty() and again.count() == first.count()
    assert not after.exceptAll(first).isEmpty()
    replayed = signed_changes(incremental_upsert(clean, late), winning_records(late))
    assert replayed.isEmpty()
