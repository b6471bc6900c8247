"""Late-feed jobs and approximate reports."""

from __future__ import annotations

import pytest

from ledgerflow.operators import late_feed as L
from ledgerflow.operators.cleaning import CLEAN_TRANSACTIONS_SQL
from ledgerflow.plans import approx as X
from ledgerflow.plans import late_feed as P
from ledgerflow.plans.common import clean_table
from ledgerflow.sources.tables import read_late
from tests.compare import assert_matches_sql, duck

CASES = [
    (P.latest_late_versions, L.LATEST_LATE_VERSIONS_SQL),
    (P.incremental_fact_upsert, L.INCREMENTAL_FACT_UPSERT_SQL),
    (P.late_feed_delivery_latency, L.LATE_FEED_DELIVERY_LATENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_late_job_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_matches_sql(job(spark, d), sql, d)


def test_upsert_is_idempotent(spark, odd_dir, out_dir):
    clean = clean_table(spark, odd_dir)
    late = read_late(spark, odd_dir)
    once = P.merge_late_feed(spark, clean, late, f"{out_dir}/a")
    twice = P.merge_late_feed(spark, once, late, f"{out_dir}/b")
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.select("transaction_id").distinct().count() == once.count()


def test_corrections_audit_against_brute_force(spark, small_dir):
    got = {(r["transaction_id"], r["column_name"]): (r["old_value"], r["new_value"])
           for r in P.corrections_audit(spark, small_dir).collect()}
    clean = duck(CLEAN_TRANSACTIONS_SQL, small_dir).set_index("transaction_id")
    winners = duck(L.LATE_WINNERS_CTE + "SELECT * FROM late_winners", small_dir)
    expected = {}

    def text(v):
        if hasattr(v, "item"):
            v = v.item()
        if v is None or (isinstance(v, float) and v != v):
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, float):
            return repr(v)
        return str(v)

    for rec in winners.to_dict("records"):
        tid = rec["transaction_id"]
        if tid not in clean.index:
            continue
        cur = clean.loc[tid]
        for c in L.AUDITED:
            a, b = text(cur[c]), text(rec[c])
            if a != b:
                expected[(tid, c)] = (a, b)
    assert got == expected


def test_approx_distinct_within_bound(spark, small_dir):
    from pyspark.sql import functions as F
    clean = clean_table(spark, small_dir)
    exact = {r[0]: r[1] for r in clean.groupBy("transaction_date").agg(
        F.count_distinct("account_id")).collect()}
    got = {r[0]: r[1] for r in X.approx_distinct_accounts_daily(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_bound(spark, small_dir):
    import numpy as np
    clean = duck(CLEAN_TRANSACTIONS_SQL, small_dir)
    for r in X.approx_amount_quantiles_by_channel(spark, small_dir).collect():
        amounts = np.sort(clean[clean.channel == r["channel"]].amount_ngn.dropna().to_numpy())
        assert r["amounts"] == len(amounts)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            rank = np.searchsorted(amounts, v, side="right")
            assert abs(rank - q * len(amounts)) <= 0.01 * len(amounts) + 1


def test_approx_top_merchants_bounds(spark, small_dir):
    clean = duck(CLEAN_TRANSACTIONS_SQL, small_dir)
    named = clean[clean.merchant_name.notna()]
    n = len(named)
    counts = named.merchant_name.value_counts()
    got = {r["merchant_name"]: r["approx_rows"] for r in X.approx_top_merchants(spark, small_dir).collect()}
    for name, c in counts.items():
        if c > 0.01 * n:
            assert name in got
        if c < 0.005 * n:
            assert name not in got
    for name, c in got.items():
        assert abs(c - counts[name]) <= 0.005 * n
