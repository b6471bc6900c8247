"""Account, customer and device jobs compared with DuckDB SQL, plus ring checks."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from ledgerflow.operators import accounts as A
from ledgerflow.plans import accounts as P
from tests.compare import assert_matches_sql, duck
from ledgerflow.operators.cleaning import CLEAN_TRANSACTIONS_SQL

CASES = [
    (P.account_activity_summary, A.ACCOUNT_ACTIVITY_SUMMARY_SQL),
    (P.customer_activity_summary, A.CUSTOMER_ACTIVITY_SUMMARY_SQL),
    (P.account_balance_chain_breaks, A.ACCOUNT_BALANCE_CHAIN_BREAKS_SQL),
    (P.daily_closing_balance, A.DAILY_CLOSING_BALANCE_SQL),
    (P.account_monthly_statement, A.ACCOUNT_MONTHLY_STATEMENT_SQL),
    (P.account_customer_conflicts, A.ACCOUNT_CUSTOMER_CONFLICTS_SQL),
    (P.account_customer_history, A.ACCOUNT_CUSTOMER_HISTORY_SQL),
    (P.dormant_accounts, A.DORMANT_ACCOUNTS_SQL),
    (P.unknown_accounts, A.UNKNOWN_ACCOUNTS_SQL),
    (P.velocity_bursts, A.VELOCITY_BURSTS_SQL),
    (P.shared_device_accounts, A.SHARED_DEVICE_ACCOUNTS_SQL),
    (P.new_device_transactions, A.NEW_DEVICE_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_account_job_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_matches_sql(job(spark, d), sql, d)


def brute_force_rings(data_dir: str) -> dict[str, tuple[str, int]]:
    clean = duck(CLEAN_TRANSACTIONS_SQL, data_dir)
    usable = clean[clean.device_id.notna() & (clean.device_id != "UNKNOWN") & clean.account_id.notna()]
    by_device = defaultdict(set)
    for acc, dev in zip(usable.account_id, usable.device_id):
        by_device[dev].add(acc)
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for accs in by_device.values():
        accs = sorted(accs)
        for a in accs[1:]:
            ra, rb = find(accs[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for acc in list(parent):
        members[find(acc)].append(acc)
    out = {}
    for accs in members.values():
        if len(accs) >= 2:
            for a in accs:
                out[a] = (min(accs), len(accs))
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_device_rings_match_union_find(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r["account_id"]: (r["ring_id"], r["ring_size"])
           for r in P.device_account_rings(spark, d).collect()}
    assert got == brute_force_rings(d)
    assert os.path.isdir(d)
