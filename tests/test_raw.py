"""Raw-side jobs: profiling, sampling, quarantine and ingest."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import cleaning as C
from ledgerflow.operators import profiling as PR
from ledgerflow.operators.sampling import sample_exact, sample_size
from ledgerflow.plans import raw as P
from ledgerflow.sources.tables import read_raw
from tests.compare import duck


def test_quarantine_and_clean_partition_raw(spark, odd_dir):
    raw = read_raw(spark, odd_dir)
    q = C.quarantine(raw)
    c = C.clean(raw)
    assert q.count() + c.count() == raw.count()
    assert q.join(c, "_ingest_seq").count() == 0


def test_required_column_check(spark, small_dir):
    rows = {r["column_name"]: r for r in P.required_column_check(spark, small_dir).collect()}
    assert len(rows) == 17 and all(r["usable"] for r in rows.values())
    raw = read_raw(spark, small_dir).drop("channel").withColumn("amount_ngn", F.lit("x"))
    rows = {r["column_name"]: r for r in PR.required_column_check(spark, raw.schema).collect()}
    assert not rows["channel"]["present"] and rows["channel"]["actual_type"] is None
    assert rows["amount_ngn"]["present"] and not rows["amount_ngn"]["usable"]
    with pytest.raises(PR.SchemaError):
        PR.assert_required_columns(raw.schema)


def test_raw_column_profile_matches_pandas(spark, odd_dir):
    import os

    import pandas as pd
    pdf = pd.read_parquet(os.path.join(odd_dir, "raw_transactions.parquet"))
    got = {r["column_name"]: r for r in P.raw_column_profile(spark, odd_dir).collect()}
    assert set(got) == set(pdf.columns)
    for name in pdf.columns:
        s = pdf[name]
        if s.dtype == object and s.dropna().map(lambda v: isinstance(v, str)).all():
            nulls = int(s.isna().sum())
            blanks = int(s.dropna().map(lambda v: v.strip() == "").sum())
            nans = 0
        elif s.dtype.kind == "f":
            nulls = int(s.isna().sum()) - int(duck(
                f"SELECT count(*) FILTER (WHERE isnan({name})) AS n FROM raw_transactions",
                odd_dir)["n"][0])
            nans = int(s.isna().sum()) - nulls
            blanks = 0
        else:
            nulls, blanks, nans = int(s.isna().sum()), 0, 0
        distinct = int(duck(f'SELECT count(DISTINCT "{name}") AS n FROM raw_transactions',
                            odd_dir)["n"][0])
        r = got[name]
        assert (r["rows"], r["nulls"], r["blanks"], r["nans"], r["distinct_values"]) == (
            len(s), nulls, blanks, nans, distinct), name


def test_sample_is_exact_repeatable_subset(spark, odd_dir):
    raw = read_raw(spark, odd_dir)
    n = raw.count()
    a = sample_exact(raw, 0.1, 42)
    assert a.count() == sample_size(n, 0.1)
    assert a.select("_ingest_seq").distinct().count() == a.count()
    assert a.exceptAll(raw).count() == 0
    seqs = {r[0] for r in a.select("_ingest_seq").collect()}
    again = {r[0] for r in sample_exact(raw.repartition(7), 0.1, 42).select("_ingest_seq").collect()}
    assert seqs == again
    other = {r[0] for r in sample_exact(raw, 0.1, 7).select("_ingest_seq").collect()}
    assert other != seqs


@pytest.mark.parametrize("n,expected", [(1000, 100), (25, 2), (35, 4), (0, 0)])
def test_sample_sizes_round_half_even(spark, n, expected):
    df = spark.range(n).withColumnRenamed("id", "_ingest_seq")
    assert sample_exact(df, 0.1, 42).count() == expected
