"""Jobs that must fail before they write, and batches that must be written once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import profiling
from ledgerflow.plans.warehouse import load_warehouse_parquet
from ledgerflow.streaming.clean_ingest import batch_path, publish_batch


def test_profile_of_an_empty_table(spark):
    found = profiling.raw_column_profile(spark.createDataFrame([], "a string, b double")).collect()
    assert {tuple(r) for r in found} == {("a", 0, 0, 0, 0, 0), ("b", 0, 0, 0, 0, 0)}


def test_replayed_batch_is_left_as_it_was(spark, out_dir):
    publish_batch(spark.range(5), f"{out_dir}/sink", 0)
    files = sorted(os.listdir(batch_path(f"{out_dir}/sink", 0)))
    publish_batch(spark.range(5), f"{out_dir}/sink", 0)
    assert sorted(os.listdir(batch_path(f"{out_dir}/sink", 0))) == files


def test_failed_batch_leaves_nothing_in_the_sink(spark, out_dir):
    with pytest.raises(Exception, match="broken row"):
        publish_batch(spark.range(5).select(F.raise_error(F.lit("broken row")).cast("int").alias("x")),
                      f"{out_dir}/sink", 0)
    assert not os.path.exists(batch_path(f"{out_dir}/sink", 0))
