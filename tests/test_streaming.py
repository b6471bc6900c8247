"""Streaming jobs: final results, independence from batch sizes, and restarts."""

from __future__ import annotations

import os

import pytest

from ledgerflow.operators.late_feed import INCREMENTAL_FACT_UPSERT_SQL
from ledgerflow.plans import streaming as P
from ledgerflow.sources.tables import read_raw
from ledgerflow.streaming import clean_ingest, hourly, velocity
from ledgerflow.streaming.replay import deliver
from tests.compare import assert_matches_sql

CASES = [
    (P.streaming_clean_ingest, clean_ingest.STREAMING_CLEAN_INGEST_SQL),
    (P.streaming_channel_hourly_counts, hourly.STREAMING_CHANNEL_HOURLY_COUNTS_SQL),
    (P.streaming_velocity_alerts, velocity.STREAMING_VELOCITY_ALERTS_SQL),
    (P.streaming_late_feed_upsert, INCREMENTAL_FACT_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_final_result_matches_sql(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_batch_size_does_not_matter(spark, small_dir, out_dir):
    raw = read_raw(spark, small_dir)
    one = clean_ingest.read_sink(spark, P.run_clean_ingest(spark, raw, f"{out_dir}/a", deliveries=1))
    many = clean_ingest.read_sink(spark, P.run_clean_ingest(spark, raw, f"{out_dir}/b", deliveries=5))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def forget_last_commit(checkpoint):
    """Leave the checkpoint as a stop between a batch's write and its commit leaves it."""
    last = max((f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()), key=int)
    os.remove(f"{checkpoint}/commits/{last}")
    if os.path.exists(f"{checkpoint}/commits/.{last}.crc"):
        os.remove(f"{checkpoint}/commits/.{last}.crc")


def test_replayed_batches_lose_and_repeat_nothing(spark, small_dir, out_dir):
    """All three streams repeat their last batch after each delivery, while others follow them."""
    def follow(source, schema):
        for _ in range(2):
            hourly.start_hourly_counts(spark, source, schema, f"{out_dir}/hours",
                                       f"{out_dir}/ckpt_hours").awaitTermination()
            velocity.start_velocity_alerts(spark, source, schema, f"{out_dir}/state",
                                           f"{out_dir}/alerts", f"{out_dir}/ckpt_alerts").awaitTermination()
            for name in ("ckpt_clean", "ckpt_hours", "ckpt_alerts"):
                forget_last_commit(f"{out_dir}/{name}")
            clean_ingest.start_clean_ingest(spark, f"{out_dir}/raw_stream", raw.schema,
                                            f"{out_dir}/clean_sink", f"{out_dir}/ckpt_clean").awaitTermination()

    raw = read_raw(spark, small_dir)
    sink = P.run_clean_ingest(spark, raw, out_dir, deliveries=2, then=follow)
    assert_matches_sql(clean_ingest.read_sink(spark, sink), clean_ingest.STREAMING_CLEAN_INGEST_SQL,
                       small_dir)
    assert_matches_sql(spark.read.parquet(f"{out_dir}/hours"),
                       hourly.STREAMING_CHANNEL_HOURLY_COUNTS_SQL, small_dir)
    assert_matches_sql(velocity.current_alerts(spark, f"{out_dir}/alerts"),
                       velocity.STREAMING_VELOCITY_ALERTS_SQL, small_dir)
    versions = spark.read.parquet(f"{out_dir}/alerts/batch_id=*")
    assert versions.count() == versions.distinct().count()


def test_late_feed_versions_and_restart(spark, small_dir, out_dir):
    from ledgerflow.plans.common import clean_table
    from ledgerflow.sources.tables import read_late
    from ledgerflow.streaming import late_feed as LF
    late = read_late(spark, small_dir)
    base = clean_table(spark, small_dir)
    source, log, table, ckpt = (f"{out_dir}/{n}" for n in ("src", "log", "table", "ckpt"))
    for _ in deliver(late, source, "delivered_at", 3):
        LF.start_late_feed_upsert(spark, source, late.schema, log, ckpt, base=base, table=table,
                                  compact_every=2).awaitTermination()
    assert LF.latest_version(spark, table) is not None
    forget_last_commit(ckpt)
    LF.start_late_feed_upsert(spark, source, late.schema, log, ckpt, base=base, table=table,
                              compact_every=2).awaitTermination()
    merged = LF.current_table(spark, base, log, table)
    assert_matches_sql(merged, INCREMENTAL_FACT_UPSERT_SQL, small_dir)


def test_table_without_changes_is_the_base(spark, small_dir, out_dir):
    from ledgerflow.operators.late_feed import as_upsert_table
    from ledgerflow.plans.common import clean_table
    from ledgerflow.streaming import late_feed as LF
    base = clean_table(spark, small_dir)
    got = LF.current_table(spark, base, f"{out_dir}/no_log", f"{out_dir}/no_table")
    assert got.exceptAll(as_upsert_table(base)).count() == 0
    assert got.count() == base.count()
