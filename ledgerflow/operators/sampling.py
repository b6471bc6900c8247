"""Seeded, exact-size sampling without replacement.

Each row gets a pseudo-random key from a hash of the seed and its source
sequence, so the choice depends only on the data and the seed, never on the
partitioning or file layout. The sample is the ``round(fraction * n)`` rows
with the smallest keys (round half to even). Rows are not sorted: counts per
key prefix (at most 65,536 of them) locate the prefix that holds the cut, a
second count splits that prefix again, and what is left, about one row in four
billion, gives the last key that belongs to the sample.

A sample can also grow with each delivery: every delivery leaves its rows with low
keys, and the sample of all deliveries is drawn from these alone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX_BITS = 16


def sample_size(n: int, fraction: float) -> int:
    """``round(fraction * n)`` with halves to even, as Python's round() does."""
    return int(round(fraction * n))


def _keyed(df: DataFrame, seed: int, seq: str) -> DataFrame:
    return df.withColumn("_lf_key", F.xxhash64(F.lit(int(seed)), F.col(seq)))


def _lowest(keyed: DataFrame, seq: str, fraction: float, rows: int | None = None) -> DataFrame:
    """The rows with the smallest keys: ``fraction`` of ``rows``, by default of those in ``keyed``."""
    left = keyed.select("_lf_key", seq)
    wanted = None
    for level in (1, 2):
        prefix = F.shiftright("_lf_key", 64 - level * PREFIX_BITS)
        counts = left.groupBy(prefix.alias("prefix")).count().orderBy("prefix").collect()
        if wanted is None:
            wanted = sample_size(sum(n for _, n in counts) if rows is None else rows, fraction)
            if wanted == 0:
                return keyed.limit(0)
        for cut, n in counts:
            if n >= wanted:
                break
            wanted -= n
        left = left.filter(prefix == cut)
    last = left.orderBy("_lf_key", seq).limit(wanted).agg(F.max(F.struct("_lf_key", seq))).first()[0]
    chosen = (F.col("_lf_key") < last[0]) | ((F.col("_lf_key") == last[0]) & (F.col(seq) <= last[1]))
    return keyed.filter(chosen)


def sample_exact(df: DataFrame, fraction: float = 0.10, seed: int = 42,
                 seq: str = "_ingest_seq") -> DataFrame:
    """Exactly ``round(fraction * n)`` rows of ``df``, chosen by ``seed``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return _lowest(_keyed(df, seed, seq), seq, fraction).select(*df.columns)


@dataclass(frozen=True)
class SamplePart:
    """What one delivery adds to a growing sample: its ``rows``, and those with keys below ``cut``."""

    kept: DataFrame
    rows: int
    cut: int


def sample_part(delivery: DataFrame, fraction: float = 0.10, seed: int = 42,
                seq: str = "_ingest_seq") -> SamplePart:
    """The rows of a delivery that may belong to the sample of all deliveries.

    As more rows come, the sample's highest key moves a little. The part therefore reaches
    six standard deviations beyond the delivery's own share. Write ``kept`` once and keep the two numbers.
    """
    rows = delivery.count()
    share = min(1.0, fraction + 6 * math.sqrt(fraction / max(1, rows)))
    cut = min(2**63 - 1, int(share * 2**64) - 2**63)
    return SamplePart(delivery.filter(F.xxhash64(F.lit(int(seed)), F.col(seq)) <= cut), rows, cut)


def merged_sample(parts: list[SamplePart], fraction: float = 0.10, seed: int = 42,
                  seq: str = "_ingest_seq") -> DataFrame:
    """The rows that :func:`sample_exact` picks from all deliveries together, from their parts alone.

    ``seq`` must be unique over all deliveries. Should the parts not reach far enough, which
    happens about once in a billion times, a ``ValueError`` says so; sample the deliveries anew then.
    """
    total, cut = sum(p.rows for p in parts), min(p.cut for p in parts)
    kept = reduce(DataFrame.unionByName, [p.kept for p in parts])
    # Below the lowest cut no delivery left a row out.
    complete = _keyed(kept, seed, seq).filter(F.col("_lf_key") <= cut)
    if complete.count() < sample_size(total, fraction):
        raise ValueError("the parts hold too few rows for the sample")
    return _lowest(complete, seq, fraction, total).select(*kept.columns)
