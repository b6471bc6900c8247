"""Replaying a table as deliveries of files in a fixed order."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.time import epoch_micros


def deliver(df: DataFrame, folder: str, order: str, deliveries: int) -> Iterator[int]:
    """Append ``df`` to ``folder`` in equal ranges of ``order`` (a number or a timestamp).

    Yields after each range, so that a stream can take what has arrived before the
    next one comes. Every range is written by as many tasks as its size asks for.
    """
    timed = df.schema[order].dataType.simpleString().startswith("timestamp")
    key = epoch_micros(order) if timed else F.col(order)
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    lo, hi = (0, 0) if lo is None else (int(lo), int(hi))
    cuts = [lo + (hi - lo + 1) * i // deliveries for i in range(deliveries)] + [hi + 1]
    for i in range(deliveries):
        df.filter((key >= cuts[i]) & (key < cuts[i + 1])).write.mode("append").parquet(folder)
        yield i
