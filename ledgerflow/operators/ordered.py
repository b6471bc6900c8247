"""Order-dependent operations over a unique sequence column, without one big task.

An unpartitioned window (``Window.orderBy(seq)``) sorts the whole table in a
single task. These helpers cut the sequence range into buckets instead: a
bucket holds at most ``width`` distinct sequence values, so with a unique
sequence its size is bounded whatever the data. A per-bucket summary (one row
per bucket) carries what earlier buckets contribute, and it is joined back by
bucket number; Spark picks the join by the summary's size, which a sparse
sequence can make as large as the table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_lf_bucket"


def add_buckets(df: DataFrame, seq: str, target_rows: int = 1_000_000) -> tuple[DataFrame, int]:
    """Add ``_lf_bucket = floor((seq - min) / width)``; return the frame and the bucket count.

    ``width`` is chosen so a bucket spans about ``target_rows`` sequence values.
    One scalar aggregation (min, max) runs to choose it.
    """
    stats = df.agg(F.min(seq).alias("lo"), F.max(seq).alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    if lo is None:
        return df.withColumn(BUCKET, F.lit(0).cast("long")), 1
    span = int(hi) - int(lo) + 1
    width = max(1, min(span, target_rows))
    buckets = math.ceil(span / width)
    return df.withColumn(BUCKET, F.floor((F.col(seq) - F.lit(int(lo))) / F.lit(width)).cast("long")), buckets


def running_max_before(df: DataFrame, seq: str, value: str, out: str,
                       target_rows: int = 1_000_000) -> DataFrame:
    """``out`` = greatest ``value`` among rows with a smaller ``seq`` (null values ignored)."""
    bucketed, _ = add_buckets(df, seq, target_rows)
    per_bucket = bucketed.groupBy(BUCKET).agg(F.max(value).alias("_lf_bmax"))
    prefix = per_bucket.select(
        BUCKET,
        F.max("_lf_bmax").over(
            Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)).alias("_lf_prev"))
    within = F.max(value).over(
        Window.partitionBy(BUCKET).orderBy(seq).rowsBetween(Window.unboundedPreceding, -1))
    joined = bucketed.join(prefix, BUCKET, "left")
    return joined.withColumn(out, F.greatest(within, F.col("_lf_prev"))).drop(BUCKET, "_lf_prev")


def dense_ids(df: DataFrame, order: str, id_col: str, start: int | Column = 1,
              target_rows: int = 1_000_000, ties: tuple[str, ...] = ()) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in ascending ``order``.

    ``order`` must be non-null and, with ``ties`` behind it, unique (for example each
    group's first ``_ingest_seq``). ``start`` may be a literal or a one-value column
    expression already joined onto ``df``.
    """
    bucketed, _ = add_buckets(df, order, target_rows)
    counts = bucketed.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_lf_n"))
    offsets = counts.select(
        BUCKET,
        F.coalesce(F.sum("_lf_n").over(
            Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_lf_offset"))
    local = F.row_number().over(Window.partitionBy(BUCKET).orderBy(order, *ties))
    base = start if isinstance(start, Column) else F.lit(start)
    joined = bucketed.join(offsets, BUCKET, "left")
    return joined.withColumn(
        id_col, (base + F.col("_lf_offset") + local - 1).cast("int")).drop(BUCKET, "_lf_offset")


def join_same(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join on equal values of ``on``, where null equals null; the columns of ``on`` stay once."""
    renamed = right.withColumnsRenamed({c: f"_lf_r_{c}" for c in on})
    same = [F.col(c).eqNullSafe(F.col(f"_lf_r_{c}")) for c in on]
    return left.join(renamed, same, how).drop(*[f"_lf_r_{c}" for c in on])


def _sliced(df: DataFrame, key: list[str], slice_expr: Column) -> tuple[DataFrame, list[str]]:
    """``df`` with ``_lf_slice`` and, for each key column, a text and a null mark; names of the latter.

    None of them is null, so slices join their summaries by plain equality, and Spark leaves
    the rows where the window over the same columns has put them.
    """
    marks = {f"_lf_key{i}": F.coalesce(F.col(k).cast("string"), F.lit("")) for i, k in enumerate(key)}
    marks |= {f"_lf_null{i}": F.col(k).isNull() for i, k in enumerate(key)}
    return df.withColumns({**marks, "_lf_slice": slice_expr}), list(marks)


def previous_in_key(df: DataFrame, key: list[str], order: list[str], carry: list[str],
                    slice_expr: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row of the key.

    Rows are ordered by ``order`` within each key. ``slice_expr`` must be
    non-decreasing in that order (for example the event hour). Work happens
    per (key, slice), so one very busy key is spread over many tasks; a
    summary with one row per (key, slice) carries each slice's last row to
    the next slice. Null keys form a key of their own. ``prefix + "exists"`` tells a first row from a previous
    row whose carried values are null.
    """
    sliced, marks = _sliced(df, key, slice_expr)
    part = [*marks, "_lf_slice"]
    w = Window.partitionBy(*part).orderBy(*order)
    marked = sliced.withColumn("_lf_rn", F.row_number().over(w))
    payload = F.struct(*[F.col(c).alias(c) for c in carry])
    marked = marked.withColumn("_lf_prev_in", F.lag(payload).over(w))
    last = sliced.groupBy(*part).agg(
        F.max_by(payload, F.struct(*[F.col(c) for c in order])).alias("_lf_last"))
    carried = last.withColumn("_lf_prev_slice", F.lag("_lf_last").over(
        Window.partitionBy(*marks).orderBy("_lf_slice"))).drop("_lf_last")
    joined = marked.join(carried, part, "left")
    prev = F.when(F.col("_lf_rn") == 1, F.col("_lf_prev_slice")).otherwise(F.col("_lf_prev_in"))
    joined = joined.withColumn("_lf_prev", prev)
    out = joined.withColumns({prefix + c: F.col(f"_lf_prev.{c}") for c in carry})
    out = out.withColumn(prefix + "exists", F.col("_lf_prev").isNotNull())
    return out.drop(*part, "_lf_rn", "_lf_prev_in", "_lf_prev_slice", "_lf_prev")


def running_sum_in_key(df: DataFrame, key: list[str], order: list[str], value: str, out: str,
                       slice_expr: Column) -> DataFrame:
    """``out`` = sum of ``value`` over the key's rows up to and including this one, in ``order``.

    Sliced like :func:`previous_in_key`: within-slice running sums plus the
    totals of the key's earlier slices.
    """
    sliced, marks = _sliced(df, key, slice_expr)
    part = [*marks, "_lf_slice"]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = sliced.withColumn("_lf_within", F.sum(value).over(w))
    totals = sliced.groupBy(*part).agg(F.sum(value).alias("_lf_total"))
    before = totals.withColumn("_lf_before", F.coalesce(F.sum("_lf_total").over(
        Window.partitionBy(*marks).orderBy("_lf_slice").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))).drop("_lf_total")
    joined = within.join(before, part, "left")
    return joined.withColumn(out, F.col("_lf_before") + F.col("_lf_within")).drop(
        *part, "_lf_within", "_lf_before")


def sums_within(df: DataFrame, key: list[str], micros: str, span: int, sums: dict[str, Column],
                own_time: bool = True) -> DataFrame:
    """Add per row the sums over its key's rows whose ``micros`` lies in ``[t - span, t]``.

    ``sums`` maps new columns to the integer added up. ``own_time=False`` leaves
    out rows at the row's own time. Null keys form a key of their own.

    Every row enters the running sum at its time and leaves it just after
    ``span``, so the work grows with the rows and not with the rows per window.
    Work happens per (key, slot of length ``span``): a row counts in its own
    slot and in the next one, which spreads a busy key over many tasks.
    """
    slot, at = F.floor(F.col(micros) / F.lit(span)), F.col(micros)
    row = F.struct(*df.columns)

    def event(slot: Column, at: Column, sign: int, payload: Column) -> Column:
        return F.struct(slot.alias("slot"), at.alias("at"), payload.alias("row"),
                        *[(value * sign).cast("long").alias(name) for name, value in sums.items()])

    nothing = F.when(F.lit(False), row)
    leaves = at + span + (1 if own_time else 0)
    events = df.select(*[F.col(k).alias(f"_lf_key{i}") for i, k in enumerate(key)], F.explode(F.array(
        event(slot, at, 1, row), event(slot + 1, at, 1, nothing),
        event(slot + 1, leaves, -1, nothing))).alias("_lf_e"))
    upto = Window.partitionBy(*[f"_lf_key{i}" for i in range(len(key))], "_lf_e.slot").orderBy(
        "_lf_e.at").rangeBetween(Window.unboundedPreceding, 0 if own_time else -1)
    summed = events.select("_lf_e.row", *[
        F.coalesce(F.sum(f"_lf_e.{name}").over(upto), F.lit(0)).alias(name) for name in sums])
    return summed.filter(F.col("row").isNotNull()).select("row.*", *sums)
