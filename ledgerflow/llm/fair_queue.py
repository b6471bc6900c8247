"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a seeded random order, played up to
``max_repeats`` times. A document's virtual finish time is the number of words
its source has sent once it is through, divided by the source's target. Sorted
by finish time over all sources and cut at the total budget, the mix holds each
source in proportion to its target from the first document to the last.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.work import WORD, documents, numbered, saved

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SLICE_ROWS = 100_000


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and its ``target`` in words.

    Sources in code point order, null last, take ``weights`` in turn and share
    the size of the whole table. No target exceeds ``max_repeats`` times its
    source; what such a source leaves is shared by weight among the others.
    With sources ordered by how soon they fill up, the full ones are a prefix,
    so running sums over this one-row-per-source table give every target.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = totals.withColumn("weight", F.element_at(cycle, (turn % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * float(max_repeats)
    by_fill = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    earlier = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(everything)
                - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    # The first source that does not fill up sets the level for all after it.
    levels = ranked.withColumn("level", level).withColumn(
        "open", F.col("level") * F.col("weight") <= limit)
    first_open = F.min(F.when(F.col("open"), F.struct(limit / F.col("weight"), F.col("level")))
                       ).over(everything)
    target = F.least(limit, F.coalesce(first_open["level"] * F.col("weight"), limit))
    return levels.select("source", "source_size", target.alias("target"))


def fair_queue(docs: DataFrame, size: Column, weights: tuple[int, ...] = WEIGHTS,
               max_repeats: int = MAX_REPEATS, seed: int = 17, keep: tuple[str, ...] = ()) -> DataFrame:
    """How often the mix takes each document, and when.

    ``docs`` has ``doc_id`` and ``source``; ``size`` gives a document's words.
    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target``, ``period`` (finish times between two plays of
    the source), ``finish`` (of the first play) and ``plays`` (0 to
    ``max_repeats``), and the columns ``keep`` of ``docs``. Rows without words are never played. A null source is a
    source of its own. The same rows and seed give the same mix, however Spark
    splits them; equal rows are interchangeable. An empty table gives no rows.

    Running sums go by slices of the random order, so a source with a large
    share of the rows is spread over many tasks.
    """
    sizes = saved(docs.select("doc_id", "source", size.cast("long").alias("size"), *keep), "mix-sizes")
    targets = source_targets(sizes, weights, max_repeats)
    rows, budget = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    slices = 64 + math.ceil(rows / SLICE_ROWS)
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    dealt = sizes.withColumns({"draw": draw, "slice": F.pmod(F.shiftright(draw, 20), F.lit(slices))})
    key = [F.col("source"), F.col("slice")]
    within = Window.partitionBy(*key).orderBy("draw", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    before = dealt.groupBy("source", "slice").agg(F.sum("size").alias("part")).select(
        F.col("source").alias("s"), F.col("slice").alias("l"),
        F.coalesce(F.sum("part").over(Window.partitionBy("source").orderBy("slice").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    offsets = before.join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("source")
    sent = dealt.withColumn("sent", F.sum("size").over(within)).join(
        offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("l")))
    share = F.when(F.col("target") > 0, F.col("target"))
    queued = saved(sent.select(
        "doc_id", "source", "size", "source_size", "target", *keep,
        (F.col("source_size") / share).alias("period"),
        ((F.col("before") + F.col("sent")) / share).alias("finish")), "mix-queue")
    played = (F.col("finish") + F.col("play") * F.col("period")).alias("at")
    tie = F.coalesce(F.col("doc_id"), F.lit(-2**63)).alias("tie")
    plays = queued.where("size > 0").select(
        tie, "size", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("play"),
        "finish", "period").select("tie", "size", played)
    cut = _cut(plays, budget, slices * max_repeats)
    taken = [F.when(F.struct(F.col("finish") + play * F.col("period"), tie) <= cut, 1).otherwise(0)
             for play in range(max_repeats)]
    return queued.withColumn("plays", F.when(F.col("size") > 0, sum(taken[1:], taken[0])).otherwise(0))


def _cut(plays: DataFrame, budget: int, slices: int) -> Column:
    """Finish time and document of the last play that fits the budget.

    The budget, the sum of all targets, is spent at a finish time of about 1.
    Sums per slice of finish time find the slice in which it runs out; only
    that slice is then sorted.
    """
    def at(finish: float, tie: int) -> Column:
        return F.struct(F.lit(finish), F.lit(tie).cast("long"))

    sliced = plays.withColumn("slice", F.floor(F.col("at") * slices))
    sums = sliced.groupBy("slice").agg(F.sum("size").alias("size")).withColumn(
        "upto", F.sum("size").over(Window.orderBy("slice")))
    full = sums.where(F.col("upto") > budget).orderBy("slice").first()
    if full is None:
        return at(math.inf, 0)
    order = Window.partitionBy("slice").orderBy("at", "tie")
    upto = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    last = sliced.where(F.col("slice") == full["slice"]).withColumn("upto", upto).where(
        F.col("upto") <= budget - (full["upto"] - full["size"])).orderBy(
        F.desc("at"), F.desc("tie")).first()
    return at(last["at"], last["tie"]) if last else at(full["slice"] / slices, -2**63)


def mixed(docs: DataFrame, size: Column, **options) -> DataFrame:
    """The rows of ``docs`` as the mix plays them: repeated, and in order of finish time.

    Each row is played on its own, also where ``doc_id`` is null or repeated.
    """
    rows = numbered(docs, "doc_id", "source", size.alias("words"))
    queue = fair_queue(rows, F.col("words"), keep=("key",), **options).where("plays > 0").select(
        "key", "finish", "period", F.explode(F.sequence(F.lit(0), F.col("plays") - 1)).alias("play"))
    plays = queue.select("key", (F.col("finish") + F.col("play") * F.col("period")).alias("at"))
    return rows.join(plays, "key").orderBy("at", "doc_id", "key").select("row.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix at weights 5, 2, 1 takes."""
    queue = fair_queue(documents(spark, data_dir), word_count(F.col("text")))
    return queue.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("plays")).alias("taken"), "source", "finish")
