"""Exact top-k search by inner product, reading sorted lists and nothing else.

The rows are dealt into cells of candidates. In a cell every component has a
list of the candidates sorted by that component. For a query the lists are read
from the end that adds most to the score, all to the same depth, then deeper.
What has been read gives each candidate a lower bound of its score, and the
lists' frontiers an upper one. Reading stops once no candidate outside the best
k can still reach them; only those left have their scores resolved. Bounds of
many queries and candidates are computed together as matrix products.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.work import saved
from ledgerflow.sources.tables import read_table

SCALE = 64
CELL_QUERIES = 1024
CELL_CANDIDATES = 8192
# Shares of the lists that are read before bounds are compared. With many
# components of like weight the bounds only separate near the lists' ends.
DEPTHS = (0.875, 0.97)


def whole_components(vector: Column) -> Column:
    """floor(64 * x) of every component, or null when any component is null or not finite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(wide, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(wide, lambda x: F.floor(x * SCALE).cast("double")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; a shorter vector has zeros at its end."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def best_of_cell(queries: np.ndarray, own: np.ndarray, items: np.ndarray, ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best items of each query: row number of the query, item id and score.

    ``own`` holds each query's id; an item with that id is left out. ``ids``
    are unique and ascending, and ties go to the smaller id. Scores are whole
    numbers below 2**53, so sums are exact in any order.
    """
    n, k = len(items), min(k, len(items))
    gain, loss = np.maximum(queries, 0), np.minimum(queries, 0)
    lists = np.sort(items, axis=0)
    low, high = lists[0], lists[-1]
    excluded = own[:, None] == ids[None, :]
    rows = np.arange(len(queries))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for depth in DEPTHS:
        at = min(n - 1, int(depth * n))
        top, bottom = lists[n - 1 - at], lists[at]
        from_top, from_bottom = items >= top, items <= bottom
        # Read entries count in full; an unread one lies between the frontier
        # and the far end of its list.
        lower = (gain[rows] @ np.where(from_top, items, low).T
                 + loss[rows] @ np.where(from_bottom, items, high).T)
        upper = (gain[rows] @ np.where(from_top, items, top).T
                 + loss[rows] @ np.where(from_bottom, items, bottom).T)
        lower[excluded[rows]] = upper[excluded[rows]] = -np.inf
        bar = np.partition(lower, n - k, axis=1)[:, n - k]
        open_ = upper >= bar[:, None]
        few = open_.sum(axis=1) <= max(4 * k, n // 16)
        for r, left in zip(rows[few], open_[few]):
            found.append(_resolved(r, queries[r], items, ids, np.flatnonzero(left & ~excluded[r]), k))
        rows = rows[~few]
        if not len(rows):
            break
    if len(rows):  # the lists of these queries have been read to their ends
        scores = queries[rows] @ items.T
        scores[excluded[rows]] = -np.inf
        bar = np.partition(scores, n - k, axis=1)[:, n - k]
        for r, score, least in zip(rows, scores, bar):
            left = np.flatnonzero((score >= least) & np.isfinite(score))
            found.append(_ranked(r, score[left], ids[left], k))
    return tuple(map(np.concatenate, zip(*found)))


def _resolved(row: int, query: np.ndarray, items: np.ndarray, ids: np.ndarray, left: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return _ranked(row, items[left] @ query, ids[left], k)


def _ranked(row: int, score: np.ndarray, ids: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -score))[:k]
    return np.full(len(order), row), ids[order], score[order]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` best other rows for every query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has a unique ``vec_id`` and an array ``embedding``. Components
    become whole numbers, floor(64 * x), and the score is their inner product;
    vectors of unequal length are compared as if the shorter ended in zeros.
    Ties go to the smaller ``vec_id``. Rows with a null id, and vectors that
    are null or hold a null or non-finite component, take no part. A query has
    fewer than ``k`` results only when there are fewer other rows.

    Queries and candidates are dealt into cells of bounded size by a hash of
    their id, so equal or near-equal vectors never gather in one task.
    """
    usable = saved(vectors.select("vec_id", whole_components(F.col("embedding")).alias("v"))
                   .where("v is not null and vec_id is not null")
                   .withColumn("is_query", F.coalesce(is_query, F.lit(False))), "vectors")
    n, n_queries, width = usable.agg(
        F.count(F.lit(1)), F.count_if("is_query"), F.max(F.size("v"))).first()
    columns = max(1, math.ceil(n / CELL_CANDIDATES))
    lines = max(1, math.ceil(n_queries / CELL_QUERIES))
    draw = F.xxhash64("vec_id")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    asked = usable.where("is_query").select(
        F.pmod(draw, F.lit(lines)).alias("line"), every(columns).alias("col"), "vec_id", "v")
    offered = usable.select(
        every(lines).alias("line"), F.pmod(draw, F.lit(columns)).alias("col"), "vec_id", "v")

    def search(queries: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or items.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        items = items.sort_values("vec_id")
        own = queries["vec_id"].to_numpy()
        row, ids, score = best_of_cell(_matrix(queries["v"], width), own, _matrix(items["v"], width),
                                       items["vec_id"].to_numpy(), k)
        return pd.DataFrame({"query_id": own[row], "vec_id": ids, "score": score.astype("int64")})

    best = asked.groupBy("line", "col").cogroup(offered.groupBy("line", "col")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every embedding whose id is divisible by 20, among all others."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
