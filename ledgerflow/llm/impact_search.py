"""Ranked word search with range maxima over posting lists.

A term's posting list holds its documents in order of their id, each with its impact:
what the term adds to the document's score. A sparse table per list answers in constant
time where the highest impact within any stretch of the list lies. For a query, an
interval of documents is bounded by the sum of its terms' highest impacts there. The
interval with the highest bound is taken first, the document with the highest single
impact in it is scored, and the intervals to its left and right go back to the
queue with bounds of their own. The search ends when no interval can reach the results.

Queries are few and documents many. Every task holds one segment of documents at a
time and answers all queries on it, with the results so far as the score to beat.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from heapq import heapify, heappop, heappush
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerflow.llm.work import documents, saved, with_computed
from ledgerflow.sources.tables import read_table

TOP = 50
SEGMENT_POSTINGS = 1_000_000
QUERY_BYTES = 8_000_000
# Intervals taken from the queue together; more share the cost of a step, but may be in vain.
TAKEN = 32
NO_ID = 2**63 - 1

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters of a UTF-8 text, A-Z in lower case."""
    return (text or b"").translate(_FOLD).split()


class Segment:
    """Posting lists of some documents, one after the other, with a sparse table of maxima.

    ``ids`` ascends. Postings come as three arrays: term, place of the document in
    ``ids``, and impact.
    """

    def __init__(self, ids: np.ndarray, term: np.ndarray, doc: np.ndarray, impact: np.ndarray,
                 vocabulary: int):
        self.ids, self.size = ids, len(ids)
        order = np.argsort(term * self.size + doc, kind="stable")
        self.at, self.impact = (term * self.size + doc)[order], impact[order]
        self.start = np.searchsorted(self.at, np.arange(vocabulary + 1) * self.size)
        longest = int(np.diff(self.start).max(initial=1))
        best = [np.arange(len(order), dtype=np.int32)]
        for k in range(longest.bit_length() - 1):
            left, right = best[-1], np.roll(best[-1], -(1 << k))
            best.append(np.where(self.impact[left] >= self.impact[right], left, right))
        self.best = np.array(best)

    def highest(self, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and value of the highest impact among the postings ``first`` to ``end`` (exclusive)."""
        length = end - first
        level = np.frexp(np.maximum(length, 1))[1] - 1
        left = self.best[level, np.minimum(first, len(self.at) - 1)]
        right = self.best[level, np.maximum(end - (1 << level), 0)]
        place = np.where(self.impact[left] >= self.impact[right], left, right)
        return place, np.where(length > 0, self.impact[place], 0)

    def search(self, query: np.ndarray, found: list[tuple[int, int]], top: int) -> list[tuple[int, int]]:
        """The ``top`` best of ``found`` and this segment's documents, as (-score, id)."""
        first, end = self.start[query], self.start[query + 1]
        query, first, end = (x[end > first] for x in (query, first, end))
        if not len(query):
            return found
        results = [(score, -doc) for score, doc in ((-s, d) for s, d in found)]
        heapify(results)  # the weakest result comes first

        def reaches(bound: int, low: int) -> bool:
            """Whether an interval with this bound, starting at document ``low``, can hold a result."""
            return bound > 0 and (len(results) < top or (bound, -int(self.ids[low])) > results[0])

        queue: list[tuple] = []

        def put(low: np.ndarray, first: np.ndarray, end: np.ndarray) -> None:
            place, value = self.highest(first, end)
            bounds = value.sum(axis=1)
            lead = place[np.arange(len(place)), value.argmax(axis=1)]
            for k in np.flatnonzero(bounds > 0).tolist():
                bound = int(bounds[k])
                if reaches(bound, int(low[k])):
                    # Intervals are disjoint, so their starts settle every tie.
                    heappush(queue, (-bound, int(low[k]), int(self.at[lead[k]] % self.size),
                                     first[k], end[k]))

        put(np.zeros(1, np.int64), first[None], end[None])
        while queue and reaches(-queue[0][0], queue[0][1]):
            taken = [heappop(queue) for _ in range(min(TAKEN, len(queue)))]
            low, split = (np.array([t[i] for t in taken]) for i in (1, 2))
            first, end = (np.array([t[i] for t in taken]) for i in (3, 4))
            wanted = query * self.size + split[:, None]
            place = np.searchsorted(self.at, wanted)
            held = self.at[np.minimum(place, len(self.at) - 1)] == wanted
            scores = np.where(held, self.impact[np.minimum(place, len(self.at) - 1)], 0).sum(axis=1)
            for score, doc in zip(scores.tolist(), self.ids[split].tolist()):
                if len(results) < top:
                    heappush(results, (score, -doc))
                elif (score, -doc) > results[0]:
                    heappop(results)
                    heappush(results, (score, -doc))
            put(np.concatenate([low, np.minimum(split + 1, self.size - 1)]),
                np.concatenate([first, place + held]), np.concatenate([place, end]))
        return [(-score, -doc) for score, doc in results]


def counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id``, number of terms ``n``, and the numbers and counts of the terms in ``vocabulary``."""
    def count(batch: pa.RecordBatch) -> list[list]:
        sizes, numbers, counts = [], [], []
        for text in batch.column("text").to_pylist():
            tokens = terms(text)
            own = Counter(map(vocabulary.get, tokens))
            own.pop(None, None)
            sizes.append(len(tokens))
            numbers.append(list(own))
            counts.append(list(own.values()))
        return [sizes, numbers, counts]

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                       F.col("text").cast("binary").alias("text"))
    return with_computed(rows, ["id"], "n long, terms array<int>, counts array<long>", count)


def segments(batches: Iterator[pa.RecordBatch], weight: np.ndarray, total: int, length: int,
             postings: int) -> Iterator[Segment]:
    """The rows of :func:`counted` as segments of about ``postings`` postings."""
    def segment(parts: list[pa.RecordBatch]) -> Segment:
        table = pa.Table.from_batches(parts).sort_by("id").combine_chunks()
        n, numbers = table["n"].to_numpy(), table["terms"].combine_chunks()
        held = np.diff(numbers.offsets.to_numpy())
        term = numbers.flatten().to_numpy().astype(np.int64)
        tf = table["counts"].combine_chunks().flatten().to_numpy()
        norm = np.repeat(50 + 50 * n * total // length, held)
        impact = weight[term] * (1_000_000_000 * tf // (1000 * tf + 20 * norm))
        return Segment(table["id"].to_numpy(), term, np.repeat(np.arange(len(n)), held), impact, len(weight))

    parts, size = [], 0
    for batch in batches:
        for start in range(0, len(batch), 2000):
            part = batch.slice(start, 2000)
            parts.append(part)
            size += len(part.column("terms").flatten())
            if size >= postings:
                yield segment(parts)
                parts, size = [], 0
    if size:
        yield segment(parts)


def _blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """``queries`` in blocks of about ``QUERY_BYTES`` bytes of text, equal rows once."""
    usable = queries.select("item_id", "text").where("text is not null").distinct()
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(size / QUERY_BYTES))
    for block in range(blocks):
        yield [tuple(r) for r in usable.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]


def _search_block(docs: DataFrame, queries: list[tuple], item_type, top: int, postings: int) -> DataFrame:
    """Best documents of each query, still one list for each task."""
    split = [sorted(set(terms(text.encode()))) for _, text in queries]
    vocabulary = {t: k for k, t in enumerate(sorted(set().union(*split)))}
    wanted = [np.array([vocabulary[t] for t in own], np.int64) for own in split]
    rows = saved(counted(docs, vocabulary), "term-counts")
    total, length = rows.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.zeros(len(vocabulary), np.int64)
    for term, df in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[term] = floor(1000 * log((2 * total + 2) / (2 * df + 1)))
    arrow_type = to_arrow_type(item_type)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list[tuple[int, int]]] = [[] for _ in queries]
        for segment in segments(batches, weight, total, length, postings):
            found = [segment.search(q, f, top) for q, f in zip(wanted, found)]
        for k, results in enumerate(found):
            yield pa.RecordBatch.from_arrays(
                [pa.array([k] * len(results), pa.int32()), pa.array([queries[k][0]] * len(results), arrow_type),
                 pa.array([d for _, d in results], pa.int64()),
                 pa.array([-s for s, _ in results], pa.int64())], ["query", "item_id", "id", "score"])

    found = rows.mapInArrow(search, f"query int, item_id {item_type.simpleString()}, id long, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)


def best_documents(docs: DataFrame, queries: DataFrame, top: int = TOP,
                   postings: int = SEGMENT_POSTINGS) -> DataFrame:
    """The ``top`` documents with the highest scores for each query.

    ``docs`` has ``doc_id`` (a whole number) and ``text``, ``queries`` has ``item_id`` and ``text``.
    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. Rare terms, terms that a
    document repeats and short documents score higher; each of a query's terms counts
    once. Only scores above zero are returned, equal ones by ascending ``doc_id``, a null
    ``doc_id`` last. Null and empty texts match nothing. Repeated documents are ranked each,
    repeated queries once; queries with the same id and different texts are ranked each.

    The queries' terms are held by every task. Queries with more than ``QUERY_BYTES`` bytes of
    text are searched in several blocks. A task holds about ``postings`` postings at a time.
    """
    item_type = queries.schema["item_id"].dataType
    found = [_search_block(docs, block, item_type, top, postings) for block in _blocks(queries)]
    return reduce(DataFrame.union, found).select(
        "item_id", "rank", F.when(F.col("id") < NO_ID, F.col("id")).alias("doc_id"), "score")


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that rank highest for each benchmark item."""
    return best_documents(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
