"""Finding benchmark items in training texts with BM25 and block-max WAND.

The benchmark is the index and every passage of every text is a query. The terms
are pairs of adjacent words, which tell texts apart far better than single words.
A term's weight for an item is its BM25 weight divided by the item's score for
its own text: 1 means that all of an item's terms are there. Each item is searched
for at the lowest score with which it can still count as contained, so the search
loses nothing. Upper bounds let nearly all passages go after adding up one number per
word; for the rest, posting lists are walked in step and whole blocks of items
are skipped. Items found are then verified against the passage word by word.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgerflow.llm.work import documents, rows_where, saved, with_computed
from ledgerflow.sources.tables import read_table

LEAST_OVERLAP = 0.8
LEAST_ANSWER = 0.5
SHINGLE_WORDS = 5
SHARD_ITEMS = 20_000
BLOCK = 32
# Of an item's own threshold; a little less than 1, as sums of weights are rounded.
LEAST = 1 - 1e-6
K1, B = 1.2, 0.75


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def question_and_answer(text: str | None) -> tuple[str, str]:
    """An item's last sentence is its answer, what comes before it the question.

    An item of one sentence is all question.
    """
    parts = re.split(r"(?<=[.?!])\s+", (text or "").strip())
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (parts[0], "")


def pair_keys(tokens: list[bytes]) -> list[int]:
    """A whole number for each pair of adjacent words."""
    joined = map(b" ".join, zip(tokens, tokens[1:]))
    return np.fromiter(map(xxhash.xxh64_intdigest, joined), np.uint64).view(np.int64).tolist()


@dataclass(frozen=True)
class Frequencies:
    """How many items a benchmark has, their mean number of terms, and the items with each term."""

    items: int
    mean: float
    holders: dict[int, int]

    @classmethod
    def of(cls, texts: list[list[bytes]]) -> Frequencies:
        keys = [pair_keys(t) for t in texts]
        return cls(len(keys), sum(map(len, keys)) / max(1, len(keys)),
                   Counter(x for own in keys for x in set(own)))


class Index:
    """Posting lists of benchmark items with the highest weight of each list and block.

    ``items`` may be a part of a benchmark; ``frequencies`` are then those of the whole, so
    that an item has the same weights in whatever part it lies.
    """

    def __init__(self, items: list[tuple[int, str | None]], frequencies: Frequencies | None = None):
        self.ids = [i for i, _ in items]
        parts = [tuple(map(words, question_and_answer(t))) for _, t in items]
        texts = [q + a for q, a in parts]
        self.question = [self.shingles(q) if len(q) > 1 else set() for q, _ in parts]
        self.answer = [set(a) for _, a in parts]
        self.whole = [self.shingles(t) for t in texts]
        self.longest = max(map(len, texts), default=0)
        self.number = {w: k for k, w in enumerate(sorted({w for t in texts for w in t}), 1)}
        terms = [self.terms(t).tolist() for t in texts]
        corpus = frequencies or Frequencies.of(texts)
        found = {x: corpus.holders[key] for own, t in zip(terms, texts) for x, key in zip(own, pair_keys(t))}
        self.lowest = [1.0] * len(texts)
        postings: defaultdict[int, list[tuple[int, float]]] = defaultdict(list)
        for item, own in enumerate(terms):
            weight = {x: log(1 + (corpus.items - found[x] + 0.5) / (found[x] + 0.5)) * n * (K1 + 1)
                      / (n + K1 * (1 - B + B * len(own) / corpus.mean)) for x, n in Counter(own).items()}
            total = sum(weight.values())
            if weight:
                ways = [t for t in (texts[item], parts[item][0]) if len(t) > 1]
                self.lowest[item] = min(self.least_weight(t, weight) for t in ways) / total
            for x, value in weight.items():
                postings[x].append((item, value / total / self.lowest[item]))
        self.postings = dict(postings)
        self.highest = {x: max(v for _, v in p) for x, p in postings.items()}
        self.blocks = {x: [(p[min(i + BLOCK, len(p)) - 1][0], max(v for _, v in p[i:i + BLOCK]))
                           for i in range(0, len(p), BLOCK)] for x, p in postings.items()}
        self.sorted_terms = np.array(sorted(self.highest), np.int64)
        self.bounds = np.array([self.highest[x] for x in self.sorted_terms.tolist()])

    def terms(self, tokens: list[bytes]) -> np.ndarray:
        """One number for each pair of adjacent words; 0 where the benchmark lacks a word."""
        k = np.fromiter(map(self.number.get, tokens, repeat(0)), np.int64, len(tokens))
        first, second = k[:-1], k[1:]
        return np.where((first > 0) & (second > 0), first * (len(self.number) + 1) + second, 0)

    @staticmethod
    def shingles(tokens: list[bytes], width: int = SHINGLE_WORDS) -> set[tuple[bytes, ...]]:
        return {tuple(tokens[i:i + width])
                for i in range(max(1, len(tokens) - width + 1))} if tokens else set()

    def least_weight(self, tokens: list[bytes], weight: dict[int, float]) -> float:
        """A weight that every passage with ``LEAST_OVERLAP`` of the tokens' shingles has.

        A term is missing only if all shingles around it are. Without repeated
        shingles, no more terms than shingles can be missing: each has a shingle that
        starts or ends with it. A repeated shingle may stand for two. One shingle at
        least is there as a whole.
        """
        width, terms = min(SHINGLE_WORDS, len(tokens)), self.terms(tokens).tolist()
        places = range(len(tokens) - width + 1)
        held = {tuple(tokens[i:i + width]): set(terms[i:i + width - 1]) for i in places}
        missing = int((1 - LEAST_OVERLAP) * len(held) + 1e-9)
        around = Counter(x for own in held.values() for x in own)
        lost = sorted((weight[x] for x, n in around.items() if n <= missing), reverse=True)
        most = missing if len(held) == len(places) else 2 * missing
        return max(sum(weight[x] for x in around) - sum(lost[:most]),
                   min(sum(weight[x] for x in own) for own in held.values()))

    def search(self, passage: set[int], least: float) -> Iterator[tuple[int, float]]:
        """Items whose score for the passage is at least ``least``, by block-max WAND.

        Lists are ordered by their next item. The pivot is the first list at
        which the highest weights add up to ``least``: no earlier item can
        reach it. If the current blocks cannot reach it either, all their items
        are skipped.
        """
        lists = [[p[0][0], 0, p, self.highest[x], self.blocks[x]]
                 for x in passage if (p := self.postings.get(x))]
        while lists:
            lists.sort(key=lambda x: x[0])
            bound, pivot = 0.0, None
            for k, entry in enumerate(lists):
                bound += entry[3]
                if bound >= least:
                    pivot = k
                    break
            if pivot is None:
                return
            item = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == item:
                pivot += 1
            reach, until = 0.0, lists[pivot + 1][0] if pivot + 1 < len(lists) else len(self.ids)
            for entry in lists[:pivot + 1]:
                block = next((b for b in entry[4][entry[1] // BLOCK:] if b[0] >= item), None)
                if block:
                    reach += block[1]
                    until = min(until, block[0] + 1)
            if reach < least:
                target = max(until, item + 1)
            elif lists[0][0] == item:
                score = sum(entry[2][entry[1]][1] for entry in lists[:pivot + 1])
                if score >= least:
                    yield item, score
                target = item + 1
            else:
                target = item
            for entry in lists[:pivot + 1]:
                at, postings = entry[1], entry[2]
                while at < len(postings) and postings[at][0] < target:
                    at += 1
                entry[1], entry[0] = at, postings[at][0] if at < len(postings) else None
            lists = [entry for entry in lists if entry[0] is not None]

    def leaks(self, text: str | None) -> dict[int, tuple[float, float, float]]:
        """Verified items of a text: score, share of the question's shingles, of the answer's words.

        Passages are twice as long as the longest item and start half a
        passage apart, so a copied item lies wholly inside one of them.
        """
        tokens, found = words(text), {}
        if len(tokens) < 2 or not len(self.bounds):
            return found
        half, terms = max(self.longest, SHINGLE_WORDS), self.terms(tokens)
        bound, known = np.zeros(len(terms)), np.flatnonzero(terms)
        place = np.searchsorted(self.sorted_terms, terms[known]).clip(max=len(self.bounds) - 1)
        bound[known] = np.where(self.sorted_terms[place] == terms[known], self.bounds[place], 0)
        halves = np.add.reduceat(bound, np.arange(0, len(terms), half))
        for k in np.flatnonzero(halves + np.append(halves[1:], 0) >= LEAST):
            span = slice(k * half, (k + 2) * half)
            passage, runs = set(tokens[span]), {}

            def share(part: set[tuple[bytes, ...]]) -> float:
                width = len(next(iter(part), ()))
                if width and width not in runs:
                    runs[width] = self.shingles(tokens[span], width)
                return len(part & runs[width]) / len(part) if part else 0.0

            for item, scaled in self.search(set(terms[span].tolist()), LEAST):
                score = scaled * self.lowest[item]
                question, whole = share(self.question[item]), share(self.whole[item])
                answer = self.answer[item]
                answered = len(answer & passage) / len(answer) if answer else 1.0
                if whole >= LEAST_OVERLAP or question >= LEAST_OVERLAP and answered >= LEAST_ANSWER:
                    found[item] = max(found.get(item, (0.0,)), (score, question, answered))
        return found


def indexes(items: DataFrame) -> Iterator[Index]:
    """Indexes of at most about ``SHARD_ITEMS`` items that together hold all of ``items``.

    Spark counts the items that hold each term over the whole benchmark, and an index
    is given the counts of its own terms.
    """
    usable = saved(with_computed(
        items.where("text is not null and trim(text) <> ''").select("item_id", "text"),
        ["item_id", "text"], "keys array<long>",
        lambda batch: [[pair_keys(words(t)) for t in batch.column("text").to_pylist()]]), "benchmark-terms")
    count, mean = usable.agg(F.count(F.lit(1)), F.avg(F.size("keys"))).first()
    shards = max(1, ceil(count / SHARD_ITEMS))
    key = F.explode(F.array_distinct("keys")).alias("key")
    holders = saved(usable.select(key).groupBy("key").count(), "benchmark-frequencies")
    for shard in range(shards):
        own = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard)
        known = holders.join(own.select(key), "key", "left_semi").toPandas()
        yield Index([tuple(r) for r in own.select("item_id", "text").orderBy("item_id", "text").collect()],
                    Frequencies(count, mean or 0.0, dict(zip(known["key"].tolist(), known["count"].tolist()))))


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. Returns ``doc_id``, ``item_id``, ``score`` (share of the item's
    BM25 weight), ``question_overlap`` and ``answer_overlap``, one row for each
    pair and row of ``docs``. An item is contained when a passage has 80% of
    its five-word shingles, or 80% of its question's and half of its answer's
    words. An item or question of two to four words is one shingle of that length.
    Null and empty texts and items of a single word are contained in nothing, and a
    question of a single word counts only as part of its item. Repeated items are
    each reported.

    An index takes about ``SHARD_ITEMS`` items to the executors. A larger benchmark is
    dealt into more indexes, each run over all texts; scores don't depend on that.
    """
    types = {"doc_id": docs.schema["doc_id"].dataType, "item_id": items.schema["item_id"].dataType}
    fields = ", ".join(f"{n} {t.simpleString()}" for n, t in types.items())
    schema = StructType.fromDDL(
        fields + ", score double, question_overlap double, answer_overlap double")

    def leaks_of(index: Index) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(k, index.ids[item], *scores)
                        for k, text in enumerate(batch.column("text").to_pylist())
                        for item, scores in index.leaks(text).items()]
                at, ids, *scores = zip(*rows) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(at, pa.int64())),
                     pa.array(ids, item_type), *(pa.array(s, pa.float64()) for s in scores)],
                    schema.names)

        return docs.select("doc_id", "text").mapInArrow(search, schema)

    item_type = to_arrow_type(types["item_id"])
    return reduce(DataFrame.union, map(leaks_of, indexes(items)))


def clean_rows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, all columns unchanged."""
    def without(docs: DataFrame, index: Index) -> DataFrame:
        return rows_where(docs, lambda batch: [
            not index.leaks(t) for t in batch.column("text").to_pylist()])

    return reduce(without, indexes(items), docs)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
