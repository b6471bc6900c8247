"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ledgerflow.llm import impact_search as S

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(docs, queries, top):
    counts = {i: Counter(terms(t)) for i, t in docs}
    total, length = sum(map(bool, counts.values())), sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    result = []
    for item, text in queries:
        scores = []
        for i, c in counts.items():
            m = 50 + 50 * sum(c.values()) * total // length if length else 0
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c)
            scores += [(-score, i)] if score > 0 else []
        result += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(result)


def search(spark, docs, queries, top, **options):
    found = S.best_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                             spark.createDataFrame(queries, "item_id long, text string"), top, **options)
    return sorted(map(tuple, found.collect()))


@pytest.mark.parametrize("postings", [50, 2000, 1_000_000])
def test_equals_scoring_all_documents(spark, postings):
    draw = random.Random(postings)
    words = [f"W{k}" for k in range(60)] + ["é-ü", "日本", "x1"]
    weights = [1 / (k + 1) for k in range(len(words))]
    docs = [(i, " ".join(draw.choices(words, weights, k=draw.choice([0, 3, 20, 300])))) for i in range(500)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)] + [(2000, None), (2001, "?!")]
    queries = [(k, " ".join(draw.choices(words, k=draw.choice([1, 4, 30])))) for k in range(12)]
    for top in (1, 10, 2000):
        assert search(spark, docs, queries, top, postings=postings) == expected(docs, queries, top)


def test_odd_rows(spark, monkeypatch):
    docs = [(None, "a b"), (3, "a b"), (1, "a b"), (1, "a b"), (5, "c" * 50_000), (6, "")]
    queries = [(1, "B a"), (None, "b"), (2, None), (3, "..."), (4, "unknown"), (1, "B a")]
    found = S.best_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                             spark.createDataFrame(queries, "item_id long, text string")).collect()
    ranked = sorted(((r["item_id"] or 0, r["rank"]), r["doc_id"]) for r in found)
    assert ranked == [((0, 1), 1), ((0, 2), 1), ((0, 3), 3), ((0, 4), None),
                      ((1, 1), 1), ((1, 2), 1), ((1, 3), 3), ((1, 4), None)]
    monkeypatch.setattr(S, "QUERY_BYTES", 2)
    again = S.best_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                             spark.createDataFrame(queries, "item_id long, text string")).collect()
    assert sorted(again, key=str) == sorted(found, key=str)
    empty = spark.createDataFrame([], "doc_id long, text string, n long, terms string")
    assert S.best_documents(empty, spark.createDataFrame(queries, "item_id long, text string")).collect() == []
    assert search(spark, docs, [(9, None)], 5) == []
