"""Near copies against the comparison of all pairs of texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import signature_join as J


def shingle_set(text):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i:i + 5]) for i in range(max(1, len(tokens) - 4))} if tokens else set()


def expected(rows):
    """Components of all pairs that reach 85%, as (n_shingles, component_id, kept) by id."""
    sets = {i: shingle_set(t) for i, t in rows}
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= 85 * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    return {i: (len(s), top(i), top(i) == i) for i, s in sets.items()}


def group(draw, size, length, edits, words):
    """A text and ``size`` copies of it, each with up to ``edits`` other words."""
    base = draw.choices(words, k=length)
    for _ in range(size):
        copy = list(base)
        for _ in range(draw.randint(0, edits)):
            copy[draw.randrange(length)] = draw.choice(words)
        yield " ".join(copy)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    words = [f"Word{k}" for k in range(3000)]
    line = " ".join(draw.choices(words, k=30))
    texts = [*group(draw, 150, 200, 9, words), *group(draw, 40, 60, 2, words), *group(draw, 30, 6, 1, words)]
    texts += [t for _ in range(40) for t in group(draw, 2, 100, 3, words)]
    texts += [f"{line} {' '.join(draw.choices(words, k=50))}" for _ in range(80)]  # a common line, else different
    texts += [texts[3].upper(), texts[3].replace(" ", "\n "), "a b", "A  b", "b a", "", " \t", None]
    draw.shuffle(texts)
    return list(enumerate(texts, 10))


# Small lists and blocks take large groups apart, as happens with millions of copies.
@pytest.mark.parametrize("sizes", [{}, {"list_texts": 40, "block_shingles": 15_000}])
def test_equals_comparing_all_pairs(spark, rows, sizes):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    docs = docs.withColumns({c: F.lit(2.5) for c in ("same", "signature", "component", "n_shingles", "near")})
    found = {r["doc_id"]: tuple(r)[1:] for r in J.near_copies(docs, **sizes).collect()}
    assert found == expected(rows)


def test_odd_rows(spark):
    text = "one text with more than five words"
    rows = [(None, text), (None, None), (4, text), (4, text), (2, text), (7, "one " * 60_000), (8, "x" * 60_000),
            (9, "first of two texts under one id"), (9, "second of two texts under the same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, J.near_copies(docs).collect()), key=str)
    assert found == sorted([(None, 3, None, True), (None, 0, None, True), (4, 3, 2, False), (4, 3, 2, False),
                            (2, 3, 2, True), (7, 1, 7, True), (8, 1, 8, True), (9, 3, 9, True), (9, 4, 9, True)], key=str)
    assert J.near_copies(docs.limit(0)).collect() == []


def test_close_copies_have_about_one_link_each(spark):
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join([*base[:i % 140], f"new{i}", *base[i % 140 + 1:]]) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    live = J.posted(J.signed(docs, 5))
    found = J.candidates(live, 10_000)
    assert live.count() - 1 <= found.count() <= 1.5 * live.count()
