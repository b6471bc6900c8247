"""Text operators against plain versions of what they compute, and held-out quality."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import (
    decontamination,
    exact_search,
    fair_queue,
    jaccard_forest,
    markov_lm,
    personal_data,
    quality,
    site_style,
)

RULES = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_language_model_counts_and_held_out_gain(spark, small_dir):
    found = markov_lm.score_documents(spark, small_dir).toPandas().set_index("doc_id")
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in texts.items()}
    counts = Counter(w for i, t in tokens.items() if crc32(str(i).encode()) % 7 != 2 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for i in list(tokens)[:200]:
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens[i])
        row = found.loc[i]
        assert math.isclose(row["base_score"], base, rel_tol=1e-9)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]), total)
    held_out = found[found["held_out"]]
    assert held_out["score"].sum() > held_out["base_score"].sum() * 0.97  # logarithms are negative


def test_forward_recursion_equals_one_long_product():
    draw = np.random.default_rng(1)
    model = markov_lm.States.from_counts(draw.random(3), draw.random((3, 3)),
                                         draw.random((markov_lm.CLASSES, 3)))
    lengths = [1, 5, markov_lm.WINDOW, markov_lm.WINDOW + 1, 4 * markov_lm.WINDOW + 7]
    classes, ends = draw.integers(0, markov_lm.CLASSES, sum(lengths)), np.cumsum(lengths)
    for end, length, got in zip(ends, lengths, model.forward(classes, ends)):
        state, total = model.first, 0.0
        for k, c in enumerate(classes[end - length:end]):
            state = (state if k == 0 else state @ model.change) * model.emit[c]
            total += math.log10(state.sum())
            state = state / state.sum()
        assert math.isclose(got, total, rel_tol=1e-9)


def test_expected_counts_equal_one_long_recursion(monkeypatch):
    monkeypatch.setattr(markov_lm, "WINDOW", 8)
    monkeypatch.setattr(markov_lm, "SIDE_BY_SIDE", 3)
    draw = np.random.default_rng(2)
    model = markov_lm.States.from_counts(draw.random(3), draw.random((3, 3)),
                                         draw.random((markov_lm.CLASSES, 3)))
    lengths = np.array([1, 5, 8, 9, 16, 43, 2])
    classes, ends = draw.integers(0, 50, lengths.sum()), np.cumsum(lengths)
    found = np.zeros(3), np.zeros((3, 3)), np.zeros((markov_lm.CLASSES, 3))
    model.expected(classes, ends - lengths, ends, *found)
    first, change, emit = (np.zeros_like(x) for x in found)
    for begin, end in zip(ends - lengths, ends):
        text = classes[begin:end]
        ahead, back = [model.first * model.emit[text[0]]], [np.ones(3)]
        for c in text[1:]:
            ahead.append(ahead[-1] @ model.change * model.emit[c])
        for c in text[:0:-1]:
            back.insert(0, model.change @ (model.emit[c] * back[0]))
        whole = ahead[-1].sum()
        first += ahead[0] * back[0] / whole
        for i, c in enumerate(text):
            emit[c] += ahead[i] * back[i] / whole
            if i:
                change += model.change * np.outer(ahead[i - 1], model.emit[c] * back[i]) / whole
    for got, right in zip(found, (first, change, emit)):
        np.testing.assert_allclose(got, right, rtol=1e-8)


def test_quality_on_held_out_labels(spark, small_dir):
    found = quality.score_quality(spark, small_dir).join(
        spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert (found["predicted"] == found["quality"]).mean() > 0.95


def test_links_equal_all_pairs(spark):
    draw = random.Random(4)
    texts = []
    for _ in range(6):
        first = [f"w{draw.randrange(400)}" for _ in range(draw.randrange(3, 120))]
        for _ in range(15):
            copy = list(first)
            for _ in range(draw.randrange(3)):
                copy[draw.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy))
    shingles = [{tuple(t.split()[i:i + 5]) for i in range(max(1, len(t.split()) - 4))} for t in texts]
    linked = [[j for j, b in enumerate(shingles) if j != i and len(a & b) >= 0.8 * len(a | b)]
              for i, a in enumerate(shingles)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in jaccard_forest.near_duplicates(rows).collect()}
    assert [found[i]["n_links"] for i in range(len(texts))] == [len(x) for x in linked]
    assert all(found[i]["class_id"] == found[j]["class_id"] for i, x in enumerate(linked) for j in x)


def test_prefixes_get_shorter_until_recall_is_reached(spark, monkeypatch):
    """Pairs right above the threshold: whole paths would miss some of them."""
    texts = []
    for pair in range(400):
        words = [f"p{pair}w{i}" for i in range(104)]
        texts += [" ".join(words), " ".join([*words[:93], *(f"p{pair}e{i}" for i in range(11))])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    used = []
    monkeypatch.setattr(jaccard_forest, "meetings",
                        lambda texts, length, make=jaccard_forest.meetings: used.append(length) or make(texts, length))
    found = jaccard_forest.near_duplicates(rows).collect()
    assert used[-1] < jaccard_forest.LEVELS
    assert sum(r["n_links"] == 1 for r in found) >= 0.98 * len(texts)
    assert all(r["class_id"] == r["doc_id"] - r["doc_id"] % 2 for r in found if r["n_links"])


def test_recall_is_measured_on_every_text_that_meets_another(spark):
    n = 10_000
    one, other = bytes(320), bytes([1]) * 320
    ids = spark.range(2 * n).withColumnRenamed("id", "doc_id")
    docs = ids.withColumn("text", F.lit("the same few words"))
    texts = ids.withColumn("paths", F.when(F.col("doc_id") == 2 * n - 1, F.lit(other)).otherwise(F.lit(one)))
    met = ids.where("doc_id % 2 = 1").withColumn("least", F.col("doc_id") - 1)
    shares = jaccard_forest.recall_by_length(docs, texts, met, 5, 0.8)
    assert shares == [(n - 1) / n] * jaccard_forest.LEVELS


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_forest, "BLOCK_TEXTS", 7)
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join([*base, f"end{i}"]) for i in range(40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = jaccard_forest.near_duplicates(rows).collect()
    assert {(r["class_id"], r["n_links"]) for r in found} == {(0, 39)}


def test_search_skips_no_item():
    draw = random.Random(7)
    items = [(i, " ".join(f"w{draw.randrange(30)}" for _ in range(draw.randrange(2, 25)))) for i in range(150)]
    index = decontamination.Index(items)
    for _ in range(300):
        passage = {t for _, text in draw.sample(items, 2) for t in index.terms(decontamination.words(text)).tolist()}
        for least in (0.1, 0.4, 0.8):
            scores = Counter()
            for term in passage:
                for item, weight in index.postings.get(term, ()):
                    scores[item] += weight
            found = {item for item, _ in index.search(passage, least)}
            assert {i for i, s in scores.items() if s > least + 1e-9} <= found
            assert found <= {i for i, s in scores.items() if s > least - 1e-9}


def test_scores_do_not_depend_on_how_a_benchmark_is_split(spark, monkeypatch):
    draw = random.Random(3)
    items = [(i, " ".join(f"w{draw.randrange(12)}" for _ in range(draw.randrange(1, 15)))) for i in range(60)]
    texts = [(i, f"before {items[i][1]} after") for i in range(40)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (60, None), (61, " ")], "item_id long, text string")
    whole = sorted(decontamination.find_leaks(rows, benchmark).collect())
    monkeypatch.setattr(decontamination, "SHARD_ITEMS", 17)
    split = sorted(decontamination.find_leaks(rows, benchmark).collect())
    assert [r[:2] for r in whole] == [r[:2] for r in split] and len(whole) > 30
    assert np.allclose([r[2:] for r in whole], [r[2:] for r in split])


def contained(item: str, text: str) -> bool:
    """Whether a text of one passage contains an item, by comparing all their words."""
    def share(part):
        width = min(5, len(part))
        runs = [{tuple(t[i:i + width]) for i in range(len(t) - width + 1)} for t in (part, text.split())]
        return len(runs[0] & runs[1]) / len(runs[0]) if len(part) > 1 else 0

    question, answer = (x.split() for x in decontamination.question_and_answer(item))
    answered = len(set(answer) & set(text.split())) / len(set(answer)) if answer else 1
    return share(question + answer) >= 0.8 or share(question) >= 0.8 and answered >= 0.5


@pytest.mark.parametrize("vocabulary", [3, 40, 2000])
def test_leaks_equal_verification_of_all_items(vocabulary):
    draw = random.Random(vocabulary)

    def some(least, most):
        return [f"w{draw.randrange(vocabulary)}" for _ in range(draw.randrange(least, most))]

    items = [" ".join(some(0, 25) + ["why?"] + some(1, 30)) for _ in range(120)]
    items += [" ".join(some(2, 6)) for _ in range(40)] + [" ".join(some(70, 71))]
    index, hits = decontamination.Index(list(enumerate(items))), 0
    for _ in range(400):
        question, answer = (x.split() for x in decontamination.question_and_answer(draw.choice(items)))
        kept = draw.sample(answer, draw.randrange(len(answer) + 1))
        cut = draw.randrange(1 + len(question) // 4)
        text = " ".join((some(0, 20) + question[cut:] + draw.choice([kept, answer]) + some(0, 20))[:140])
        expected = {i for i, item in enumerate(items) if contained(item, text)}
        assert set(index.leaks(text)) == expected
        hits += len(expected)
    assert hits > 200


def test_short_items_and_reworded_answers_are_found():
    items = ["name the largest planet", "a b c d e f g h? " + " ".join(f"x{i}" for i in range(20))]
    index = decontamination.Index(list(enumerate(items)))
    around = " ".join(f"filler{i}" for i in range(60))
    reworded = "a b c d e f g h? " + " ".join(f"x{i} so" for i in range(19, 8, -1))
    assert set(index.leaks(f"{around} {items[0]} {around}")) == {0}
    assert set(index.leaks(f"{around} {reworded} {around}")) == {1}


def test_rules_equal_the_plain_patterns():
    draw = random.Random(2)
    parts = ["1", "23", "456", "7890", "@", ".", ".", "-", "+", "a", "b.c", " ", "(", ")", "é", "_",
             "4111111111111111", "255"]
    for _ in range(20_000):
        text, spans = "".join(draw.choice(parts) for _ in range(draw.randrange(1, 22))), []
        for kind, pattern in RULES.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if (kind == "email" or kind == "phone" and 9 <= len(digits) <= 15
                        or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                        or kind == "card" and 12 <= len(digits) <= 19 and personal_data.luhn(digits)):
                    spans.append((*m.span(), kind))
        assert personal_data.rule_spans(text) == sorted(
            spans, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


def test_model_adds_cards_with_a_wrong_digit():
    # Numbers and addresses are made up for this test.
    texts = [f"pay 4111111111111111 to a{i}@b.org from 10.0.0.{i} or call +1 (555) 010-{1000 + i} soon"
             for i in range(60)] + [f"key {i}f3a9 and a year like {1900 + i}" for i in range(60)]
    text = "card 4111111111111112 in 1999"
    assert personal_data.all_spans(text, personal_data.train(texts), []) == [(5, 21, "card")]


def test_model_adds_phones_without_a_plus_sign():
    # Numbers and addresses are made up for this test.
    texts = [f"pay 4111111111111111 to a{i}@b.org from 10.0.0.{i} or call +1 (555) 010-{1000 + i} soon"
             for i in range(60)] + [f"key {i}f3a9 and a year like {1900 + i}" for i in range(60)]
    texts += [f"or +1-555-010-{1000 + i}" for i in range(60)]
    texts += [f"or call (555) 010-{1000 + i} on 2024-01-{10 + i % 20} at 10:30" for i in range(300)]
    model = personal_data.train(texts)
    for number in ("(555) 010-1234", "555-010-1234", "1 (555) 010-7777"):
        assert personal_data.all_spans(f"please call {number}, thanks", model, []) == [(12, 12 + len(number), "phone")]
    assert personal_data.all_spans("on 2024-01-15 at 10:30 or 2024-01-16 10:30", model, []) == []


@pytest.mark.parametrize("count", [1, 700])
def test_top_k_equals_sorting_all_scores(spark, monkeypatch, count):
    monkeypatch.setattr(exact_search, "CELL_CANDIDATES", 200)
    monkeypatch.setattr(exact_search, "CELL_QUERIES", 10)
    values = np.random.default_rng(3).integers(-9, 9, (count, 6)) / 64
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<float>")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"])
             for r in exact_search.top_k(rows, F.col("vec_id") % 20 == 0, 5).collect()}
    whole = np.floor(values * 64)
    for q in range(0, count, 20):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(count), -score)) if i != q][:5]
        assert [found.pop((q, r)) for r, _ in enumerate(best, 1)] == [(i, score[i]) for i in best]
    assert not found


def test_mix_meets_its_targets(spark):
    rows = [(i, "abcd"[min(3, i * i % 7)] if i % 11 else None, 1 + i % 9) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long")
    queue = fair_queue.fair_queue(docs, F.col("words")).toPandas()
    per_source = queue.assign(taken=queue["size"] * queue["plays"]).groupby("source", dropna=False).agg(
        {"target": "first", "taken": "sum", "source_size": "first", "size": "sum"})
    assert (per_source["source_size"] == per_source["size"]).all() and queue["plays"].max() <= 3
    assert ((per_source["taken"] - per_source["target"]).abs() <= 30).all()
    assert math.isclose(per_source["target"].sum(), queue["size"].sum())
    again = fair_queue.fair_queue(docs.repartition(7), F.col("words")).toPandas()
    assert dict(zip(again["doc_id"], again["plays"])) == dict(zip(queue["doc_id"], queue["plays"]))


def test_frame_of_a_site_is_cut(spark):
    body = "<div class=top>Welcome to our site</div><div class=c><p>story {0}<p>more {0}</div><div class=b>All rights</div>"
    pages = spark.createDataFrame([(i, f"http://x.org/{i}", body.format(i)) for i in range(12)],
                                  "page_id long, url string, html string")
    assert {r["text"] for r in site_style.extract_main_text(pages).collect()} == {
        f"story {i}\nmore {i}" for i in range(12)}


@pytest.mark.parametrize("html", [
    "<html><head><title>t</title><body><p>story</p></body></html>",
    "<html><head><meta charset=utf-8><title>t</title><p>story</html>",
    "<head><title>t</title>story",
    "<body class='has-sidebar'><p>story</p></body>",
    "<body class='no-sidebar widget'><main id=search><p>story</p></main></body>",
    "<article class=related><div class='article-header'><h1>story</h1></div></article>",
    "<body><div class='wide sidebar'>links</div><p>story</p></body>",
])
def test_layout_classes_and_open_heads_hide_no_text(html):
    assert site_style.Page(html).main_text(frozenset()) == "story"


def test_site_style_decides_on_pages_with_articles(spark):
    notice = "<p>Read all our stories every day, wherever you are</p>"
    pages = {
        "notice": "<article><h1>title {0}</h1><p>story {0}</p>" + notice + "</article><div>All rights</div>",
        "teaser": "<div><p>the long main story number {0}</p></div><article><p>read more</p></article>",
        "copies": "<article><p>one story</p></article><div>All rights</div>",
    }
    rows = [(i, f"http://{host}.org/{i}", html.format(i)) for host, html in pages.items() for i in range(12)]
    made = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {(r["url"], r["text"]) for r in site_style.extract_main_text(made).collect()}
    texts = {"notice": "title {0}\nstory {0}", "teaser": "the long main story number {0}", "copies": "one story"}
    assert found == {(f"http://{host}.org/{i}", text.format(i)) for host, text in texts.items() for i in range(12)}
