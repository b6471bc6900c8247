"""Every text operator on odd rows, on no rows, and on tables with extra columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerflow.llm import (
    decontamination,
    exact_search,
    fair_queue,
    jaccard_forest,
    markov_lm,
    personal_data,
    quality,
    revisits,
    site_style,
    token_counts,
)

# Made up for these tests: nulls, blanks, a repeated text, one very long word,
# characters beyond the first plane and a control character.
TEXTS = [None, "", "  \n\t ", "same words in both rows here", "same words in both rows here",
         "x" * 50_000, "word " * 30_000, "🙂 é\x00   42", "1" * 20_000, "@" * 500, "+1" * 500,
         "0" * 5000 + ".1.1.1", "12 3.4 (5) " * 3000]
EXTRA = ("score", "class_id", "x", "size", "target", "finish", "same", "copies", "text_", "_id", "_at",
         "plays", "item_id", "component", "node", "shown", "host", "cut", "part", "kind", "draw")


def table(spark, rows, schema, extra=EXTRA):
    made = spark.createDataFrame(rows, schema)
    return made.withColumns({c: F.lit(1.5) for c in extra if c not in made.columns})


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 4 == 0 else f"s{i % 3}", None) for i, t in enumerate(TEXTS)]
    return table(spark, rows, "doc_id long, text string, lang string, source string, n_chars long").cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, None) for i in range(9)] + [(10, None, 1)],
                                 "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(0, None), (1, ""), (2, "one"), (3, "same words in both rows here")],
                                 "item_id long, text string")


def operators(labels, items):
    return {
        "markov": lambda d: markov_lm.score_texts(d, F.lit(True), rounds=1),
        "quality": lambda d: quality.classify(d, labels),
        "near": jaccard_forest.near_duplicates,
        "queue": lambda d: fair_queue.fair_queue(d, fair_queue.word_count(F.col("text"))),
        "personal": personal_data.find_personal_data,
    }


@pytest.mark.parametrize("name", ["markov", "quality", "near", "queue", "personal"])
def test_every_row_has_a_result(docs, labels, items, name):
    run = operators(labels, items)[name]
    assert sorted(r["doc_id"] for r in run(docs).collect()) == list(range(len(TEXTS)))
    assert run(docs.limit(0)).collect() == []


def test_near_duplicates_of_odd_rows(docs):
    found = {r["doc_id"]: (r["class_id"], r["n_links"])
             for r in jaccard_forest.near_duplicates(docs).collect()}
    assert found[3] == (3, 1) and found[4] == (3, 1)
    assert all(found[i] == (i, 0) for i in found if i not in (3, 4))


def test_leaks_of_odd_rows(docs, items):
    found = decontamination.find_leaks(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(3, 3), (4, 3)]
    assert decontamination.find_leaks(docs, items.limit(0)).collect() == []


def test_token_counts_of_odd_rows(docs, vocabulary):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    for row in token_counts.count_tokens(docs, vocabulary).collect():
        assert row["n_tokens"] == len(model.encode(TEXTS[row["doc_id"]] or ""))


def test_pages(spark):
    rows = [(1, None, None), (2, "", ""), (3, "http://a.org", "<p>open <b>a &amp; b<p>second<script>x</p>"),
            (3, "http://a.org", "<article><nav>menu</nav>the  <i>text</i></article><p>rest"),
            (None, "no url", "plain &lt; text")]
    pages = table(spark, rows, "page_id long, url string, html string")
    found = sorted((r["text"], r["n_chars"]) for r in site_style.extract_main_text(pages).collect())
    assert found == [("", 0), ("", 0), ("open a & b\nsecond", 17), ("plain < text", 12), ("the text", 8)]
    assert site_style.extract_main_text(pages.limit(0)).collect() == []


def test_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, [0.5, 0.5]),
            (5, [0.5, 0.5]), (6, []), (None, [1.0, 1.0]), (7, [float("inf"), 0.0])]
    vectors = table(spark, rows, "vec_id long, embedding array<float>")
    found = exact_search.top_k(vectors, F.col("vec_id") == 0, 3).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(4, 2048), (5, 2048), (6, 0)]
    assert exact_search.top_k(vectors.limit(0), F.lit(True)).collect() == []


def test_revisits(spark):
    tag = {"ETag": '"a"', "Content-Type": "text/html", "Age": "1"}
    rows = [(1, "http://www.A.org/x/?b=2&a=1", 100, "response", tag),
            (2, "https://a.org/x?a=1&b=2&utm_source=f#top", 200, "revisit", {"etag": 'W/"a"', "age": "9",
                                                                             "content-type": "no"}),
            (3, "http://a.org/x?a=1&b=2", 100, "revisit", {}), (4, None, 300, "revisit", None),
            (5, "a.org/x?a=1&b=2", 90_000, "revisit", {"etag": '"b"'}),
            (6, "a.org/x?a=1&b=2", 90_001, "revisit", None), (7, "a.org/x", 5, "other", None)]
    captures = table(spark, rows, "record_id long, url string, t long, kind string, headers map<string,string>"
                     ).withColumn("captured_at", F.timestamp_seconds("t"))
    found = {r["record_id"]: (r["refers_to"], r["outcome"], r["headers"])
             for r in revisits.resolve_revisits(captures).collect()}
    merged = {"etag": 'W/"a"', "content-type": "text/html", "age": "9"}
    assert found == {2: (1, "resolved", merged), 3: (None, "no response", None),
                     4: (None, "no response", None), 5: (1, "changed", None),
                     6: (1, "unproven", {"etag": '"a"', "content-type": "text/html", "age": "1"})}
    assert revisits.resolve_revisits(captures.limit(0)).collect() == []


def test_null_and_repeated_ids_keep_their_rows(spark):
    story = "one story of more than five words {}"
    rows = [(None, story.format("a"), "s"), (None, story.format("b") * 2, "s"), (1, story.format("c") * 3, "s"),
            (1, story.format("c") * 3, "s"), (1, "other words under the same id as before", "s"),
            (2, "other words under the same id as before", "s"), (0, "other words under the same id as before", "s")]
    docs = table(spark, rows, "doc_id long, text string, source string")
    kept = jaccard_forest.one_of_each(docs)
    expected = sorted([rows[0], rows[1], rows[2], rows[6]], key=str)
    assert sorted((tuple(r)[:3] for r in kept.collect()), key=str) == expected
    mixed = fair_queue.mixed(docs, fair_queue.word_count(F.col("text")))
    # One source fills the whole budget once, so every row is played once.
    assert sorted((tuple(r)[:3] for r in mixed.collect()), key=str) == sorted(rows, key=str)


def test_pipeline_stages_keep_the_columns(spark, docs, labels, items, out_dir):
    labels.write.parquet(f"{out_dir}/labels.parquet")
    items.write.parquet(f"{out_dir}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        for rows in (docs, docs.limit(0)):
            result = stage(spark, rows, out_dir)
            assert result.columns == docs.columns, name
            result.count()
