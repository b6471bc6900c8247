"""The whole corpus pipeline over a small corpus that the test builds."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_drop_copies_leaks_and_bad_texts_and_mask_personal_data(spark, small_dir, out_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    benchmark = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    # Made up for the test: texts of the corpus's own good documents, copied, joined with a
    # benchmark item, or with an address that belongs to nobody.
    good = labels.where("quality = 1").select("doc_id")
    texts = [r["text"] for r in docs.join(good, "doc_id").where("length(text) > 600").orderBy(
        "doc_id").limit(3).collect()]
    item = benchmark.where("length(text) > 80").orderBy("item_id").first()["text"]
    draw = random.Random(8)

    def shuffled(text: str) -> str:
        return " ".join(draw.sample(text.split(), len(text.split())))

    copied, leaking, personal = map(shuffled, texts)
    made = {10**9: copied, 10**9 + 1: copied, 10**9 + 2: f"{leaking} {item}",
            10**9 + 3: f"{personal} write to nobody@example.org today"}
    base = docs.where("text is not null").limit(1)
    added = spark.createDataFrame(list(made.items()), "id long, made string").crossJoin(base).withColumns(
        {"doc_id": F.col("id").cast(docs.schema["doc_id"].dataType), "text": F.col("made")}).select(*docs.columns)
    docs.unionByName(added).write.parquet(f"{out_dir}/documents.parquet")
    labels.write.parquet(f"{out_dir}/labels.parquet")
    benchmark.write.parquet(f"{out_dir}/benchmark.parquet")

    kept, before = {}, spark.read.parquet(f"{out_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = corpus_pipeline.saved(stage(spark, before, out_dir), name.replace(" ", "-"))
        assert before.columns == docs.columns
        kept[name] = {r["doc_id"] - 10**9: r["text"] for r in before.where("doc_id >= 1000000000").collect()}
    assert set(kept["quality classifier"]) == {0, 1, 2, 3}
    assert set(kept["near duplicates"]) == {0, 2, 3}
    assert set(kept["benchmark decontamination"]) == {0, 3}
    assert "nobody@example.org" not in kept["personal data"][3] and " today" in kept["personal data"][3]
    bad = before.join(labels.where("quality = 0"), "doc_id").count()
    assert bad < 0.05 * labels.where("quality = 0").count()
    mixed = corpus_pipeline.mix_sources(spark, before, out_dir)
    assert mixed.select("doc_id").distinct().join(before, "doc_id", "left_anti").isEmpty()
