"""The corpus pipeline on a small folder: each stage takes out what it should, and nothing else."""

from __future__ import annotations

import random

import corpus_pipeline


def test_all_stages(spark, tmp_path):
    dice = random.Random(13)
    words = ["".join(dice.choices("abcdefgh", k=5)) for _ in range(400)]

    def text(n):
        return " ".join(dice.choices(words, k=n))

    footer, item = "a footer line on several pages", text(30)
    texts = {i: text(60) for i in range(40)}
    texts |= {i: f"{text(60)}\n{footer}" for i in range(40, 44)}
    near = text(200)
    texts |= {50: near, 51: near + " more", 52: near, 60: f"{text(20)} {item} {text(20)}", 70: None, 71: "", 72: "12 %"}
    rows = [(i, t, "en" if i % 4 else None, "s", len(t or "")) for i, t in texts.items()]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/after {name}")
        docs = spark.read.parquet(f"{tmp_path}/after {name}")
        left[name] = {r.doc_id: r for r in docs.collect()}
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert set(left["language"]) == set(texts) - {70, 71, 72} and {r.lang for r in left["language"].values()} == {"en"}
    assert {i for i, r in left["lines"].items() if r.text != texts[i]} == {40, 41, 42}
    assert len(set(left["near duplicates"]) & {50, 51, 52}) == 1 and len(left["near duplicates"]) == len(texts) - 5
    assert set(left["near duplicates"]) - set(left["benchmark"]) == {60}

    corpus = corpus_pipeline.run(spark, str(tmp_path)).collect()
    n_words = sum(len(r.text.split()) for r in left["benchmark"].values())
    assert abs(sum(len(r.text.split()) for r in corpus) - 1.5 * n_words) <= 2048
    assert all(r.n_chars == len(r.text) and r.doc_id in left["benchmark"] for r in corpus)
