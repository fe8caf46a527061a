"""The corpus pipeline over a small made-up corpus: each stage does its part and harms no other document."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

from .odd import ODD_TEXTS, documents, words


def test_rows_with_one_id_keep_their_texts(spark, tmp_path):
    rows = [(1, words(80, 40)), (1, words(81, 50))]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    got = corpus_pipeline.repeated_passages(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.text) for r in got) == sorted(rows)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_stages(spark, tmp_path):
    passage, leak = words(70, 60), words(71, 30)
    good = [words(100 + i, 120) for i in range(60)]
    texts = [*good, *("%%% ".join(words(300 + i, 80).split()) for i in range(30))]
    planted = {
        "copy": good[0],
        "near copy": good[1] + " end",
        "repeats a passage": words(500, 90) + "\n" + passage,
        "repeats it again": words(501, 90) + "\n" + passage + "\n" + words(502, 20),
        "leaks": words(503, 90) + " " + leak,
    }
    ids = {name: len(texts) + i for i, name in enumerate(planted)}
    docs = documents(spark, [*texts, *planted.values(), *ODD_TEXTS])
    docs = docs.withColumns({c: F.lit("x") for c in ("_id", "_other", "key", "cut", "md5", "other", "several", "n", "affected")})  # names a stage could use itself
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 60), 0) for i in range(90)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {*range(60), ids["repeats a passage"], ids["repeats it again"]}
    assert all(got[i].text == good[i] for i in range(60))
    assert got[ids["repeats a passage"]].text == planted["repeats a passage"]
    assert got[ids["repeats it again"]].text == words(501, 90) + "\n" + words(502, 20)
    assert all(len(r.ids) == r.n_tokens for r in got.values())
