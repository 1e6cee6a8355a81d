"""The stages of the corpus pipeline, one after the other, on documents with planted cases."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

PLANTED = 10_000_000


def test_planted_documents(spark, small_dir, scratch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    item = spark.read.parquet(f"{small_dir}/benchmark.parquet").where("length(text) > 200").first().text
    plain = " ".join(f"word{i}" for i in range(200))
    # Made up for this test.
    texts = [plain, plain, plain.replace("word77", "Other"), f"Before it. {item} After it.", "Write to someone@mail.example today.", None, "", "one word more é漢😀"]
    rows = [(PLANTED + i, text) for i, text in enumerate(texts)]
    planted = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(None).cast(t) for c, t in documents.dtypes if c not in ("doc_id", "text")})
    documents.unionByName(planted).write.parquet(f"{scratch}/documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copy(f"{small_dir}/{name}.parquet", f"{scratch}/{name}.parquet")

    left = {row.doc_id - PLANTED: row for row in corpus_pipeline.run(spark, f"file://{scratch}").where(F.col("doc_id") >= PLANTED).collect()}
    assert sorted(left) == [0, 4, 5, 6, 7]
    assert left[0].text == plain and left[7].text == texts[7]
    assert "someone" not in left[4].text and left[4].text.startswith("Write to ")
    assert [(left[i].text, list(left[i].ids)) for i in (5, 6)] == [("", []), ("", [])]


def test_stages_keep_the_columns_of_documents(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, small_dir).columns == documents.columns, name
