"""Stages of the corpus pipeline on rows whose ids repeat or are missing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import ROW, STAGES
from metaforge.llm.decontamination import find_benchmark_items
from metaforge.llm.row_filter import rows_in
from metaforge.llm.storage import stored
from metaforge.session import BATCH_BYTES, send_small_batches


def test_rows_without_ids_and_repeated_rows(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs = docs.withColumn("n_words", F.lit("stays")).withColumn("kept", F.lit(0))
    columns = docs.columns
    docs = docs.unionByName(docs).withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, F.col("doc_id")))
    stages = dict(STAGES)
    for name in ("quality rules", "near duplicates", "benchmark decontamination"):
        docs = stored(stages[name](spark, docs, sf0001), "stage")
    assert docs.columns[:-1] == columns and docs.filter("n_words != 'stays'").isEmpty()
    assert 0 < docs.count() == docs.select("text").distinct().count()
    benchmark = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    numbered = docs.withColumn("doc_id", F.monotonically_increasing_id())
    assert find_benchmark_items(numbered, benchmark).isEmpty()


def test_rows_in_a_list(spark):
    rows = spark.createDataFrame([(i % 7 or None, str(i)) for i in range(50)], "id long, text string")
    some = spark.createDataFrame([(3,), (5,), (3,), (None,), (-4,)], "id long")
    kept = rows_in(rows, some, "id").collect()
    assert sorted(r["text"] for r in kept) == sorted(str(i) for i in range(50) if i % 7 in (3, 5))
    assert rows_in(rows, some, "id", listed=False).count() == 50 - len(kept)
    assert rows_in(rows, some.limit(0), "id").isEmpty()


@pytest.mark.parametrize("most", [1_000_000, 0])
def test_leaks_are_dropped_by_a_join(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(corpus_pipeline, "BROADCAST_ROWS", most)
    # The question and the documents are made up for this test.
    item = "The baker sells fresh bread and warm rolls at the old market every single morning before work."
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    texts = [f"Before it. {item} Behind it.", "Nothing of it stands here.", None, item, ""]
    docs = stored(spark.createDataFrame(list(enumerate(texts)), f"{ROW} long, `a.text` string")
                  .select(F.lit(7).alias("doc_id"), F.col("`a.text`").alias("text"), "`a.text`", ROW), "docs")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert sorted(row[ROW] for row in left.collect()) == [1, 2, 4]
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Python" not in plan and "InArrow" not in plan


def test_batches_of_long_texts_are_small(spark):
    key, size = BATCH_BYTES
    session = spark.newSession()
    send_small_batches(session)
    assert session.conf.get(key) == size
    texts = session.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    rows = texts.mapInArrow(lambda batches: (b.slice(0, 1) for b in batches), "text string").count()
    assert 10 <= rows <= 30
    session.conf.set(key, "5000000")
    send_small_batches(session)
    assert session.conf.get(key) == "5000000"
