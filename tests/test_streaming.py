"""Streaming jobs equal their batch counterparts, whatever the batches and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from metaforge.operators import semantic as S
from metaforge.operators.chat import message_items
from metaforge.plans import publish as P
from metaforge.streaming import jobs as J
from metaforge.sources.tables import Tables


def split_into_files(spark, df, folder, parts, seed=7):
    """Write ``df`` as ``parts`` files in a shuffled order of rows."""
    shuffled = df.withColumn("_r", F.rand(seed)).withColumn(
        "_part", (F.col("_r") * parts).cast("int"))
    for p in range(parts):
        shuffled.filter(F.col("_part") == p).drop("_r", "_part").coalesce(1).write.parquet(
            f"{folder}/part={p:03d}")
    return [f"{folder}/part={p:03d}" for p in range(parts)]


def staged_source(spark, chunks, source, upto):
    """Copy the first ``upto`` chunks into the stream's source folder (one file each)."""
    for i, chunk in enumerate(chunks[:upto]):
        target = f"{source}/chunk-{i:03d}.parquet"
        if not os.path.exists(target):
            for f in os.listdir(chunk):
                if f.endswith(".parquet"):
                    os.link(os.path.join(chunk, f), target)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def fact(spark, sf001):
    return Tables(spark, sf001).fact_nation_orders


def test_daily_revenue_survives_restart(spark, fact, scratch):
    chunks = split_into_files(spark, fact, f"{scratch}/chunks", 5)
    src = f"{scratch}/src"
    os.makedirs(src)
    staged_source(spark, chunks, src, 2)

    def stream():
        return J.read_stream(spark, src, "fact_nation_orders", 1)

    J.keep_daily_revenue(stream(), f"{scratch}/t", f"{scratch}/ck")
    staged_source(spark, chunks, src, 5)
    got = J.keep_daily_revenue(stream(), f"{scratch}/t", f"{scratch}/ck")
    want = fact.groupBy("orderdate", "nation").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    assert rows(got) == rows(want)


def test_fact_upsert_equals_dedupe(spark, fact, scratch):
    chunks = split_into_files(spark, fact, f"{scratch}/chunks", 4, seed=11)
    src = f"{scratch}/src"
    os.makedirs(src)
    staged_source(spark, chunks, src, 1)

    def stream():
        return J.read_stream(spark, src, "fact_nation_orders", 1)

    J.upsert_fact_loads(stream(), f"{scratch}/t", f"{scratch}/ck")
    staged_source(spark, chunks, src, 4)
    got = J.upsert_fact_loads(stream(), f"{scratch}/t", f"{scratch}/ck")
    assert rows(got) == rows(S.dedupe_fact_loads(fact))
    # Each batch stored its own loads only.
    stored = spark.read.parquet(f"{scratch}/t").count()
    assert stored <= fact.count()
    assert rows(J.compact_fact_loads(spark, f"{scratch}/t", f"{scratch}/compact")) == rows(got)


def test_message_stream_drops_copies_across_batches(spark, sf001, scratch):
    msgs = Tables(spark, sf001).chat_messages
    # copies of every tenth message land in another file than the first copy
    copies = msgs.filter(F.col("turn") % 10 == 1)
    chunks = split_into_files(spark, msgs.unionByName(copies), f"{scratch}/chunks", 4, seed=3)
    src = f"{scratch}/src"
    os.makedirs(src)
    staged_source(spark, chunks, src, 4)
    got = J.flatten_message_stream(J.read_stream(spark, src, "chat_messages", 1),
                                   f"{scratch}/items", f"{scratch}/ck")
    assert rows(got.select(*message_items(msgs).columns)) == rows(message_items(msgs))


def test_column_publish_stream_equals_batch_merge(spark, sf001, scratch):
    t = Tables(spark, sf001)
    chunks = split_into_files(spark, t.info_columns, f"{scratch}/chunks", 3, seed=5)
    src = f"{scratch}/src"
    os.makedirs(src)
    staged_source(spark, chunks, src, 3)
    got = J.publish_column_stream(t, J.read_stream(spark, src, "info_columns", 1),
                                  f"{scratch}/incoming", f"{scratch}/ck")
    assert rows(got) == rows(P.upsert_assets(spark, sf001))


def test_streamed_columns_get_their_ids_from_the_merge_alone(spark, sf0001, scratch):
    source = J.read_stream(spark, J.stream_source(sf0001, "info_columns"), "info_columns")
    merged = J.publish_column_stream(Tables(spark, sf0001), source, f"{scratch}/t", f"{scratch}/c")
    arrived = spark.read.parquet(f"{scratch}/t")
    assert arrived.count() and not arrived.filter("id is not null").count()
    assert not merged.join(arrived.select("path"), "path", "left_semi").filter("id is null").count()
