"""Exact deduplication in one batch, in several, and after a stop."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections import defaultdict

from pyspark.sql import functions as F

from metaforge.llm.digest_index import DigestIndex
from metaforge.llm.storage import new_location
from tests.llm.conftest import pairs

LAST = 2 ** 63 - 1


def _index(spark, location=None, buckets=None):
    return DigestIndex(spark, f"digests_{uuid.uuid4().hex}",
                       location or new_location(spark, "index"), buckets=buckets)


def _digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).digest()


def _rows(df):
    return sorted(map(tuple, df.select(
        F.coalesce("doc_id", F.lit(LAST)), F.coalesce("keep_id", F.lit(LAST)), "group_size",
        "kept", F.hex("digest")).collect()))


def test_one_batch(spark, texts):
    groups = defaultdict(list)
    for i, text in pairs(texts):
        groups[_digest(text)].append(i)
    want = sorted((i, min(ids), len(ids), i == min(ids), digest.hex().upper())
                  for digest, ids in groups.items() for i in ids)
    got = _index(spark).deduplicate(texts.withColumn("kept", F.lit("replaced"))
                                    .withColumn("row", F.lit(1)), "first")
    assert got.columns == ["doc_id", "text", "lang", "source", "row", "keep_id", "group_size",
                           "kept", "digest"]
    assert _rows(got) == want


def test_batches_and_restart(spark, documents):
    location = new_location(spark, "index")
    index = _index(spark, location, buckets=4)
    old, new = documents.filter("doc_id % 2 = 0"), documents.filter("doc_id % 3 = 0")
    first = _rows(index.deduplicate(old, "old"))
    size = index.read().count()
    assert size == sum(r[3] for r in first)
    assert _rows(index.deduplicate(old, "old")) == first and index.read().count() == size

    index = _index(spark, location, buckets=4)  # as a later session would open it
    seen = {_digest(text): i for i, text in sorted(pairs(old), reverse=True)}
    for i, keep_id, _, kept, digest in _rows(index.deduplicate(new, "new")):
        if (earlier := seen.get(bytes.fromhex(digest))) is not None:
            assert not kept and keep_id == earlier
        else:
            assert kept == (i == keep_id)
    digests = index.read().select("digest")
    assert digests.count() == digests.distinct().count() > size


def test_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "a b")] * 3 + [(None, "a\nb")], "doc_id long, text string")
    got = _index(spark).deduplicate(rows, "x").collect()
    assert [r["keep_id"] for r in got] == [1] * 4 and sum(r["kept"] for r in got) == 1


def test_index_is_not_shuffled(spark, documents):
    index = _index(spark)
    index.deduplicate(documents, "all")
    plan = documents.select(F.unhex(F.sha2("text", 256)).alias("digest")).join(
        index.read().hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
