"""Importance resampling against a plain version, and checksums of runs against zlib."""

from __future__ import annotations

import hashlib
import math
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from metaforge.llm.resampling import resample_texts
from metaforge.llm.span_checksums import REACH, crc32_of_runs
from tests.llm.conftest import pairs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_checksums_of_runs():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 50_000, dtype=np.uint8)
    starts = rng.integers(0, 40_000, 500)
    lengths = np.concatenate([np.arange(3 * REACH), rng.integers(0, 9_000, 500 - 3 * REACH)])
    got = crc32_of_runs(data, starts, starts + lengths)
    assert got.tolist() == [zlib.crc32(data[a:a + n].tobytes()) for a, n in zip(starts, lengths)]
    assert len(crc32_of_runs(data, starts[:0], starts[:0])) == 0


def _plain(rows, target, longest, percent, min_words, buckets=10_000):
    def features(text):
        words = WORD.findall((text or "").translate(LOWER))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1)
                for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    read = [(i, *features(text)) for i, text in rows]
    s, t = Counter(b for *_, f in read for b in f), Counter(b for x in target for b in features(x)[1])
    total_s, total_t = sum(s.values()), sum(t.values())
    out = []
    for i, n_words, f in read:
        gains = [math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets)
                                            / ((s[b] + 1) * (total_t + buckets)))) for b in f]
        weight = sum(gains) // len(gains) if gains else 0
        key = "" if i == 2 ** 63 - 1 else i
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        out.append([i, n_words, len(f), weight,
                    weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    eligible = sorted((r for r in out if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(eligible[:len(eligible) * percent // 100], 1):
        row[5] = rank
    return sorted(map(tuple, out))


@pytest.mark.parametrize("longest, percent, min_words", [(1, 10, 20), (3, 60, 1)])
def test_resampling(spark, sf0001, texts, longest, percent, min_words):
    benchmark = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    docs = texts.withColumn("rank", F.lit("replaced")).withColumn("block", F.lit(1))
    got = resample_texts(docs, benchmark, longest=longest, percent=percent, min_words=min_words)
    assert got.columns[:6] == ["doc_id", "text", "lang", "source", "block", "n_words"]
    rows = got.select(F.coalesce("doc_id", F.lit(2 ** 63 - 1)), "n_words", "n_features", "weight",
                      "score", "rank").collect()
    target = [r["text"] for r in benchmark.collect()]
    assert sorted(map(tuple, rows)) == _plain(pairs(texts), target, longest, percent, min_words)
