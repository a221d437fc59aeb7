"""Quality rules, tokenization, language model and sharding."""

from __future__ import annotations

import math
import os
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metaforge.llm import language_model as lm
from metaforge.llm.outliers import chi_square_cdf, document_quality, judge_documents
from metaforge.llm.sharding import communication_matrix, draw_hypergeometric, shuffle_into_shards
from metaforge.llm.tokens import decode_ids, encode_texts
from tests.llm.conftest import pairs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _statistics(text):
    text = text or ""
    words, lines, repeated = WORD.findall(text), set(), 0
    for line in filter(WORD.search, text.split("\n")):
        repeated += line in lines
        lines.add(line)
    windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
    twice = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1
             for j in range(8)}
    return (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), repeated, len(twice))


def test_text_statistics(texts):
    got = judge_documents(texts).select(
        F.coalesce("doc_id", F.lit(2 ** 63 - 1)), "n_words", "word_chars", "n_symbols",
        "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(tuple, got)) == sorted((i, *_statistics(t)) for i, t in pairs(texts))


def test_quality_rules_find_labelled_junk(spark, data_root):
    """Labels are not used by the rules, so all of them are held out."""
    base = f"{data_root}/sf0.1"
    judged = document_quality(spark, base).join(
        spark.read.parquet(f"{base}/labels.parquet"), "doc_id").filter("not base_failed")
    shares = {r["quality"]: r["kept"] for r in judged.groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.995
    assert shares[0] < 0.25


def test_chi_square():
    assert chi_square_cdf(9.488, 4) == pytest.approx(0.95, abs=1e-4)


def test_tokens_equal_the_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    want = []
    for i, text in pairs(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((i, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    got = decode_ids(encode_texts(texts.select("doc_id", "text"), path), path).collect()
    assert sorted((2 ** 63 - 1 if r["doc_id"] is None else r["doc_id"],
                   np.frombuffer(r["token_ids"], "<u4").tolist(), r["decoded"]) for r in got
                  ) == sorted(want)


def _tokens(text):
    return [*WORD.findall((text or "").translate(LOWER)), None]


def test_language_model(texts):
    docs = texts.select("doc_id", "text")
    rows = [_tokens(t) for _, t in pairs(docs)]
    count = Counter(w for tokens in rows for w in tokens)
    bigrams = Counter(p for tokens in rows for p in zip(["<start>", *tokens], tokens))
    kinds = Counter(w for _, w in bigrams)
    after: dict = {}
    for (a, _), n in bigrams.items():
        after.setdefault(a, []).append(n)

    def discounts(counts):
        return lm.discounts(np.bincount([min(c, 5) for c in counts], minlength=6))

    pair, single = discounts(bigrams.values()), discounts(kinds.values())
    rest = sum(single[min(n, 3)] for n in kinds.values()) / max(1, len(bigrams))

    def chance(a, b):
        n, seen = bigrams[a, b], after[a]
        low = max(kinds[b] - single[min(kinds[b], 3)], 0) / len(bigrams) + rest / (len(count) + 1)
        return (max(n - pair[min(n, 3)], 0) + sum(pair[min(c, 3)] for c in seen) * low) / sum(seen)

    total = sum(count.values())
    want = [(len(t), len(t), sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in t),
             sum(math.log10(chance(a, b)) for a, b in zip(["<start>", *t], t))) for t in rows]
    got = lm.score_texts(docs, lm.train(docs)).select(
        "n_tokens", "n_known", "base_score", "score").collect()
    assert np.allclose(sorted(map(tuple, got)) or [0], sorted(want) or [0], rtol=1e-9)


def test_language_model_helps_on_held_out_texts(spark, sf001):
    held_out = lm.score_documents(spark, sf001).filter("held_out").agg(
        F.sum("base_score"), F.sum("score")).first()
    assert held_out[1] > 0.9 * held_out[0]


def test_shards_are_exact_and_repeatable(texts):
    docs = texts.select("doc_id", "text")
    first, again = (sorted(map(tuple, shuffle_into_shards(docs, 4).select(
        F.coalesce("doc_id", F.lit(-1)), "shard", "slot").collect())) for _ in range(2))
    assert first == again and len(first) == docs.count()
    slots: dict[int, list[int]] = {}
    for _, shard, slot in first:
        slots.setdefault(shard, []).append(slot)
    sizes = [len(x) for x in slots.values()]
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert not sizes or max(sizes) - min(sizes) <= 1


def test_communication_matrix():
    matrix = np.array(communication_matrix([7, 0, 5, 1], 3, seed=1))
    assert matrix.sum(axis=1).tolist() == [7, 0, 5, 1] and matrix.sum(axis=0).tolist() == [5, 4, 4]
    rng = np.random.default_rng(3)
    drawn = Counter(draw_hypergeometric(rng, 5, 10, 4) for _ in range(20_000))
    for k in range(5):
        want = math.comb(5, k) * math.comb(10, 4 - k) / math.comb(15, 4)
        assert drawn[k] / 20_000 == pytest.approx(want, abs=0.015)
    assert abs(draw_hypergeometric(rng, 10 ** 12, 10 ** 12, 10 ** 11) - 5 * 10 ** 10) < 10 ** 7


def test_shards_keep_columns_named_like_working_columns(spark):
    names = ["_group", "_block", "_line", "_cut", "_draw", "_rank", "row", "id", "_partition"]
    docs = spark.createDataFrame([(i, *names) for i in range(100)], ["doc_id", *names])
    got = shuffle_into_shards(docs, 7).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(100)) and all(r[n] == n for r in got for n in names)
