"""Near duplicates, shared passages and repeated strings against plain versions."""

from __future__ import annotations

import re
import string
import time

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metaforge.llm import textscan
from metaforge.llm.hash_table import HashTable, save_arrays
from metaforge.llm.passages import remove_shared_passages
from metaforge.llm.repeated_strings import _removed_bytes, remove_repeated_strings
from metaforge.llm.shingle_join import link_similar_texts
from metaforge.llm.suffix_array import common_prefixes, suffix_array
from tests.llm.conftest import pairs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
NO_ID = 2 ** 63 - 1


def test_shared_passages(texts):
    rows = [(i, WORD.findall(t or "")) for i, t in pairs(texts)]
    first: dict[tuple, int] = {}
    for i, words in rows:
        for k in range(len(words) - 49):
            run = tuple(words[k:k + 50])
            first[run] = min(first.get(run, i), i)
    want = []
    for i, words in rows:
        gone = {k + j for k in range(len(words) - 49) if first[tuple(words[k:k + 50])] < i
                for j in range(50)}
        want.append((i, len(words), len(gone),
                     " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = remove_shared_passages(texts.select("doc_id", "text")).select(
        F.coalesce("doc_id", F.lit(NO_ID)), "n_words", "n_removed", "text")
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_repeated_strings(texts):
    seen: set[bytes] = set()
    want = []
    for i, text in sorted(pairs(texts), key=lambda row: row[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        spans = len(re.findall(b"\1+", bytes(gone)))
        want.append((i, len(data), sum(gone), spans, bytes(c for c, g in zip(data, gone) if not g)))
    got = remove_repeated_strings(texts.select("doc_id", "text")).select(
        F.coalesce("doc_id", F.lit(NO_ID)), "n_bytes", "n_removed", "n_spans", "kept")
    assert sorted((a, b, c, d, bytes(e)) for a, b, c, d, e in got.collect()) == sorted(want)


def test_cuts_between_characters(spark):
    docs = spark.createDataFrame([(1, "é" * 50), (2, "x" + "é" * 50 + "y"), (3, "è" + "a" * 99),
                                  (4, b"\xc2\xa8".decode() + "a" * 99)], "doc_id long, text string")
    kept = remove_repeated_strings(docs, whole_characters=True).orderBy("doc_id").collect()
    # The last two share the second byte of their first character with the bytes that follow.
    assert [bytes(r["kept"]).decode() for r in kept] == ["é" * 50, "xy", "è" + "a" * 99, ""]


def test_repeated_strings_of_long_texts(spark):
    random = np.random.default_rng(3)
    long, other = ("".join(map(chr, random.integers(97, 123, size))) for size in (150_000, 40_000))
    docs = spark.createDataFrame([(1, long), (2, "x" * 99 + long[7:] + "y"), (3, other + long[-40_100:])],
                                 "doc_id long, text string")
    kept = remove_repeated_strings(docs).orderBy("doc_id").collect()
    assert [bytes(r["kept"]).decode() for r in kept] == [long, "x" * 99 + "y", other]


def test_ranges_from_many_files_pass_a_block_once(tmp_path):
    texts, length = 512, 1000
    block = textscan.Block(0, np.zeros(texts * length, np.uint8), np.arange(texts + 1) * length)
    keys = np.arange(texts, dtype=np.uint64) << np.uint64(64 - 9)
    start = np.arange(texts) % 500
    want = np.zeros((texts, length), bool)
    for row, begin in zip(want, start.tolist()):
        row[begin:begin + 300] = True

    files = [{"first_shard": k, "last_shard": k, "file": save_arrays(tmp_path.as_uri(), {
        "keys": keys[k:k + 1], "start": start[k:k + 1], "end": start[k:k + 1] + 300})}
             for k in range(texts)]
    table, seconds = HashTable(files, 9), []
    for _ in range(4):
        begin = time.process_time()
        removed = _removed_bytes(block, keys, table)
        seconds.append(time.process_time() - begin)
        assert (removed == want.ravel()).all()
    # Each file costs a lookup, not another pass over all bytes (which takes 0.5 s in all).
    assert min(seconds) < 0.1


def test_similar_texts(texts):
    sets = {}
    for i, text in pairs(texts):
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = ({tuple(words[k:k + 5]) for k in range(len(words) - 4)}
                   or ({tuple(words)} if words else set()))
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = link_similar_texts(texts).select(
        F.coalesce("doc_id", F.lit(NO_ID)), "n_shingles", F.coalesce("component_id", F.lit(NO_ID)))
    assert sorted(map(tuple, got.collect())) == sorted((i, len(sets[i]), group[i]) for i in sets)


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.binary(min_size=1, max_size=60), st.text("ab", min_size=1, max_size=60)
                 .map(str.encode)))
def test_suffix_array(data):
    array = np.frombuffer(data, np.uint8)
    suffixes = suffix_array(array)
    assert suffixes.tolist() == sorted(range(len(data)), key=lambda at: data[at:])
    ordered = [data[at:] for at in suffixes]
    shared = [0] + [next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
                    for a, b in zip(ordered, ordered[1:])]
    assert common_prefixes(array, suffixes, np.zeros(0, int), 1000).tolist() == shared
