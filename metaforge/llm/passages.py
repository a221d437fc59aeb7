"""Removal of long passages that documents share: seed and extend.

A document's text is scanned for runs of 50 words that an earlier document has too.
Comparing all documents is avoided by seeds. The seed of a run is the smallest hash
among its grams of ten words (winnowing), so equal runs have equal seeds, and
neighbouring runs mostly share theirs. Documents are first joined on their seeds.
Only around seeds that several documents have, the match is extended to the left and
to the right, to every run of 50 words that contains the seed, and these runs are
joined in turn. Runs that overlap make up the maximal repeats, which are removed from
all documents but the first that has them.

Both joins keep the first document of each key in sorted hash arrays, which workers
map while they scan the texts again. A passage in very many documents adds one row
per block of texts, not one per pair of documents, and texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaforge.llm import textscan
from metaforge.llm.hash_table import (
    HashTable, by_shard, columns_of, find, save_arrays, shard_bits, write_files)
from metaforge.llm.storage import new_location
from metaforge.llm.tokens import ragged

RUN_WORDS = 50
GRAM_WORDS = 10
_LAST = np.iinfo(np.int64).max


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    reach, low = 1, values
    while reach * 2 <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    return np.minimum(low[:len(low) - (width - reach)], low[width - reach:]) if reach < width else low


def first_and_last(keys: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
    """Each distinct key with the smallest and the greatest document that has it."""
    order = np.argsort(keys, kind="stable")
    keys, docs = keys[order], docs[order]
    start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))[:len(keys)]
    if not len(keys):
        return pa.RecordBatch.from_pydict({"key": pa.array([], pa.int64()), "first": pa.array(
            [], pa.int64()), "last": pa.array([], pa.int64())})
    return pa.RecordBatch.from_arrays(
        [pa.array(keys[start].view(np.int64)), pa.array(np.minimum.reduceat(docs, start)),
         pa.array(np.maximum.reduceat(docs, start))], ["key", "first", "last"])


def shared_keys(rows: DataFrame, bits: int, folder: str) -> list:
    """Files of the keys that several documents have, with the first document of each."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        columns = columns_of(batches)
        if not columns:
            return
        keys = columns["key"].view(np.uint64)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        first = np.minimum.reduceat(columns["first"][order], start)
        shared = first < np.maximum.reduceat(columns["last"][order], start)
        lead = np.uint64(64 - bits)
        yield int(keys[0] >> lead), int(keys[-1] >> lead), save_arrays(
            folder, {"keys": keys[start][shared], "first": first[shared]})

    return write_files(by_shard(rows, "key", bits), write)


class _Runs:
    """All runs of ``RUN_WORDS`` words in a block of texts, with their seeds and documents."""

    def __init__(self, block: textscan.Block, ids: np.ndarray):
        self.starts, self.ends, self.first_word = block.words()
        self.words = block.word_hashes(self.starts, self.ends)
        self.begins = textscan.windows(self.first_word, RUN_WORDS)
        counts = np.maximum(np.diff(self.first_word) - RUN_WORDS + 1, 0)
        self.docs = np.repeat(ids, counts)
        if len(self.begins):
            grams = textscan.gram_hashes(self.words, GRAM_WORDS)
            # Smallest hashes are small numbers; mixed again, they spread over all shards.
            self.seeds = textscan.mixed(~sliding_minimum(
                grams, RUN_WORDS - GRAM_WORDS + 1)[self.begins])
        else:
            self.seeds = np.zeros(0, np.uint64)

    def extended(self, seeds: HashTable) -> np.ndarray:
        """Positions of the runs whose seed several documents have."""
        keys, place = np.unique(self.seeds, return_inverse=True)
        shared = np.zeros(len(keys), bool)
        for part, arrays in seeds.shards(keys):
            shared[part] = find(arrays["keys"], keys[part])[1]
        return np.flatnonzero(shared[place])

    def hashes(self, runs: np.ndarray) -> np.ndarray:
        begins = self.begins[runs]
        return textscan.run_hashes(self.words, begins, begins + RUN_WORDS)

    def removed_words(self, seeds: HashTable, repeats: HashTable) -> np.ndarray:
        """Which words lie in a run that an earlier document has."""
        runs = self.extended(seeds)
        keys, place = np.unique(self.hashes(runs), return_inverse=True)
        first = np.full(len(keys), _LAST)
        for part, arrays in repeats.shards(keys):
            at, found = find(arrays["keys"], keys[part])
            first[part][found] = arrays["first"][at[found]]
        begins = self.begins[runs[first[place] < self.docs[runs]]]
        size = len(self.words) + 1
        return np.cumsum(np.bincount(begins, minlength=size)
                         - np.bincount(begins + RUN_WORDS, minlength=size))[:-1] > 0


def _joined_words(block: textscan.Block, runs: _Runs, kept: np.ndarray) -> list[str]:
    """The kept words of each text, one space between them."""
    lengths = (runs.ends - runs.starts)[kept] + 1
    at = ragged(runs.starts[kept], lengths)
    data = np.append(block.data, np.uint8(32))[at]
    ends = np.cumsum(lengths)
    data[ends - 1] = 32
    raw = data.tobytes()
    cuts = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(kept)])[runs.first_word]]
    return [raw[a:max(a, b - 1)].decode() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


def remove_shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
                           ) -> DataFrame:
    """``docs`` without the words of passages that a document with a smaller id has too.

    A passage is 50 words or more (runs of characters other than ASCII white space);
    it is judged on the input, not on what is left. The text becomes the kept words,
    joined by one space, and ``n_words`` and ``n_removed`` are added. Rows with the
    same id keep what they share with each other. A NULL id counts as greater than
    all others, a NULL text as one without words. Columns named like the new ones are
    replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_removed")
    bits, folder = shard_bits(spark), new_location(spark, "passages")
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("id"),
                        F.col(text_col).alias("text"))

    def keyed(keys_of: Callable[[_Runs], tuple[np.ndarray, np.ndarray]]) -> list:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, rows in textscan.text_batches(batches, "text", 2 * textscan.BLOCK_BYTES):
                yield first_and_last(*keys_of(_Runs(block, rows.column("id").to_numpy())))
        return shared_keys(texts.mapInArrow(run, "key long, first long, last long"), bits, folder)

    seed_files = keyed(lambda runs: (runs.seeds, runs.docs))

    def extensions(runs: _Runs) -> tuple[np.ndarray, np.ndarray]:
        chosen = runs.extended(HashTable(seed_files, bits))
        return runs.hashes(chosen), runs.docs[chosen]

    repeat_files = keyed(extensions)
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, repeats = HashTable(seed_files, bits), HashTable(repeat_files, bits)
        for block, rows in textscan.text_batches(batches, text_col):
            ids = rows.column(id_col).cast(pa.int64()).fill_null(_LAST).to_numpy()
            runs = _Runs(block, ids)
            removed = runs.removed_words(seeds, repeats)
            columns = dict(zip(names, rows.columns))
            columns[text_col] = pa.array(_joined_words(block, runs, ~removed), pa.string())
            total = np.concatenate([[0], np.cumsum(removed)])
            columns["n_words"] = pa.array(np.diff(runs.first_word))
            columns["n_removed"] = pa.array(np.diff(total[runs.first_word]))
            yield pa.RecordBatch.from_arrays(list(columns.values()), schema.names)

    return docs.mapInArrow(run, schema)


def deduplicate_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document, those removed as repeated passages, and a digest of the rest."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return remove_shared_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256)
        .alias("kept_sha256"))
