"""Interpolated modified Kneser-Ney bigram model: counted in Spark, mapped by workers.

Pairs of neighbouring tokens are counted in two exchanges. The first brings the pairs
of one context together, where their counts and the context's discounts follow; the
second brings together what each context says about a following token. Both leave
sorted hash arrays in the shared folder. Workers map these files and score whole
texts; neither texts nor the model pass through the driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaforge.llm import textscan
from metaforge.llm.hash_table import (
    HashTable, by_shard, columns_of, find, save_arrays, shard_bits, write_files)
from metaforge.llm.storage import new_location

LOOKUP_BYTES = 1 << 20
COUNTED_TOKENS = 1 << 21
HELD_OUT_OF = 7
HELD_OUT = 2
_END, _START = textscan.mixed(np.array([11, 13], np.uint64))
_TEXT = "text"
_SCORES = ["n_tokens", "n_known", "base_score", "score"]


def _tokens(block: textscan.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens and of the token before each; each text's first token.

    The tokens of a text are its words, A-Z in lower case, and one end.
    """
    starts, ends, first_word = block.words()
    tokens = np.insert(block.word_hashes(starts, ends, lower=True), first_word[1:], _END)
    first = first_word + np.arange(len(first_word))
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[first[:-1]] = _START
    return tokens, before, first


def _pair_keys(before: np.ndarray, tokens: np.ndarray, bits: int) -> np.ndarray:
    """One key per pair that begins with the leading bits of the context's key."""
    pair = textscan.mixed(before * np.uint64(0x9FB21C651E98DF25) + tokens)
    lead = np.uint64(64 - bits)
    return (before >> lead << lead) | (pair >> np.uint64(bits))


def _distinct_pairs(tokens: np.ndarray, before: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (context, token) pairs in order of context, and how often each occurs."""
    known, place = np.unique(np.concatenate([before, tokens]), return_inverse=True)
    codes, counts = np.unique(place[:len(tokens)] * len(known) + place[len(tokens):],
                              return_counts=True)
    return known[codes // len(known)], known[codes % len(known)], counts


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0
    for block, _ in textscan.text_batches(batches, _TEXT):
        waiting.append(_tokens(block)[:2])
        size += len(waiting[-1][0])
        if size >= COUNTED_TOKENS:
            yield _pair_rows(waiting)
            waiting, size = [], 0
    if waiting:
        yield _pair_rows(waiting)


def _pair_rows(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    context, token, counts = _distinct_pairs(*(np.concatenate(part) for part in zip(*parts)))
    return _rows(context=context, token=token, n=counts)


def _rows(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.ascontiguousarray(c).view(np.int64)) for c in columns.values()],
        list(columns))


def _sums(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Distinct keys in order, and the sum of each column of values per key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return [keys[first], *(np.add.reduceat(v[order], first) for v in values)]


def _narrow(counts: np.ndarray) -> np.ndarray:
    """The same counts in the smallest unsigned type that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6).tolist()


def _write_contexts(folder: str, bits: int):
    """Write one range of contexts with their pairs; pass on what they say about each token.

    The file's description travels with the rows as a row of its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = columns_of(batches)
        if not rows:
            return
        context, token = (rows[c].view(np.uint64) for c in ("context", "token"))
        pairs = _pair_keys(context, token, bits)
        order = np.argsort(pairs, kind="stable")
        first = np.flatnonzero(np.concatenate(
            [[True], pairs[order][1:] != pairs[order][:-1]]))
        counts = np.add.reduceat(rows["n"][order], first)
        pairs, context, token = (x[order][first] for x in (pairs, context, token))
        once = counts == 1
        keys, *seen = _sums(context, counts, once.astype(np.int64), (counts == 2).astype(np.int64),
                            np.ones(len(counts), np.int64))
        file = save_arrays(folder, {
            "once": pairs[once], "pairs": pairs[~once],
            "counts": _narrow(counts[~once]), "keys": keys,
            **{name: _narrow(x) for name, x in zip(("total", "ones", "twos", "kinds"), seen)}})
        report = json.dumps({"contexts": file, "counts": _counts_of_counts(counts)})
        token, kinds, n = _sums(token, np.ones(len(counts), np.int64), counts)
        lead = np.uint64(64 - bits)
        for at in range(0, len(token), 1 << 18):
            part = slice(at, at + (1 << 18))
            size = len(token[part])
            yield pa.RecordBatch.from_arrays(
                [pa.array(token[part].view(np.int64)), pa.array(kinds[part]), pa.array(n[part]),
                 pa.nulls(size, pa.string())], ["token", "kinds", "n", "file"])
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(context.min() >> lead)]), pa.array([int(context.max() >> lead)]),
             pa.array([0]), pa.array([report])], ["token", "kinds", "n", "file"])
    return run


def _write_tokens(folder: str, bits: int):
    """Write one range of tokens, and report the files of contexts that arrived with them."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        numbers = []
        for batch in batches:
            reports = batch.column("file").is_valid()
            for row in batch.filter(reports).to_pylist():
                yield row["token"], row["kinds"], row["file"]
            numbers.append(batch.filter(pc.invert(reports)).select(["token", "kinds", "n"]))
        rows = columns_of(iter(numbers))
        if rows:
            keys, kinds, n = _sums(rows["token"].view(np.uint64), rows["kinds"], rows["n"])
            lead = np.uint64(64 - bits)
            file = save_arrays(folder, {"keys": keys, "kinds": _narrow(kinds), "n": _narrow(n)})
            yield int(keys[0] >> lead), int(keys[-1] >> lead), json.dumps({
                "tokens": file, "counts": _counts_of_counts(kinds),
                "sums": [int(n.sum()), int(kinds.sum()), len(keys)]})
    return write


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """What to take from a count of 0, 1, 2, and 3 or more (modified Kneser-Ney).

    A corpus too small to have all of the counts gets the usual half of a count.
    """
    _, n1, n2, n3, n4 = (float(x) for x in counts_of_counts[:5])
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


@dataclass
class BigramModel:
    """Where the counts of a corpus lie, with its totals; scores texts inside workers."""

    contexts: list
    tokens: list
    bits: int
    total: int
    distinct: int
    pair_kinds: int
    pair_discounts: np.ndarray
    token_discounts: np.ndarray
    token_ones: int
    token_twos: int

    def tables(self) -> tuple[HashTable, HashTable]:
        return HashTable(self.contexts, self.bits), HashTable(self.tokens, self.bits)

    def scores(self, block: textscan.Block, contexts: HashTable, known: HashTable
               ) -> dict[str, np.ndarray]:
        tokens, before, first = _tokens(block)
        if not len(tokens):
            return {name: np.zeros(0) for name in _SCORES}
        words, place = np.unique(tokens, return_inverse=True)
        n, kinds = known.values(words, ["n", "kinds"])
        base = np.log10((n + 1) / (self.total + self.distinct + 1))
        shared = self._shared_probability(kinds)

        keys, key_place = np.unique(_pair_keys(before, tokens, self.bits), return_inverse=True)
        counts = np.zeros(len(keys), np.int64)
        for part, arrays in contexts.shards(keys):
            counts[part] = find(arrays["once"], keys[part])[1]
            at, found = find(arrays["pairs"], keys[part])
            counts[part][found] = arrays["counts"][at[found]]
        starts, start_place = np.unique(before, return_inverse=True)
        total, ones, twos, followers = contexts.values(
            starts, ["total", "ones", "twos", "kinds"])
        _, d1, d2, d3 = self.pair_discounts
        seen = total > 0
        total = np.maximum(total, 1)
        rest = np.where(seen, (d1 * ones + d2 * twos + d3 * (followers - ones - twos)) / total, 1)
        own = np.maximum(counts - self.pair_discounts[np.minimum(counts, 3)], 0)[key_place]
        chance = own / total[start_place] + rest[start_place] * shared[place]
        begin = first[:-1]
        return {"n_tokens": np.diff(first),
                "n_known": np.add.reduceat((n > 0).astype(np.int64)[place], begin),
                "base_score": np.add.reduceat(base[place], begin),
                "score": np.add.reduceat(np.log10(chance), begin)}

    def _shared_probability(self, kinds: np.ndarray) -> np.ndarray:
        """A token's probability after any context: by how many contexts it follows.

        What the discounts take is spread evenly over all tokens and one unknown.
        """
        if not self.pair_kinds:
            return np.ones(len(kinds))
        _, d1, d2, d3 = self.token_discounts
        more = self.distinct - self.token_ones - self.token_twos
        rest = (d1 * self.token_ones + d2 * self.token_twos + d3 * more) / self.pair_kinds
        own = np.maximum(kinds - self.token_discounts[np.minimum(kinds, 3)], 0)
        return own / self.pair_kinds + rest / (self.distinct + 1)


def train(docs: DataFrame, text_col: str = "text") -> BigramModel:
    """Count all texts of ``docs``. The driver gets the names and totals of the files only."""
    spark = docs.sparkSession
    bits, folder = shard_bits(spark), new_location(spark, "bigrams")
    pairs = docs.select(F.col(text_col).alias(_TEXT)).mapInArrow(
        _count_pairs, "context long, token long, n long")
    said = by_shard(pairs, "context", bits).mapInArrow(
        _write_contexts(folder, bits), "token long, kinds long, n long, file string")
    files = write_files(by_shard(said, "token", bits), _write_tokens(folder, bits))

    reports = [(f, json.loads(f["file"])) for f in files]

    def of(kind: str) -> tuple[list[dict], np.ndarray]:
        return ([f.asDict() | {"file": r[kind]} for f, r in reports if kind in r],
                sum((np.array(r["counts"]) for _, r in reports if kind in r),
                    np.zeros(6, np.int64)))

    (contexts, pair_counts), (tokens, token_counts) = of("contexts"), of("tokens")
    total, pair_kinds, distinct = sum(
        (np.array(r["sums"]) for _, r in reports if "tokens" in r), np.zeros(3, np.int64))
    return BigramModel(contexts, tokens, bits, int(total), int(distinct), int(pair_kinds),
                       discounts(pair_counts), discounts(token_counts),
                       int(token_counts[1]), int(token_counts[2]))


def score_texts(docs: DataFrame, model: BigramModel, text_col: str = "text") -> DataFrame:
    """Replace the text by its token counts and log10 probabilities, and its perplexity.

    NULL and empty texts consist of their end alone. Columns named like the new ones
    are replaced.
    """
    docs = docs.drop(*_SCORES, "perplexity")
    kept = [f for f in docs.schema.fields if f.name != text_col]
    schema = T.StructType([*kept, *(T.StructField(
        name, T.LongType() if name.startswith("n_") else T.DoubleType()) for name in _SCORES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.tables()
        for block, rows in textscan.text_batches(batches, text_col, LOOKUP_BYTES):
            found = model.scores(block, *tables)
            yield pa.RecordBatch.from_arrays(
                [rows.column(f.name) for f in kept]
                + [pa.array(found[f.name].astype(f.dataType.simpleString().replace(
                    "bigint", "int64"))) for f in schema.fields[len(kept):]], schema.names)

    return docs.mapInArrow(run, schema).withColumn(
        "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document scored by a model of the documents that are not held out."""
    remainder = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0))
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select(
        "doc_id", "text", (remainder % HELD_OUT_OF == HELD_OUT).alias("held_out"))
    model = train(docs.filter(~F.col("held_out")))
    return score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.total).cast("long")
        .alias("train_tokens"), "base_score", "score", "perplexity")
