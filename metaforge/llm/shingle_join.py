"""Exact n-gram Jaccard join: documents whose sets of shingles are 80 % alike.

Most sets have no partner, and a part of each set shows it. A set with a partner lacks
at most a fifth of its shingles there, so a set with more than that many shingles of
its own is done. Two fifths of all shingles, a range of their hashes, are enough to
count them in.

The remaining sets are indexed by shingle, rare ones first, as far as a partner must
share one of them. The lists of the index are ordered by set size and carry the
shingle's position, which skips whole stretches of a list whose sets are too large, too
small or too late to reach the threshold. Relations between sets skip most of the rest:

* Sets that are linked already, by whatever way, need no further answer.
* In a list, the first set of each linked group leads it, and the distance of each
  member to its leader is kept. Jaccard distance is a metric, so a new set's distance
  to the leader also bounds its distance to each member. Only members for which the
  bound leaves a choice are compared.

Each list gives links that connect what is similar, not all similar pairs: thousands of
near copies cost one comparison each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.llm import textscan
from metaforge.llm.hash_table import (
    FILE_SCHEMA, HashTable, by_shard, columns_of, find, save_arrays, shard_bits, write_files)
from metaforge.llm.storage import new_location, stored
from metaforge.llm.tokens import ragged
from metaforge.operators.graph import connected_components

SHINGLE_WORDS = 5
PERCENT = 80
#: Hashes below this take part in the first count.
COUNTED_HASHES = np.uint64((1 << 64) // 5 * 2)
#: Lists of more sets are dealt to several tasks, one for each two blocks of sets.
LIST_SETS = 20_000


def _sets(block: textscan.Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, text after text and sorted in each; where each text begins."""
    starts, ends, first_word = block.words()
    words = block.word_hashes(starts, ends, lower=True)
    counts = np.diff(first_word)
    begins = textscan.windows(first_word, SHINGLE_WORDS)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    keys = np.concatenate([
        textscan.run_hashes(words, begins, begins + SHINGLE_WORDS),
        textscan.run_hashes(words, first_word[short], first_word[short + 1])])
    text = np.concatenate([
        np.repeat(np.arange(block.rows), np.maximum(counts - SHINGLE_WORDS + 1, 0)), short])
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])])[:len(keys)]
    return keys[new], np.searchsorted(text[new], np.arange(block.rows + 1))


def _counts(keys: np.ndarray) -> pa.RecordBatch:
    keys, counts = np.unique(keys, return_counts=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])


def _count_in_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, _ in textscan.text_batches(batches, "text"):
        keys = _sets(block)[0]
        yield _counts(keys[keys < COUNTED_HASHES])


def _count_in_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _counts(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u8"))


def _write_shared(folder: str, bits: int):
    """Keep the shingles that several sets have, with the number of these sets."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        columns = columns_of(batches)
        if columns:
            keys = columns["key"].view(np.uint64)
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            counts = np.add.reduceat(columns["n"][order], start)
            lead = np.uint64(64 - bits)
            yield int(keys[0] >> lead), int(keys[-1] >> lead), save_arrays(folder, {
                "keys": keys[start][counts > 1], "sets": counts[counts > 1]})
    return write


def _describe_sets(shared_files: list, bits: int):
    """Size of each text's set, and the set itself where it may have a partner."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = HashTable(shared_files, bits)
        for block, rows in textscan.text_batches(batches, "text"):
            keys, begins = _sets(block)
            sizes = np.diff(begins)
            own = keys < COUNTED_HASHES
            asked, place = np.unique(keys[own], return_inverse=True)
            own[own] = (shared.values(asked, ["sets"])[0] == 0)[place]
            alone = np.diff(np.concatenate([[0], np.cumsum(own)])[begins])
            open_ = (sizes > 0) & (100 * alone <= (100 - PERCENT) * sizes)
            names = textscan.run_hashes(keys, begins[:-1], begins[1:])
            data = keys.astype("<u8").tobytes()
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(sizes), pa.array(names.view(np.int64), mask=~open_),
                 pa.array([data[8 * a:8 * b] if keep else None for keep, a, b in
                           zip(open_.tolist(), begins[:-1].tolist(), begins[1:].tolist())],
                          pa.binary())], ["id", "size", "name", "shingles"])
    return run


def _write_sets(folder: str, bits: int):
    """Keep each distinct set once."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        sets: dict[int, bytes] = {}
        for batch in batches:
            sets |= zip(batch.column(0).to_numpy().view(np.uint64).tolist(),
                        batch.column(1).to_pylist())
        if sets:
            names = sorted(sets)
            lengths = np.array([len(sets[name]) // 8 for name in names])
            yield names[0] >> 64 - bits, names[-1] >> 64 - bits, save_arrays(folder, {
                "keys": np.array(names, np.uint64), "begins": np.cumsum(lengths) - lengths,
                "lengths": lengths,
                "shingles": np.frombuffer(b"".join(sets[name] for name in names), "<u8")})
    return write


def _index_entries(shared_files: list, bits: int):
    """Entries (shingle, set, size, position) of the sets in the given files."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = HashTable(shared_files, bits)
        for row in (row for batch in batches for row in batch.to_pylist()):
            for arrays in HashTable([row], bits).shards_of_all():
                keys, lengths = arrays["shingles"], arrays["lengths"]
                asked, place = np.unique(keys, return_inverse=True)
                sets = shared.values(asked, ["sets"])[0][place]
                owner = np.repeat(np.arange(len(lengths)), lengths)
                order = np.lexsort((keys, sets, owner))
                position = np.arange(len(keys)) - np.repeat(arrays["begins"], lengths)
                least = -(-PERCENT * lengths // 100)
                keys, sets = keys[order], sets[order]
                used = np.flatnonzero((position <= (lengths - least)[owner]) & (sets > 1))
                blocks = -(-sets[used] // LIST_SETS)
                at = np.repeat(used, blocks)
                name = arrays["keys"][owner[at]]
                other = ragged(np.zeros(len(used), np.int64), blocks).astype(np.uint64)
                blocks = np.repeat(blocks, blocks).astype(np.uint64)
                own = name % blocks
                pair = (np.minimum(own, other) << np.uint64(32)) | np.maximum(own, other)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((keys[at] ^ textscan.mixed(pair)).view(np.int64)),
                     pa.array(name.view(np.int64)), pa.array(lengths[owner[at]].astype(np.int32)),
                     pa.array(position[at].astype(np.int32))], ["shingle", "name", "size", "position"])
    return run


class _Groups:
    """Sets that are known to be linked, directly or through others."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def of(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    def join(self, a: int, b: int) -> None:
        self.parent[self.of(a)] = self.of(b)


class _Comparer:
    """Reads sets from their files and remembers distances to leaders."""

    def __init__(self, files: list, bits: int, names: np.ndarray):
        self.sets: list[np.ndarray] = [np.zeros(0, np.uint64)] * len(names)
        for part, arrays in HashTable(files, bits).shards(names):
            at = np.searchsorted(arrays["keys"], names[part])
            begins, lengths = arrays["begins"][at], arrays["lengths"][at]
            self.sets[part] = [arrays["shingles"][a:a + n]
                               for a, n in zip(begins.tolist(), lengths.tolist())]
        self.known: dict[tuple[int, int], int] = {}

    def shared(self, a: int, b: int) -> int:
        """Shingles that two sets have in common."""
        found = self.known.get((a, b))
        if found is None:
            found = self.known[a, b] = int(find(self.sets[a], self.sets[b])[1].sum())
        return found

    def union(self, a: int, b: int) -> int:
        return len(self.sets[a]) + len(self.sets[b]) - self.shared(a, b)

    def linked(self, a: int, b: int) -> bool:
        return 100 * self.shared(a, b) >= PERCENT * self.union(a, b)

    def distance(self, a: int, b: int) -> float:
        return 1 - self.shared(a, b) / self.union(a, b)


def _list_links(members: list[int], sizes: list[int], positions: list[int], groups: _Groups,
                compare: _Comparer) -> Iterator[tuple[int, int]]:
    """Links that connect all similar sets of one list, which is ordered by size."""
    reach = 1 - PERCENT / 100 + 1e-9
    stretches: list[list[int]] = []  # places in the list; the first one leads
    for at, (x, size, position) in enumerate(zip(members, sizes, positions)):
        home = None
        for stretch in stretches:
            leader = members[stretch[0]]
            if groups.of(x) == groups.of(leader):
                home = home or stretch
                continue
            if 100 * sizes[stretch[-1]] < PERCENT * size:
                continue  # even its largest set is too small
            if compare.linked(x, leader):
                groups.join(x, leader)
                yield x, leader
                home = home or stretch
                continue
            far = compare.distance(leader, x)
            for place in reversed(stretch[1:]):
                y = members[place]
                if 100 * sizes[place] < PERCENT * size:
                    break
                # The list's shingle is the first that two sets share, or another list has them.
                most = min(size - position, sizes[place] - positions[place])
                if 100 * most < PERCENT * (size + sizes[place] - most):
                    continue
                if far - compare.distance(leader, y) <= reach and compare.linked(x, y):
                    groups.join(x, y)
                    yield x, y
                    home = home or stretch
                    break
        if home is None:
            stretches.append([at])
        else:
            home.append(at)


def _links(set_files: list, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = columns_of(batches)
        if not columns:
            return
        order = np.lexsort((columns["name"], columns["size"], columns["shingle"]))
        shingle = columns["shingle"][order]
        cuts = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1], [True]]))
        names, members = np.unique(columns["name"].view(np.uint64)[order], return_inverse=True)
        compare, groups = _Comparer(set_files, bits, names), _Groups(len(names))
        sizes, positions = (columns[c][order] for c in ("size", "position"))
        found = []
        for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if end - begin > 1:
                part = members[begin:end].tolist()
                first = groups.of(part[0])
                if any(groups.of(x) != first for x in part):
                    found += _list_links(part, sizes[begin:end].tolist(),
                                         positions[begin:end].tolist(), groups, compare)
        if found:
            a, b = np.array(found).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[a].view(np.int64)), pa.array(names[b].view(np.int64))], ["a", "b"])
        del columns, order, shingle, compare, positions, members
        textscan.release_memory()
    return run


def link_similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
                       ) -> DataFrame:
    """Each text's id, ``n_shingles`` and ``component_id``, the smallest id linked with it.

    A text's set holds its distinct runs of five words, A-Z in lower case; a text of
    fewer words has them all as one. Texts are linked when their sets share 80 % of
    their union, and through other texts. A NULL text, or one without words, has an
    empty set and is linked with nothing. Every row gives one row, also where ids
    repeat; a NULL id never is the smallest one unless it stands alone.
    """
    spark = docs.sparkSession
    bits, folder = shard_bits(spark), new_location(spark, "shingles")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    counts = texts.select("text").mapInArrow(_count_in_range, "key long, n long")
    shared = write_files(by_shard(counts, "key", bits), _write_shared(folder, bits))
    id_type = texts.schema["id"].dataType.simpleString()
    sets = stored(texts.mapInArrow(_describe_sets(shared, bits), (
        f"id {id_type}, size long, name long, shingles binary")), "shingle-sets")
    open_ = sets.filter("name is not null")

    set_files = write_files(by_shard(open_.select("name", "shingles"), "name", bits),
                            _write_sets(folder, bits))
    counts = open_.select("shingles").mapInArrow(_count_in_sets, "key long, n long")
    shared = write_files(by_shard(counts, "key", bits), _write_shared(folder, bits))
    # As an Arrow table, the list needs no Python workers of its own kind, which would stay for a while.
    files = spark.createDataFrame(pa.table(
        {name: [f[name] for f in set_files] for name in ("first_shard", "last_shard", "file")}), FILE_SCHEMA)
    entries = files.repartition(max(1, len(set_files))).mapInArrow(
        _index_entries(shared, bits), "shingle long, name long, size int, position int")
    links = by_shard(entries, "shingle", bits).mapInArrow(_links(set_files, bits), "a long, b long")

    # Equal sets are one node, named by their smallest id.
    first = stored(open_.groupBy("name").agg(F.min("id").alias("first")), "first-texts")
    edges = stored(links.distinct(), "similar-sets")
    nodes = edges.select(F.col("a").alias("name")).union(edges.select("b")).distinct()
    named = connected_components(nodes.withColumnRenamed("name", "node"), edges)
    smallest = (named.join(first, F.col("node") == F.col("name")).groupBy("component")
                .agg(F.min("first").alias("smallest")))
    groups = stored(first.join(named, F.col("name") == F.col("node"), "left")
                    .join(smallest, "component", "left")
                    .select(F.col("name").alias("group"),
                            F.coalesce("smallest", "first").alias("smallest")), "similar-texts")
    return sets.join(groups, F.col("name") == F.col("group"), "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.coalesce("smallest", "id").alias("component_id"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of shingles and group of near duplicates of every document."""
    return link_similar_texts(spark.read.parquet(f"{base_dir}/documents.parquet"))
