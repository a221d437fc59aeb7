"""Exact removal of long repeated strings of bytes, found with suffix arrays.

A suffix array over the whole corpus would not fit any machine. Strings of 100 bytes
are dealt to shards such that equal ones meet: each goes to the shard of its seed, the
smallest hash among its grams (the leftmost, where several are as small). Strings that
follow each other mostly share their seed and travel as one snippet of text. Seeds that
occur once in the corpus are left out before.

Each shard then builds the suffix array of its snippets by induced sorting. Neighbours
in the array that share 100 bytes or more begin with the same string, and all of these
but the first in the corpus are reported. Reports are small; workers look them up while
they scan the texts once more and cut the bytes out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaforge.llm import textscan
from metaforge.llm.hash_table import (
    HashTable, by_shard, columns_of, find, save_arrays, shard_bits, write_files)
from metaforge.llm.passages import sliding_minimum
from metaforge.llm.storage import new_location
from metaforge.llm.suffix_array import common_prefixes, eight_bytes, suffix_array
from metaforge.llm.tokens import ragged

STRING_BYTES = 100
GRAM_BYTES = 32
#: Bytes of snippets that go into one suffix array, unless one seed has more.
ARRAY_BYTES = 1 << 20
#: Strings around seeds with more places than this are dealt by their whole content.
FREQUENT_SEED = 100_000
_LAST = np.iinfo(np.int64).max
_PLACE_BITS = 15
#: Strings whose seeds are chosen at once, so few that their hashes stay in the processor's cache.
_AT_ONCE = (1 << _PLACE_BITS) - STRING_BYTES
_SNIPPET = "key long, row long, id long, start long, strings int, content long, snippet binary"
_ENDING = 4
_GRAMS = STRING_BYTES - GRAM_BYTES + 1
_PLACES = np.arange(1 << _PLACE_BITS, dtype=np.uint32)
_ORDER = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)
_FACTOR = np.uint32(0x9E3779B1)
_KEY_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _order_hashes(data: np.ndarray) -> np.ndarray:
    """A 32-bit number for each gram; the smallest one near a string chooses its seed."""
    hashes, reach = _ORDER[data], 1
    while reach < GRAM_BYTES:
        ahead = hashes[reach:]
        hashes = hashes[:-reach] * _FACTOR
        hashes += ahead
        hashes ^= hashes >> np.uint32(15)
        reach *= 2
    hashes *= _FACTOR
    return hashes


def _gram_keys(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """64-bit hashes of the grams at ``places``."""
    words, keys = eight_bytes(data), np.zeros(len(places), np.uint64)
    for shift in range(0, GRAM_BYTES, 8):
        keys = textscan.mixed(keys + words[places + shift]) * _KEY_FACTOR
    return textscan.mixed(keys)


def _seed_places(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where strings begin whose seed lies elsewhere than that of the string before, and the seeds.

    Strings marked in ``first`` are always among them.
    """
    begins, places = [], []
    low = np.uint32(_PLACE_BITS)
    for start in range(0, len(data) - STRING_BYTES + 1, _AT_ONCE):
        # The leading bits order the grams, the trailing ones say where a gram lies.
        placed = _order_hashes(data[start:start + _AT_ONCE + STRING_BYTES - 1])
        placed >>= low
        placed <<= low
        placed |= _PLACES[:len(placed)]
        smallest = sliding_minimum(placed, _GRAMS)
        new = first[start:start + len(smallest)].copy()
        new[0] = True
        new[1:] |= smallest[1:] != smallest[:-1]
        new = np.flatnonzero(new)
        begins.append(new + start)
        places.append((smallest[new] & _PLACES[-1]).astype(np.int64) + start)
    begins, places = np.concatenate(begins), np.concatenate(places)
    new = first[begins] | _changes(places)
    return begins[new], places[new]


class _Strings:
    """All strings of ``STRING_BYTES`` in a block of texts, gathered by seed.

    Snippet ``i`` holds ``strings[i]`` strings, the first at ``begins[i]``.
    """

    def __init__(self, block: textscan.Block):
        self.begins = self.strings = self.texts = np.zeros(0, np.int64)
        self.seeds = np.zeros(0, np.uint64)
        ends = block.offsets[1:] - STRING_BYTES + 1
        if not (ends > block.offsets[:-1]).any():
            return
        first = np.zeros(len(block.data) + 1, bool)
        first[block.offsets] = True
        begins, places = _seed_places(block.data, first)
        texts = np.searchsorted(block.offsets, begins, side="right") - 1
        # Strings that would reach into the next text are none.
        strings = np.minimum(np.append(begins[1:], len(block.data)), ends[texts]) - begins
        inside = np.flatnonzero(strings > 0)
        self.begins, self.texts, self.strings = begins[inside], texts[inside], strings[inside]
        self.seeds = _gram_keys(block.data, places[inside])

    def cut(self, chosen: np.ndarray, single: np.ndarray, hashes: textscan.RunHashes) -> None:
        """Keep the chosen snippets, those in ``single`` as one snippet per string."""
        single = single[chosen]
        strings, copies = self.strings[chosen], np.where(single, self.strings[chosen], 1)
        self.begins = ragged(self.begins[chosen], copies)
        self.texts = np.repeat(self.texts[chosen], copies)
        self.strings = np.repeat(np.where(single, 1, strings), copies)
        self.seeds = np.repeat(self.seeds[chosen], copies)
        own = np.flatnonzero(np.repeat(single, copies))
        self.seeds[own] = hashes(self.begins[own], self.begins[own] + STRING_BYTES)


def _seed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, _ in textscan.text_batches(batches, "text"):
        keys, counts = np.unique(_Strings(block).seeds, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])


def _write_repeated_seeds(folder: str, bits: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        columns = columns_of(batches)
        if columns:
            keys = columns["key"].view(np.uint64)
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            counts = np.add.reduceat(columns["n"][order], start)
            again = counts > 1
            lead = np.uint64(64 - bits)
            yield int(keys[0] >> lead), int(keys[-1] >> lead), save_arrays(folder, {
                "keys": keys[start][again], "frequent": counts[again] > FREQUENT_SEED})
    return write


def _row_keys(block: textscan.Block, ids: np.ndarray, hashes: textscan.RunHashes) -> np.ndarray:
    """A key per text from its id and its content."""
    content = hashes(block.offsets[:-1], block.offsets[1:])
    return textscan.mixed(content + textscan.mixed(ids.view(np.uint64)))


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _later(group: tuple[np.ndarray, ...], ids: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which rows have an earlier one in their group, by id and start.

    Equal ids and starts belong to several rows with one id; none of them is later.
    """
    order = np.lexsort((start, ids, *group))
    head = np.maximum.accumulate(np.where(
        _changes(*(g[order] for g in group)), np.arange(len(order)), 0))
    ids, start = ids[order], start[order]
    later = np.zeros(len(order), bool)
    later[order] = (ids != ids[head]) | (start != start[head])
    return later


def _snippet_rows(seed_files: list, bits: int):
    """Snippets around repeated seeds; equal ones of a block are sent once.

    The later ones are known to be repeated and travel without their bytes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = HashTable(seed_files, bits)
        for block, rows in textscan.text_batches(batches, "text"):
            ids = rows.column("id").to_numpy()
            found = _Strings(block)
            if not len(found.begins):
                continue
            keys, place = np.unique(found.seeds, return_inverse=True)
            state = np.zeros(len(keys), np.int8)
            for part, arrays in seeds.shards(keys):
                at, known = find(arrays["keys"], keys[part])
                state[part][known] = 1 + arrays["frequent"][at[known]]
            state = state[place]
            if not state.any():
                continue
            hashes = textscan.RunHashes(textscan.byte_values(block.data))
            found.cut(np.flatnonzero(state), state == 2, hashes)
            ends = found.begins + found.strings + STRING_BYTES - 1
            content = hashes(found.begins, ends)
            start, owner = found.begins - block.offsets[found.texts], ids[found.texts]
            later = _later((content,), owner, start)
            data = block.data.tobytes()
            snippets = [None if known else data[a:b]
                        for known, a, b in zip(later.tolist(), found.begins.tolist(), ends.tolist())]
            row = _row_keys(block, ids, hashes)[found.texts]
            # Only snippets with bytes must meet; many copies would crowd the shard of their seed.
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(later, row, found.seeds).view(np.int64)),
                 pa.array(row.view(np.int64)), pa.array(owner),
                 pa.array(start), pa.array(found.strings.astype(np.int32)),
                 pa.array(content.view(np.int64)), pa.array(snippets, pa.binary())],
                ["key", "row", "id", "start", "strings", "content", "snippet"])
    return run


def _repeated_in(snippets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Snippet and place of each string that begins earlier in the corpus, too.

    The snippets are in the order of the corpus.
    """
    column = snippets.column("snippet").combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:][:len(column) + 1]
    lengths = np.diff(offsets)
    # A byte that UTF-8 never has ends each snippet; its number keeps all endings apart.
    data = np.full(int(lengths.sum()) + _ENDING * len(lengths), 255, np.uint8)
    begins = np.cumsum(lengths + _ENDING) - lengths - _ENDING
    data[ragged(begins, lengths)] = np.frombuffer(column.buffers()[2], np.uint8)[
        offsets[0]:offsets[-1]]
    for place in range(1, _ENDING):
        data[begins + lengths + place] = np.arange(len(lengths)) >> 8 * (place - 1) & 255
    suffixes = suffix_array(data)
    shared = common_prefixes(data, suffixes, begins, int(lengths.max()) + _ENDING)
    owner = np.repeat(np.arange(len(lengths)), lengths + _ENDING)[suffixes]
    place = suffixes - begins[owner]
    whole = place < snippets.column("strings").to_numpy()[owner]
    # Neighbours with a long common prefix begin with the same string.
    group = np.cumsum(shared < STRING_BYTES)[whole]
    at, owner, place = suffixes[whole], owner[whole], place[whole]
    new = np.flatnonzero(_changes(group))
    sizes = np.diff(np.append(new, len(group)))
    first = np.repeat(np.minimum.reduceat(at, new), sizes)
    repeated = np.flatnonzero(first != at)
    first, owner, place = first[repeated], owner[repeated], place[repeated]
    source = np.searchsorted(begins, first, side="right") - 1
    ids, start = (snippets.column(c).to_numpy() for c in ("id", "start"))
    later = (ids[source] != ids[owner]) | (start[source] + first - begins[source]
                                           != start[owner] + place)
    return owner[later], place[later]


def _ranges(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(row), pa.array(start), pa.array(end)], ["row", "start", "end"])


def _whole_ranges(snippets: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
    """The ranges of snippets all of whose strings are repeated."""
    row, start, strings = (snippets.column(c).to_numpy() for c in ("row", "start", "strings"))
    return _ranges(row, start, start + strings + STRING_BYTES - 1)


def _repeated_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of each text that repeated strings cover, from the snippets of one shard."""
    waiting = []
    for batch in batches:
        sent = batch.column("snippet").is_valid()
        yield _whole_ranges(batch.filter(pc.invert(sent)))
        waiting.append(batch.filter(sent))
    if not waiting or not sum(b.num_rows for b in waiting):
        return
    table = pa.Table.from_batches(waiting)
    del waiting
    # Equal snippets need no sorting, and a seed with one text around it has no others.
    key, content, ids, start = (table.column(c).to_numpy() for c in ("key", "content", "id", "start"))
    later = _later((content, key), ids, start)
    yield _whole_ranges(table.filter(pa.array(later)))
    first = np.flatnonzero(~later)
    first = first[np.lexsort((content[first], key[first]))]
    texts = np.cumsum(_changes(key[first], content[first]))
    seed = np.flatnonzero(_changes(key[first]))
    several = np.maximum.reduceat(texts, seed) > np.minimum.reduceat(texts, seed)
    table = table.take(pa.array(first[np.repeat(several, np.diff(np.append(seed, len(first))))]))
    if not table.num_rows:
        return
    keys = table.column("key").to_numpy()
    total = np.cumsum(table.column("strings").to_numpy() + STRING_BYTES)
    first = np.flatnonzero(_changes(keys))
    # All snippets of a seed stay together.
    piece = (np.concatenate([[0], total])[first]) // ARRAY_BYTES
    cuts = np.append(first[_changes(piece)], len(keys))
    for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        part = table.slice(begin, end - begin).sort_by([("id", "ascending"), ("start", "ascending")])
        owner, place = _repeated_in(part)
        order = np.lexsort((place, owner))
        owner, place = owner[order], place[order]
        new = np.flatnonzero(np.concatenate(
            [[True], (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)]))[:len(owner)]
        if len(owner):
            start = part.column("start").to_numpy()[owner] + place
            last = np.append(new[1:], len(owner)) - 1
            yield _ranges(part.column("row").to_numpy()[owner[new]], start[new],
                          start[last] + STRING_BYTES)


def _write_ranges(folder: str, bits: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        columns = columns_of(batches)
        if columns:
            keys = columns["row"].view(np.uint64)
            order = np.argsort(keys, kind="stable")
            lead = np.uint64(64 - bits)
            yield int(keys.min() >> lead), int(keys.max() >> lead), save_arrays(folder, {
                "keys": keys[order], "start": columns["start"][order], "end": columns["end"][order]})
    return write


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            whole_characters: bool = False) -> DataFrame:
    """``docs`` without the bytes of strings that begin earlier in the corpus, too.

    Texts are UTF-8 bytes, ordered by id. Each byte is removed that lies in a string of
    100 bytes which also begins in a text with a smaller id, or earlier in the same text;
    strings may overlap and are judged on the input. The text becomes ``kept``, a binary,
    as a cut may split a character (with ``whole_characters``, such a character goes too); ``n_bytes``, ``n_removed`` and ``n_spans`` (removed
    runs) are added. A NULL text is empty, a NULL id greater than all others. Rows with
    the same id count as one text when the order of strings is asked. Columns named like
    the new ones are replaced.
    """
    spark = docs.sparkSession
    added = ["n_bytes", "n_removed", "n_spans"]
    docs = docs.drop("kept", *added)
    bits, folder = shard_bits(spark), new_location(spark, "repeated-strings")
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("id"),
                        F.col(text_col).alias("text"))
    seeds = texts.select("text").mapInArrow(_seed_rows, "key long, n long")
    seed_files = write_files(by_shard(seeds, "key", bits), _write_repeated_seeds(folder, bits))
    snippets = by_shard(texts.mapInArrow(_snippet_rows(seed_files, bits), _SNIPPET), "key", bits)
    ranges = snippets.mapInArrow(_repeated_ranges, "row long, start long, end long")
    range_files = write_files(by_shard(ranges, "row", bits), _write_ranges(folder, bits))

    names = [c for c in docs.columns if c != text_col]
    schema = T.StructType([*(docs.schema[c] for c in names), T.StructField("kept", T.BinaryType()),
                           *(T.StructField(c, T.LongType()) for c in added)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = HashTable(range_files, bits)
        for block, rows in textscan.text_batches(batches, text_col):
            ids = rows.column(id_col).cast(pa.int64()).fill_null(_LAST).to_numpy()
            hashes = textscan.RunHashes(textscan.byte_values(block.data))
            removed = _removed_bytes(block, _row_keys(block, ids, hashes), table)
            if whole_characters:
                character = np.cumsum((block.data & 0xC0) != 0x80) - 1
                removed = (np.bincount(character, removed) > 0)[character]
            total = np.concatenate([[0], np.cumsum(removed)])[block.offsets]
            begin = removed.copy()
            begin[1:] &= ~removed[:-1]
            heads = block.offsets[:-1][np.diff(block.offsets) > 0]
            begin[heads] = removed[heads]
            spans = np.concatenate([[0], np.cumsum(begin)])[block.offsets]
            kept = block.data[~removed].tobytes()
            cuts = (block.offsets - total).tolist()
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in names),
                 pa.array([kept[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                 *(pa.array(np.diff(x)) for x in (block.offsets, total, spans))], schema.names)

    return docs.mapInArrow(run, schema)


def _removed_bytes(block: textscan.Block, keys: np.ndarray, table: HashTable) -> np.ndarray:
    """Which bytes lie in one of the ranges that ``table`` has for the texts."""
    order = np.argsort(keys)
    starts, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for part, arrays in table.shards(keys[order]):
        texts = order[part]
        low, high = (np.searchsorted(arrays["keys"], keys[texts], side) for side in ("left", "right"))
        at, shift = ragged(low, high - low), np.repeat(block.offsets[texts], high - low)
        starts.append(arrays["start"][at] + shift)
        ends.append(arrays["end"][at] + shift)
    # The ranges of all files are laid over the block together: its bytes are passed once.
    starts, ends = np.concatenate(starts), np.concatenate(ends)
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.append(True, starts[1:] > ends[:-1])[:len(starts)])
    edges = np.stack([starts[new], np.append(ends[new[1:] - 1], ends[-1:])], 1).ravel()
    lengths = np.diff(edges, prepend=0, append=len(block.data))
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def deduplicate_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes of each document, those removed as repeated strings, and a digest of the rest."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
