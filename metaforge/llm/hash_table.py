"""Large lookup tables as sorted arrays of 64-bit keys, mapped into memory by workers.

A table lies in the shared folder as one file per range of keys. A worker maps the
files instead of loading them: it touches only the pages that its lookups need, and
all workers of a machine share them. Where the shared folder is not a local path,
a worker copies a file for as long as it uses it.
"""

from __future__ import annotations

import json
import math
import mmap
import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.llm.textscan import release_memory

#: What a worker reports of a file that it wrote.
FILE_SCHEMA = "first_shard long, last_shard long, file string"


def shard_bits(spark: SparkSession) -> int:
    """Bits of a key that choose its file, from the session's number of shuffle partitions."""
    return max(1, math.ceil(math.log2(int(spark.conf.get("spark.sql.shuffle.partitions")))))


def shard_of(key: Column, bits: int) -> Column:
    """The leading ``bits`` of a 64-bit key."""
    return F.shiftrightunsigned(key, 64 - bits).cast("int")


def by_shard(rows: DataFrame, key: str, bits: int) -> DataFrame:
    """Bring the rows of each key range into one partition."""
    return rows.repartitionById(1 << bits, shard_of(F.col(key), bits))


def save_arrays(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Write arrays one after another to a new file; the result describes it for ``mapped``."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    path = f"{path}/{uuid.uuid4().hex}.arrays"
    parts, at = {}, 0
    with store.open_output_stream(path) as out:
        for name, values in arrays.items():
            parts[name] = [values.dtype.str, at, len(values)]
            data = np.ascontiguousarray(values).tobytes()
            out.write(data + bytes(-len(data) % 8))
            at += len(data) + -len(data) % 8
    return json.dumps({"folder": folder, "path": path, "parts": parts})


def mapped(file: str) -> dict[str, np.ndarray]:
    """The arrays of a file, read from disk only where they are used."""
    about = json.loads(file)
    store, _ = fs.FileSystem.from_uri(about["folder"])
    if isinstance(store, fs.LocalFileSystem):
        source = open(about["path"], "rb")
    else:
        # The copy has no name on disk, so it goes with the worker in any case.
        source = tempfile.TemporaryFile()
        with store.open_input_stream(about["path"]) as data:
            while chunk := data.read(1 << 24):
                source.write(chunk)
        source.flush()
    with source:
        size = source.seek(0, 2)
        memory = mmap.mmap(source.fileno(), size, access=mmap.ACCESS_READ) if size else b""
    return {name: np.frombuffer(memory, kind, length, at)
            for name, (kind, at, length) in about["parts"].items()}


def columns_of(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
    """The integer columns of a whole partition."""
    table = [b for b in batches if b.num_rows]
    return {name: np.concatenate([b.column(i).to_numpy(zero_copy_only=False) for b in table])
            for i, name in enumerate(table[0].schema.names)} if table else {}


class HashTable:
    """Finds keys in the files that ``rows`` (of ``FILE_SCHEMA``) describe."""

    def __init__(self, rows: list, bits: int):
        self.bits = bits
        self.files = {shard: row["file"] for row in rows
                      for shard in range(row["first_shard"], row["last_shard"] + 1)}
        self.open: dict[str, dict[str, np.ndarray]] = {}

    def shards(self, keys: np.ndarray) -> Iterator[tuple[slice, dict[str, np.ndarray]]]:
        """For sorted keys, each stretch that one file can answer, with the file's arrays."""
        shard = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(shard)) + 1, [len(keys)]])
        for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if begin < end and (file := self.files.get(int(shard[begin]))):
                if file not in self.open:
                    self.open[file] = mapped(file)
                yield slice(begin, end), self.open[file]

    def shards_of_all(self) -> Iterator[dict[str, np.ndarray]]:
        """The arrays of every file."""
        return map(mapped, sorted(set(self.files.values())))

    def values(self, keys: np.ndarray, names: list[str], key: str = "keys") -> list[np.ndarray]:
        """The named numbers for sorted keys; 0 where a key is missing."""
        out = [np.zeros(len(keys), np.int64) for _ in names]
        for part, arrays in self.shards(keys):
            at, found = find(arrays[key], keys[part])
            for values, name in zip(out, names):
                values[part][found] = arrays[name][at[found]]
        return out


def find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``keys`` in a sorted table, and which of them are there."""
    at = np.searchsorted(table, keys)
    if not len(table):
        return at, np.zeros(len(keys), bool)
    at = np.minimum(at, len(table) - 1)
    return at, table[at] == keys


def write_files(rows: DataFrame, write: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]
                ) -> list:
    """Run ``write`` on each partition; collect its (first shard, last shard, file) rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, last, file in write(batches):
            yield pa.RecordBatch.from_pydict(
                {"first_shard": [first], "last_shard": [last], "file": [file]})
        release_memory()

    return rows.mapInArrow(run, FILE_SCHEMA).collect()
