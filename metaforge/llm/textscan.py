"""Vectorised reading of texts inside Arrow batches.

Texts are handled as one array of UTF-8 bytes in blocks of bounded size, never
word by word in Python. Hashes are prefix sums of a polynomial over 64-bit
integers, so that any run of bytes or words is hashed by one subtraction and one
product, whatever its length.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) \
    + np.uint64(1)
_powers: dict[str, np.ndarray] = {}
#: Parameter of the C library's ``mallopt``: larger allocations are returned when freed.
_MMAP_THRESHOLD = -3
_LARGE_BYTES = 1 << 20


def is_space(data: np.ndarray) -> np.ndarray:
    return _SPACE[data]


def _power(name: str, base: int, length: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < length:
        size = max(length, BLOCK_BYTES + 1024)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        _powers[name] = have = np.multiply.accumulate(have)
    return have[:length]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, one to one."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(32)
    return x


def _sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", _BASE, len(values)), out=sums[1:])
    return sums


def gram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` neighbouring values, to compare with each other."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    sums = _sums(values)
    grams = sums[length:] - sums[:-length]
    grams *= _power("down", _INVERSE, len(grams))
    return mixed(grams)


class RunHashes:
    """64-bit hashes of runs ``values[start:end]``; equal runs have equal hashes."""

    def __init__(self, values: np.ndarray):
        self.sums = _sums(values)
        self.back = _power("down", _INVERSE, len(values) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts]
                     + (ends - starts).astype(np.uint64) * np.uint64(0xA24BAED4963EE407))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hashes of ``RunHashes`` for runs that are asked for once."""
    return RunHashes(values)(starts, ends)


def byte_values(data: np.ndarray) -> np.ndarray:
    """A random odd 64-bit value for each byte, for ``run_hashes``."""
    return _BYTES[data]


class Block:
    """Consecutive texts as one byte array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.data, self.offsets = first, data, offsets
        self.rows = len(offsets) - 1

    def words(self, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and each text's first word (one more at the end).

        A word is a longest run of bytes in one text without any that ``between`` marks; if
        not given, these are ASCII white space.
        """
        solid = ~between[self.data]
        begin, end = solid.copy(), solid.copy()
        begin[1:] &= ~solid[:-1]
        end[:-1] &= ~solid[1:]
        inner = self.offsets[1:-1]
        inner = inner[(inner > 0) & (inner < len(solid))]
        begin[inner] = solid[inner]
        end[inner - 1] = solid[inner - 1]
        starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def word_hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        data = LOWER[self.data] if lower else self.data
        return run_hashes(byte_values(data), starts, ends)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of about ``block_bytes`` of the texts; a longer text is a block alone. NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(len(column), max(first + 1, last))
        yield Block(first, data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


def windows(first_word: np.ndarray, length: int) -> np.ndarray:
    """First words of all runs of ``length`` words that lie in one text."""
    counts = np.maximum(np.diff(first_word) - length + 1, 0)
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.int64)
    shift = first_word[:-1] - (np.cumsum(counts) - counts)
    return np.arange(total) + np.repeat(shift, counts)


def release_memory() -> None:
    """Give freed memory back to the system: Python workers stay, their buffers need not.

    From now on, the worker also returns each large array as soon as it is freed.
    """
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError):  # only the GNU C library has these functions
        library = ctypes.CDLL(None)
        library.mallopt(_MMAP_THRESHOLD, _LARGE_BYTES)
        library.malloc_trim(0)


def text_batches(batches: Iterator[pa.RecordBatch], column: str | int, block_bytes: int = BLOCK_BYTES
                 ) -> Iterator[tuple[Block, pa.RecordBatch]]:
    """Each block of texts with its rows, so that results leave a worker in small pieces."""
    release_memory()
    for batch in batches:
        for block in text_blocks(batch.column(column), block_bytes):
            yield block, batch.slice(block.first, block.rows)
        release_memory()
