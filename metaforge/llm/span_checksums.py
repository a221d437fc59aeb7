"""CRC-32 of many byte runs at once.

A CRC is linear: each byte adds a term that depends on its value and its distance from
the end of the run alone, and the terms are combined by XOR with a constant for the
length. The terms for short distances are looked up in a table and combined with one
``reduceat`` for all runs. Longer runs are cut into pieces, counted from their end, whose
checksums are folded in pairs.
"""

from __future__ import annotations

import zlib

import numpy as np

REACH = 64
PIECES_AT_ONCE = 1 << 15


#: What a byte adds at each distance from the end: ``_TERMS[distance * 256 + byte]``.
_TERMS = np.array([zlib.crc32(bytes([byte]) + bytes(distance)) ^ zlib.crc32(bytes(distance + 1))
                   for distance in range(REACH) for byte in range(256)], np.uint32)


def _moved(sums: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Checksums after the zero bytes that ``table`` stands for."""
    return (table[0][sums & 255] ^ table[1][sums >> 8 & 255]
            ^ table[2][sums >> 16 & 255] ^ table[3][sums >> 24])


def _moves(doublings: int) -> list[np.ndarray]:
    """Tables that move a checksum over 1, 2, 4, ... zero bytes, for each of its four bytes."""
    byte = np.arange(256, dtype=np.uint32)
    tables = [np.stack([_TERMS[:256], byte, byte << 8, byte << 16])]
    for _ in range(doublings):
        tables.append(_moved(tables[-1], tables[-1]))
    return tables


_MOVES = _moves(31)


def _of_zeros(lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of so many zero bytes."""
    longest = int(lengths.max(initial=0))
    sums = np.full(len(lengths), 0xFFFFFFFF, np.uint32)
    for bit in range(longest.bit_length()):
        on = (lengths >> bit & 1).astype(bool)
        sums[on] = _moved(sums[on], _MOVES[bit])
    return ~sums


_SHORT_ZEROS = _of_zeros(np.arange(REACH + 1))


def _pieces(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """XOR of the terms of each piece of 1 to ``REACH`` bytes."""
    sums = np.empty(len(starts), np.uint32)
    for first in range(0, len(starts), PIECES_AT_ONCE):
        part = slice(first, first + PIECES_AT_ONCE)
        size = lengths[part]
        ends = np.cumsum(size)
        at = np.arange(ends[-1])
        distance = np.repeat(ends - 1, size) - at
        byte = data[at + np.repeat(starts[part] - (ends - size), size)]
        sums[part] = np.bitwise_xor.reduceat(_TERMS[distance * 256 + byte], ends - size)
    return sums


def crc32_of_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of each ``data[start:end]``; runs may overlap, be long or be empty."""
    lengths = ends - starts
    if lengths.max(initial=0) <= REACH:
        sums = np.zeros(len(starts), np.uint32)
        full = lengths > 0
        sums[full] = _pieces(data, starts[full], lengths[full])
        return sums ^ _SHORT_ZEROS[lengths]
    count = -(-lengths // REACH)
    run = np.repeat(np.arange(len(starts)), count)
    from_end = np.repeat(np.cumsum(count), count) - 1 - np.arange(len(run))
    end = ends[run] - from_end * REACH
    begin = np.maximum(end - REACH, starts[run])
    sums = _pieces(data, begin, end - begin)
    doublings = REACH.bit_length() - 1
    while from_end.max(initial=0):
        odd = (from_end & 1).astype(bool)
        sums[odd] = _moved(sums[odd], _MOVES[doublings])
        from_end = from_end >> 1
        first = np.flatnonzero(np.diff(run, prepend=-1) | np.diff(from_end, prepend=-1))
        sums, run, from_end = np.bitwise_xor.reduceat(sums, first), run[first], from_end[first]
        doublings += 1
    whole = np.zeros(len(starts), np.uint32)
    whole[run] = sums
    return whole ^ _of_zeros(lengths)
