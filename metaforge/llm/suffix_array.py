"""Suffix arrays by induced sorting, and permuted common prefixes.

The steps of induced sorting are linear scans over buckets of equal first bytes. A
suffix array fills up bucket by bucket, so each scan is done for a whole bucket at
once with array operations.
"""

from __future__ import annotations

import numpy as np


def smaller_suffixes(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the one after them (the last suffix is, as the end)."""
    change = np.flatnonzero(np.concatenate([text[1:] != text[:-1], [True]]))
    after = np.concatenate([text[change[:-1]] < text[change[:-1] + 1], [True]])
    return np.repeat(after, np.diff(np.concatenate([[-1], change])))


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number (zeros follow the end)."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.lib.stride_tricks.as_strided(
        padded[:8].view("<u8"), (len(data) + 1,), (1,), writeable=False)


def _equal_bytes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many of eight bytes are equal before the first that differs."""
    differ = a ^ b
    return np.bitwise_count((differ & -differ) - np.uint64(1)) >> np.uint8(3)


class _Buckets:
    """Suffixes waiting per first byte, in the order in which they came."""

    def __init__(self, letters: int):
        self.waiting: list[list[np.ndarray]] = [[] for _ in range(letters)]

    def add(self, suffixes: np.ndarray, letters: np.ndarray) -> None:
        if len(suffixes):
            order = np.argsort(letters, kind="stable")
            letters, suffixes = letters[order], suffixes[order]
            cuts = np.flatnonzero(np.concatenate([[True], letters[1:] != letters[:-1], [True]]))
            for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                self.waiting[letters[begin]].append(suffixes[begin:end])

    def take(self, letter: int) -> np.ndarray:
        parts, self.waiting[letter] = self.waiting[letter], []
        return np.concatenate(parts) if parts else np.zeros(0, np.int32)


def _induced(text: np.ndarray, smaller: np.ndarray, starters: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones (``starters``) in order."""
    letters = int(text.max()) + 1
    seeds, larger, rising = _Buckets(letters), _Buckets(letters), _Buckets(letters)
    seeds.add(starters, text[starters])

    def scan(letter: int, waves: list[np.ndarray], target: _Buckets, kind: bool,
             more: np.ndarray) -> np.ndarray:
        # Suffixes that begin with the same byte as the one that induces them join the
        # end of this very bucket, wave after wave.
        found, induced = [], []
        wave = np.concatenate(waves)
        while len(wave):
            found.append(wave)
            before = wave[wave > 0] - 1
            before = before[smaller[before] == kind]
            same = text[before] == letter
            induced.append(before[~same])
            wave = before[same]
        before = more[more > 0] - 1
        induced.append(before[smaller[before] == kind])
        induced = np.concatenate(induced)
        target.add(induced, text[induced])
        return np.concatenate(found) if found else np.zeros(0, np.int32)

    falling = [scan(c, [larger.take(c)], larger, False, seeds.take(c)) for c in range(letters)]
    out: list[np.ndarray] = []
    for c in range(letters - 1, -1, -1):
        up = scan(c, [rising.take(c)], rising, True, falling[c][::-1])
        if c == 0:
            up = np.array([len(text) - 1], np.int32)
        out += [up, falling[c][::-1]]
    return np.concatenate(out)[::-1]


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Positions of ``data`` (bytes) in the order of the suffixes that begin there.

    The leftmost smaller suffixes are sorted by the substrings up to the next of them.
    Ties are settled by the ranks of the substrings that follow, and then by ranks of
    twice as many, until no two are equal. All other suffixes follow from these.
    """
    text = np.zeros(len(data) + 1, np.int16)
    text[:-1] = data
    text[:-1] += 1
    smaller = smaller_suffixes(text)
    left = np.flatnonzero(smaller[1:] & ~smaller[:-1]).astype(np.int32) + np.int32(1)
    if not len(data):
        return np.zeros(0, np.int32)
    order = _induced(text, smaller, left)
    is_left = np.zeros(len(text), bool)
    is_left[left] = True
    order = order[is_left[order]]
    ranks = _substring_ranks(data, left, order)
    return _induced(text, smaller, left[_sorted_by_ranks(ranks)])[1:]


def _substring_ranks(data: np.ndarray, left: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each of ``left``, the rank of its substring; ``order`` sorts them by substring."""
    number = np.zeros(len(data) + 1, np.int32)
    number[left] = np.arange(len(left))
    at = number[order]
    length = np.diff(np.append(left, len(data))) + 1
    length[-2:] = [-1, -2][-len(length):]  # these two reach the end, as no other does
    same = length[at[1:]] == length[at[:-1]]
    pairs, words, step = np.flatnonzero(same), eight_bytes(data), 0
    while len(pairs):
        rest = np.minimum(length[at[pairs]] - step, 8)
        equal = _equal_bytes(words[order[pairs] + step], words[order[pairs + 1] + step]) >= rest
        same[pairs[~equal]] = False
        pairs = pairs[equal & (rest == 8)]
        step += 8
        pairs = pairs[length[at[pairs]] > step]
    ranks = np.empty(len(left), np.int64)
    ranks[at] = np.concatenate([[0], np.cumsum(~same)])
    return ranks


def _sorted_by_ranks(ranks: np.ndarray) -> np.ndarray:
    """The order of all suffixes of a string of ranks."""
    size, reach = len(ranks), 1
    order = np.argsort(ranks)
    places, key = np.arange(size), ranks[order]
    ranks = np.empty(size, np.int64)
    while True:
        new = np.concatenate([[True], key[1:] != key[:-1], [True]])
        # A rank is the place of the first suffix that is equal so far.
        ranks[order[places]] = np.maximum.accumulate(np.where(new[:-1], places, 0))
        # Only tied suffixes are sorted again; the others keep their places.
        places = places[~(new[:-1] & new[1:])]
        if not len(places):
            return order
        tied = order[places]
        after = tied + reach
        follow = np.where(after < size, ranks[np.minimum(after, size - 1)] + 1, 0)
        key = ranks[tied] * (size + 1) + follow
        again = np.argsort(key)
        order[places], key = tied[again], key[again]
        reach *= 2


def common_prefixes(data: np.ndarray, suffixes: np.ndarray, breaks: np.ndarray, most: int
                    ) -> np.ndarray:
    """For each place of the array, the bytes shared with the suffix before it, up to ``most``.

    In text order, a suffix shares at least one byte less than its neighbour to the
    left does, and exactly so if the bytes before both suffixes are equal. So only the
    suffixes where these differ, and those in ``breaks``, are compared. ``most`` holds
    where no two breaks are further apart than ``most`` bytes.
    """
    size = len(data)
    before = np.full(size, -1, np.int32)
    before[suffixes[1:]] = suffixes[:-1]
    compare = np.ones(size, bool)
    inner = before[1:] > 0
    compare[1:] = ~inner | (data[before[1:] - 1] != data[:-1])
    compare[breaks] = True
    compare[suffixes[0]] = True
    at = np.flatnonzero(compare)
    words = eight_bytes(data)
    other, shared = before[at], np.zeros(len(at), np.int32)
    active = np.flatnonzero(other >= 0)
    while len(active):
        a, b = at[active] + shared[active], other[active] + shared[active]
        inside = np.maximum(a, b) < size
        active, a, b = active[inside], a[inside], b[inside]
        bytes_equal = _equal_bytes(words[a], words[b])
        shared[active] += bytes_equal.astype(np.int32)
        active = active[(bytes_equal == 8) & (shared[active] < most)]
    shared = np.minimum(shared, size - np.maximum(at, other))
    permuted = np.zeros(size, np.int32)
    place = np.cumsum(compare) - 1
    permuted[:] = np.maximum(shared[place] - (np.arange(size) - at[place]), 0)
    return np.minimum(permuted[suffixes], most)
