"""Words of UTF-8 text as 62-bit hashes, computed with numpy over whole columns.

A word's hash joins two polynomial hashes modulo the prime 2**31 - 1 with different random
bases, so that different words practically never agree, whatever their letters.  Bytes are
hashed a slice at a time: working memory beyond one byte for each byte of text grows with the
number of words, however long a text or a word is.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from sensorlake.llm.textscan import LOWER_ASCII

PRIME = np.uint64((1 << 31) - 1)
SLICE = 1 << 17

_random = np.random.default_rng(62)
BASES = [int(b) for b in _random.integers(1 << 20, 1 << 30, 2)]
#: Two random values below the prime for every byte value, A-Z like a-z.
VALUES = _random.integers(1, int(PRIME), (2, 256), dtype=np.uint64)[:, LOWER_ASCII]


def _reduced(x: np.ndarray) -> np.ndarray:
    """x modulo the prime, for x below 2**63."""
    x = (x & PRIME) + (x >> np.uint64(31))
    x = (x & PRIME) + (x >> np.uint64(31))
    return np.where(x >= PRIME, x - PRIME, x)


@cache
def _powers(base: int) -> np.ndarray:
    """base**0 to base**SLICE modulo the prime."""
    found = np.ones(1, dtype=np.uint64)
    while len(found) <= SLICE:
        found = np.concatenate((found, _reduced(found * np.uint64(pow(base, len(found), int(PRIME))))))
    return found[: SLICE + 1]


def _prefixes(data: np.ndarray, at: np.ndarray, values: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """For ascending positions, the polynomial of all bytes before each and base**-position, modulo the prime."""
    before, inverse = np.empty(len(at), np.uint64), np.empty(len(at), np.uint64)
    back = pow(base, -1, int(PRIME))
    done = np.uint64(0)
    for offset in range(0, len(data) + 1, SLICE):
        part = data[offset : offset + SLICE]
        lo, hi = np.searchsorted(at, (offset, offset + SLICE))
        terms = values[part] * _powers(base)[: len(part)]
        terms = (terms & PRIME) + (terms >> np.uint64(31))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(terms, out=sums[1:])
        shift = np.uint64(pow(base, offset, int(PRIME)))
        local = at[lo:hi] - offset
        before[lo:hi] = _reduced(done + _reduced(_reduced(sums[local]) * shift))
        inverse[lo:hi] = _reduced(_powers(back)[local] * np.uint64(pow(back, offset, int(PRIME))))
        done = _reduced(done + _reduced(_reduced(sums[-1:]) * shift))[0]
    return before, inverse


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 62-bit hash of each of the ascending, disjoint byte ranges, with A-Z taken as a-z."""
    at = np.stack((start, end), axis=1).ravel()
    halves = []
    for values, base in zip(VALUES, BASES):
        before, inverse = _prefixes(data, at, values, base)
        halves.append(_reduced(_reduced(before[1::2] + PRIME - before[::2]) * inverse[::2]))
    return halves[0] << np.uint64(31) | halves[1]


def word_ranges(data: np.ndarray, starts: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of the words between bytes that ``gap`` marks; no word crosses one of ``starts``."""
    outside = gap[data]
    edge = np.ones(len(data) + 1, dtype=bool)
    np.not_equal(outside[1:], outside[:-1], out=edge[1:-1])
    edge[starts] = True
    at = np.flatnonzero(edge)
    word = ~outside[at[:-1]]
    return at[:-1][word], at[1:][word]
