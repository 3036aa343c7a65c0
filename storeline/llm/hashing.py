"""Vectorised hashing of words and byte windows, used inside Spark tasks.

Every byte string has the 64-bit hash ``sum(T[b_i] * P**i)`` with a random
table ``T`` and an odd ``P``. Sums over a prefix of a buffer give the hash of
any window of it by one subtraction and one multiplication, so all words or
all windows of a batch of texts are hashed by a few array operations.
"""

from __future__ import annotations

import numpy as np

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
TABLE = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.int64).astype(U64)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

KEPT_POWERS = 1 << 21

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64; the first two million are kept for the next batch."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, KEPT_POWERS), base, U64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=U64)
        if n <= KEPT_POWERS:
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """``n + 1`` sums from which :func:`window_hashes` takes any window of ``data``."""
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(TABLE[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def window_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (sums[end] - sums[start]) * powers(INVERSE, len(sums))[start]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the white-space separated words of all texts, A-Z lowered.

    The second array has the number of words of each text. White space is
    space, tab, line feed, vertical tab, form feed and carriage return.
    """
    data = np.frombuffer(b" ".join([*texts, b""]).lower(), np.uint8)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[:-1] = ~SPACE[data]
    steps = np.diff(inside, prepend=np.int8(0))
    start, end = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    limits = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(start, limits), prepend=0)
    return window_hashes(prefix_sums(data), start, end), counts


def distinct_shingles(words: np.ndarray, counts: np.ndarray, size: int) -> list[np.ndarray]:
    """The sorted distinct ``size``-word shingle hashes of every text.

    A text of fewer words, but not none, has its whole sequence as its one shingle.
    """
    rolled = np.zeros(len(words), U64)
    for k in range(size):
        part = words[k:] * U64(2 * k + 1)
        rolled[:len(part)] = mix(rolled[:len(part)] + part + U64(k + 1))
    sets, at = [], 0
    for n in counts.tolist():
        if n >= size:
            sets.append(np.unique(rolled[at:at + n - size + 1]))
        elif n:
            short = U64(0)
            for k in range(n):
                short = mix((short + words[at + k:at + k + 1] * U64(2 * k + 1)) + U64(k + 1))
            sets.append(short)
        else:
            sets.append(np.zeros(0, U64))
        at += n
    return sets
