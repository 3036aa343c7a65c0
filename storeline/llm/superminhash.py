"""SuperMinHash signatures of sets, computed for many sets at once.

Every element ranks all slots of the signature by a permutation of its own and
puts ``rank + r`` into each slot, ``r`` random in [0, 1); a slot keeps the
smallest value. One element thus fills different slots at different ranks,
which correlates the slots and lowers the variance against independent hash
functions. Ranks are taken in rising order: a slot filled at rank ``j`` can't
change at a later rank, so a set is done when its last slot is filled, after
two or three ranks for sets larger than the signature.

Permutations are affine over a prime number of slots, so that any rank of an
element is computed without state and whole batches advance together.
"""

from __future__ import annotations

import numpy as np

from storeline.llm.hashing import U64, mix

EMPTY = np.iinfo(np.uint64).max


def signatures(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """One row of ``slots`` (a prime) values per set; rows of empty sets are all ``EMPTY``.

    The share of equal values of two rows estimates the sets' Jaccard similarity.
    """
    out = np.full(len(sets) * slots, EMPTY, U64)
    if not sets:
        return out.reshape(0, slots)
    sizes = np.array([len(s) for s in sets])
    element = mix(np.concatenate(sets) + U64(0x51ED270B))
    owner = np.repeat(np.arange(len(sets)), sizes)
    first = (element % U64(slots)).astype(np.int64)
    step = ((element >> U64(32)) % U64(slots - 1)).astype(np.int64) + 1
    for rank in range(slots):
        at = owner * slots + (first + rank * step) % slots
        value = mix(element + U64(rank * 0x632BE59BD9B4E019 & EMPTY))
        if rank:
            free = out[at] == EMPTY
            at, value = at[free], value[free]
        fresh = np.full(len(out), EMPTY, U64) if len(at) > len(out) else out
        np.minimum.at(fresh, at, np.minimum(value, U64(EMPTY - 1)))
        if fresh is not out:
            out = np.where(out == EMPTY, fresh, out)
        open_sets = (out.reshape(-1, slots) == EMPTY).any(axis=1)
        keep = open_sets[owner]
        if not keep.any():
            break
        if not keep.all():
            owner, element, first, step = owner[keep], element[keep], first[keep], step[keep]
    return out.reshape(-1, slots)


def band_keys(rows: np.ndarray, bands: int, width: int) -> np.ndarray:
    """One 64-bit key for each of ``bands`` groups of ``width`` slots."""
    keys = np.zeros((len(rows), bands), U64)
    for k in range(width):
        keys = mix(keys + rows[:, k:bands * width:width] + U64(k + 1))
    return keys
