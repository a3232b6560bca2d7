"""SuperMinHash signatures of sets of 64-bit hashes, for many sets at once.

Every element draws a random permutation of the signature's slots, one slot a step, and offers slot number `step` the
value step + random fraction; a slot keeps the least value offered. Because ranks of one element never repeat, the
slots are less alike by chance than those of plain MinHash. A set is complete as soon as all its slots are filled, for
later steps offer larger values only, so most sets need only a few steps.
"""

from __future__ import annotations

import numpy as np

from hashflow.llm.text_arrays import mix

_STEP = 0x9E3779B97F4A7C15
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_GROUP = 1 << 15  # elements whose permutations are held at once


def signatures(elements: np.ndarray, first: np.ndarray, slots: int) -> np.ndarray:
    """One row of `slots` numbers for each set elements[first[i]:first[i + 1]]; repeats don't matter.

    The share of equal slots of two rows estimates the sets' Jaccard similarity. An empty set has only the largest
    number in its row.
    """
    n = len(first) - 1
    out = np.full(n * slots, _EMPTY, np.uint64)
    begin = 0
    while begin < n:
        end = max(begin + 1, int(np.searchsorted(first, first[begin] + _GROUP, side="right")) - 1)
        _fill(out, elements[first[begin] : first[end]], np.repeat(np.arange(begin, end), np.diff(first[begin : end + 1])), slots)
        begin = end
    return out.reshape(n, slots)


def _fill(out: np.ndarray, elements: np.ndarray, owner: np.ndarray, slots: int) -> None:
    order: np.ndarray | None = None
    for step in range(slots):
        if not len(elements):
            return
        drawn = mix(elements + np.uint64((step + 1) * _STEP % 2**64))
        pick = step + ((drawn & np.uint64(0xFFFFFFFF)) % np.uint64(slots - step)).astype(np.int64)
        value = np.uint64(step << 32) | (drawn >> np.uint64(32))
        if order is None:
            slot = pick
        else:
            rows = np.arange(len(elements))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, step]
        np.minimum.at(out, owner * slots + slot, value)
        low, high = int(owner[0]), int(owner[-1]) + 1
        open_sets = (out[low * slots : high * slots].reshape(-1, slots) == _EMPTY).any(axis=1)
        still = open_sets[owner - low]
        if order is None:
            pick = pick[still]
            order = np.tile(np.arange(slots, dtype=np.uint16), (len(pick), 1))
            order[np.arange(len(pick)), pick] = 0  # the first draw's swap
        elif not still.all():
            order = order[still]
        elements, owner = elements[still], owner[still]
