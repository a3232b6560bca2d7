"""Words of many texts as numpy arrays: where they are, whose they are, and a 64-bit hash of each.

One pass over the bytes of an Arrow string column replaces a Python loop over words. Everything works on blocks of
bounded size, so a very long text needs no more memory than its own bytes and word positions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 16  # bytes hashed at once; their powers are sent along with every task
SLICE = 1 << 20  # bytes of whole texts worked on at once
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = _powers(_BASE), _powers(_INVERSE)

_BYTES = np.arange(256)
#: Blank bytes: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: Bytes that are neither ASCII letters or digits nor part of a longer UTF-8 character.
IS_BREAK = ~(((_BYTES >= 48) & (_BYTES < 58)) | ((_BYTES | 32) >= 97) & ((_BYTES | 32) < 123) & (_BYTES < 128) | (_BYTES >= 128))
#: A-Z in lower case; every other byte is itself.
LOWER = np.where((_BYTES >= 65) & (_BYTES < 91), _BYTES + 32, _BYTES).astype(np.uint8)


class Words(NamedTuple):
    """Words of a batch in order. Word i is data[start[i]:end[i]]; text k has the words first[k] to first[k + 1]."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose output bits all depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, offsets of the texts in them); a null text is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = IS_SPACE) -> Words:
    """Runs of bytes that are not in `breaks`, hashed in lower case; no run crosses from one text to the next."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(breaks[data], out=inside[:-1])
    edge = inside.copy()
    edge[1:] ^= inside[:-1]
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    glued = np.unique(cut[inside[cut] & inside[cut - 1]])  # a text starts right after the last word of the one before
    turns = np.flatnonzero(edge)
    if len(glued):
        turns = np.sort(np.concatenate([turns, glued, glued]))
    start, end = turns[::2], turns[1::2]
    return Words(start, end, np.searchsorted(start, offsets), _hashes(data, start, end))


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    out, i = np.empty(len(start), np.uint64), 0
    while i < len(start):
        low = start[i]
        j = int(np.searchsorted(end, low + BLOCK, side="right"))
        if j <= i:  # one word fills more than a block
            digest = hashlib.blake2b(LOWER[data[low : end[i]]].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
            i += 1
            continue
        piece = LOWER[data[low : end[j - 1]]]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * _POWERS[: len(piece)], out=sums[1:])
        a, b = start[i:j] - low, end[i:j] - low
        out[i:j] = (sums[b] - sums[a]) * _INVERSES[a]
        i = j
    return mix(out)


def text_slices(offsets: np.ndarray, size: int = SLICE) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about `size` bytes each; a longer text is a range of its own."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, text after text, and where each text's runs start.

    A text with fewer words has one run, of all of them; one without words has none.
    """
    count = np.diff(first)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    place = np.zeros(len(runs) + 1, np.int64)
    np.cumsum(runs, out=place[1:])
    at = np.arange(place[-1]) + np.repeat(first[:-1] - place[:-1], runs)
    length = np.repeat(np.minimum(count, size), runs)
    out = length.astype(np.uint64)
    for k in range(size):
        step = mix(out + words[np.minimum(at + k, max(len(words) - 1, 0))]) if len(words) else out
        out = np.where(k < length, step, out)
    return out, place
