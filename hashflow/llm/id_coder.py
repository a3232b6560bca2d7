"""Lossless coding of token ids below 65,535 in short blocks that are decoded on their own.

Each id is predicted from the block so far: order 2 guesses the id that followed the last two ids before, order 1 the
one that followed the last id, and order 0 is the frequency of all ids in the segment. How much of the probability each
guess gets follows how often guesses of the same standing came true in the block. A range coder turns the mixed
probabilities into bits. Every block starts with fresh predictions and has its own checksum. Many blocks are coded side
by side, one id of each at a time, so that numpy does the arithmetic for all of them at once.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

BLOCK = 4096  # ids in a block
_LANES = 1024  # blocks coded side by side
_SLOTS, _TRUST = 4096, 4
_NONE = np.uint16(65535)
_MIX_BITS, _FREQUENCY_BITS = 12, 19  # together below 32, so that an interval is never empty
_UNIT_BITS = np.uint64(_MIX_BITS + _FREQUENCY_BITS)
_LOW_RANGE, _WORD = np.uint64(1 << 32), np.uint64(32)
_RARELY, _MOSTLY = 64, 65472  # the least and the greatest chance, of 1 << 16
_NEXT_TRUST = np.array([0, 0, 1, 1, 1, 2, 3, 3])  # of missed guesses by their trust, then of right ones


class Segment(NamedTuple):
    """Coded ids: their number, the order-0 table, and for each block its length in 32-bit words and its checksum."""

    size: int
    symbols: np.ndarray
    frequencies: np.ndarray
    words: np.ndarray
    checksums: np.ndarray
    data: bytes


class _Guesses:
    """Order-2 and order-1 guesses of the next id of many blocks, and the chance that each is right.

    Arrays have a row for each order, so that one call of numpy serves both.
    """

    def __init__(self, lanes: int):
        row = np.arange(2 * lanes).reshape(2, lanes)
        self.slot, self.group = row * _SLOTS, row * _TRUST
        self.seen = np.full(2 * lanes * _SLOTS, int(_NONE) * _TRUST, np.uint32)  # an id and the trust in it
        self.chance = np.full(2 * lanes * _TRUST, 1 << 13)  # of 1 << 16
        self.hashed = np.zeros((2, lanes), np.int64)
        self.before = np.zeros(lanes, np.int64)

    def guess(self, lanes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(the guesses of both orders, share of order 2, share of both), shares of 1 << _MIX_BITS."""
        self.place = self.slot[:, :lanes] + (self.hashed[:, :lanes] >> 4 & _SLOTS - 1)
        seen = self.seen.take(self.place).astype(np.int64)
        self.trust = seen & _TRUST - 1
        self.state = self.group[:, :lanes] + self.trust
        self.old = self.chance.take(self.state)
        self.guesses = seen >> 2
        second = self.old[0] >> 16 - _MIX_BITS
        return self.guesses, second, second + 1 + (((1 << _MIX_BITS) - 2 - second) * self.old[1] >> 16)

    def learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        lanes = len(ids)
        change = hit * (_MOSTLY - _RARELY) + _RARELY - self.old >> 4
        change[1] *= ~hit[0]  # order 1 is only asked when order 2 was wrong
        self.chance[self.state] = self.old + change
        self.seen[self.place] = _NEXT_TRUST.take(self.trust + hit * _TRUST) + ids * _TRUST
        one = ids * 40503
        self.hashed[0, :lanes] = one + self.before[:lanes] << 1
        self.hashed[1, :lanes] = one
        self.before[:lanes] = ids * 30011


def _order_0(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, which add up to 1 << _FREQUENCY_BITS."""
    counts = np.bincount(ids, minlength=1)
    symbols = np.flatnonzero(counts)
    total = 1 << _FREQUENCY_BITS
    frequencies = np.maximum(1, counts[symbols] * (total - len(symbols)) // len(ids))
    frequencies[np.argmax(frequencies)] += total - frequencies.sum()
    return symbols.astype(np.uint16), frequencies.astype(np.uint32)


def _lanes(size: int) -> list[tuple[int, int]]:
    """Groups of blocks as (first, end)."""
    blocks = -(-size // BLOCK)
    return [(i, min(i + _LANES, blocks)) for i in range(0, blocks, _LANES)]


def encode(ids: np.ndarray) -> Segment:
    """Code ids (any unsigned kind, each below 65,535)."""
    if not len(ids):
        return Segment(0, np.zeros(0, np.uint16), np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64), b"")
    if ids.max() >= _NONE:
        raise ValueError("ids must be below 65,535")
    symbols, frequencies = _order_0(ids)
    size, start = np.zeros((2, 65536), np.int64)
    size[symbols] = frequencies
    start[symbols] = np.cumsum(frequencies) - frequencies
    words, sums, parts = [], [], []
    for first, end in _lanes(len(ids)):
        own = ids[first * BLOCK : end * BLOCK].astype(np.uint16)
        out, used = _encode_lanes(own, end - first, size, start)
        words.append(used)
        parts += [out[k, : used[k]].tobytes() for k in range(end - first)]
        sums += [zlib.crc32(own[k * BLOCK : (k + 1) * BLOCK].tobytes()) for k in range(end - first)]
    return Segment(len(ids), symbols, frequencies, np.concatenate(words), np.array(sums, np.int64), b"".join(parts))


def _interval(hit: np.ndarray, second: np.ndarray, both: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(begin, length) of each id's interval in 1 << _UNIT_BITS; `start` and `size` are the id's in the order-0 table."""
    right = hit[0] | hit[1]
    rest = (1 << _MIX_BITS) - both
    begin = np.where(right, np.where(hit[0], 0, second) << _FREQUENCY_BITS, (both << _FREQUENCY_BITS) + rest * start)
    length = np.where(right, np.where(hit[0], second, both - second) << _FREQUENCY_BITS, rest * size)
    return begin.view(np.uint64), length.view(np.uint64)


def _encode_lanes(ids: np.ndarray, lanes: int, size: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    table = np.zeros(lanes * BLOCK, np.uint16)
    table[: len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(lanes, BLOCK).T)
    short = len(ids) - (lanes - 1) * BLOCK
    out = np.zeros((lanes, BLOCK + 4), "<u4")  # an id takes one word at most
    used = np.zeros(lanes, np.int64)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    guesses = _Guesses(lanes)
    for step in range(min(BLOCK, len(ids))):
        n = lanes if step < short else lanes - 1
        now = table[step, :n].astype(np.int64)
        guess, second, both = guesses.guess(n)
        hit = guess == now
        begin, length = _interval(hit, second, both, start.take(now), size.take(now))
        guesses.learn(now, hit)
        unit = width[:n] >> _UNIT_BITS
        moved = low[:n] + unit * begin
        for lane in np.flatnonzero(moved < low[:n]):  # carry into the words written last
            k = used[lane] - 1
            while out[lane, k] == 0xFFFFFFFF:
                out[lane, k] = 0
                k -= 1
            out[lane, k] += np.uint32(1)
        left = unit * length
        full = np.flatnonzero(left < _LOW_RANGE)
        high = moved[full]
        out[full, used[full]] = high >> _WORD
        used[full] += 1
        moved[full] = high << _WORD
        left[full] <<= _WORD
        low[:n], width[:n] = moved, left
    row = np.arange(lanes)
    out[row, used], out[row, used + 1] = low >> _WORD, low & np.uint64(0xFFFFFFFF)
    return out, used + 2


def decode(segment: Segment) -> np.ndarray:
    """The ids of a segment; raises ValueError if a block doesn't match its checksum."""
    if not segment.size:
        return np.zeros(0, np.uint16)
    frequencies = segment.frequencies.astype(np.int64)
    symbol = np.repeat(segment.symbols, frequencies)  # by place in the order-0 table
    size, start = np.zeros((2, 65536), np.int64)
    size[segment.symbols], start[segment.symbols] = frequencies, np.cumsum(frequencies) - frequencies
    data = np.concatenate([np.frombuffer(segment.data, "<u4"), np.zeros(2, "<u4")]).astype(np.uint64)
    begin = np.cumsum(segment.words) - segment.words
    out = []
    for first, end in _lanes(segment.size):
        short = min(segment.size, end * BLOCK) - (end - 1) * BLOCK
        out.append(_decode_lanes(data, begin[first:end], short, symbol, size, start))
    ids = np.concatenate(out)
    for k, checksum in enumerate(segment.checksums):
        if zlib.crc32(ids[k * BLOCK : (k + 1) * BLOCK].tobytes()) != checksum:
            raise ValueError(f"block {k} is damaged")
    return ids


def _decode_lanes(data: np.ndarray, place: np.ndarray, short: int, symbol: np.ndarray, size: np.ndarray, start: np.ndarray) -> np.ndarray:
    lanes = len(place)
    last, most = len(data) - 1, np.uint64((1 << int(_UNIT_BITS)) - 1)
    code = (data[place] << _WORD) | data[place + 1]
    place = place + 2
    width = np.full(lanes, 2**64 - 1, np.uint64)
    guesses = _Guesses(lanes)
    steps = BLOCK if lanes > 1 else short
    table = np.zeros((steps, lanes), np.uint16)

    for step in range(steps):
        n = lanes if step < short else lanes - 1
        guess, second, both = guesses.guess(n)
        unit = width[:n] >> _UNIT_BITS
        value = np.minimum(code[:n] // unit, most).view(np.int64)
        part = value >> _FREQUENCY_BITS
        rest = np.maximum(value - (both << _FREQUENCY_BITS), 0).view(np.uint64) // ((1 << _MIX_BITS) - both).view(np.uint64)
        now = np.where(part < second, guess[0], np.where(part < both, guess[1], symbol.take(rest.view(np.int64))))
        hit = guess == now
        begin, length = _interval(hit, second, both, start.take(now), size.take(now))
        guesses.learn(now, hit)
        left, ahead = unit * length, code[:n] - unit * begin
        full = np.flatnonzero(left < _LOW_RANGE)
        ahead[full] = (ahead[full] << _WORD) | data[np.minimum(place[full], last)]
        place[full] += 1
        left[full] <<= _WORD
        code[:n], width[:n] = ahead, left
        table[step, :n] = now
    flat = np.ascontiguousarray(table.T).ravel()
    return flat[: (lanes - 1) * BLOCK + short]
