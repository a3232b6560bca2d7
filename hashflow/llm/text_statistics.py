"""Numbers that describe the form of a text: what its characters, words and lines are like."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from hashflow.llm.text_arrays import find_words, text_bytes, text_slices

STATISTICS = (
    "words",  # number of words
    "word_bytes",  # mean length of a word
    "upper",  # share of capital letters among ASCII letters
    "digits",  # share of bytes that are digits
    "symbols",  # share of bytes that are ASCII signs other than . , ; : ' " ( ) - ! ?
    "shouts",  # exclamation and question marks for each word
    "stops", # full stops and commas for each word
    "distinct",  # share of distinct words in the first, second, ... run of 200 words, on average
    "repeated",  # share of words equal to one of the two words before
    "line_words",  # mean number of words in a line
    "repeated_lines",  # share of lines that stand in the text already
    "lone_signs",  # share of words without a letter or digit
    "common",  # share of words of at most three bytes
)
_RUN = 200
_B = np.arange(256)
_CLASS = np.zeros(256, np.uint8)  # 1 capital, 2 small letter, 3 digit, 4 sign, 5 ! or ?, 6 . or , 7 line feed, 8 high
_CLASS[65:91], _CLASS[97:123], _CLASS[48:58], _CLASS[128:] = 1, 2, 3, 8
_CLASS[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]] = 4
_CLASS[[33, 63]], _CLASS[[46, 44]], _CLASS[10] = 5, 6, 7
_IS_LINE_END = _B == 10


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text. Texts without words, null ones too, have zeros only."""
    data, offsets = text_bytes(column)
    out = np.zeros((len(column), len(STATISTICS)))
    for i, j in text_slices(offsets):
        out[i:j] = _slice(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
    return out


def _slice(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n = len(offsets) - 1
    whose = np.repeat(np.arange(n), np.diff(offsets))
    classes = np.bincount(whose * 9 + _CLASS[data], minlength=9 * n).reshape(n, 9)
    words = find_words(data, offsets)
    count = np.diff(words.first)
    text = np.repeat(np.arange(n), count)
    length = words.end - words.start
    some, size = np.maximum(count, 1), np.maximum(np.diff(offsets), 1)

    def share(of: np.ndarray) -> np.ndarray:
        return np.bincount(text[of], minlength=n) / some

    run = (np.arange(len(text)) - words.first[text]) // _RUN
    order = np.lexsort((words.hash, run, text))
    fresh = np.ones(len(order), bool)
    fresh[1:] = np.any([x[order][1:] != x[order][:-1] for x in (words.hash, run, text)], axis=0)
    again = np.zeros(len(text), bool)
    for back in (1, 2):
        again[back:] |= (words.hash[back:] == words.hash[:-back]) & (text[back:] == text[:-back])
    solid = np.zeros(len(data) + 1, np.int64)
    np.cumsum(np.isin(_CLASS, (1, 2, 3, 8))[data], out=solid[1:])
    lines = find_words(data, offsets, _IS_LINE_END)
    line_text = np.repeat(np.arange(n), np.diff(lines.first))
    line_order = np.lexsort((lines.hash, line_text))
    same = np.zeros(len(line_order), bool)
    same[1:] = (lines.hash[line_order][1:] == lines.hash[line_order][:-1]) & (line_text[line_order][1:] == line_text[line_order][:-1])
    n_lines = np.maximum(np.diff(lines.first), 1)
    columns = [
        count,
        np.bincount(text, length, minlength=n) / some,
        classes[:, 1] / np.maximum(classes[:, 1] + classes[:, 2], 1),
        classes[:, 3] / size,
        classes[:, 4] / size,
        classes[:, 5] / some,
        classes[:, 6] / some,
        share(order[fresh]),
        share(again),
        count / n_lines,
        np.bincount(line_text[line_order][same], minlength=n) / n_lines,
        share(solid[words.end] == solid[words.start]),
        share(length <= 3),
    ]
    return np.stack(columns, axis=1) * (count > 0)[:, None]
