"""Number of tokens of a text under a unigram vocabulary, without building the tokens.

Aho-Corasick finds all vocabulary pieces in a word; going through the word once, each position keeps the score of its
best split and that split's number of pieces. Ties and unknown characters are treated as the `tokenizers` library does:
of equal scores the one with the earlier last piece wins, and neighbouring unknown characters are one token.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

MARK = "▁"  # stands for the blank before a word
_UNKNOWN_PENALTY = 10.0


def read_vocabulary(name: str, folder: str | None = None) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file; `folder` defaults to the environment variable TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=str(Path(folder or os.environ["TOKENIZER_DIR"]) / name))
    usable = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return [(model.id_to_piece(i), model.get_score(i)) for i in usable]


class PieceCounter:
    """Counts the pieces of words; a word is given with the mark before it."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min((score for _, score in vocabulary), default=0.0) - _UNKNOWN_PENALTY

    def __call__(self, word: str) -> int:
        found: list[list[tuple[int, float]]] = [[] for _ in word]
        if len(self.pieces):
            for end, piece in self.pieces.iter(word):
                found[end].append(piece)
        scores, counts, unknown = [0.0], [0], [False]
        for end, pieces in enumerate(found, 1):
            best = None
            single = False
            for length, score in pieces:
                single |= length == 1
                score += scores[end - length]
                if best is None or score > best[0] or score == best[0] and length > best[1]:
                    best = (score, length)
            if not single and (best is None or scores[end - 1] + self.unknown > best[0]):
                scores.append(scores[end - 1] + self.unknown)
                counts.append(counts[end - 1] + (not unknown[end - 1]))
                unknown.append(True)
            else:
                scores.append(best[0])
                counts.append(counts[end - best[1]] + 1)
                unknown.append(False)
        return counts[-1]


def count_tokens(column: pa.Array, counter: PieceCounter) -> np.ndarray:
    """Tokens of each text; every distinct word of the batch is counted once. Empty and null texts have none."""
    texts = pc.replace_substring(column.cast(pa.large_string()).fill_null(""), MARK, " ")
    texts = pc.replace_substring_regex(texts, "^ ", "")  # the first word has a mark in any case
    words = pc.split_pattern(texts, " ")
    empty = (pc.binary_length(column.cast(pa.large_string())).fill_null(0).to_numpy(zero_copy_only=False)) == 0
    table = pc.list_flatten(words).dictionary_encode()
    each = np.array([counter(MARK + word) for word in table.dictionary.to_pylist()], np.int64)
    sums = np.concatenate([[0], np.cumsum(each[table.indices.to_numpy(zero_copy_only=False)])])
    first = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False))])
    return np.where(empty, 0, sums[first[1:]] - sums[first[:-1]])


def token_counts(docs: DataFrame, vocabulary: list[tuple[str, float]], text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, n_tokens) of every text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(vocabulary)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(count_tokens(batch["text"], counter))], ["key", "n_tokens"])

    rows = docs.selectExpr(f"`{key}` as key", f"`{text}` as text")
    return rows.mapInArrow(count, f"key {rows.schema['key'].dataType.simpleString()}, n_tokens bigint").withColumnRenamed("key", key)
