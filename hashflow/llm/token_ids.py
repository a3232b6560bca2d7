"""Token ids of many texts with the `tokenizers` library, encoding a word once and looking it up from then on.

The split patterns of the public byte-level and word-level BPE tokenizers never join a word with the blank after it, so
a text may be cut before every space that follows a non-blank character without changing its ids, and likewise before a
full stop or comma that follows a letter or digit. Texts in which a blank stands before a space are encoded whole.
Their normalizers keep one space before each word, so words of plain letters are normalized together and go straight to
the library's BPE model.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CUT = "\x00"
_KEPT = 1 << 26  # bytes of words and ids that an encoder keeps before it begins anew
_WHOLE = r"[\s\x0b\x85\p{Z}\x00] |\x00"
_PLAIN = "^ [A-Za-zÀ-ÖØ-öø-ÿ]+$"  # words that the split patterns leave whole


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The contents of a tokenizer's JSON file; `folder` defaults to the environment variable TOKENIZER_DIR."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """The encoder of this process, so that a task finds the words that earlier tasks of its worker have encoded."""
    return TextEncoder(definition)


class TextEncoder:
    """Encodes texts as the tokenizer does, without special tokens; strings that look like them are ordinary text."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        # What the model is given for the space before a word and for letters beyond ASCII.
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.space = split(" a")[0][0][:-1]
        self.letters = {i: split(f" {chr(i)}")[0][0].removeprefix(self.space) for i in range(0xC0, 0x100) if chr(i).isalpha()}
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids, self.first = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _pieces(self, words: list[str]) -> list[str]:
        """What the tokenizer's model is given for each plain word.

        Normalizing many words as one text takes a fraction of the time of doing so word by word.
        """
        text = "".join(words)
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [self.space + word for word in text.translate(self.letters).split(" ")[1:]]

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts, counts, model = [np.zeros(0, np.uint32)], [0], self.tokenizer.model
        for i in range(0, len(texts), 4096):
            some = texts[i : i + 4096]
            plain = pc.match_substring_regex(some, _PLAIN)
            pieces = iter(self._pieces(some.filter(plain).to_numpy(zero_copy_only=False).tolist()))
            others = iter(self.tokenizer.encode_batch_fast(some.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False))
            found = [[x.id for x in model.tokenize(next(pieces))] if one else next(others).ids for one in plain.to_pylist()]
            counts += map(len, found)
            parts.append(np.fromiter(chain.from_iterable(found), np.uint32))
        return np.concatenate(parts), np.cumsum(counts)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """The position of each distinct word among those kept; new ones are encoded and kept."""
        if self.words.nbytes + self.ids.nbytes > _KEPT:
            self._forget()
        place = pc.index_in(words, value_set=self.words)
        new = place.is_null()
        known, added = len(self.words), words.filter(new)
        ids, first = self._encode(added)
        self.first = np.concatenate([self.first, first[1:] + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])
        self.words = pa.concat_arrays([self.words, added])
        found = place.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        found[new.to_numpy(zero_copy_only=False)] = np.arange(known, len(self.words))
        return found

    def __call__(self, column: pa.Array) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit numbers; none for empty and null texts."""
        texts = column.cast(pa.large_string()).fill_null("")
        whole = pc.match_substring_regex(texts, _WHOLE)
        marked = pc.replace_substring(pc.if_else(whole, "", texts), " ", f"{_CUT} ")
        words = pc.split_pattern(pc.replace_substring_regex(marked, r"([\p{L}\p{N}])([.,])", f"\\1{_CUT}\\2"), _CUT)
        lengths = words.value_lengths().to_numpy(zero_copy_only=False)
        table = pc.list_flatten(words).dictionary_encode()
        index = self._look_up(table.dictionary)[table.indices.to_numpy(zero_copy_only=False)]
        ids, first, size = self.ids, self.first, np.diff(self.first)
        out, at = [], 0
        for n in lengths:
            here = index[at : at + n]
            at += n
            count = size[here]
            place = np.cumsum(count) - count
            out.append(ids[np.repeat(first[here] - place, count) + np.arange(count.sum())])
        odd = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        if len(odd):
            ids, first = self._encode(texts.take(pa.array(odd)))
            for k, i in enumerate(odd):
                out[i] = ids[first[k] : first[k + 1]]
        return out
