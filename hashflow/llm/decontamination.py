"""Documents that hold benchmark questions, also with other numbers, names and units in them.

Texts are read as templates: a number, a name (a capitalised word inside a sentence) and a unit after a number each
become a typed slot, other words stay as they are without case and signs. Runs of template words are hashed and joined
with those of the benchmark. A shared run counts if the slots are filled consistently: where the benchmark has one value
twice, the document must have one value twice. Benchmark texts that are too short for a run, or have too few ordinary
words in each, are looked for as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashflow.llm.storage import written
from hashflow.llm.text_arrays import IS_BREAK, find_words, mix, shingles, text_bytes, text_slices

WINDOW = 10  # template words in a run
LITERALS = 6  # words of a run that aren't slots, at least
#: Measures that are a slot when they follow a number.
UNITS = (
    "mm cm m km in inch inches ft foot feet yd yard yards mi mile miles mg g kg t lb lbs oz ounce ounces gram grams "
    "ton tons ml cl l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day "
    "days week weeks month months year years cent cents dollar dollars euro euros pound pounds percent degree degrees "
    "meter meters metre metres kilometer kilometers kilometre kilometres kilogram kilograms mph kmh"
).split()
_SLOTS = 1 << 23  # the benchmark's runs as a bitmap of fixed size, which sorts out nearly all runs of the documents
_BASE = 0x9E3779B97F4A7C15
_B = np.arange(256)
_DIGIT, _CAPITAL = (_B >= 48) & (_B < 58), (_B >= 65) & (_B < 91)
_STOP = np.isin(_B, [ord(c) for c in ".!?:\n"])
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (1, 2, 3))


class Template(NamedTuple):
    """Template words of some texts: hash of each, whether it is a slot, hash of what it stands for; text k from first[k].

    Template word i begins with the plain word head[i]. `words` has the plain words' hashes; text k from words_first[k].
    """

    hash: np.ndarray
    slot: np.ndarray
    value: np.ndarray
    first: np.ndarray
    head: np.ndarray
    words: np.ndarray
    words_first: np.ndarray


def _unit_hashes() -> np.ndarray:
    data, offsets = text_bytes(pa.array(UNITS))
    return np.sort(find_words(data, offsets, IS_BREAK).hash)


def templates(data: np.ndarray, offsets: np.ndarray) -> Template:
    words = find_words(data, offsets, IS_BREAK)
    n = len(words.hash)
    if not n:
        return Template(words.hash, np.zeros(0, bool), words.hash, words.first, words.first[:0], words.hash, words.first)

    def count(flags: np.ndarray) -> np.ndarray:
        out = np.zeros(len(data) + 1, np.int32)
        np.cumsum(flags[data], out=out[1:])
        return out

    digits, stops = count(_DIGIT), count(_STOP)
    opens = np.zeros(n, bool)
    opens[words.first[:-1][np.diff(words.first) > 0]] = True
    begins = opens.copy()
    begins[1:] |= stops[words.start[1:]] > stops[words.end[:-1]]
    number = digits[words.end] > digits[words.start]
    name = _CAPITAL[data[words.start]] & ~begins & ~number
    after = np.zeros(n, bool)
    after[1:] = number[:-1]
    unit = after & ~opens & ~number & np.isin(words.hash, _unit_hashes())
    kind = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], np.uint64(0))
    # A number with signs in it, or a name of several words, is one slot.
    joined = np.zeros(n, bool)
    joined[1:] = (kind[1:] == kind[:-1]) & (kind[1:] > 0) & ~opens[1:]
    head = np.flatnonzero(~joined)
    value = np.add.reduceat(words.hash, head)
    kept = np.zeros(n + 1, np.int64)
    np.cumsum(~joined, out=kept[1:])
    kind = kind[head]
    return Template(np.where(kind > 0, mix(kind), words.hash[head]), kind > 0, value, kept[words.first], head, words.hash, words.first)


def _hasher(words: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes runs words[start:end] of any length, each in constant time."""
    powers, inverses = (np.full(len(words) + 1, x, np.uint64) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
    powers[0] = inverses[0] = 1
    powers, inverses = np.multiply.accumulate(powers), np.multiply.accumulate(inverses)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers[:-1], out=sums[1:])
    return lambda start, end: mix((sums[end] - sums[start]) * inverses[start] + (end - start).astype(np.uint64))


def _slots(found: Template, start: int, end: int) -> list[int]:
    return found.value[start:end][found.slot[start:end]].view(np.int64).tolist()


def _windows(found: Template) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, hash) of all runs of WINDOW template words with enough literal words."""
    hashes, first = shingles(found.hash, found.first, WINDOW)
    whose = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.arange(len(hashes)) + (found.first[:-1] - first[:-1])[whose]
    end = np.minimum(at + WINDOW, found.first[1:][whose])
    literals = np.concatenate([[0], np.cumsum(~found.slot)])
    good = (end - at == WINDOW) & (literals[end] - literals[at] >= LITERALS)
    return whose[good], at[good], hashes[good]


def _lead(length: int) -> int:
    """The largest power of two up to `length`: so many words of a whole text are looked for first."""
    return 1 << (int(length).bit_length() - 1)


def _item_runs(batch: pa.RecordBatch) -> Iterator[tuple]:
    """(text, hash, slot values, length, exact, hash of the first words) of the runs to look for.

    A text without a run of WINDOW words is one run as a whole (length above 0): of its exact words, and of its template
    words too if enough of them are literal.
    """
    data, offsets = text_bytes(batch["text"])
    for i, j in text_slices(offsets):
        found = templates(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        whose, at, hashes = _windows(found)
        for k, a, h in zip(whose, at, hashes.view(np.int64), strict=True):
            yield i + int(k), int(h), _slots(found, a, a + WINDOW), 0, False, int(h)
        literals = np.concatenate([[0], np.cumsum(~found.slot)])
        general = literals[found.first[1:]] - literals[found.first[:-1]] >= LITERALS
        whole = ~np.isin(np.arange(j - i), whose) & (np.diff(found.first) > 0)
        for exact, words, first, chosen in ((False, found.hash, found.first, whole & general), (True, found.words, found.words_first, whole)):
            hasher = _hasher(words)
            for k in np.flatnonzero(chosen):
                a, b = first[k], first[k + 1]
                run, lead = hasher(np.array([a, a]), np.array([b, a + _lead(b - a)])).view(np.int64).tolist()
                yield i + int(k), run, [] if exact else _slots(found, a, b), int(b - a), exact, lead


def _text_runs(batch: pa.RecordBatch, whole: list[tuple[bool, int]], bitmap: np.ndarray) -> Iterator[tuple]:
    """(text, hash, slot values, first word) of the runs whose hash is in the bitmap; `whole` has (exact, length) of whole texts."""

    def known(hashes: np.ndarray) -> np.ndarray:
        place = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        return (bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)

    data, offsets = text_bytes(batch["text"])
    for i, j in text_slices(offsets):
        found = templates(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        whose, at, hashes = _windows(found)
        for k in np.flatnonzero(known(hashes)):
            a = at[k]
            yield i + int(whose[k]), int(hashes[k].view(np.int64)), _slots(found, a, a + WINDOW), int(found.head[a])
        for exact, words, first in ((False, found.hash, found.first), (True, found.words, found.words_first)):
            lengths = [n for kind, n in whole if kind == exact]
            hasher = _hasher(words) if lengths else None
            for lead in sorted({_lead(n) for n in lengths}):
                start = np.arange(max(len(words) - lead + 1, 0))
                start = start[known(hasher(start, start + lead))]
                text = np.searchsorted(first, start, side="right") - 1
                for n in (n for n in lengths if _lead(n) == lead):
                    fits = start + n <= first[text + 1]
                    a, k = start[fits], text[fits]
                    hashes = hasher(a, a + n)
                    for x in np.flatnonzero(known(hashes)):
                        slots = [] if exact else _slots(found, a[x], a[x] + n)
                        yield i + int(k[x]), int(hashes[x].view(np.int64)), slots, int(a[x] if exact else found.head[a[x]])


def _found_runs(rows: DataFrame, find: Callable[[pa.RecordBatch], Iterator[tuple]], schema: str) -> DataFrame:
    """(id, *schema) of what `find` yields for the texts in rows (id, text)."""
    types = {"bigint": pa.int64(), "boolean": pa.bool_()}
    more = [(name, types[kind]) for name, kind in (field.split() for field in schema.split(", "))]
    fields = pa.schema([("run", pa.int64()), ("slots", pa.list_(pa.int64())), *more])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(find(batch))
            columns = [pa.array([x[k + 1] for x in found], field.type) for k, field in enumerate(fields)]
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array([x[0] for x in found], pa.int64())), *columns], ["id", *fields.names])

    return rows.mapInArrow(search, f"id bigint, run bigint, slots array<bigint>, {schema}")


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id", item: str = "item_id") -> DataFrame:
    """(id, runs, item_id) of the documents that share a template run with the benchmark.

    `runs` counts the places of shared runs and item_id is the least item that has one of them. A benchmark text without
    a run of WINDOW words with LITERALS ordinary ones is looked for as a whole, and with its own numbers and names if it
    has fewer ordinary words than that. So a text of one word is found wherever that word stands. Only texts without
    words share nothing.
    """
    items = benchmark.select(F.col(item).cast("bigint").alias("id"), F.col(text).alias("text"))
    # Of a value pattern only which slots are equal matters: [x, y, x] is [1, 2, 1].
    pattern = F.transform("slots", lambda x: F.array_position("slots", x))
    known = written(
        _found_runs(items, _item_runs, "length bigint, exact boolean, lead bigint")
        .groupBy("run", pattern.alias("pattern"), "length", "exact", "lead").agg(F.min("id").alias("item_id")), "benchmark-runs"
    )
    whole = sorted((row["exact"], row["length"]) for row in known.where("length > 0").select("exact", "length").distinct().collect())
    bitmap = np.zeros(_SLOTS, np.uint8)
    places = known.select(F.explode(F.array("run", "lead")).alias("run")).select(F.col("run").bitwiseAND(F.lit(_SLOTS - 1)).alias("place"))
    bitmap[places.distinct().toArrow()["place"].to_numpy()] = 1
    bitmap = np.packbits(bitmap, bitorder="little")
    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    found = _found_runs(rows, lambda batch: _text_runs(batch, whole, bitmap), "at bigint").join(known, "run")
    # Consistent: each value of the benchmark always stands for the same value of the document.
    fits = F.size(F.array_distinct(F.arrays_zip("pattern", "slots"))) == F.size(F.array_distinct("pattern"))
    fits &= F.size("pattern") == F.size("slots")
    return found.where(fits).groupBy("id").agg(F.count_distinct("at").alias("runs"), F.min("item_id").alias("item_id"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows that share no template run with the benchmark, with all their columns."""
    leaks = find_leaks(docs, benchmark, text, key).select("id")
    return docs.join(leaks, docs[key] == leaks["id"], "left_anti")
