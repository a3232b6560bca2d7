"""Near-duplicate texts by MinHash signatures and banded locality-sensitive hashing.

Shingles are the distinct triples of consecutive lower-cased words.  Each
text gets ``bands * rows`` MinHash values (seeded 64-bit hashes, computed for
a batch of texts at once); texts agreeing on all ``rows`` values of some band become
candidate pairs, found with an equi-join on a hash of the band that carries
only a hash of each text.  The exact Jaccard index of every candidate is then
computed from the shingle sets of its texts, so no reported pair is below the
threshold.  A pair of similarity ``s`` is a
candidate with probability ``1 - (1 - s**rows) ** bands``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashflow.functions import evaluate_once
from hashflow.functions.shipping import by_value
from hashflow.functions.text import SHINGLE_WORD


def _triples(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0)))
    triples = F.transform(starts, lambda i: F.concat_ws(" ", *(F.get(words, i + k) for k in range(3))))
    return F.when(F.size(words) >= 3, F.array_distinct(triples))


def shingles(text: Column) -> Column:
    words = F.regexp_extract_all(F.lower(text), F.lit(SHINGLE_WORD), 0)
    # As the argument of a function the words are found once, not again for every triple.
    return F.transform(F.array(words), _triples)[0]


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the last steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _bands(sets: DataFrame, bands: int, rows: int) -> DataFrame:
    """``id, band``: a row for each band of each set ``sh`` of shingle hashes; equal bands have equal hashes."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = _mix(np.arange(1, bands * (rows + 1) + 1, dtype=np.uint64)).reshape(bands, rows + 1)
        for batch in batches:
            if not batch.num_rows:
                continue
            hashes = np.asarray(batch["sh"].flatten()).view(np.uint64)
            starts = np.asarray(batch["sh"].offsets)[:-1] - batch["sh"].offsets[0].as_py()
            for first, *others in seeds:
                band = np.full(batch.num_rows, first)
                for seed in others:
                    band = _mix(band + np.minimum.reduceat(_mix(hashes ^ seed), starts))
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(band.view(np.int64))], ["id", "band"])

    return sets.mapInArrow(measure, "id bigint, band bigint")


def near_duplicates(texts: DataFrame, text: str = "text", threshold: float = 0.8, bands: int = 12,
                    rows: int = 5) -> DataFrame:
    """``text_a, text_b, similarity`` for distinct texts with Jaccard similarity at least ``threshold``."""
    distinct = texts.select(F.col(text).alias("t")).where(F.col("t").isNotNull()).distinct()
    shingled = evaluate_once(distinct, sh=F.transform(shingles(F.col("t")), lambda x: F.xxhash64(x))).where(F.col("sh").isNotNull())
    banded = _bands(shingled.select(F.xxhash64("t").alias("id"), "sh"), bands, rows)
    a, b = banded.withColumnRenamed("id", "a"), banded.withColumnRenamed("id", "b")
    # Both sides are one shuffle; the bands of many texts are too large to broadcast.
    pairs = a.hint("merge").join(b, "band").where("a < b").select("a", "b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(distinct.select(F.xxhash64("t").alias(side), F.col("t").alias(f"t_{side}")), side)
    pairs = pairs.select(F.least("t_a", "t_b").alias("text_a"), F.greatest("t_a", "t_b").alias("text_b"))
    pairs = evaluate_once(pairs, sh_a=shingles(F.col("text_a")), sh_b=shingles(F.col("text_b")))
    inter = F.size(F.array_intersect("sh_a", "sh_b"))
    union = F.size(F.array_union("sh_a", "sh_b"))
    scored = pairs.select("text_a", "text_b", (inter.cast("double") / union.cast("double")).alias("similarity"))
    return scored.where(F.col("similarity") >= threshold)


by_value(__name__)
