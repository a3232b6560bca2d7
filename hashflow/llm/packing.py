"""Packing of tokenised documents into as few sequences of a fixed length as best-fit finds.

Documents of one length are alike for packing, and so are sequences with one gap. So a round takes all documents of a
length at once, longest first: it looks up the least gap that holds them, matches documents and gaps by rank, moves the
filled sequences to their new gap and goes on until none of the length is left. What the rounds work on are counts for
each length and each gap, never more than the sequence length has numbers, however large the corpus is. The documents
themselves are ranked and matched to their sequences by Spark.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashflow.llm.storage import written
from hashflow.llm.token_ids import text_encoder

_SALTS = 256  # parts of a length that are ranked apart, so that a common length isn't one task


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0, text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """(id, piece, start, length, ids_crc32): every document's ids with `end` behind them, cut only where they must be.

    A document longer than `capacity` has pieces of that length, but for the first, which may be shorter.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["id"].to_pylist(), encode(batch["text"]), strict=True):
                ids = np.append(ids, np.uint32(end)).astype("<u4")
                stops = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                rows += [(doc, k, b - n, n, zlib.crc32(ids[b - n : b].tobytes()))
                         for k, b in enumerate(stops) for n in (b if k == 0 else capacity,)]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds, strict=True)],
                                             ["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place `counts[length]` documents of each length; returns runs (length, first rank, number, first sequence, offset).

    The k-th document of a run goes to the k-th sequence from its first, at its offset. Sequences are numbered from 0.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: runs of sequences (first, number)
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            gap = min((g for g in gaps if g >= length), default=None)
            if gap is None:
                gap, number = capacity, -(-left // (capacity // length))
                gaps[gap] = [(opened, number)]
                opened += number
            first, number = gaps[gap].pop()
            taken = min(number, left)
            if taken < number:
                gaps[gap].append((first + taken, number - taken))
            if not gaps[gap]:
                del gaps[gap]
            runs.append((length, rank, taken, first, capacity - gap))
            if gap > length:
                gaps.setdefault(gap - length, []).append((first, taken))
            rank, left = rank + taken, left - taken
    return runs


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """`pieces` (any columns, among them id, piece and length) with the sequence and the offset of each piece.

    No sequence is longer than `capacity`, and offsets leave no holes. Equal pieces are placed by a hash of their id.
    """
    spark = pieces.sparkSession
    salt = F.pmod(F.xxhash64("id", "piece"), F.lit(_SALTS))
    groups = written(pieces.groupBy("length", salt.alias("salt")).agg(F.count("*").alias("n")), "length-counts")
    counts = {row["length"]: row["n"] for row in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = spark.createDataFrame(best_fit(counts, capacity) or [(0, 0, 0, 0, 0)],
                                 "length bigint, first bigint, number bigint, sequence bigint, offset bigint")
    before = groups.select("length", "salt", (F.sum("n").over(Window.partitionBy("length").orderBy("salt")) - F.col("n")).alias("before"))
    ranked = (
        pieces.withColumn("salt", salt)
        .withColumn("rank", F.row_number().over(Window.partitionBy("length", "salt").orderBy("id", "piece")) - 1)
        .join(before, ["length", "salt"]).withColumn("rank", F.col("rank") + F.col("before"))
    )
    return ranked.join(F.broadcast(runs), "length").where("rank >= first and rank < first + number").select(
        *pieces.columns, (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset"
    )
