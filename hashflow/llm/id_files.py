"""Tables of coded token ids in document order: written and read back by Spark, segment by segment.

A row is one segment: the documents it begins or continues, how many ids each has there, and the coded ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashflow.llm.id_coder import Segment, decode, encode
from hashflow.llm.token_ids import text_encoder

SEGMENT = 1 << 22  # ids in a segment, about; a document is never split
SCHEMA = (
    "part int, segment int, docs array<bigint>, lengths array<bigint>, size bigint, symbols binary, frequencies binary, "
    "words binary, checksums binary, data binary"
)


def encode_documents(docs: DataFrame, tokenizer: str, end: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The SCHEMA rows of all documents in ascending key order, each document's ids followed by `end`."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer), TaskContext.get().partitionId()
        names, parts, size, number = [], [], 0, 0

        def segment() -> pa.RecordBatch:
            coded = encode(np.concatenate(parts))
            row = [part, number, names, [len(x) for x in parts], coded.size, coded.symbols.tobytes(), coded.frequencies.tobytes(),
                   coded.words.astype("<i8").tobytes(), coded.checksums.astype("<i8").tobytes(), coded.data]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), *[pa.binary()] * 5]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, kinds, strict=True)],
                                              [x.split()[0] for x in SCHEMA.split(", ")])

        for batch in batches:
            for name, ids in zip(batch["id"].to_pylist(), encoder(batch["text"]), strict=True):
                names.append(name)
                parts.append(np.append(ids, np.uint32(end)))
                size += len(parts[-1])
                if size >= SEGMENT:
                    yield segment()
                    names, parts, size, number = [], [], 0, number + 1
        if names:
            yield segment()

    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    return rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(code, SCHEMA)


def decode_documents(segments: DataFrame) -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of every document in a table of SCHEMA rows.

    `start` is the number of ids of all documents before it; the checksum is of the ids as little-endian unsigned
    32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode(Segment(
                    row["size"], np.frombuffer(row["symbols"], np.uint16), np.frombuffer(row["frequencies"], np.uint32),
                    np.frombuffer(row["words"], "<i8"), np.frombuffer(row["checksums"], "<i8"), row["data"],
                ))
                stops = np.cumsum(row["lengths"])
                starts = stops - row["lengths"]
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, stops, strict=True)]
                n = len(sums)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * n, pa.int32()), pa.array([row["segment"]] * n, pa.int32()), pa.array(row["docs"], pa.int64()),
                     pa.array(starts, pa.int64()), pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())],
                    ["part", "segment", "id", "start", "n_tokens", "ids_crc32"],
                )

    sizes = segments.select("part", "segment", "size")
    parts = sizes.groupBy("part").agg(F.sum("size").alias("n"))  # one row for each written partition
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("parts_before"))
    inside = sizes.select("part", "segment", (F.sum("size").over(Window.partitionBy("part").orderBy("segment")) - F.col("size")).alias("before"))
    found = segments.mapInArrow(read, "part int, segment int, id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return found.join(inside.join(before, "part"), ["part", "segment"]).select(
        "id", (F.col("start") + F.col("before") + F.col("parts_before")).alias("start"), "n_tokens", "ids_crc32")
