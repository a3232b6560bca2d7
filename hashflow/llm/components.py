"""Connected groups of linked rows, by union-find inside partitions and star contraction between them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashflow.llm.storage import written


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of a partition by as few that connect the same rows: each row and its group's least id."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    rows = [(x, r) for x in list(parent) if (r := root(x)) != x]
    yield pa.RecordBatch.from_arrays([pa.array([r for _, r in rows], pa.int64()), pa.array([x for x, _ in rows], pa.int64())],
                                     ["a", "b"])


def _stars(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every row to the least row of its neighbourhood, then likewise the smaller ones."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
    large = both.where("b > a").join(least, F.col("a") == F.col("u")).select(F.col("m").alias("a"), "b").where("a < b").distinct()
    # Each row keeps the link to its least smaller neighbour; the other smaller neighbours are linked to that one.
    low = large.groupBy("b").agg(F.min("a").alias("m")).select(F.col("b").alias("u"), "m")
    small = large.join(low, F.col("b") == F.col("u")).select(F.col("m").alias("x"), F.col("a").alias("y"), "u")
    return (
        small.select(F.col("x").alias("a"), F.explode(F.array("y", "u")).alias("b")).where("a < b").distinct()
    )


def connected(links: DataFrame) -> DataFrame:
    """(id, root) for every row of links (a, b) with a < b that is not the least of its group; root is that least id.

    Repeats until a round changes nothing. Each round shrinks the groups' diameters to a fraction, so that even long
    chains take few.
    """
    links = written(links.select("a", "b").mapInArrow(_forest, "a bigint, b bigint").distinct(), "links")
    state = None
    while True:
        # A finished group is a star: its least row is linked to all others, and no row has two links to smaller ones.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("b").alias("id"), F.col("a").alias("root"))
        state = now
        links = written(_stars(links), "links")
