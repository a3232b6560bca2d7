"""Near-duplicate texts by SuperMinHash bands, confirmed on full shingle sets, and their connected groups.

Texts with equal shingle sets form a class and only the class's least id goes on. Classes that share a band of their
signature are candidates. A band's members are not paired with each other but with one of them, its pivot, so a band
with many members gives one pair each.

Groups that still meet in a band may be linked by other members. What two sets of different groups share can only be
shingles that several groups have. So a member is done once too few of its shingles are of that kind, which leaves fewer
shared shingles to the others, and so on. New pivots, those with the fewest shingles of their own, then join what belongs
together, and last the members that remain are compared, but for pairs whose shared shingles can't suffice. No link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashflow.llm.components import connected
from hashflow.llm.storage import written
from hashflow.llm.superminhash import signatures
from hashflow.llm.text_arrays import find_words, mix, shingles, text_bytes, text_slices

BANDS, ROWS = 42, 6  # a pair of similarity 0.8 shares no band once in 300,000 times
PIVOTS = 2  # more pivots of a band before its groups are compared member by member; the result doesn't depend on it


def _shingle_sets(column: pa.Array, size: int) -> Iterator[list[np.ndarray]]:
    """Sorted distinct shingle hashes of each text, a list for each slice of the batch."""
    data, offsets = text_bytes(column)
    for i, j in text_slices(offsets):
        words = find_words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        hashes, first = shingles(words.hash, words.first, size)
        yield [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def profiles(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = 5) -> DataFrame:
    """(id, n, low, high, bands): number of distinct shingles, a 128-bit sum of the set, and its signature's bands."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
        for batch in batches:
            n, low, high, bands = [], [], [], []
            for sets in _shingle_sets(batch["text"], size):
                n += [len(x) for x in sets]
                low += [int(np.bitwise_xor.reduce(x, initial=np.uint64(0)).view(np.int64)) for x in sets]
                high += [int(mix(x + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)) for x in sets]
                first = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int64)
                rows = signatures(np.concatenate(sets), first, BANDS * ROWS).reshape(len(sets), BANDS, ROWS)
                total = np.broadcast_to(seeds, (len(sets), BANDS))
                for k in range(ROWS):
                    total = mix(total + rows[:, :, k])
                bands.append(total.view(np.int64))
            flat = np.concatenate(bands).ravel() if bands else np.zeros(0, np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * BANDS), pa.array(flat))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()), lists],
                ["id", "n", "low", "high", "bands"],
            )

    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(measure, "id bigint, n bigint, low bigint, high bigint, bands array<bigint>")


def _compare(pairs: DataFrame, docs: DataFrame, text: str, key: str, size: int) -> DataFrame:
    """(a, b, shared, total) of pairs (a, b): sizes of the intersection and the union of their full shingle sets."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = (x for part in _shingle_sets(batch["text_a"], size) for x in part)
            right = (x for part in _shingle_sets(batch["text_b"], size) for x in part)
            found = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in zip(left, right, strict=True)]
            shared = np.array([x for x, _ in found], np.int64)
            both = np.array([y for _, y in found], np.int64)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(shared), pa.array(both - shared)],
                                             ["a", "b", "shared", "total"])

    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    rows = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
    return rows.select("a", "b", "text_a", "text_b").mapInArrow(measure, "a bigint, b bigint, shared bigint, total bigint")


def _shingles(docs: DataFrame, text: str, key: str, size: int) -> DataFrame:
    """(id, shingle): a row for each distinct shingle of each text."""

    def list_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = np.asarray(batch["id"]), 0
            for sets in _shingle_sets(batch["text"], size):
                owner = np.repeat(ids[done : done + len(sets)], [len(x) for x in sets])
                done += len(sets)
                yield pa.RecordBatch.from_arrays([pa.array(owner, pa.int64()), pa.array(np.concatenate(sets).view(np.int64))], ["id", "shingle"])

    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(list_all, "id bigint, shingle bigint")


def _grouped(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members with the component that each is in so far."""
    return members.join(groups, "id", "left").withColumn("component", F.coalesce("root", "id")).drop("root")


def _reaching_out(members: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """(id, n, component, common) of the members that may be linked with another component.

    `common` is how many of a member's n shingles another component has too. One with too few of them goes, and then the
    others are counted anew, for as long as many go.
    """
    size = members.count()
    while True:
        rows = shingles.join(members.select("id", "n", "component"), "id")
        shared = rows.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("shingle")
        found = rows.join(shared, "shingle").groupBy("id", "n", "component").agg(F.count("*").alias("common"))
        members = written(found.where(f"common * 100 >= {percent} * n"), "reaching-members")
        before, size = size, members.count()
        if size >= 0.9 * before:
            return members


def _may_link(x: str, y: str, percent: int) -> str:
    """SQL: two members' shared shingles may be enough, by how many each shares with any other component."""
    common = f"least({x}.common, {y}.common)"
    return f"{x}.component != {y}.component and {common} * 100 >= {percent} * ({x}.n + {y}.n - {common})"


def near_duplicates(docs: DataFrame, percent: int = 80, text: str = "text", key: str = "doc_id", size: int = 5) -> DataFrame:
    """(id, n_shingles, component_id) of every text.

    Words are runs of non-blank characters with A-Z in lower case. Two texts are linked if their sets of `size`-word
    shingles have a Jaccard similarity of at least `percent` hundredths; component_id is the least id that links lead
    to. A text of fewer words is one shingle; one without words, a null one too, is linked with nothing. Nor is a text
    with a null id, whose component_id is null.
    """
    texts = written(profiles(docs, text, key, size), "profiles")
    classes = written(
        texts.where("n > 0 and id is not null").groupBy("low", "high").agg(F.min(F.struct("id", "n", "bands")).alias("x")).select("low", "high", "x.*"),
        "classes",
    )
    members = classes.select("id", "n", F.explode("bands").alias("band"))
    pivots = members.groupBy("band").agg(F.min(F.struct("id", "n")).alias("pivot"), F.count("*").alias("size")).where("size > 1")
    fits = "least(n, m) * 100 >= {} * greatest(n, m)".format(percent)
    members = written(
        members.join(pivots, "band").selectExpr("band", "id", "n", "pivot.id as pivot", "pivot.n as m"), "band-members"
    )
    linked = f"shared * 100 >= {percent} * total"
    first = members.where("id != pivot").where(fits).select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    compared = written(_compare(first, docs, text, key, size), "first-pairs")

    # Members of the bands in which several groups meet, with all their bands of that kind.
    grouped = _grouped(members.select("band", "id", "n"), connected(compared.where(linked)))
    several = grouped.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("band")
    open_members = written(grouped.join(several, "band").groupBy("id", "n").agg(F.sort_array(F.collect_list("band")).alias("bands")), "open-members")
    shingles = written(_shingles(docs.join(open_members.select(F.col("id").alias(key)), key, "left_semi"), text, key, size), "open-shingles")
    for k in range(PIVOTS + 1):
        reaching = _reaching_out(_grouped(open_members, connected(compared.where(linked))), shingles, percent)
        bands = reaching.join(open_members.select("id", "bands"), "id").select("*", F.explode("bands").alias("band"))
        x = bands.select("band", F.struct("id", "n", "component", "common", "bands").alias("x"))
        if k < PIVOTS:
            own = F.struct((F.col("x.n") - F.col("x.common")) / F.col("x.n"), F.xxhash64("x.id"))
            pairs = x.join(x.groupBy("band").agg(F.min_by("x", own).alias("y")), "band").where(_may_link("x", "y", percent))
        else:
            # A pair is made in the first band that both have.
            y = x.withColumnRenamed("x", "y")
            pairs = x.join(y, "band").where(f"x.id < y.id and {_may_link('x', 'y', percent)} and array_intersect(x.bands, y.bands)[0] = band")
        pairs = pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
        compared = compared.union(written(_compare(pairs.join(compared, ["a", "b"], "left_anti"), docs, text, key, size), "more-pairs"))
    groups = connected(compared.where(linked))

    roots = classes.select("id", "low", "high").join(groups, "id", "left").select(
        "low", "high", F.coalesce("root", "id").alias("component"))
    return texts.select("id", "n", "low", "high").join(roots, ["low", "high"], "left").select(
        "id", F.col("n").alias("n_shingles"), F.when(F.expr("n > 0 and id is not null"), F.col("component")).otherwise(F.col("id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows whose key is the least of their group of near-duplicates, with all their columns.

    Rows with a null key are in no group and all stay.
    """
    found = near_duplicates(docs, percent, text, key)
    kept = docs.join(found.where("id = component_id").select("id"), docs[key] == F.col("id"), "left_semi")
    return kept.union(docs.where(docs[key].isNull()))
