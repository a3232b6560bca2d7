"""A prefix trie of conversations: which of them begin alike, and how many words that saves when shared turns are kept once.

Conversations are sorted by their turns and cut into shards of neighbours, so conversations that begin alike stand together.
A shard's trie is a string of balanced parentheses: a node opens, its children follow, it closes. What a node's subtree
holds then lies between two positions. The closing one is found by the excess of opened over closed parentheses, with the least
excess of each block, and of each pair of blocks and so on, to skip what can't hold it. Leaves are the pairs `()` in between,
and members and savings are differences of running sums.

Only nodes on the path to a shard's first or last conversation can have members in other shards. Their figures are added up
over the shards. Where two neighbouring shards both have a node, its words and its place among children and leaves were
counted twice, which is taken off again for it and the nodes above it.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashflow.llm.storage import written

BLOCK = 64  # parentheses in a block of known least excess
SHARD = 1 << 18  # nodes and conversations of a shard, about
_AT_ONCE = 1 << 14  # positions looked up at once

PARTS = ("shard bigint, node binary, parent binary, conv_id bigint, parent_conv_id bigint, depth bigint, n_convs bigint, n_children bigint, "
         "n_leaves bigint, saved_tokens bigint, words bigint, is_first boolean, is_last boolean, is_end boolean, ends array<bigint>")
FIGURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")


class Trie(NamedTuple):
    """`nodes`: conv_id, depth, parent_conv_id and FIGURES; `ends`: conv_id and depth of a node, shard, and who ends there."""

    nodes: DataFrame
    ends: DataFrame


class Parentheses:
    """Balanced parentheses, given as ones and zeros, with the least excess of blocks of BLOCK and of twice as many each time."""

    def __init__(self, opens: np.ndarray):
        self.opens = opens.astype(bool)
        self.excess = np.cumsum(np.where(self.opens, 1, -1)).astype(np.int64)
        blocks = -(-len(opens) // BLOCK)
        self.blocks = np.full((blocks, BLOCK), np.iinfo(np.int64).max)
        self.blocks.ravel()[: len(opens)] = self.excess
        self.least = [self.blocks.min(axis=1)]
        while len(self.least[-1]) > 1:
            level = self.least[-1]
            if len(level) % 2:
                level = self.least[-1] = np.append(level, np.iinfo(np.int64).max)
            self.least.append(level.reshape(-1, 2).min(axis=1))

    def close(self, at: np.ndarray) -> np.ndarray:
        """Where the parentheses that open at the given positions close."""
        return np.concatenate([np.zeros(0, np.int64), *(self._close(at[i : i + _AT_ONCE]) for i in range(0, len(at), _AT_ONCE))])

    def _close(self, at: np.ndarray) -> np.ndarray:
        wanted, own = self.excess[at] - 1, at // BLOCK
        fits = (self.blocks[own] <= wanted[:, None]) & (np.arange(BLOCK) > (at % BLOCK)[:, None])
        out, far = own * BLOCK + fits.argmax(axis=1), np.flatnonzero(~fits.any(axis=1))
        # Up from the next block: each step looks at a block, or a run of blocks, that no step before has covered.
        place, top, pending = own[far] + 1, np.zeros(len(far), np.int64), np.ones(len(far), bool)
        for level, least in enumerate(self.least):
            odd = np.flatnonzero(pending & ((place % 2 == 1) | (level == len(self.least) - 1)))
            found = least[place[odd]] <= wanted[far[odd]]
            top[odd[found]] = level
            pending[odd[found]] = False
            place[odd[~found]] += 1
            place[pending] //= 2
        for level in range(len(self.least) - 1, 0, -1):  # and down to the block itself
            here = np.flatnonzero(top >= level)
            place[here] *= 2
            place[here] += self.least[level - 1][place[here]] > wanted[far[here]]
        out[far] = place * BLOCK + (self.blocks[place] <= wanted[far][:, None]).argmax(axis=1)
        return out


class _Shard:
    """The trie of neighbouring conversations, node after node as they open."""

    def __init__(self) -> None:
        self.bits, self.turn, self.words, self.depth, self.parent = bytearray(b"\1"), array("q", [0]), array("q", [0]), array("q", [0]), array("q", [-1])
        self.ends: dict[int, list[int]] = {}
        self.path, self.first = [0], 0

    def add(self, conversation: int, turns: list[int], words: list[int]) -> None:
        """Add the conversation that follows the last one in order."""
        same = 0
        while same < min(len(turns), len(self.path) - 1) and self.turn[self.path[same + 1]] == turns[same]:
            same += 1
        self.bits += bytes(len(self.path) - 1 - same)
        del self.path[same + 1 :]
        for turn, n in zip(turns[same:], words[same:], strict=True):
            self.parent.append(self.path[-1])
            self.path.append(len(self.turn))
            self.turn.append(turn)
            self.words.append(n)
            self.depth.append(len(self.path) - 1)
            self.bits.append(1)
        if not self.ends:
            self.first = self.path[-1]
        self.ends.setdefault(self.path[-1], []).append(conversation)

    def rows(self, shard: int) -> pa.RecordBatch:
        """The shard's PARTS rows; nodes that other shards may have too are named by a digest of their turns."""
        n, last = len(self.turn), self.path[-1]
        tree = Parentheses(np.frombuffer(bytes(self.bits) + bytes(len(self.path)), np.uint8))
        opens = np.flatnonzero(tree.opens)
        closes = tree.close(opens)
        after = np.arange(n) + (closes - opens + 1) // 2  # the first node behind each subtree
        leaf = np.concatenate([[0], np.cumsum(tree.opens & ~np.append(tree.opens[1:], True))])
        ending = np.zeros(n, np.int64)
        ending[list(self.ends)] = [len(x) for x in self.ends.values()]
        members = np.concatenate([[0], np.cumsum(ending)])
        members = members[after] - members[:n]
        words, parent = np.asarray(self.words), np.asarray(self.parent)
        saved = np.concatenate([[0], np.cumsum((members - 1) * words)])
        least = [self.ends[i][0] if i in self.ends else 1 << 63 for i in range(n)]
        for i in range(n - 1, 0, -1):
            if least[i] < least[self.parent[i]]:
                least[self.parent[i]] = least[i]

        names: dict[int, bytes] = {}
        paths = []
        for end in (self.first, last):
            path = [end]
            while path[-1]:
                path.append(self.parent[path[-1]])
            name = b""
            for i in reversed(path):
                name = hashlib.blake2b(name + self.turn[i].to_bytes(8, "little", signed=True), digest_size=16).digest()
                names[i] = name
            paths.append(set(path))
        columns = [
            [shard] * n, [names.get(i) for i in range(n)], [names.get(i) for i in self.parent], least,
            [None if i < 0 or i in names else least[i] for i in self.parent], self.depth, members, np.bincount(parent[1:], minlength=n),
            leaf[closes + 1] - leaf[opens], saved[after] - saved[:n], words, [i in paths[0] for i in range(n)], [i in paths[1] for i in range(n)],
            [i == last for i in range(n)], [self.ends.get(i) for i in range(n)],
        ]
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, _PARTS, strict=True)], schema=_PARTS)


_KINDS = {"bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "array<bigint>": pa.list_(pa.int64())}
_PARTS = pa.schema([(name, _KINDS[kind]) for name, kind in (x.split() for x in PARTS.split(", "))])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, shard, held = TaskContext.get().partitionId() << 32, _Shard(), 0
    for batch in batches:
        for conversation, turns, words in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            shard.add(conversation, turns, words)
            held += 1
            if len(shard.turn) + held >= SHARD:
                yield shard.rows(number)
                number, shard, held = number + 1, _Shard(), 0
    if held:
        yield shard.rows(number)


def _corrections(parts: DataFrame) -> DataFrame:
    """(node, FIGURES): what neighbouring shards that both have a node counted twice for it."""
    shards = parts.select("shard").distinct().select("shard", F.row_number().over(Window.orderBy("shard")).alias("border"))  # a row for each shard
    edges = parts.join(shards, "shard")
    before = edges.where("is_last").select("border", "node", "depth", "words", "is_end")
    behind = edges.where("is_first").select((F.col("border") - 1).alias("border"), "node")
    shared = before.join(behind, ["border", "node"])
    below = Window.partitionBy("border").orderBy(F.desc("depth"))  # a path for each border
    return shared.select(
        "node", F.lit(0).alias("n_convs"), F.when(F.row_number().over(below) == 1, 0).otherwise(-1).alias("n_children"),
        F.when(F.max("is_end").over(below), -1).otherwise(0).alias("n_leaves"), F.sum("words").over(below).alias("saved_tokens"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn", role: str = "role",
                      text: str = "text") -> Trie:
    """The trie of all conversations: a node for each distinct sequence of first turns, named by its least member and depth.

    Turns are equal if role and text are, a null being empty. They are taken by number, those without one first, and equal
    numbers by role. `conversations` may name more conversations, without turns, which end at the root. An empty table has
    no root. `saved_tokens` is what a node and those below save by keeping each turn once instead of once for each member.
    A conversation is sorted as one row of 16 bytes a turn.
    """
    said = [F.coalesce(F.col(name), F.lit("")) for name in (role, text)]
    words = F.regexp_count(said[1], F.lit(r"[^\x20\x09-\x0D]++")).cast("bigint")
    rows = turns.select(F.col(key).cast("bigint").alias("id"), F.struct(F.col(turn).alias("turn"), said[0].alias("role"), F.xxhash64(*said).alias("hash"),
                                                                        words.alias("words")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(key).cast("bigint").alias("id")), allowMissingColumns=True)
    paths = rows.groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select("id", "turns.hash", "turns.words")
    paths = written(paths, "conversation-paths")
    ordered = paths.repartitionByRange("hash", "id").sortWithinPartitions("hash", "id")
    parts = written(ordered.mapInArrow(_shards, PARTS), "trie-shards")

    # Nodes that several shards may have: added up, and then told to the shards' other nodes below them.
    shared = parts.where("node is not null")
    sums = shared.select("node", *FIGURES).unionByName(_corrections(shared)).groupBy("node").agg(*(F.sum(x).cast("bigint").alias(x) for x in FIGURES))
    least = shared.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"))
    merged = written(least.join(sums, "node"), "trie-spines")
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    named = written(shared.select("shard", "node").join(merged.select("node", "conv_id"), "node").select("shard", "node", "conv_id"), "trie-names")
    inside = parts.where("node is null").join(named.toDF("shard", "parent", "above"), ["shard", "parent"], "left")
    columns = ("conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), *FIGURES)
    nodes = inside.select(*columns).union(merged.withColumn("parent_conv_id", F.lit(None).cast("bigint")).join(above, "parent", "left").select(*columns))
    own = shared.where("ends is not null").drop("conv_id").join(named, ["shard", "node"])
    ends = parts.where("node is null and ends is not null").select("conv_id", "depth", "shard", "ends").union(own.select("conv_id", "depth", "shard", "ends"))
    return Trie(nodes, ends)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, found = None, hashlib.sha256()
    for batch in batches:
        rows = []
        for conversation, depth, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if node == (conversation, depth):
                found.update(b",")
            else:
                if node:
                    rows.append((*node, found.hexdigest()))
                node, found = (conversation, depth), hashlib.sha256()
            found.update(",".join(map(str, ids)).encode())
        yield _digests(rows)
    if node:
        yield _digests([(*node, found.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], ["conv_id", "depth", "ends_sha256"])


def node_digests(trie: Trie) -> DataFrame:
    """The nodes with `ends_sha256`, the digest of the ids that end there, in order and joined by commas."""
    ends = trie.ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "shard").select("conv_id", "depth", "ends")
    found = ends.mapInArrow(_digest, "conv_id bigint, depth bigint, ends_sha256 string")
    return trie.nodes.join(found, ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
