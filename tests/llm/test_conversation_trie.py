"""The conversation trie against one built turn by turn; the turns are made up for these tests."""

import hashlib
import random

import numpy as np

from hashflow.llm import conversation_trie as T


def brute_trie(conversations):
    """Nodes as {turns: members}, and from them the rows of the trie."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for path, inside in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        saved = sum((len(members[p]) - 1) * len((p[-1][1] if p else "").split()) for p in below)
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(path))
        rows.add((min(inside), len(path), min(members[path[:-1]]) if path else None, len(inside), len(children), len(leaves), saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_parentheses_close_where_they_should():
    rng = random.Random(1)
    for n in (1, 2, 31, 32, 33, 500, 3000):
        for down in (0.3, 0.5, 0.9):
            bits, open_now, left, close, stack = [], 0, n, {}, []
            while left or open_now:
                if left and (not open_now or rng.random() > down):
                    stack.append(len(bits))
                    bits.append(1)
                    left, open_now = left - 1, open_now + 1
                else:
                    close[stack.pop()] = len(bits)
                    bits.append(0)
                    open_now -= 1
            at = np.array(sorted(close))
            assert T.Parentheses(np.array(bits)).close(at).tolist() == [close[i] for i in at]


def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch):
    monkeypatch.setattr(T, "SHARD", 12)  # many shards, so that most nodes are shared between them
    rng = random.Random(2)
    conversations = {}
    for c in range(300):
        base = conversations.get(rng.randrange(c), []) if c and rng.random() < 0.7 else []
        own = [(rng.choice(["user", "assistant"]), " ".join("ab"[: rng.randint(0, 2)] * rng.randint(1, 3))) for _ in range(rng.randint(0, 4))]
        conversations[c * 7 % 300] = base[: rng.randint(0, 5)] + own
    conversations |= {c: [("user", "The same words"), ("assistant", "and answer.")] for c in range(1000, 1060)}
    conversations |= {c: conversations[1000][:1] for c in range(1060, 1090)}
    rows = [(c, k if k else None, role, text or None, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, hash string")
    found = T.node_digests(T.conversation_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long")))
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_trie(conversations)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert T.node_digests(T.conversation_trie(empty)).collect() == []
