"""Co-occurrence, components, PageRank and near-duplicates against exhaustive Python versions."""

import collections
import itertools
import re
import time

import pytest
import regex

import brute_force as bf
from hashflow.operators.cooccurrence import connected_components, pagerank
from hashflow.operators.similar import near_duplicates
from hashflow.plans import graphs


@pytest.fixture(scope="module")
def sts(sf01):
    return bf.statuses(sf01)


def test_hashtag_pairs(spark, sf01, sts):
    c = collections.Counter()
    for s in sts:
        tags = sorted(set(bf.hashtags_of(s["text"])), key=lambda t: t.encode("utf-8"))
        c.update(itertools.combinations(tags, 2))
    expect = sorted(c.items(), key=lambda kv: (-kv[1], kv[0][0].encode(), kv[0][1].encode()))[:20]
    got = [((r.tag_a, r.tag_b), r.statuses) for r in graphs.hashtag_pairs(spark, sf01).orderBy("rank").collect()]
    assert got == expect


def test_components(spark, sf01, sts):
    seen = {}
    for s in sts:
        if s["status_id"] is not None:
            seen.setdefault(s["status_id"], s["text"])
    c = collections.Counter()
    for text in seen.values():
        tags = sorted({"#" + m.lower() for m in regex.findall(r"#([\p{L}\p{N}_]+)", text)})
        c.update(itertools.combinations(tags, 2))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for (a, b), n in c.items():
        if n >= 3:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for t in list(parent):
        groups[find(t)].append(t)
    expect = {(t, min(g), len(g)) for g in groups.values() for t in g}
    assert {tuple(r) for r in graphs.hashtag_components(spark, sf01).collect()} == expect


def test_components_on_a_chain(spark):
    edges = spark.createDataFrame([("b", "c"), ("c", "d"), ("d", "e"), ("x", "y")], "tag_a string, tag_b string")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {"b": "b", "c": "b", "d": "b", "e": "b", "x": "x", "y": "x"}


def power_iteration(edges, damping=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    out = collections.defaultdict(float)
    for a, _, w in edges:
        out[a] += w
    n = len(nodes)
    r = {v: 1.0 / n for v in nodes}
    for _ in range(1000):
        dm = sum(r[v] for v in nodes if out[v] == 0)
        nxt = {v: (1 - damping) / n + damping * dm / n for v in nodes}
        for a, b, w in edges:
            nxt[b] += damping * r[a] * w / out[a]
        done = sum(abs(nxt[v] - r[v]) for v in nodes) < 1e-14
        r = nxt
        if done:
            break
    return r


def test_pagerank_small_graph(spark):
    # A made-up re-share graph with a self loop, a dangling node and parallel weights.
    edges = [("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("a", "a", 1), ("d", "c", 3), ("c", "e", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, weight int")
    got = {r.name: r.score for r in pagerank(df, tolerance=1e-13).collect()}
    expect = power_iteration(edges)
    assert got.keys() == expect.keys()
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for k, v in expect.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_near_duplicates_exact_and_recall(spark):
    # Made-up texts: two near-copies, one exact-copy-but-for-case pair, and unrelated text.
    base = "the quick brown fox jumps over the lazy dog near the river bank today"
    texts = [base, base + " again", base.upper(), "completely different words in this one line here",
             "short text", base.replace("river", "lake")]
    got = near_duplicates(spark.createDataFrame([(t,) for t in texts], "text string"), threshold=0.8).collect()

    def sh(t):
        w = regex.findall(r"[\p{L}\p{N}]+", t.lower())
        return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}

    expect = set()
    for a, b in itertools.combinations(sorted(set(texts)), 2):
        sa, sb = sh(a), sh(b)
        if len(re.findall(r"\w+", a)) >= 3 and len(re.findall(r"\w+", b)) >= 3 and len(sa & sb) / len(sa | sb) >= 0.8:
            expect.add((a, b))
    pairs = {(r.text_a, r.text_b) for r in got}
    assert pairs <= expect and len(pairs) >= 0.9 * len(expect)
    assert all(r.similarity >= 0.8 for r in got)


def test_near_duplicates_of_long_texts_take_no_quadratic_time(spark):
    # Made-up texts of 40,000 words that differ in the last one.
    words = " ".join(f"w{i}" for i in range(40_000))
    texts = spark.createDataFrame([(f"{words} {end}",) for end in ("one", "two")], "text string")
    start = time.monotonic()
    (pair,) = near_duplicates(texts).collect()
    assert (pair.text_a[-3:], pair.text_b[-3:]) == ("one", "two") and pair.similarity == 39_998 / 40_000
    assert time.monotonic() - start < 30


def test_top_pairs_pruning_is_exact(spark):
    from hashflow.operators.cooccurrence import top_pairs

    # Made-up tag sets: a few common tags, many rare ones, and one row with many tags.
    rows = [(["a", "b", "c"],), (["a", "b"],), (["b", "c"],), (["a", "c", "d"],), (["d", "e"],), (["a", "b", "e"],)]
    rows += [([f"r{i}", f"r{i + 1}", "a"],) for i in range(30)]
    rows += [([f"w{i}" for i in range(40)] + ["a", "b"],)]
    df = spark.createDataFrame([(i, tags) for i, (tags,) in enumerate(rows)], "line_id int, tags array<string>")
    c = collections.Counter()
    for (tags,) in rows:
        c.update(itertools.combinations(sorted(set(tags)), 2))
    for k, probe in [(3, 2), (5, 3), (20, 500)]:
        expect = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        got = [((r.tag_a, r.tag_b), r.statuses) for r in top_pairs(df, k, probe_tags=probe).collect()]
        assert got == expect


def test_rank_steps_broadcast_no_scores(spark):
    edges = spark.range(200).selectExpr("concat('a', id) as src", "concat('a', id % 7) as dst", "1 as weight")
    ranks = pagerank(edges, tolerance=10.0)
    assert "Broadcast" not in ranks._jdf.queryExecution().executedPlan().toString()
    assert ranks.agg({"score": "sum"}).first()[0] == pytest.approx(1.0)
