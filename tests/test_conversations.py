"""Threads, message spread, term yield, negative shares and late statuses against row-by-row Python versions."""

import collections
import datetime as dt

import pytest

import brute_force as bf
from hashflow.operators.conversations import thread_summary
from hashflow.plans import conversations, feed_boards
from hashflow.streaming import jobs
from test_rules_and_samples import rule_match


@pytest.fixture(scope="module")
def sts(sf01):
    return bf.statuses(sf01)


def latest(sts):
    best = {}
    for s in sorted(sts, key=lambda s: (s["landed_at"], s["line_id"])):
        if s["status_id"] is not None:
            best[s["status_id"]] = s
    return best


def threads(parents):
    """root -> [(member, steps)] of every chain of parents that ends."""
    found = collections.defaultdict(list)
    for start in parents:
        node, path = start, []
        while node in parents and node not in path:
            path.append(node)
            node = parents[node]
        if node not in parents:
            found[node].append((start, len(path)))
    return found


def test_reply_threads(spark, sf01, sts):
    by_id = latest(sts)
    reply_to = {i: s["obj"].get("in_reply_to_status_id") for i, s in by_id.items()}
    parents = {i: p for i, p in reply_to.items() if type(p) is int and p in by_id}
    expect = set()
    for root, members in threads(parents).items():
        people = [by_id[i] for i, _ in members] + [by_id[root]]
        expect.add((root, len(members), max(n for _, n in members),
                    len({s["author_id"] for s in people} - {None}),
                    max((s["created_at"] for s in people if s["created_at"]), default=None)))
    assert {tuple(r) for r in conversations.reply_threads(spark, sf01).collect()} == expect


def test_deep_threads_and_circles(spark):
    at = dt.datetime(2026, 3, 1)
    parents = {i: i - 1 for i in range(2, 40)} | {100: 101, 101: 102, 102: 100, 103: 100, 200: 200, 300: 999, 41: 1}
    rows = [(i, parents.get(i), i % 3, at) for i in {*range(1, 42), *parents}]
    got = thread_summary(spark.createDataFrame(
        rows, "status_id bigint, reply_to bigint, author_id bigint, created_at timestamp")).collect()
    assert [tuple(r) for r in got] == [(1, 39, 38, 3, at)]


def test_message_spread(spark, sf01, sts):
    known = [s for s in sts if s["author_id"] is not None and s["created_at"] is not None]
    held = collections.defaultdict(list)
    for s in latest(known).values():
        for line in set(bf.lines_of(s["text"])) - {""}:
            held[line].append((s["created_at"], s["status_id"], s["author_id"]))
    expect = set()
    for line, found in held.items():
        if len(found) >= 3:
            found.sort()
            people = collections.Counter(a for _, _, a in found)
            expect.add((line, len(found), len(people), found[0][2], found[0][0], found[2][0], found[-1][0],
                        max(people.values())))
    assert {tuple(r) for r in conversations.message_spread(spark, sf01).collect()} == expect


def test_track_term_yield(spark, sf01, sts):
    expect = set()
    for rule in bf.table(sf01, "track_rules"):
        terms = {t for t in rule["terms"] or () if t is not None} if rule["active"] else set()
        chosen = [s for s in sts if terms and rule_match(s, rule)]
        boxes = [(b["west"], b["south"], b["east"], b["north"]) for b in rule["boxes"] or ()]
        for term in terms:
            hit = [s for s in chosen if bf.track_match(s["text"], [term])]
            only = [s for s in hit if not bf.track_match(s["text"], terms - {term})
                    and not (rule["combine"] == "any" and any(bf.in_box(s, b) for b in boxes))]
            expect.add((rule["rule_id"], term, len(hit), len(only)))
    assert {tuple(r) for r in feed_boards.track_term_yield(spark, sf01).collect()} == expect


def test_negative_share(spark, sf01, sts):
    lex = bf.lexicon(sf01)
    total, negative = collections.Counter(), collections.Counter()
    for s in sts:
        if s["lang"] == "en":
            tags = set(bf.hashtags_of(s["text"]))
            total.update(tags)
            negative.update(tags if bf.sentiment(s["text"], lex)[0] < 0 else ())
    expect = {(t, n, negative[t], negative[t] / n) for t, n in total.items() if n >= 20}
    assert {tuple(r) for r in feed_boards.negative_share_by_hashtag(spark, sf01).collect()} == expect


def test_late_statuses(spark, sf01, sts, tmp_path):
    spark.read.parquet(f"{sf01}/feed_lines.parquet").repartition(3).write.parquet(str(tmp_path / "in"))
    path = jobs.late_row_counts_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"), available_now=True)
    steps = collections.defaultdict(list)
    for s in sts:
        if s["created_at"] is not None:
            steps[bf.utc_hour(s["landed_at"])].append(bf.utc_hour(s["created_at"]))
    newest, counts = dt.datetime.min, collections.defaultdict(lambda: [0, 0])
    for _, hours in sorted(steps.items()):
        for h in hours:
            counts[h][newest >= h + dt.timedelta(hours=2)] += 1
        newest = max(newest, *hours)
    assert {tuple(r) for r in jobs.read_late_rows(spark, path).collect()} == {(h, *c) for h, c in counts.items()}
