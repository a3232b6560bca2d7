"""More jobs at sf0.01 against row-by-row Python versions."""

import collections
import datetime as dt
import re

import pytest
import regex

import brute_force as bf
from hashflow.plans import accounts, dashboard, feed_boards, sketches, timelines


@pytest.fixture(scope="module")
def sts(sf01):
    return bf.statuses(sf01)


def test_sliding_windows(spark, sf01, sts):
    win = collections.defaultdict(collections.Counter)
    for s in sts:
        t = s["created_at"]
        if t is None:
            continue
        base = t.replace(minute=(t.minute // 15) * 15, second=0, microsecond=0)
        for i in range(4):
            start = base - dt.timedelta(minutes=15 * i)
            win[start].update(bf.hashtags_of(s["text"]))
    expect = {(w, w + dt.timedelta(hours=1), i + 1, h, c) for w, cnt in win.items() if cnt
              for i, (h, c) in enumerate(bf.top(cnt))}
    assert {tuple(r) for r in timelines.sliding_trending_hashtags(spark, sf01).collect()} == expect


def test_windowed_repeats(spark, sf01, sts):
    per = collections.defaultdict(collections.Counter)
    for s in sts:
        if s["created_at"] is not None:
            per[bf.utc_hour(s["created_at"])].update(bf.lines_of(s["text"]))
    expect = {(h, i + 1, t, c) for h, cnt in per.items()
              for i, (t, c) in enumerate(bf.top({k: v for k, v in cnt.items() if v >= 3 and k != ""}))}
    assert {tuple(r) for r in timelines.windowed_repeated_messages(spark, sf01).collect()} == expect


def test_author_activity_and_repeat_posters(spark, sf01, sts):
    act = collections.defaultdict(lambda: [set(), 0, 0, [], ])
    for s in sts:
        if s["author_id"] is None:
            continue
        a = act[s["author_id"]]
        if s["status_id"] is not None:
            a[0].add(s["status_id"])
        a[1] += 1
        a[2] += len(bf.hashtags_of(s["text"]))
        if s["created_at"] is not None:
            a[3].append(s["created_at"])
    expect = {(k, len(v[0]), v[1], v[2], min(v[3]) if v[3] else None, max(v[3]) if v[3] else None) for k, v in act.items()}
    assert {tuple(r) for r in accounts.author_activity(spark, sf01).collect()} == expect
    once = {}
    for s in sts:
        if s["author_id"] is not None and s["status_id"] is not None:
            once.setdefault(s["status_id"], s)
    groups = collections.defaultdict(list)
    for s in once.values():
        groups[(s["author_id"], s["text"])].append(s["created_at"])
    expect = {(a, t, len(v), min(x for x in v if x), max(x for x in v if x)) for (a, t), v in groups.items() if len(v) >= 3}
    assert {tuple(r) for r in accounts.repeat_posters(spark, sf01).collect()} == expect


def test_link_hosts_and_folded_tags(spark, sf01, sts):
    hosts = collections.Counter()
    tags = collections.Counter()
    for s in sts:
        for line in bf.lines_of(s["text"]):
            for tok in line.split(" "):
                m = re.match(r"(?i)https?://([^/?#]*)", tok)
                if m and m.group(1):
                    hosts[m.group(1).lower()] += 1
                tags.update("#" + x.lower() for x in regex.findall(r"#([\p{L}\p{N}_]+)", tok))
    assert [(r.host, r.links) for r in accounts.top_link_hosts(spark, sf01).orderBy("rank").collect()] == bf.top(hosts)
    assert [(r.tag, r.tag_count) for r in feed_boards.folded_hashtags(spark, sf01).orderBy("rank").collect()] == bf.top(tags)


def test_length_stats(spark, sf01, sts):
    by = collections.defaultdict(list)
    for s in sts:
        by[s["lang"]].append(s["text"])
    got = {r.lang: r for r in sketches.message_length_stats(spark, sf01).collect()}
    assert got.keys() == by.keys()
    for lang, texts in by.items():
        n = [len(t) for t in texts]
        g = got[lang]
        assert (g.statuses, g.min_length, g.max_length, g.multiline) == (
            len(n), min(n), max(n), sum(1 for t in texts if "\n" in t or "\r" in t))
        assert g.avg_length == pytest.approx(sum(n) / len(n))
    for r in sketches.approx_length_quantiles(spark, sf01).collect():
        n = sorted(len(t) for t in by[r.lang])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = -(-int(q * 1_000_000) * len(n) // 1_000_000)
            ranks = [i + 1 for i, x in enumerate(n) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * len(n))


def test_daily_board_changes(spark, sf01):
    posts = bf.distinct_by(bf.table(sf01, "board_posts"), "post_id")
    ok = []
    for p in posts:
        st, labs, _ = bf.decode_post(p["label"], p["data"])
        if st == "ok" and labs:
            ok.append((p["board"], p["posted_at"], p["post_id"], labs[0]))
    ok.sort()
    prev = {}
    per = collections.defaultdict(lambda: [0, set(), 0])
    for board, posted, _, leader in ok:
        day = posted.astimezone(dt.timezone.utc).date()
        g = per[(board, day)]
        g[0] += 1
        g[1].add(leader)
        if board in prev and prev[board] != leader:
            g[2] += 1
        prev[board] = leader
    expect = {(b, d, v[0], len(v[1]), v[2]) for (b, d), v in per.items()}
    assert {tuple(r) for r in dashboard.daily_board_changes(spark, sf01).collect()} == expect
