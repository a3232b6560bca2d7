"""Whole-table checks of the jobs at sf0.01 against row-by-row Python versions."""

import collections
import datetime as dt

import pytest

import brute_force as bf
from hashflow.plans import accounts, dashboard, feed_boards, feed_tables, labels, sketches
from hashflow.plans import socket_boards, timelines


@pytest.fixture(scope="module")
def sts(sf01):
    return bf.statuses(sf01)


@pytest.fixture(scope="module")
def lex(sf01):
    return bf.lexicon(sf01)


def board(df, key_cols=(1, 2)):
    return [tuple(r[i] for i in key_cols) for r in df.collect()]


def test_trending_hashtags(spark, sf01, sts):
    wide = [s for s in sts if s["lang"] == "en" and bf.in_box(s, bf.WIDE)]
    got = feed_boards.trending_hashtags(spark, sf01).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    assert [(r.hashtag, r.hashtag_count) for r in got] == bf.hashtag_board(wide)


def test_negative_hashtags(spark, sf01, sts, lex):
    neg = [s for s in sts if s["lang"] == "en" and bf.in_box(s, bf.NORTH_AMERICA) and bf.sentiment(s["text"], lex)[0] < 0]
    assert board(feed_boards.negative_hashtags(spark, sf01)) == bf.hashtag_board(neg)


def test_language_hashtags(spark, sf01, sts):
    en = [s for s in sts if s["lang"] == "en"]
    assert board(feed_boards.language_hashtags(spark, sf01)) == bf.hashtag_board(en)


def test_repeated_messages(spark, sf01, sts, lex):
    na = [s for s in sts if s["lang"] == "en" and bf.in_box(s, bf.NORTH_AMERICA)]
    assert board(feed_boards.repeated_messages(spark, sf01)) == bf.repeated_board(na)
    neg = [s for s in na if bf.sentiment(s["text"], lex)[0] < 0]
    assert board(feed_boards.negative_repeated_messages(spark, sf01)) == bf.repeated_board(neg)


def test_hashtags_by_language(spark, sf01, sts):
    by = collections.defaultdict(list)
    for s in sts:
        by[s["lang"]].append(s)
    expect = {(lang, i + 1, h, c) for lang, ss in by.items() for i, (h, c) in enumerate(bf.hashtag_board(ss))}
    got = {tuple(r) for r in feed_boards.hashtags_by_language(spark, sf01).collect()}
    assert got == expect


def test_hashtags_by_country(spark, sf01, sts):
    by = collections.defaultdict(list)
    for s in sts:
        c = bf._get(s["obj"], "place", "country_code")
        if isinstance(c, str):
            by[c].append(s)
    expect = {(c, i + 1, h, n) for c, ss in by.items() for i, (h, n) in enumerate(bf.hashtag_board(ss))}
    assert {tuple(r) for r in feed_boards.hashtags_by_country(spark, sf01).collect()} == expect


def test_socket_boards(spark, sf01):
    rows = bf.distinct_by(bf.table(sf01, "socket_lines"), "line_id")
    tags = collections.Counter(t for r in rows if r["port"] == 9009 and r["line"] is not None
                               for t in r["line"].split(" ") if "#" in t)
    assert board(socket_boards.socket_trending_hashtags(spark, sf01)) == bf.top(tags)
    lines = collections.Counter(r["line"] for r in rows if r["port"] == 9008 and r["line"] is not None)
    rep = bf.top({k: v for k, v in lines.items() if v >= 3 and k != ""})
    assert board(socket_boards.socket_repeated_messages(spark, sf01)) == rep
    assert [tuple(r) for r in socket_boards.totals_sql_board(spark, sf01).collect()] == bf.top(tags)


def test_chart_series(spark, sf01, sts):
    en = bf.hashtag_board([s for s in sts if s["lang"] == "en"])
    r = feed_boards.chart_series(spark, sf01).first()
    assert r.board == "tags" and r.sLabel == [h for h, _ in en] and r.sData == [c for _, c in en]


def test_board_history(spark, sf01, sts):
    wide = [s for s in sts if s["lang"] == "en" and bf.in_box(s, bf.WIDE)]
    epoch = dt.datetime(2026, 3, 1)

    def day(ts):
        return bf.floor_div(int((ts - epoch).total_seconds() * 1_000_000), 86_400_000_000)

    last = max(day(r["landed_at"].replace(tzinfo=None)) for r in bf.table(sf01, "feed_lines"))
    expect = set()
    for b in range(0, last + 1):
        upto = [s for s in wide if day(s["landed_at"]) <= b]
        expect |= {(b, i + 1, h, c) for i, (h, c) in enumerate(bf.hashtag_board(upto))}
    assert {tuple(r) for r in feed_boards.board_history(spark, sf01).collect()} == expect


def test_feed_selection_jobs(spark, sf01, sts):
    assert sorted(r.line_id for r in feed_tables.select_language(spark, sf01).collect()) == sorted(
        s["line_id"] for s in sts if s["lang"] == "en")
    assert sorted(r.line_id for r in feed_tables.select_bbox(spark, sf01).collect()) == sorted(
        s["line_id"] for s in sts if bf.in_box(s, bf.WIDE))
    terms = ["rain", "heavy rain", "#"]
    assert sorted(r.line_id for r in feed_tables.select_track(spark, sf01).collect()) == sorted(
        s["line_id"] for s in sts if bf.track_match(s["text"], terms))
    feed = [s for s in sts if s["lang"] == "en" and (bf.in_box(s, bf.WIDE) or bf.track_match(s["text"], ["heavy rain"]))]
    assert sorted(r.line_id for r in feed_tables.select_feed(spark, sf01).collect()) == sorted(s["line_id"] for s in feed)


def test_scores_match(spark, sf01, sts, lex):
    got = {r.line_id: (r.polarity, r.subjectivity) for r in feed_tables.score_statuses(spark, sf01).collect()}
    for s in sts:
        assert got[s["line_id"]] == pytest.approx(bf.sentiment(s["text"], lex), abs=1e-12)


def test_counts_add_up(spark, sf01, sts):
    totals = {r.hashtag: r.hashtag_count for r in feed_tables.hashtag_totals(spark, sf01).collect()}
    assert totals == collections.Counter(h for s in sts for h in bf.hashtags_of(s["text"]))
    lines = {r.tweet: r.tweet_count for r in feed_tables.message_totals(spark, sf01).collect()}
    assert lines == collections.Counter(line for s in sts for line in bf.lines_of(s["text"]))


def test_decode_and_latest_board(spark, sf01, tmp_path):
    posts = bf.distinct_by(bf.table(sf01, "board_posts"), "post_id")
    got = {r.post_id: r for r in dashboard.decode_board_posts(spark, sf01, str(tmp_path / "q")).collect()}
    assert len(got) == len(posts)
    latest = {}
    for p in posts:
        status, labs, cnts = bf.decode_post(p["label"], p["data"])
        g = got[p["post_id"]]
        assert (g.status, g.labels, g.counts) == (status, labs, cnts), (p["label"], p["data"])
        if status == "ok":
            k = (p["posted_at"], p["post_id"])
            if p["board"] not in latest or k > latest[p["board"]][0]:
                latest[p["board"]] = (k, p["post_id"], labs, cnts)
    lb = {r.board: (r.post_id, r.labels, r.counts) for r in dashboard.latest_board(spark, sf01).collect()}
    assert lb == {b: v[1:] for b, v in latest.items()}


def test_hourly_trending(spark, sf01, sts):
    by = collections.defaultdict(list)
    for s in sts:
        if s["created_at"] is not None:
            by[bf.utc_hour(s["created_at"])].append(s)
    expect = {(h, i + 1, t, c) for h, ss in by.items() for i, (t, c) in enumerate(bf.hashtag_board(ss))}
    assert {tuple(r) for r in timelines.hourly_trending_hashtags(spark, sf01).collect()} == expect


def test_author_sessions(spark, sf01, sts):
    per = collections.defaultdict(dict)
    for s in sts:
        if s["author_id"] is not None and s["created_at"] is not None:
            key = s["status_id"] if s["status_id"] is not None else ("line", s["line_id"])
            per[s["author_id"]].setdefault(key, s["created_at"])
    expect = set()
    gap = dt.timedelta(minutes=30)
    for a, d in per.items():
        times = sorted(d.values())
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > gap:
                expect.add((a, start, prev + gap, n))
                start, n = t, 0
            prev = t
            n += 1
        expect.add((a, start, prev + gap, n))
    assert {tuple(r) for r in timelines.author_sessions(spark, sf01).collect()} == expect


def test_retweet_origins_and_mentions(spark, sf01, sts):
    import re

    seen = {}
    for s in sts:
        m = re.match(r"RT @([A-Za-z0-9_]+):", s["text"])
        if m:
            seen.setdefault(s["status_id"] if s["status_id"] is not None else ("l", s["line_id"]), m.group(1).lower())
    assert board(accounts.retweet_origins(spark, sf01)) == bf.top(collections.Counter(seen.values()))
    names = collections.Counter(
        m.group(1).lower() for s in sts for line in bf.lines_of(s["text"]) for t in line.split(" ")
        for m in [re.match(r"@([A-Za-z0-9_]+)", t)] if m)
    assert board(accounts.top_mentions(spark, sf01)) == bf.top(names)


def test_sketches_within_bounds(spark, sf01, sts):
    exact = collections.defaultdict(set)
    for s in sts:
        if s["created_at"] is not None:
            for h in bf.hashtags_of(s["text"]):
                exact[s["created_at"].date()].add(h)
    for r in sketches.approx_distinct_hashtags(spark, sf01).collect():
        assert abs(r.distinct_hashtags - len(exact[r.day])) <= 0.05 * len(exact[r.day])
    counts = collections.Counter(h for s in sts for h in bf.hashtags_of(s["text"]))
    n = sum(counts.values())
    for r in sketches.approx_heavy_hashtags(spark, sf01).collect():
        assert abs(r.estimate - counts[r.hashtag]) <= 0.001 * n


def test_label_agreement(spark, sf01):
    rows = {tuple(r.values()) for r in bf.table(sf01, "message_labels")}
    by_status = collections.defaultdict(list)
    for r in rows:
        by_status[r[0]].append(r)
    stats = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in rows:
        others = [o for o in by_status[r[0]] if o[1] != r[1]]
        st = stats[r[1]]
        st[0] += 1
        st[1] += r[2]
        if others:
            st[2] += 1
            st[3] += all(o[2] == r[2] for o in others)
    got = {r.annotator: (r.labels, r.negative_share, r.shared, r.agreed) for r in labels.label_agreement(spark, sf01).collect()}
    assert got == {a: (s[0], pytest.approx(s[1] / s[0]), s[2], s[3]) for a, s in stats.items()}
