"""Report jobs at sf0.01 against row-by-row Python versions."""

import collections
import datetime as dt
import math

import pytest

import brute_force as bf
from hashflow.plans import dashboard, timelines


@pytest.fixture(scope="module")
def sts(sf01):
    return bf.statuses(sf01)


def test_trend_velocity(spark, sf01, sts):
    hourly = collections.defaultdict(collections.Counter)
    for s in sts:
        if s["created_at"] is not None:
            hourly[bf.utc_hour(s["created_at"])].update(bf.hashtags_of(s["text"]))
    expect = set()
    for h, counts in hourly.items():
        prev = hourly.get(h - dt.timedelta(hours=1), collections.Counter())
        rises = {t: c - prev[t] for t, c in counts.items() if c - prev[t] > 0}
        ranked = sorted(rises.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
        expect |= {(h, i + 1, t, counts[t], prev[t], r) for i, (t, r) in enumerate(ranked)}
    assert {tuple(r) for r in timelines.trend_velocity(spark, sf01).collect()} == expect


def test_landing_lag(spark, sf01, sts):
    by_day = collections.defaultdict(list)
    for s in sts:
        if s["created_at"] is not None:
            by_day[s["created_at"].date()].append((s["landed_at"] - s["created_at"]) / dt.timedelta(microseconds=1))
    expect = {(d, len(v), sum(1 for x in v if x > 3.6e9), math.floor(max(v) / 1e6)) for d, v in by_day.items()}
    assert {tuple(r) for r in timelines.landing_lag(spark, sf01).collect()} == expect


def _objects(sf01):
    for r in bf.distinct_by(bf.table(sf01, "feed_lines"), "line_id"):
        cls, fields, obj = bf.parse_line(r["value"])
        yield r, cls, fields, obj


def test_board_post_audit(spark, sf01):
    posts = bf.distinct_by(bf.table(sf01, "board_posts"), "post_id")
    per = collections.defaultdict(lambda: collections.Counter())
    payloads = collections.defaultdict(collections.Counter)
    times = collections.defaultdict(list)
    for p in posts:
        b = per[p["board"]]
        b["posts"] += 1
        b["valid"] += bf.decode_post(p["label"], p["data"])[0] == "ok"
        b["late"] += (p["posted_at"] - p["batch_time"]) > dt.timedelta(seconds=5)
        payloads[p["board"]][(p["batch_time"], p["label"], p["data"])] += 1
        times[p["board"]].append(p["batch_time"].replace(tzinfo=None))
    expect = {(b, c["posts"], c["valid"], c["posts"] - c["valid"], sum(n - 1 for n in payloads[b].values()), c["late"],
               min(times[b]), max(times[b])) for b, c in per.items()}
    assert {tuple(r) for r in dashboard.board_post_audit(spark, sf01).collect()} == expect
