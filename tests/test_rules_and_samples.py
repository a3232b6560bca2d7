"""Stored rules, samples and estimates at sf0.01 against row-by-row Python versions."""

import collections

import pytest

import brute_force as bf
from hashflow.operators.rules import match_track_rules
from hashflow.plans import feed_boards, graphs, sketches


@pytest.fixture(scope="module")
def sts(sf01):
    return bf.statuses(sf01)


def rule_match(s, rule):
    lang = rule["languages"] and (s["lang"] in rule["languages"])
    box = rule["boxes"] and any(bf.in_box(s, (b["west"], b["south"], b["east"], b["north"])) for b in rule["boxes"])
    term = rule["terms"] and bf.track_match(s["text"], rule["terms"])
    given = [x for x in (rule["languages"], rule["boxes"], rule["terms"]) if x]
    if not given:
        return True
    if rule["combine"] == "all":
        return all(bool(v) for v, g in ((lang, rule["languages"]), (box, rule["boxes"]), (term, rule["terms"])) if g)
    place = [bool(v) for v, g in ((box, rule["boxes"]), (term, rule["terms"])) if g]
    return (bool(lang) if rule["languages"] else True) and (any(place) if place else True)


def test_rules_routing_and_boards(spark, sf01, sts):
    rules = [r for r in bf.table(sf01, "track_rules") if r["active"]]
    pairs = {(r["rule_id"], s["line_id"]) for r in rules for s in sts if rule_match(s, r)}
    got = {(r.rule_id, r.line_id) for r in feed_boards.match_rules(spark, sf01).collect()}
    assert got == pairs
    expect = set()
    for r in rules:
        chosen = [s for s in sts if rule_match(s, r)]
        expect |= {(r["rule_id"], i + 1, h, c) for i, (h, c) in enumerate(bf.hashtag_board(chosen))}
    assert {tuple(x) for x in feed_boards.hashtags_by_rule(spark, sf01).collect()} == expect


def test_sample_rate_and_repeatability(spark, sf01, sts):
    a = sorted(r.line_id for r in sketches.sample_statuses(spark, sf01, fraction=0.1, seed=7).collect())
    b = sorted(r.line_id for r in sketches.sample_statuses(spark, sf01, fraction=0.1, seed=7).collect())
    assert a == b and len(set(a)) == len(a)
    n = len(sts)
    assert abs(len(a) - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5


def test_authors_per_hashtag_estimate(spark, sf01, sts):
    occ = collections.Counter()
    authors = collections.defaultdict(set)
    for s in sts:
        for h in bf.hashtags_of(s["text"]):
            occ[h] += 1
            if s["author_id"] is not None:
                authors[h].add(s["author_id"])
    got = {r.hashtag: r for r in sketches.approx_authors_per_hashtag(spark, sf01).collect()}
    assert set(got) == {h for h, c in occ.items() if c >= 100}
    for h, r in got.items():
        assert r.occurrences == occ[h]
        assert abs(r.authors - len(authors[h])) <= 0.05 * len(authors[h])


def test_reshare_rank_sums_to_one(spark, sf01):
    scores = [r.score for r in graphs.retweet_author_rank(spark, sf01).collect()]
    assert scores and sum(scores) == pytest.approx(1.0, abs=1e-9)
    assert min(scores) > 0


def test_thousands_of_rules(spark, sf01, sts):
    """Rules made up from the words and places of the feed, with terms of signs only, no selection, and empty lists."""
    sts = sts[::40]
    words = sorted({w for s in sts for w in bf.track_words(s["text"])})
    places = [(s["lon"], s["lat"]) for s in sts if s["lon"] is not None and s["lat"] is not None]
    rules = []
    for i in range(3000):
        x, y = places[i % len(places)]
        side = (0.0, 0.3, 7.0, 100.0, 500.0)[i % 5]
        terms = [words[i * 7 % len(words)], f"{words[i % len(words)]} {words[i * 3 % len(words)].upper()}"]
        rules.append({
            "rule_id": i, "name": f"rule {i}", "active": i % 11 > 0, "combine": "all" if i % 3 else "any",
            "languages": (None, ["en"], [], ["es", "en"])[i % 4],
            "boxes": [{"west": x - side, "south": y - side, "east": x + side, "north": y}] if i % 7 < 3 else None,
            "terms": (terms, None, ["#", None], terms[1:], ["!", ": "], [])[i % 6],
        })
    table = spark.createDataFrame([tuple(r.values()) for r in rules], "rule_id bigint, name string, active boolean, "
                                  "combine string, languages array<string>, boxes array<struct<west:double,south:double,"
                                  "east:double,north:double>>, terms array<string>")
    feed = spark.createDataFrame([(s["line_id"], s["lang"], s["lon"], s["lat"], s["text"]) for s in sts],
                                 "line_id bigint, lang string, lon double, lat double, text string")
    expect = set()
    for r in rules:
        r["terms"] = r["terms"] and [t for t in r["terms"] if t is not None]
        expect |= {(r["rule_id"], s["line_id"], r["name"]) for s in sts if r["active"] and rule_match(s, r)}
    got = [tuple(r) for r in match_track_rules(feed, table, keep=()).collect()]
    assert len(got) == len(set(got)) and set(got) == expect
