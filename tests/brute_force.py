"""Plain-Python versions of the feed rules, row by row, to check the Spark jobs against."""

from __future__ import annotations

import ast
import collections
import datetime as dt
import json
import math
import re

import duckdb
import regex

LINE_BREAK = re.compile(r"\r\n|\r|\n")


def table(data_dir: str, name: str) -> list[dict]:
    rel = duckdb.sql(f"select * from '{data_dir}/{name}.parquet'")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def distinct_by(rows: list[dict], key: str) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault(r[key], r)
    return list(seen.values())


def _get(o, *path):
    for k in path:
        if isinstance(k, str) and isinstance(o, dict) and k in o:
            o = o[k]
        elif isinstance(k, int) and isinstance(o, list) and len(o) > k:
            o = o[k]
        else:
            return None
    return o


def _int(v):
    return v if type(v) is int and -(2**63) <= v < 2**63 else None


def _num(v):
    return float(v) if type(v) in (int, float) else None


def parse_line(value: str) -> tuple[str, dict | None, object]:
    s = value.strip()
    if not s:
        return "blank", None, None
    try:
        o = json.loads(s)
    except ValueError:
        return "malformed", None, None
    if not isinstance(o, dict) or "text" not in o:
        return "no_text", None, o
    if not isinstance(o["text"], str):
        return "bad_text", None, o
    ts = _get(o, "timestamp_ms")
    created = None
    if isinstance(ts, str) and re.fullmatch(r"-?[0-9]{1,18}", ts):
        created = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(ts))
    lang = _get(o, "lang")
    fields = dict(
        status_id=_int(_get(o, "id")),
        created_at=created,
        lang=lang if isinstance(lang, str) else None,
        lon=_num(_get(o, "coordinates", "coordinates", 0)),
        lat=_num(_get(o, "coordinates", "coordinates", 1)),
        author_id=_int(_get(o, "user", "id")),
        text=o["text"],
    )
    return "ok", fields, o


def statuses(data_dir: str) -> list[dict]:
    out = []
    for r in distinct_by(table(data_dir, "feed_lines"), "line_id"):
        cls, fields, obj = parse_line(r["value"])
        if cls == "ok":
            out.append(dict(fields, line_id=r["line_id"], landed_at=r["landed_at"].replace(tzinfo=None), obj=obj))
    return out


def in_box(s, box) -> bool:
    w, so, e, n = box
    return s["lon"] is not None and s["lat"] is not None and w <= s["lon"] <= e and so <= s["lat"] <= n


WIDE = (-130.0, -20.0, 100.0, 50.0)
NORTH_AMERICA = (-166.7, 9.1, -49.2, 72.2)


def lines_of(text: str) -> list[str]:
    return LINE_BREAK.split(text)


def hashtags_of(text: str) -> list[str]:
    return [t for line in lines_of(text) for t in line.split(" ") if "#" in t]


def top(counts: dict, k: int = 10) -> list[tuple]:
    return sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:k]


def track_words(text: str) -> set[str]:
    return set(regex.findall(r"[\p{L}\p{N}_-]+", text.lower()))


def track_match(text: str, terms) -> bool:
    tw = track_words(text)
    for t in terms:
        words = regex.findall(r"[\p{L}\p{N}_-]+", t.lower())
        if words and all(w in tw for w in words):
            return True
        if not words and t.lower() in text.lower():
            return True
    return False


def lexicon(data_dir: str) -> dict:
    return {r["word"]: r for r in table(data_dir, "lexicon")}


def sentiment(text, lex) -> tuple:
    if text is None:
        return None, None
    words = regex.findall(r"\p{L}+(?:'\p{L}+)*", text.lower())
    ps = ss = n = 0
    for i, w in enumerate(words):
        e = lex.get(w)
        if not e or e["kind"] != "term":
            continue
        p1 = lex.get(words[i - 1]) if i >= 1 else None
        p2 = lex.get(words[i - 2]) if i >= 2 else None
        after_int = p1 is not None and p1["kind"] == "intensifier"
        m = (p1["intensity"] or 100) if after_int else 100
        neg = (p1 is not None and p1["kind"] == "negator") or (after_int and p2 is not None and p2["kind"] == "negator")
        score = max(-10000, min(10000, (e["polarity"] or 0) * m))
        ps += -score if neg else 2 * score
        ss += min((e["subjectivity"] or 0) * m, 10000)
        n += 1
    return (0.0, 0.0) if n == 0 else (ps / (20000 * n), ss / (10000 * n))


def hashtag_board(sts, k=10):
    return top(collections.Counter(h for s in sts for h in hashtags_of(s["text"])), k)


def repeated_board(sts, min_count=3, k=10):
    c = collections.Counter(line for s in sts for line in lines_of(s["text"]))
    return top({key: v for key, v in c.items() if v >= min_count and key != ""}, k)


def decode_post(label, data):
    def lit(text, kind):
        try:
            v = ast.literal_eval(text)
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            return None
        if not isinstance(v, list):
            return None
        if kind is int and not all(isinstance(x, int) and not isinstance(x, bool) for x in v):
            return None
        if kind is str and not all(isinstance(x, str) for x in v):
            return None
        return v

    if data is None:
        return "no_data", None, None
    if label is None:
        return "no_label", None, None
    lab, cnt = lit(label, str), lit(data, int)
    if lab is None or cnt is None:
        return "bad_literal", None, None
    if len(lab) != len(cnt):
        return "length_mismatch", None, None
    return "ok", lab, cnt


def utc_hour(ts: dt.datetime) -> dt.datetime:
    return ts.replace(minute=0, second=0, microsecond=0)


def floor_div(a: int, b: int) -> int:
    return math.floor(a / b)
