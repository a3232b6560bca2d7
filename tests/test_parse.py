import datetime as dt

from pyspark.sql import functions as F

import brute_force as bf
from hashflow.operators.parse import classify_lines, count_rejects, parse_statuses
from hashflow.plans import feed_tables
from hashflow.versioned import read_current

# Made-up landed lines, one per parse rule, with the class each must get.
LINES = [
    ('{"text":"a #b"}', "ok"),
    ('  {"text":"pad"}  \r', "ok"),
    ('{"text":""}', "ok"),
    ('{"id":7,"timestamp_ms":"1704067200000","lang":"en","coordinates":{"coordinates":[-74.0,40.7]},"text":"hi"}', "ok"),
    ('{"text":"dup","text":"last"}', "ok"),
    ("", "blank"),
    (" \t\r", "blank"),
    ('{"text":"cut', "malformed"),
    ("{'text':'single'}", "malformed"),
    ('{"text":"x"}}', "malformed"),
    ('{"text":"x"} {"text":"y"}', "malformed"),
    ('{"text":"x"} junk', "malformed"),
    ('{"text":"x"}]', "malformed"),
    ('{"text":"x"},{"text":"y"}', "malformed"),
    ('{"text":"x"},7]', "malformed"),
    ('{"text":"x"},', "malformed"),
    ("<html>503</html>", "malformed"),
    ("null", "no_text"),
    ('"text"', "no_text"),
    ('{"limit":{"track":5}}', "no_text"),
    ('[{"text":"arr"}]', "no_text"),
    ("42", "no_text"),
    ('{"text":null}', "bad_text"),
    ('{"text":42}', "bad_text"),
    ('{"text":{"a":1}}', "bad_text"),
    ('{"text":["a"]}', "bad_text"),
    ('{"text":true}', "bad_text"),
]


def test_parse_classes(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(LINES)], "line_id bigint, value string")
    got = {r.line_id: r.parse_status for r in classify_lines(df).collect()}
    assert got == {i: c for i, (_, c) in enumerate(LINES)}


def test_status_fields(spark):
    df = spark.createDataFrame([(1, LINES[3][0]), (2, LINES[4][0]), (3, '{"id":"7","lang":5,"text":"t"}')],
                               "line_id bigint, value string")
    rows = {r.line_id: r for r in parse_statuses(df).collect()}
    r = rows[1]
    assert (r.status_id, r.lang, r.lon, r.lat, r.text) == (7, "en", -74.0, 40.7, "hi")
    assert r.created_at == dt.datetime(2024, 1, 1)
    assert rows[2].text == "last"
    assert rows[3].status_id is None and rows[3].lang is None and rows[3].text == "t"


def test_parse_matches_python_json_on_whole_table(spark, sf01):
    got = {r.line_id: r for r in feed_tables.parse_statuses(spark, sf01).collect()}
    lines = bf.distinct_by(bf.table(sf01, "feed_lines"), "line_id")
    assert len(got) == len(lines)
    for row in lines:
        cls, fields, _ = bf.parse_line(row["value"])
        g = got[row["line_id"]]
        assert g.parse_status == cls, row["value"][:200]
        if cls == "ok":
            assert (g.status_id, g.created_at, g.lang, g.lon, g.lat, g.author_id, g.text) == tuple(
                fields[k] for k in ("status_id", "created_at", "lang", "lon", "lat", "author_id", "text")
            )


def test_rejects_add_up_to_distinct_lines(spark, sf01):
    counts = {r.parse_status: r.lines for r in count_rejects(bf_lines(spark, sf01)).collect()}
    assert sum(counts.values()) == len(bf.distinct_by(bf.table(sf01, "feed_lines"), "line_id"))
    assert set(counts) <= {"blank", "malformed", "no_text", "bad_text", "ok"}


def bf_lines(spark, sf01):
    from hashflow.sources import read_table

    return read_table(spark, sf01, "feed_lines")


def test_ingest_rerun_leaves_one_copy(spark, sf01, tmp_path):
    out = str(tmp_path / "ingest")
    first = feed_tables.ingest_statuses(spark, sf01, out).count()
    second = feed_tables.ingest_statuses(spark, sf01, out).count()
    assert first == second == len(bf.statuses(sf01))
    quarantine = read_current(spark, f"{out}/quarantine")
    assert quarantine.where(F.col("parse_status") == "ok").count() == 0
    assert read_current(spark, f"{out}/statuses").count() == first
