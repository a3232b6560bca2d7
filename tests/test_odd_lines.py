"""Rare inputs that must neither stop a job nor be counted wrongly. All lines are made up for these tests."""

import datetime as dt

from hashflow.functions.literals import decode_post
from hashflow.operators.cooccurrence import connected_components
from hashflow.operators.parse import classify_lines
from hashflow.sources import SOCKET_LINES_SCHEMA
from hashflow.streaming import boards


def classes(spark, lines):
    found = classify_lines(spark.createDataFrame([(x,) for x in lines], "value string"), extra=("delete_id",)).collect()
    return [(r.parse_status, r.created_at, r.delete_id) for r in found]


def test_anything_after_the_first_json_value_is_malformed(spark):
    lines = ['{"text":"a"}"junk"', '"a""b"', '{"delete":{"status":{"id":5}}}}', '{"delete":{"status":{"id":5}}}', '"a"', '{"text":"}\\""}']
    assert [(c, d) for c, _, d in classes(spark, lines)] == [
        ("malformed", None), ("malformed", None), ("malformed", None), ("no_text", 5), ("no_text", None), ("ok", None)]


def test_impossible_timestamps_are_null(spark):
    lines = ['{"text":"a","timestamp_ms":"99999999999999999"}', '{"text":"a","timestamp_ms":"1000"}']
    assert [t for _, t, _ in classes(spark, lines)] == [None, dt.datetime(1970, 1, 1, 0, 0, 1)]


def test_escaped_surrogate_pairs_are_one_character():
    assert decode_post("[u'\\ud83d\\ude00']", "[1]") == ("ok", ["\U0001F600"], [1])
    assert decode_post(r"['\ud83d']", "[1]")[0] == "bad_literal"


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(f"{i:03}", f"{i + 1:03}") for i in range(104)], "tag_a string, tag_b string")
    assert {r.component for r in connected_components(edges).collect()} == {"000"}


def test_lines_that_land_late_are_counted(spark, tmp_path):
    for k, day in enumerate((10, 11, 1, 12)):
        rows = [(day, dt.datetime(2026, 3, day), 9009, f"#day{day}"), (10, dt.datetime(2026, 3, 10), 9009, "#day10")]
        spark.createDataFrame(rows, SOCKET_LINES_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"in/piece-{k}"))
    boards.prepare_session(spark)
    totals = boards.line_hashtag_totals(boards.socket_stream(spark, str(tmp_path / "in"), 9009))
    query = totals.writeStream.outputMode("complete").format("memory").queryName("late_lines").trigger(availableNow=True).start()
    query.awaitTermination()
    assert {(r.hashtag, r.hashtag_count) for r in spark.table("late_lines").collect()} == {(f"#day{d}", 1) for d in (1, 10, 11, 12)}
