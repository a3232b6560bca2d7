"""Running boards over made-up statuses: totals go on from the last run, and each batch leaves one series."""

import datetime as dt
import json

from hashflow.plans import running_boards
from hashflow.sources import FEED_LINES_SCHEMA
from hashflow.streaming import dashboards
from hashflow.versioned import read_newest_partition, read_partition, write_partition

# Made-up word list and texts.
LEXICON = [("awful", "term", -80, 50, None)]


def land(spark, folder, first_id, day, texts, repeat=1):
    when = dt.datetime(2026, 3, day)
    rows = []
    for i, text in enumerate(texts, first_id):
        status = {"id": i, "text": text, "lang": "en", "coordinates": {"coordinates": [-100.0, 40.0]}}
        rows += [(i, when, "made-up", None, json.dumps(status))] * repeat
    spark.createDataFrame(rows, FEED_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_totals_go_on_after_a_restart_and_late_lines_count(spark, tmp_path):
    feed, out = str(tmp_path / "feed_lines.parquet"), str(tmp_path / "out")
    land(spark, feed, 1, 10, ["#a #b", "#a"], repeat=2)
    first = running_boards.trending_hashtags(spark, str(tmp_path), out).collect()
    assert [tuple(r) for r in first] == [(1, "#a", 2), (2, "#b", 1)]
    land(spark, feed, 3, 11, ["#b"])
    land(spark, feed, 4, 1, ["#late #b"])
    land(spark, feed, 1, 10, ["#a #b"])  # delivered again
    last = running_boards.trending_hashtags(spark, str(tmp_path), out).collect()
    assert [tuple(r) for r in last] == [(1, "#b", 3), (2, "#a", 2), (3, "#late", 1)]
    series = spark.read.parquet(f"{out}/series").orderBy("batch_id").collect()
    assert [r.batch_id for r in series] == [0, 1]  # a batch takes all that has landed
    assert (series[-1].sLabel, series[-1].sData) == (["#b", "#a", "#late"], [3, 2, 1])


def test_a_replayed_batch_leaves_one_copy(spark, tmp_path):
    rows = spark.createDataFrame([(["#a"], [1])], "sLabel ARRAY<STRING>, sData ARRAY<BIGINT>")
    for _ in range(2):
        write_partition(rows, str(tmp_path / "series"), board="tags", batch_id=7)
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "series")).collect()] == [(["#a"], [1], "tags", 7)]


def test_a_batch_written_again_with_other_rows_shows_the_new_ones(spark, tmp_path):
    schema, table = "sLabel ARRAY<STRING>, sData ARRAY<BIGINT>", str(tmp_path / "series")
    for labels in (["#old"], ["#new"], ["#newer"]):
        write_partition(spark.createDataFrame([(labels, [1])], schema), table, board="tags", batch_id=7)
    full = f"board STRING, batch_id BIGINT, {schema}"
    shown = read_newest_partition(spark, table, full, "batch_id", board="tags")
    assert [tuple(r) for r in shown.select("board", "batch_id", "sLabel", "sData").collect()] == [("tags", 7, ["#newer"], [1])]
    assert read_partition(spark, table, full, board="tags", batch_id=8) is None


def test_a_board_gets_longer_after_a_restart(spark, tmp_path):
    feed, out = str(tmp_path / "feed_lines.parquet"), str(tmp_path / "out")
    land(spark, feed, 1, 10, ["#a #a #a #b #b #c #d #d"])
    assert [r.hashtag for r in running_boards.trending_hashtags(spark, str(tmp_path), out, k=2).collect()] == ["#a", "#b"]
    land(spark, feed, 2, 11, ["#c #c #e"])
    longer = running_boards.trending_hashtags(spark, str(tmp_path), out, k=4).collect()
    assert [tuple(r)[1:] for r in longer] == [("#a", 3), ("#c", 3), ("#b", 2), ("#d", 2)]


def test_dashboards_show_their_newest_series(spark, tmp_path):
    feed, out = str(tmp_path / "in"), str(tmp_path / "out")
    land(spark, feed, 1, 1, ["awful #rain\nsame", "same", "nice #sun"])
    dashboards.run(spark, feed, out, LEXICON, available_now=True)
    before = {r.board: (r.sLabel, r.sData) for r in dashboards.shown(spark, out).collect()}
    assert before["repeats"] == ([], []) and before["negative"] == (["#rain"], [1])
    land(spark, feed, 4, 2, ["same\r\nawful #sun"])
    dashboards.run(spark, feed, out, LEXICON, available_now=True)
    assert {r.board: (r.sLabel, r.sData) for r in dashboards.shown(spark, out).collect()} == {
        "trending": (["#sun", "#rain"], [2, 1]), "language": (["#sun", "#rain"], [2, 1]),
        "negative": (["#rain", "#sun"], [1, 1]), "repeats": (["same"], [3])}


def test_dashboards_without_statuses_are_empty(spark, tmp_path):
    feed, out = str(tmp_path / "in"), str(tmp_path / "out")
    land(spark, feed, 1, 1, [])
    dashboards.run(spark, feed, out, LEXICON, available_now=True)
    assert all(r.sLabel == [] and r.sData == [] for r in dashboards.shown(spark, out).collect())
