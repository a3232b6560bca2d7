"""Tables that jobs keep up to date, over made-up landed lines: statuses by id, the archive and the daily summary."""

import datetime as dt
import json

from hashflow.operators.archive import archive_statuses, read_archive
from hashflow.sources import FEED_LINES_SCHEMA, read_feed
from hashflow.versioned import part_paths

# Made-up word list and statuses.
LEXICON = [("awful", "term", -80, 50, None)]


def status(line_id, day, status_id, text="hi", created=None, author=1, lang="en"):
    millis = None if created == 0 else str(int(dt.datetime(2026, 3, created or day, tzinfo=dt.timezone.utc).timestamp() * 1000))
    value = {"id": status_id, "text": text, "lang": lang, "timestamp_ms": millis, "user": {"id": author}}
    return line_id, dt.datetime(2026, 3, day, 12), "made-up", None, " " + json.dumps(value) + "\r"


def deletion(line_id, day, status_id):
    return line_id, dt.datetime(2026, 3, day, 13), "made-up", None, json.dumps({"delete": {"status": {"id": status_id, "user_id": 1}}})


def feed(spark, *rows):
    return spark.createDataFrame(rows, FEED_LINES_SCHEMA)


def test_archive_takes_out_what_is_deleted_later(spark, tmp_path):
    archive = str(tmp_path / "archive")
    first = [status(1, 1, 11), status(2, 1, 12), status(3, 2, 13, "a\tb\\n #é"), status(3, 2, 13, "a\tb\\n #é"), status(4, 3, None), deletion(5, 1, 14)]
    assert archive_statuses(spark, feed(spark, *first), archive) == {"2026-03-01", "2026-03-02", "2026-03-03"}
    assert archive_statuses(spark, feed(spark, *first), archive) == set()
    assert archive_statuses(spark, feed(spark, deletion(6, 4, 12), status(7, 4, 14)), archive) == {"2026-03-01"}
    expected = {(r[0], r[1].date(), r[4]) for r in (first[0], first[2], first[4])}
    assert sorted(map(tuple, read_archive(spark, archive).collect())) == sorted(expected)
    lines = read_feed(spark, part_paths(spark, archive, "day", table="lines")).collect()
    assert {r.value for r in lines} == {f"{i}\t{value}" for i, _, value in expected}
    archive_statuses(spark, feed(spark, deletion(8, 5, 11)), archive)
    assert {r.line_id for r in read_archive(spark, archive).collect()} == {3, 4}
