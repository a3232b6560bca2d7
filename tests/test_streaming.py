"""Board streams over small landed files: one file per micro-batch, with a restart before the last batch."""

import datetime as dt
import os

from hashflow.sources import SOCKET_LINES_SCHEMA
from hashflow.streaming import jobs
from hashflow.streaming.boards import saved_totals
from hashflow.streaming.folds import Fold
from hashflow.streaming.report import BatchReport, read_report
from hashflow.versioned import read_batches
from hashflow.streaming.sinks import SERIES_SCHEMA

# Made-up delivered lines, one list per micro-batch (line ids 10 and 11 repeat: a replayed delivery).
BATCHES = [
    ["#spark is fast #data", "I like #spark", "no tags here"],
    ["#Spark #spark, C# #  #data", "#spark #spark", "a\t#tab #a#b"],
    ["one #data", "two #nl", "http://x.test/p#frag #año"],
]
EXPECTED = [
    [("#spark", 2), ("#data", 1)],
    [("#spark", 4), ("#data", 2), ("#", 1), ("#Spark", 1), ("#a#b", 1), ("#spark,", 1), ("C#", 1), ("a\t#tab", 1)],
    [("#spark", 4), ("#data", 3), ("#", 1), ("#Spark", 1), ("#a#b", 1), ("#año", 1), ("#nl", 1), ("#spark,", 1),
     ("C#", 1), ("a\t#tab", 1)],
]


def land(spark, folder, i):
    t0 = dt.datetime(2026, 3, 1, 0, i)
    rows = [(i * 10 + j, t0, 9009, line) for j, line in enumerate(BATCHES[i])]
    if i == 1:
        rows.append((10, t0, 9009, BATCHES[1][0]))
    path = f"{folder}/piece-{i}"
    spark.createDataFrame(rows, SOCKET_LINES_SCHEMA).coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        os.utime(f"{path}/{name}", (1_700_000_000 + i, 1_700_000_000 + i))


def test_board_per_batch_survives_restart(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    received, failures = [], []

    def publish(series):
        if series["batch_id"] == 1:
            failures.append(series["batch_id"])
            raise ConnectionError("made-up dashboard outage")
        received.append(series)

    land(spark, landing, 0)
    land(spark, landing, 1)
    jobs.socket_board(spark, landing, out, 9009, publish=publish, on_error="skip", available_now=True, batch_size=1)
    land(spark, landing, 2)
    pub = jobs.socket_board(spark, landing, out, 9009, publish=publish, on_error="skip", available_now=True, batch_size=1)
    series = sorted(spark.read.schema(SERIES_SCHEMA).parquet(pub.series_path).collect(), key=lambda r: r.batch_id)
    assert [list(zip(r.sLabel, r.sData)) for r in series] == EXPECTED
    assert failures == [1] and [s["batch_id"] for s in received] == [0, 2]
    skipped = spark.read.parquet(pub.skipped_path).collect()
    assert [r.batch_id for r in skipped] == [1]


def test_fold_emits_changed_keys_only(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    for i in range(3):
        land(spark, landing, i)
    path = jobs.fold_hashtag_state(spark, landing, out, available_now=True, batch_size=1)
    emitted = read_batches(spark, path, "hashtag STRING, hashtag_count BIGINT, batch_id BIGINT").collect()
    last = {r.hashtag: (r.batch_id, r.hashtag_count) for r in sorted(emitted, key=lambda r: r.batch_id)}
    assert last["#spark"] == (1, 4)
    assert last["#data"] == (2, 3)
    assert {r.hashtag for r in emitted if r.batch_id == 2} == {"#data", "#nl", "http://x.test/p#frag", "#año"}


def test_fold_keeps_states_of_several_columns(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    for i in range(3):
        land(spark, landing, i)
    weighed = Fold("total BIGINT, most BIGINT, seen STRING", lambda x: (5 * x, x, "y"), lambda a, b: (a[0] + b[0], max(a[1], b[1]), min(a[2], b[2])))
    path = jobs.fold_hashtag_state(spark, landing, out, fold=weighed, available_now=True)
    last = {r.hashtag: tuple(r)[1:] for r in jobs.last_emitted(spark, path, fold=weighed).collect()}
    assert last["#spark"] == (20, 1, "y") and last["#data"] == (15, 1, "y") and len(last) == 11


def test_saved_totals_are_read_without_counting_again(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    for i in range(3):
        land(spark, landing, i)
    pub = jobs.socket_board(spark, landing, out, k=1, available_now=True, batch_size=1)
    totals = {tuple(r) for r in saved_totals(spark, pub.checkpoint).collect()}
    assert totals == set(EXPECTED[2]) | {("http://x.test/p#frag", 1)}
    assert {tuple(r) for r in saved_totals(spark, pub.checkpoint, batch_id=0).collect()} == set(EXPECTED[0])


def test_report_has_a_row_for_each_batch(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    for i in range(3):
        land(spark, landing, i)

    def publish(series):
        if series["batch_id"] == 1:
            raise ConnectionError("made-up dashboard outage")

    report = BatchReport(spark, out)
    spark.streams.addListener(report)
    try:
        pub = jobs.socket_board(spark, landing, out, publish=publish, on_error="skip", available_now=True, batch_size=1, report=report)
        report.wait_for(2)
    finally:
        spark.streams.removeListener(report)
    rows = sorted(read_report(spark, report.path, pub.skipped).collect())
    assert [(r.batch_id, r.input_rows, r.keys) for r in rows] == [(0, 3, 2), (1, 4, 8), (2, 3, 11)]
    assert all(r.seconds > 0 and r.rows_per_second == r.input_rows / r.seconds for r in rows)
    assert [r.error is None for r in rows] == [True, False, True]
