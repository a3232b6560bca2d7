"""All dashboards of a feed from one parse of it: forward the selected texts as lines, then count each board's lines.

One query reads the landed feed and forwards every selected text, line by
line, to a text table with one folder per board.  Each board has a query of
its own that counts the lines forwarded to it and publishes its chart series
after every batch.  All queries keep checkpoints, so a job that stops
anywhere goes on where it was, and no line is lost or counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashflow.functions import text as X
from hashflow.functions.sentiment import LexiconEntries
from hashflow.operators.boards import latest_series
from hashflow.operators.filters import resolve_selection, selection_condition
from hashflow.operators.parse import classify_lines
from hashflow.operators.sentiment import negative_condition
from hashflow.streaming import boards as S
from hashflow.streaming.jobs import board_writer, finish, start
from hashflow.streaming.sinks import SERIES_SCHEMA, BoardPublisher
from hashflow.versioned import make_folder, read_newest_partition


@dataclass(frozen=True)
class Dashboard:
    """A board: which statuses are forwarded to it, and whether it counts hashtags or repeated lines."""

    board: str
    preset: str | None = None
    languages: tuple[str, ...] | None = None
    negative: bool = False
    repeated: bool = False


DASHBOARDS = (
    Dashboard("trending", preset="wide"),
    Dashboard("negative", preset="north_america", negative=True),
    Dashboard("language", languages=("en",)),
    Dashboard("repeats", preset="north_america", repeated=True),
)


def forwarded(feed: DataFrame, lexicon: LexiconEntries, dashboards: tuple[Dashboard, ...] = DASHBOARDS) -> DataFrame:
    """``board, line``: each line of each text, once for every board that its status is selected for."""
    selected = {d: selection_condition(resolve_selection(d.preset, languages=d.languages)) for d in dashboards}
    wanted = [F.when(cond & negative_condition(lexicon) if d.negative else cond, d.board) for d, cond in selected.items()]
    any_board = reduce(lambda a, b: a | b, selected.values())
    statuses = classify_lines(feed).where((F.col("parse_status") == "ok") & any_board)
    routed = S.counted_once(statuses.select("line_id", "text", F.array_compact(F.array(*wanted)).alias("boards")))
    return routed.select(F.explode("boards").alias("board"), "text").select("board", F.explode(X.text_lines(F.col("text"))).alias("line"))


def run(spark: SparkSession, source_dir: str, out_dir: str, lexicon: LexiconEntries,
        dashboards: tuple[Dashboard, ...] = DASHBOARDS, k: int = 10, min_count: int = 3, trigger: str = "2 seconds",
        available_now: bool = False, batch_size: int | str | None = "1g", spread: bool = False) -> None:
    """Keep every dashboard up to date from the files landing in ``source_dir``; read them with :func:`shown`."""
    S.prepare_session(spark)
    lines_dir = f"{out_dir}/lines"
    make_folder(spark, lines_dir)
    forward = start(
        forwarded(S.feed_stream(spark, source_dir, batch_size, spread), lexicon, dashboards).writeStream.format("text").partitionBy("board")
        .option("path", lines_dir).option("checkpointLocation", f"{out_dir}/checkpoints/lines"), available_now, trigger)
    if available_now:
        finish([forward])
    queries = []
    for d in dashboards:
        lines = spark.readStream.schema("line STRING, board STRING").text(lines_dir).where(F.col("board") == d.board)
        if d.repeated:
            totals, pub = S.line_totals(lines), BoardPublisher(d.board, "tweet", "tweet_count", out_dir, k, min_count)
        else:
            totals, pub = S.line_hashtag_totals(lines), BoardPublisher(d.board, "hashtag", "hashtag_count", out_dir, k)
        queries.append(start(board_writer(totals, pub), available_now, trigger))
    if available_now:
        finish(queries)


def shown(spark: SparkSession, out_dir: str, dashboards: tuple[Dashboard, ...] = DASHBOARDS) -> DataFrame:
    """``board, sLabel, sData``: the newest series of each dashboard; two empty arrays before its first."""
    newest = [read_newest_partition(spark, f"{out_dir}/series", SERIES_SCHEMA, "batch_id", board=d.board)
              .select("board", "batch_id", "sLabel", "sData") for d in dashboards]
    series = latest_series(reduce(DataFrame.unionByName, newest))
    names = spark.createDataFrame([(d.board,) for d in dashboards], "board STRING")
    return names.join(series, "board", "left").select(
        "board", F.coalesce("sLabel", F.array().cast("array<string>")).alias("sLabel"),
        F.coalesce("sData", F.array().cast("array<bigint>")).alias("sData"))
