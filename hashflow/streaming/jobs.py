"""The streaming jobs: feed and socket boards, resumable totals, user folds, ingestion and upserts.

Every job takes the folder that files land in and an output folder; it
keeps one checkpoint folder per query under the output folder, so a
restart on the same folders resumes where the last run stopped.  With
``available_now=True`` a job processes what has landed and returns;
otherwise it runs on the given trigger interval until stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hashflow.functions import text as X
from hashflow.functions.shipping import by_value
from hashflow.operators.parse import classify_lines, STATUS_FIELDS
from hashflow.operators.timeline import HOUR_MICROS
from hashflow.operators.upsert import latest_statuses, merge_statuses
from hashflow.sources import FEED_LINES_SCHEMA, stream_table
from hashflow.streaming import boards as S
from hashflow.streaming.folds import COUNT, Fold, fold_by_key
from hashflow.streaming.report import BatchReport
from hashflow.streaming.sinks import BoardPublisher
from hashflow.versioned import read_batches, read_current, write_batch, write_version


def start(writer: DataStreamWriter, available_now: bool, trigger: str) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def finish(queries: list[StreamingQuery]) -> None:
    """Wait for queries that end with their input; if one fails, the others stop and its error is raised."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _run(writer: DataStreamWriter, available_now: bool, trigger: str) -> None:
    query = start(writer, available_now, trigger)
    if available_now:
        finish([query])


def board_writer(totals: DataFrame, publisher: BoardPublisher) -> DataStreamWriter:
    """Publishes a board of running totals after every micro-batch; the totals live in the board's own checkpoint."""
    S.prepare_session(totals.sparkSession)
    return totals.writeStream.outputMode("update").foreachBatch(publisher).option("checkpointLocation", publisher.checkpoint)


def feed_hashtag_board(spark: SparkSession, source_dir: str, out_dir: str, preset: str | None = "wide",
                       languages=None, lexicon=None, board: str = "tags", k: int = 10,
                       trigger: str = "2 seconds", available_now: bool = False, publish: Callable | None = None,
                       on_error: str = "fail", console: bool = False, batch_size: int | str | None = "1g",
                       spread: bool = False) -> BoardPublisher:
    """All-time hashtag board of a feed selection, published after every micro-batch."""
    texts = S.selected_texts(S.feed_stream(spark, source_dir, batch_size, spread), preset, languages, lexicon)
    pub = BoardPublisher(board, "hashtag", "hashtag_count", out_dir, k, None, publish, on_error, console)
    _run(board_writer(S.hashtag_totals(texts), pub), available_now, trigger)
    return pub


def feed_repeated_board(spark: SparkSession, source_dir: str, out_dir: str, preset: str | None = "north_america",
                        min_count: int = 3, board: str = "repeats", k: int = 10, trigger: str = "2 seconds",
                        available_now: bool = False, publish: Callable | None = None, on_error: str = "fail",
                        console: bool = False, lexicon=None, batch_size: int | str | None = "1g",
                        spread: bool = False) -> BoardPublisher:
    """All-time repeated-line board of a feed selection (negative statuses only, given a lexicon).

    Empty boards are published too.
    """
    texts = S.selected_texts(S.feed_stream(spark, source_dir, batch_size, spread), preset, lexicon=lexicon)
    pub = BoardPublisher(board, "tweet", "tweet_count", out_dir, k, min_count, publish, on_error, console)
    _run(board_writer(S.message_totals(texts), pub), available_now, trigger)
    return pub


def _socket_board(spark: SparkSession, source_dir: str, out_dir: str, port: int, board: str, min_count: int | None,
                  k: int, batch_size: int | str | None, report: BatchReport | None = None,
                  **publishing) -> tuple[BoardPublisher, DataStreamWriter]:
    lines = S.socket_stream(spark, source_dir, port, batch_size, report)
    if port == 9008 or min_count is not None:
        totals, key, count = S.line_totals(lines), "tweet", "tweet_count"
        min_count = 3 if min_count is None else min_count
    else:
        totals, key, count = S.line_hashtag_totals(lines), "hashtag", "hashtag_count"
    pub = BoardPublisher(board, key, count, out_dir, k, min_count, **publishing)
    return pub, board_writer(totals, pub)


def socket_board(spark: SparkSession, source_dir: str, out_dir: str, port: int = 9009, board: str = "tags",
                 min_count: int | None = None, k: int = 10, trigger: str = "2 seconds", available_now: bool = False,
                 publish: Callable | None = None, on_error: str = "fail", console: bool = False,
                 batch_size: int | str | None = "1g", report: BatchReport | None = None) -> BoardPublisher:
    """The board of one socket port: hashtags for 9009, repeated whole lines for 9008.

    The totals of all keys stay in the checkpoint; read them with :func:`~hashflow.streaming.boards.saved_totals`.
    """
    pub, writer = _socket_board(spark, source_dir, out_dir, port, board, min_count, k, batch_size, report, publish=publish,
                                on_error=on_error, console=console)
    _run(writer, available_now, trigger)
    return pub


def port_boards(spark: SparkSession, source_dir: str, out_dir: str, k: int = 10, trigger: str = "2 seconds",
                available_now: bool = False, batch_size: int | str | None = "1g") -> dict[int, BoardPublisher]:
    """The boards of both socket ports, running side by side, each with its own checkpoint."""
    boards = {port: _socket_board(spark, source_dir, out_dir, port, name, None, k, batch_size)
              for port, name in ((9009, "tags"), (9008, "repeats"))}
    queries = [start(writer, available_now, trigger) for _, writer in boards.values()]
    if available_now:
        finish(queries)
    return {port: pub for port, (pub, _) in boards.items()}


@dataclass
class TotalsWriter:
    """``foreachBatch`` sink that writes each batch's complete totals as a new version of a totals table."""

    path: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_version(batch, self.path)


@dataclass
class AppendByBatch:
    """``foreachBatch`` sink that writes each batch's rows as an attempt of that batch (replay-safe)."""

    path: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), self.path, batch_id)


def fold_hashtag_state(spark: SparkSession, source_dir: str, out_dir: str, port: int = 9009, fold: Fold = COUNT,
                       trigger: str = "2 seconds", available_now: bool = False, batch_size: int | str | None = "1g") -> str:
    """Per-hashtag state kept by a user fold over the hashtags of a port's lines; ``value`` is 1 for each occurrence.

    Each batch emits only the keys with new input.  Returns the path of the
    emitted states (``hashtag``, the fold's columns, ``batch_id``); read the
    last state of each hashtag with :func:`last_emitted`.
    """
    lines = S.socket_stream(spark, source_dir, port, batch_size)
    tags = lines.select(F.explode(X.hashtags_of_line(F.col("line"))).alias("hashtag"), F.lit(1).alias("value"))
    sink = AppendByBatch(f"{out_dir}/emitted")
    S.prepare_session(spark)
    writer = fold_by_key(tags, "hashtag", "value", fold).writeStream.outputMode("update").foreachBatch(sink).option(
        "checkpointLocation", f"{out_dir}/checkpoint")
    _run(writer, available_now, trigger)
    return sink.path


def last_emitted(spark: SparkSession, path: str, key: str = "hashtag", fold: Fold = COUNT) -> DataFrame:
    """The last emitted state per key of an emitted-states table."""
    emitted = read_batches(spark, path, f"{key} STRING, {fold.state}, batch_id BIGINT")
    last = F.max_by(F.struct(*fold.names), F.col("batch_id"))
    return emitted.groupBy(key).agg(last.alias("_last")).select(key, "_last.*")


@dataclass
class IngestBatch:
    """``foreachBatch`` sink appending ok lines to the statuses table and the rest to the quarantine."""

    out_dir: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch).persist()
        ok = classified.where(F.col("parse_status") == "ok").select("line_id", *STATUS_FIELDS, "landed_at")
        rejects = classified.where(F.col("parse_status") != "ok").select(
            "line_id", "parse_status", "landed_at", "landed_file", "value")
        for df, name in ((ok, "statuses"), (rejects, "quarantine")):
            write_batch(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{self.out_dir}/{name}", batch_id)
        classified.unpersist()


def ingest_statuses_stream(spark: SparkSession, source_dir: str, out_dir: str, trigger: str = "2 seconds",
                           available_now: bool = False, batch_size: int | str | None = "1g") -> str:
    """Parse landed files into the statuses table and the quarantine, continuously.

    Copies are removed before the sink, and each batch is written as an
    attempt of that batch, so a batch replayed after a restart supersedes
    its earlier output instead of adding rows.  Returns the statuses table
    folder; read it with :func:`read_ingested`.
    """
    feed = S.counted_once(S.feed_stream(spark, source_dir, batch_size))
    S.prepare_session(spark)
    writer = feed.writeStream.outputMode("append").foreachBatch(IngestBatch(out_dir)).option(
        "checkpointLocation", f"{out_dir}/checkpoint")
    _run(writer, available_now, trigger)
    return f"{out_dir}/statuses"


INGESTED_SCHEMA = ("line_id BIGINT, status_id BIGINT, created_at TIMESTAMP, lang STRING, lon DOUBLE, lat DOUBLE, "
                   "author_id BIGINT, text STRING, landed_at TIMESTAMP, batch_id BIGINT")


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, path, INGESTED_SCHEMA).drop("batch_id")


@dataclass
class MergeBatch:
    table_dir: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        merge_statuses(batch.sparkSession, batch, self.table_dir)


def upsert_statuses_stream(spark: SparkSession, source_dir: str, out_dir: str, trigger: str = "2 seconds",
                           available_now: bool = False, batch_size: int | str | None = "1g") -> str:
    """Merge landed statuses into the keyed statuses table and apply deletes, batch by batch.

    Returns the table folder (read it with :func:`hashflow.operators.upsert.latest_statuses`).
    """
    lines = stream_table(spark, source_dir, FEED_LINES_SCHEMA, batch_size)
    table = f"{out_dir}/table"
    writer = lines.writeStream.outputMode("append").foreachBatch(MergeBatch(table)).option(
        "checkpointLocation", f"{out_dir}/checkpoint")
    _run(writer, available_now, trigger)
    return table


def read_upserted(spark: SparkSession, table_dir: str) -> DataFrame:
    return latest_statuses(spark, table_dir)


by_value(__name__)


def hour_start(ts: str) -> Column:
    """The start of the UTC hour of a timestamp column."""
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / HOUR_MICROS) * HOUR_MICROS)


def late_row_counts_stream(spark: SparkSession, source_dir: str, out_dir: str, trigger: str = "2 seconds",
                           available_now: bool = False, batch_size: int | str | None = "1g") -> str:
    """Count statuses by the hour they landed and the hour they were created, as a stream.

    Those counts are small and only grow, so which statuses came too late can
    be told from them afterwards (:func:`read_late_rows`), whichever files
    arrived together.  Returns the folder of the counts.
    """
    ok = classify_lines(S.feed_stream(spark, source_dir, batch_size)).where(
        (F.col("parse_status") == "ok") & F.col("created_at").isNotNull())
    hours = S.counted_once(ok.select("line_id", hour_start("landed_at").alias("landed_hour"),
                                     hour_start("created_at").alias("window_start")))
    totals = hours.groupBy("landed_hour", "window_start").agg(F.count("*").alias("statuses"))
    sink = TotalsWriter(f"{out_dir}/hours")
    S.prepare_session(spark)
    writer = totals.writeStream.outputMode("complete").foreachBatch(sink).option(
        "checkpointLocation", f"{out_dir}/checkpoint")
    _run(writer, available_now, trigger)
    return sink.path


def read_late_rows(spark: SparkSession, path: str, delay_hours: int = 1) -> DataFrame:
    """``window_start, statuses, dropped``: statuses per hour of creation, and those that landed too late for it.

    An hour closes once a status created ``delay_hours`` or more after its end
    has landed in an earlier landing hour; statuses of a closed hour are
    dropped.  The window runs over one row per landing hour.
    """
    counts = read_current(spark, path, "landed_hour TIMESTAMP, window_start TIMESTAMP, statuses BIGINT")
    earlier = Window.orderBy("landed_hour").rowsBetween(Window.unboundedPreceding, -1)
    newest = counts.groupBy("landed_hour").agg(F.max("window_start").alias("_newest")).select(
        "landed_hour", F.max("_newest").over(earlier).alias("_seen"))
    closes = F.col("window_start") + F.make_dt_interval(hours=F.lit(delay_hours + 1))
    late = F.coalesce(F.col("_seen") >= closes, F.lit(False))
    return counts.join(newest, "landed_hour").groupBy("window_start").agg(
        F.sum(F.when(late, 0).otherwise(F.col("statuses"))).alias("statuses"),
        F.sum(F.when(late, F.col("statuses")).otherwise(0)).alias("dropped"))


HOURLY_BOARD_SCHEMA = "window_start TIMESTAMP, rank BIGINT, hashtag STRING, hashtag_count BIGINT, batch_id BIGINT"


@dataclass
class HourlyBoards:
    """``foreachBatch`` sink: the top ``k`` hashtags of every hour from the batch's complete hourly totals."""

    path: str
    k: int = 10

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from hashflow.operators.counts import top_k_per_group

        boards = top_k_per_group(batch, ["window_start"], "hashtag", "hashtag_count", self.k)
        write_batch(boards.select("window_start", "rank", "hashtag", "hashtag_count",
                                  F.lit(batch_id).cast("bigint").alias("batch_id")), self.path, batch_id)


def hourly_hashtag_boards_stream(spark: SparkSession, source_dir: str, out_dir: str, k: int = 10,
                                 trigger: str = "2 seconds", available_now: bool = False,
                                 batch_size: int | str | None = "1g") -> str:
    """Top hashtags per UTC hour of creation, as a stream that keeps every hour's state until the input ends.

    No watermark is set, so a status landing late still counts in its own
    hour.  Returns the boards table folder; read the last boards with
    :func:`read_hourly_boards`.
    """
    texts = S.feed_stream(spark, source_dir, batch_size)
    ok = classify_lines(texts).where((F.col("parse_status") == "ok") & F.col("created_at").isNotNull())
    tags = S.counted_once(ok.select("line_id", "created_at", "text")).select(
        F.window("created_at", "1 hour").start.alias("window_start"), F.explode(X.hashtags_of_text(F.col("text"))).alias("hashtag"))
    totals = tags.groupBy("window_start", "hashtag").agg(F.count(F.lit(1)).cast("bigint").alias("hashtag_count"))
    sink = HourlyBoards(f"{out_dir}/boards", k)
    S.prepare_session(spark)
    writer = totals.writeStream.outputMode("complete").foreachBatch(sink).option(
        "checkpointLocation", f"{out_dir}/checkpoint")
    _run(writer, available_now, trigger)
    return sink.path


def read_hourly_boards(spark: SparkSession, path: str) -> DataFrame:
    """The boards of the last batch written."""
    boards = read_batches(spark, path, HOURLY_BOARD_SCHEMA)
    last = boards.agg(F.max("batch_id").alias("_b"))
    return boards.join(last, F.col("batch_id") == F.col("_b")).select("window_start", "rank", "hashtag", "hashtag_count")
