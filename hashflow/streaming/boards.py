"""Running boards on streams of landed feed files and of socket lines.

Copies of a delivery share its id.  Every id seen is kept in the state, with
no watermark: a watermark would also drop lines that land late, and totals
must count those.  Ids and totals live in the state store (RocksDB, on disk)
and survive restarts through the checkpoint; each batch's board is published
by a :class:`~hashflow.streaming.sinks.BoardPublisher`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashflow.functions import text as X
from hashflow.operators.filters import resolve_selection, selection_condition
from hashflow.operators.parse import classify_lines
from hashflow.operators.sentiment import keep_negative
from hashflow.sources import FEED_LINES_SCHEMA, SOCKET_LINES_SCHEMA, stream_table

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare_session(spark: SparkSession) -> None:
    """Settings the board streams rely on: RocksDB state saved as changes after each batch, and no batches without input."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")


def feed_stream(spark: SparkSession, source_dir: str, batch_size: int | str | None = "1g", spread: bool = False) -> DataFrame:
    """Landed feed files as a stream; copies of a line are still there (:func:`counted_once`).

    ``spread`` sends every line to the task that will count it before it is
    parsed.  That lets all cores parse a batch that landed in one or a few
    large row groups.  Leave it off where a batch has more files than cores:
    they are parsed in parallel anyway, and only selected texts are sent.
    """
    lines = stream_table(spark, source_dir, FEED_LINES_SCHEMA, batch_size)
    return lines.repartition("line_id") if spread else lines


def counted_once(rows: DataFrame) -> DataFrame:
    """One row per ``line_id``.  Select and project first: all that is left goes through a shuffle."""
    return rows.dropDuplicates(["line_id"])


def socket_stream(spark: SparkSession, source_dir: str, port: int, batch_size: int | str | None = "1g", report=None) -> DataFrame:
    """Lines delivered on a port as a stream, copies removed, null lines dropped; ``report`` may watch what arrives."""
    lines = stream_table(spark, source_dir, SOCKET_LINES_SCHEMA, batch_size).where(F.col("port") == port)
    if report is not None:
        lines = report.watch(lines, "received_at")
    return counted_once(lines.where(F.col("line").isNotNull()).select("line_id", "line"))


def selected_texts(feed: DataFrame, preset: str | None = "wide", languages=None, lexicon=None) -> DataFrame:
    """Texts of the statuses a feed selection keeps (and, with a lexicon, that are negative)."""
    classified = classify_lines(feed)
    cond = (F.col("parse_status") == "ok") & selection_condition(resolve_selection(preset, languages=languages))
    kept = classified.where(cond).select("line_id", "text")
    if lexicon is not None:
        kept = keep_negative(lexicon)(kept)
    return counted_once(kept).select("text")


def running_totals(stream: DataFrame, key: str, weight: str | None = None, name: str = "total") -> DataFrame:
    """All-time total per key of a stream: a count, or the sum of ``weight``; kept in the state store.

    Run it in ``update`` mode to see the new totals of the keys that a batch
    changed, or in ``complete`` mode to see every key after each batch.
    """
    agg = F.count(F.lit(1)) if weight is None else F.sum(F.col(weight))
    return stream.groupBy(key).agg(agg.cast("bigint").alias(name))


def hashtag_totals(texts: DataFrame, text: str = "text") -> DataFrame:
    tags = texts.select(F.explode(X.hashtags_of_text(F.col(text))).alias("hashtag"))
    return running_totals(tags, "hashtag", name="hashtag_count")


def line_hashtag_totals(lines: DataFrame) -> DataFrame:
    tags = lines.select(F.explode(X.hashtags_of_line(F.col("line"))).alias("hashtag"))
    return running_totals(tags, "hashtag", name="hashtag_count")


def message_totals(texts: DataFrame, text: str = "text") -> DataFrame:
    lines = texts.select(F.explode(X.text_lines(F.col(text))).alias("tweet"))
    return running_totals(lines, "tweet", name="tweet_count")


def line_totals(lines: DataFrame) -> DataFrame:
    return running_totals(lines.select(F.col("line").alias("tweet")), "tweet", name="tweet_count")


def saved_totals(spark: SparkSession, checkpoint: str, key: str = "hashtag", count: str = "hashtag_count",
                 batch_id: int | None = None) -> DataFrame:
    """``key, count``: the running totals of every key that a stopped or running stream has saved in its checkpoint.

    They are read from the state store, in parallel and without counting
    again; reading changes nothing.  ``batch_id`` gives the totals as they
    were after an earlier batch, as far back as the checkpoint keeps them.
    """
    totals = spark.read.format("state-metadata").load(checkpoint).where("operatorName = 'stateStoreSave'").first()
    reader = spark.read.format("statestore").option("operatorId", totals["operatorId"])
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    return reader.load(checkpoint).select("key.*", "value.*").toDF(key, count)
