"""The leaderboards as jobs that go on where they stopped.

Each run counts what has landed since the last one on the same ``out_dir``,
adds it to the totals kept in the checkpoint there, publishes the board as a
chart series (``series``, partitioned by board and batch) and returns it.
:mod:`hashflow.plans.feed_boards` computes the same boards from a whole
table at once, and keeps nothing.

``spread`` lets all cores parse a feed that lands in few large files; turn it
off where a batch has more files than the cluster has cores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashflow.operators.counts import query_totals
from hashflow.plans.common import lexicon_entries
from hashflow.session import fresh_path
from hashflow.sources.tables import landed_files
from hashflow.streaming import jobs
from hashflow.streaming.boards import saved_totals
from hashflow.streaming.sinks import BoardPublisher


def _board(spark: SparkSession, pub: BoardPublisher) -> DataFrame:
    return pub.last_board(spark).select("rank", F.col("label").alias(pub.key), F.col("count").alias(pub.count))


def trending_hashtags(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10,
                      spread: bool = True) -> DataFrame:
    """Top hashtags in English statuses inside the wide box."""
    return _board(spark, jobs.feed_hashtag_board(
        spark, landed_files(data_dir, "feed_lines"), out_dir or fresh_path(spark, "trending"), "wide",
        board="trending", k=k, available_now=True, spread=spread))


def negative_hashtags(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10,
                      spread: bool = True) -> DataFrame:
    """Top hashtags in negative English statuses from North America."""
    return _board(spark, jobs.feed_hashtag_board(
        spark, landed_files(data_dir, "feed_lines"), out_dir or fresh_path(spark, "negative"), "north_america",
        lexicon=lexicon_entries(spark, data_dir), board="negative", k=k, available_now=True, spread=spread))


def language_hashtags(spark: SparkSession, data_dir: str, out_dir: str | None = None, languages=("en",),
                      k: int = 10, spread: bool = True) -> DataFrame:
    """Top hashtags in statuses of the given languages, with no location test."""
    return _board(spark, jobs.feed_hashtag_board(
        spark, landed_files(data_dir, "feed_lines"), out_dir or fresh_path(spark, "language"), None, languages,
        board="language", k=k, available_now=True, spread=spread))


def repeated_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None, min_count: int = 3,
                      k: int = 10, spread: bool = True) -> DataFrame:
    """Most repeated whole lines among English statuses from North America."""
    return _board(spark, jobs.feed_repeated_board(
        spark, landed_files(data_dir, "feed_lines"), out_dir or fresh_path(spark, "repeats"), "north_america",
        min_count, k=k, available_now=True, spread=spread))


def socket_trending_hashtags(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """Top hashtags of the lines delivered on port 9009; prints the board with its batch time."""
    return _board(spark, jobs.socket_board(
        spark, landed_files(data_dir, "socket_lines"), out_dir or fresh_path(spark, "socket-tags"), 9009, "tags",
        k=k, console=True, available_now=True))


def socket_repeated_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None, min_count: int = 3,
                             k: int = 10) -> DataFrame:
    """Most repeated lines delivered on port 9008; prints the board with its batch time."""
    return _board(spark, jobs.socket_board(
        spark, landed_files(data_dir, "socket_lines"), out_dir or fresh_path(spark, "socket-repeats"), 9008, "repeats",
        min_count, k, console=True, available_now=True))


TOTALS_SQL = "select hashtag_count, count(*) as hashtags from hashtags group by hashtag_count"


def saved_totals_sql(spark: SparkSession, data_dir: str, sql: str = TOTALS_SQL, out_dir: str | None = None) -> DataFrame:
    """A user's SQL on all hashtag totals of port 9009, as the stream keeps them in its checkpoint: view ``hashtags``."""
    pub = jobs.socket_board(spark, landed_files(data_dir, "socket_lines"), out_dir or fresh_path(spark, "saved-totals"), 9009, available_now=True)
    return query_totals(saved_totals(spark, pub.checkpoint), "hashtags", sql)
