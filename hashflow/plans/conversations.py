"""Reply threads and the spread of repeated messages, from the landed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashflow.operators import conversations as C
from hashflow.operators.upsert import latest_versions
from hashflow.plans.common import feed_lines
from hashflow.session import fresh_path


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """root_id, replies, depth, authors, last_created of every conversation with a reply.

    The statuses are written once, so the feed is parsed once for all steps.
    """
    path = fresh_path(spark, "thread-statuses")
    latest_versions(feed_lines(spark, data_dir), ("author_id", "created_at", "reply_to"), extra=("reply_to",)) \
        .write.parquet(path)
    return C.thread_summary(spark.read.parquet(path))


def message_spread(spark: SparkSession, data_dir: str, min_statuses: int = 3) -> DataFrame:
    """Who posted each repeated line first, when it was repeated, and how many accounts carried it."""
    known = F.col("author_id").isNotNull() & F.col("created_at").isNotNull()
    latest = latest_versions(feed_lines(spark, data_dir), ("author_id", "created_at", "text"), where=known)
    return C.message_spread(latest, min_statuses)
