"""The dashboard's side: decoding posted boards, the board each page shows, and traffic summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashflow.operators import boards as B
from hashflow.plans.common import utc_day
from hashflow.session import fresh_path
from hashflow.sources import read_table
from hashflow.versioned import write_version

DECODED_COLUMNS = ("post_id", "board", "batch_time", "posted_at", "status", "labels", "counts")


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.decode_board_posts(read_table(spark, data_dir, "board_posts"))


def decode_board_posts(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Decoded posts, one per post id; invalid posts are also written to a quarantine table."""
    decoded = _decoded(spark, data_dir).persist()
    quarantine = quarantine_dir or fresh_path(spark, "board-post-quarantine")
    write_version(decoded.where(F.col("status") != "ok").select("post_id", "board", "batch_time", "posted_at",
                                                                "status", "label", "data"), quarantine)
    return decoded.select(*DECODED_COLUMNS)


def latest_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board, the last valid post received: board, post_id, batch_time, labels, counts."""
    return B.latest_board(_decoded(spark, data_dir))


def board_post_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.board_post_audit(_decoded(spark, data_dir))


def daily_board_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.daily_board_changes(_decoded(spark, data_dir), utc_day)
