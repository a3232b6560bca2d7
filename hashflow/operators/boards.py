"""Leaderboard publishing: chart series, and the dashboard's view of posted boards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashflow.functions.literals import decode_fields

POST_CLASSES = ("no_data", "no_label", "bad_literal", "length_mismatch", "ok")


def series_of_board(board: DataFrame, name: str, key: str, count: str, rank: str = "rank",
                    groups: tuple[str, ...] = ()) -> DataFrame:
    """One row per board: ``sLabel`` and ``sData`` in rank order, built from the same rows.

    The board holds at most ``k`` rows, so gathering it into one row is
    bounded.  An empty board gives two empty arrays.
    """
    ordered = F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"), F.col(key).alias("k"), F.col(count).alias("c"))))
    agg = board.groupBy(*groups).agg(ordered.alias("_b")) if groups else board.agg(ordered.alias("_b"))
    return agg.select(
        *groups,
        F.lit(name).alias("board"),
        F.transform("_b", lambda x: x["k"]).alias("sLabel"),
        F.transform("_b", lambda x: x["c"].cast("bigint")).alias("sData"),
    )


def decode_board_posts(posts: DataFrame) -> DataFrame:
    """One row per post id with its decoding ``status`` and, for ok posts, ``labels`` and ``counts``."""
    distinct = posts.dropDuplicates(["post_id"])
    decoded = distinct.withColumn("_d", decode_fields(F.col("label"), F.col("data")))
    return decoded.select(
        "post_id", "board", "batch_time", "posted_at",
        F.col("_d.status").alias("status"), F.col("_d.labels").alias("labels"), F.col("_d.counts").alias("counts"),
        "label", "data",
    )


def latest_board(decoded: DataFrame) -> DataFrame:
    """Per board, the valid post with the greatest ``posted_at``, then ``post_id``."""
    valid = decoded.where(F.col("status") == "ok")
    best = valid.groupBy("board").agg(
        F.max_by(F.struct("post_id", "batch_time", "labels", "counts"), F.struct("posted_at", "post_id")).alias("p")
    )
    return best.select("board", "p.post_id", "p.batch_time", "p.labels", "p.counts")


def latest_series(series: DataFrame, batch: str = "batch_id") -> DataFrame:
    """Per board, the newest valid chart series: both arrays present and of equal length."""
    valid = series.where(
        F.col("sLabel").isNotNull() & F.col("sData").isNotNull() & (F.size("sLabel") == F.size("sData"))
    )
    best = valid.groupBy("board").agg(F.max_by(F.struct(batch, "sLabel", "sData"), F.col(batch)).alias("s"))
    return best.select("board", F.col(f"s.{batch}").alias(batch), "s.sLabel", "s.sData")


def board_post_audit(decoded: DataFrame, late_after_seconds: int = 5) -> DataFrame:
    """Per board: posts, valid, invalid, client retries, late posts, first and last batch time.

    Retries are posts beyond the first among posts with equal board, batch
    time, label and data (nulls equal); they are found by grouping on the
    payload, then the groups are summed per board.  No join is needed.
    """
    late = F.col("posted_at") > F.col("batch_time") + F.expr(f"INTERVAL {int(late_after_seconds)} SECONDS")
    per_payload = decoded.groupBy("board", "batch_time", "label", "data").agg(
        F.count("*").alias("n"),
        F.sum(F.when(F.col("status") == "ok", 1).otherwise(0)).alias("ok"),
        F.sum(F.when(late, 1).otherwise(0)).alias("late"),
    )
    return per_payload.groupBy("board").agg(
        F.sum("n").cast("bigint").alias("posts"),
        F.sum("ok").cast("bigint").alias("valid"),
        (F.sum("n") - F.sum("ok")).cast("bigint").alias("invalid"),
        F.sum(F.col("n") - 1).cast("bigint").alias("retries"),
        F.sum("late").cast("bigint").alias("late"),
        F.min("batch_time").alias("first_batch"),
        F.max("batch_time").alias("last_batch"),
    )


def daily_board_changes(decoded: DataFrame, day_of) -> DataFrame:
    """Per board and UTC day of ``posted_at``: posts, distinct leaders and leader changes.

    The leader is a post's first label.  Changes inside a day come from a
    window over that board's posts of the day; the change at a day boundary
    compares the day's first leader with the last leader of the board's
    previous day with posts.  No window spans a board's whole history.
    """
    posts = decoded.where((F.col("status") == "ok") & (F.size("labels") > 0)).select(
        "board", "post_id", "posted_at", F.col("labels")[0].alias("leader"), day_of(F.col("posted_at")).alias("day")
    )
    in_day = Window.partitionBy("board", "day").orderBy("posted_at", "post_id")
    marked = posts.withColumn("_prev", F.lag("leader").over(in_day))
    daily = marked.groupBy("board", "day").agg(
        F.count("*").cast("bigint").alias("posts"),
        F.count_distinct("leader").cast("bigint").alias("leaders"),
        F.sum(F.when(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("leader")), 1).otherwise(0)).alias("_inner"),
        F.min_by("leader", F.struct("posted_at", "post_id")).alias("_first"),
        F.max_by("leader", F.struct("posted_at", "post_id")).alias("_last"),
    )
    across = Window.partitionBy("board").orderBy("day")
    with_prev = daily.withColumn("_prev_last", F.lag("_last").over(across))
    boundary = F.when(F.col("_prev_last").isNotNull() & (F.col("_prev_last") != F.col("_first")), 1).otherwise(0)
    return with_prev.select("board", "day", "posts", "leaders", (F.col("_inner") + boundary).cast("bigint").alias("changes"))
