"""Conversations and repeated messages: what statuses answer, and how a message spreads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashflow.functions import text as X
from hashflow.session import fresh_path


def thread_roots(links: DataFrame, child: str = "status_id", parent: str = "parent_id") -> DataFrame:
    """``child, root_id, steps``: the start of the thread each reply belongs to, and its distance from there.

    ``links`` has one row per reply.  Each round doubles how far every reply
    has looked up its thread, so a thread of depth ``d`` takes about
    ``log2(d)`` rounds.  Replies that run in a circle have no start and are
    left out: a round that finishes no reply has only those left.  Every
    round is written to the shared checkpoint folder, which cuts the plan.
    """
    spark = links.sparkSession
    seen = links.select(F.col(child).alias("id"), F.col(parent).alias("up"), F.lit(1).cast("bigint").alias("steps"),
                        F.lit(False).alias("done"))
    finished = 0
    while True:
        above = seen.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("steps").alias("_steps"),
                            F.col("done").alias("_done"))
        moved = seen.where(~F.col("done")).join(above, "up", "left").select(
            "id", F.coalesce("_up", "up").alias("up"), (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"),
            F.coalesce("_done", F.lit(True)).alias("done"))
        path = fresh_path(spark, "thread-roots")
        seen.where("done").unionByName(moved).write.parquet(path)
        seen = spark.read.parquet(path)
        now = seen.where("done").count()
        if now == finished:
            return seen.where("done").select(F.col("id").alias(child), F.col("up").alias("root_id"), "steps")
        finished = now


def thread_summary(statuses: DataFrame) -> DataFrame:
    """``root_id, replies, depth, authors, last_created`` of every thread with at least one reply.

    ``statuses`` has one row per ``status_id`` with ``reply_to``, ``author_id``
    and ``created_at``.  A reply to a status that is not in the table starts a
    thread of its own.
    """
    ids = statuses.select(F.col("status_id").alias("parent_id"))
    links = statuses.where(F.col("reply_to").isNotNull()).select("status_id", F.col("reply_to").alias("parent_id"))
    replies = thread_roots(links.join(ids, "parent_id", "left_semi"))
    starts = replies.select(F.col("root_id").alias("status_id"), "root_id", F.lit(0).cast("bigint").alias("steps"))
    members = replies.unionByName(starts.distinct()).join(statuses, "status_id")
    return members.groupBy("root_id").agg(
        F.count_if(F.col("steps") > 0).alias("replies"), F.max("steps").alias("depth"),
        F.count_distinct("author_id").alias("authors"), F.max("created_at").alias("last_created"))


def message_spread(statuses: DataFrame, min_statuses: int = 3) -> DataFrame:
    """How each line found in at least ``min_statuses`` statuses spread over time and accounts.

    ``statuses`` has one row per ``status_id`` with ``author_id``,
    ``created_at`` and ``text``.  Returns ``tweet, statuses, authors,
    first_author_id, first_created, repeated_at, last_created,
    busiest_author_statuses``; ``repeated_at`` is when the line reached
    ``min_statuses``.  Counts are combined per account first, and only the
    first few statuses of a line are ever sorted, so a line that a third of
    all statuses hold does not gather in one task.
    """
    lines = statuses.select("status_id", "author_id", "created_at",
                            F.explode(F.array_distinct(X.text_lines(F.col("text")))).alias("tweet"))
    lines = lines.where(F.col("tweet") != "")
    totals = lines.groupBy("tweet", "author_id").agg(F.count("*").alias("n"), F.max("created_at").alias("last")) \
        .groupBy("tweet").agg(F.sum("n").alias("statuses"), F.count("*").alias("authors"),
                              F.max("last").alias("last_created"), F.max("n").alias("busiest_author_statuses"))
    place = F.row_number().over(Window.partitionBy("tweet").orderBy("created_at", "status_id"))
    first = lines.withColumn("_place", place).where(F.col("_place") <= min_statuses).groupBy("tweet").agg(
        F.min_by("author_id", "_place").alias("first_author_id"), F.min("created_at").alias("first_created"),
        F.max("created_at").alias("repeated_at"))
    return totals.where(F.col("statuses") >= min_statuses).join(first, "tweet").select(
        "tweet", "statuses", "authors", "first_author_id", "first_created", "repeated_at", "last_created",
        "busiest_author_statuses")
