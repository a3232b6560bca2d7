"""Boards and summaries per hour or day of creation time, and posting sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashflow.functions import text as X
from hashflow.operators.counts import count_keys, filter_repeated, top_k_per_group
from hashflow.operators.sentiment import score_sentiment
from hashflow.operators.timeline import rising_keys, session_bursts
from hashflow.plans.common import lexicon_entries, statuses, utc_day, utc_hour


def _timed(spark, data_dir, columns=("line_id", "created_at", "text")) -> DataFrame:
    return statuses(spark, data_dir, columns, where=F.col("created_at").isNotNull())


def _hourly_hashtags(spark, data_dir) -> DataFrame:
    s = _timed(spark, data_dir)
    tags = s.select(utc_hour(F.col("created_at")).alias("window_start"),
                    F.explode(X.hashtags_of_text(F.col("text"))).alias("hashtag"))
    return count_keys(tags, "hashtag", "hashtag_count", groups=("window_start",))


def hourly_trending_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top hashtags per UTC hour of creation; late arrivals count in their own hour."""
    return top_k_per_group(_hourly_hashtags(spark, data_dir), ["window_start"], "hashtag", "hashtag_count", k).select(
        "window_start", "rank", "hashtag", "hashtag_count"
    )


def sliding_trending_hashtags(spark: SparkSession, data_dir: str, length: str = "60 minutes",
                              slide: str = "15 minutes", k: int = 10) -> DataFrame:
    """Top hashtags per one-hour window sliding every 15 minutes."""
    s = _timed(spark, data_dir)
    tags = s.select(F.window("created_at", length, slide).alias("w"),
                    F.explode(X.hashtags_of_text(F.col("text"))).alias("hashtag"))
    tags = tags.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "hashtag")
    totals = count_keys(tags, "hashtag", "hashtag_count", groups=("window_start", "window_end"))
    return top_k_per_group(totals, ["window_start"], "hashtag", "hashtag_count", k).select(
        "window_start", "window_end", "rank", "hashtag", "hashtag_count"
    )


def trend_velocity(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per hour, the hashtags with the largest positive rise over the previous hour."""
    rises = rising_keys(_hourly_hashtags(spark, data_dir), "hashtag", "window_start", "hashtag_count")
    rising = rises.where(F.col("rise") > 0)
    return top_k_per_group(rising, ["window_start"], "hashtag", "rise", k).select(
        "window_start", "rank", "hashtag", "hashtag_count", "previous_count", "rise"
    )


def windowed_repeated_messages(spark: SparkSession, data_dir: str, min_count: int = 3, k: int = 10) -> DataFrame:
    """Per UTC hour, the lines repeated at least ``min_count`` times within that hour."""
    s = _timed(spark, data_dir)
    lines = s.select(utc_hour(F.col("created_at")).alias("window_start"),
                     F.explode(X.text_lines(F.col("text"))).alias("tweet"))
    totals = filter_repeated(count_keys(lines, "tweet", "tweet_count", groups=("window_start",)), min_count)
    return top_k_per_group(totals, ["window_start"], "tweet", "tweet_count", k).select(
        "window_start", "rank", "tweet", "tweet_count"
    )


def hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour and language: statuses, mean polarity, negative and positive counts."""
    s = _timed(spark, data_dir, ("line_id", "created_at", "lang", "text"))
    scored = score_sentiment(s, lexicon_entries(spark, data_dir))
    return scored.groupBy(utc_hour(F.col("created_at")).alias("window_start"), "lang").agg(
        F.count("*").cast("bigint").alias("statuses"),
        F.avg("polarity").alias("avg_polarity"),
        F.sum(F.when(F.col("polarity") < 0, 1).otherwise(0)).cast("bigint").alias("negative"),
        F.sum(F.when(F.col("polarity") > 0, 1).otherwise(0)).cast("bigint").alias("positive"),
    )


def landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC creation day: statuses, those landing over an hour late, and the worst lag in seconds."""
    s = statuses(spark, data_dir, ("line_id", "created_at", "landed_at"), where=F.col("created_at").isNotNull())
    lag = F.unix_micros("landed_at") - F.unix_micros("created_at")
    return s.groupBy(utc_day(F.col("created_at")).alias("day")).agg(
        F.count("*").cast("bigint").alias("statuses"),
        F.sum(F.when(lag > 3_600_000_000, 1).otherwise(0)).cast("bigint").alias("late"),
        F.floor(F.max(lag) / 1_000_000).cast("bigint").alias("max_lag_seconds"),
    )


def author_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Bursts of posting per author, separated by more than ``gap_minutes`` of silence."""
    s = statuses(spark, data_dir, ("line_id", "status_id", "author_id", "created_at"),
                 where=F.col("author_id").isNotNull() & F.col("created_at").isNotNull())
    once = s.dropDuplicates(["status_id"]).where(F.col("status_id").isNotNull()).unionByName(
        s.where(F.col("status_id").isNull())
    )
    return session_bursts(once.select("author_id", "created_at"), gap_minutes)
