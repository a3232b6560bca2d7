"""Accounts in the feed: mentions, linked hosts, re-share origins, activity and repeat posting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashflow.functions import text as X
from hashflow.operators.counts import count_keys, top_k
from hashflow.plans.common import statuses


def once_per_status(df: DataFrame) -> DataFrame:
    """Re-delivered statuses (same status id) count once; statuses without an id stay per line."""
    with_id = df.where(F.col("status_id").isNotNull()).dropDuplicates(["status_id"])
    return with_id.unionByName(df.where(F.col("status_id").isNull()))


def top_mentions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """rank, name, mentions: the most mentioned account names (case ignored)."""
    names = statuses(spark, data_dir).select(F.explode(X.mentions(F.col("text"))).alias("name"))
    return top_k(count_keys(names, "name", "mentions"), "name", "mentions", k)


def top_link_hosts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """rank, host, links: the hosts most linked from status texts."""
    hosts = statuses(spark, data_dir).select(F.explode(X.link_hosts(F.col("text"))).alias("host"))
    return top_k(count_keys(hosts, "host", "links"), "host", "links", k)


def reshares(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per re-sharing status: status_id, resharer (lower-cased screen name), origin."""
    s = statuses(spark, data_dir, ("line_id", "status_id", "text"), extra=("screen_name",),
                 where=F.col("text").startswith("RT @"))
    s = s.withColumn("origin", X.reshare_origin(F.col("text"))).where(F.col("origin").isNotNull())
    return once_per_status(s).select("status_id", F.lower("screen_name").alias("resharer"), "origin")


def retweet_origins(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """rank, origin, reshares: the accounts whose messages are re-shared most."""
    return top_k(count_keys(reshares(spark, data_dir), "origin", "reshares"), "origin", "reshares", k)


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: distinct statuses, distinct lines, hashtag occurrences, first and last creation time."""
    s = statuses(spark, data_dir, ("line_id", "status_id", "author_id", "created_at", "text"),
                 where=F.col("author_id").isNotNull())
    per_line = s.select("author_id", "status_id", "created_at",
                        F.size(X.hashtags_of_text(F.col("text"))).alias("n_tags"))
    return per_line.groupBy("author_id").agg(
        F.count_distinct("status_id").cast("bigint").alias("statuses"),
        F.count("*").cast("bigint").alias("lines"),
        F.sum("n_tags").cast("bigint").alias("hashtags"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )


def repeat_posters(spark: SparkSession, data_dir: str, min_statuses: int = 3) -> DataFrame:
    """Accounts posting the same exact text under at least ``min_statuses`` distinct status ids."""
    s = statuses(spark, data_dir, ("line_id", "status_id", "author_id", "created_at", "text"),
                 where=F.col("author_id").isNotNull() & F.col("status_id").isNotNull())
    once = s.dropDuplicates(["status_id"])
    per_text = once.groupBy("author_id", "text").agg(
        F.count("*").cast("bigint").alias("statuses"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )
    return per_text.where(F.col("statuses") >= min_statuses)
