"""Hashtag co-occurrence, re-share influence and near-duplicate texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashflow.functions import text as X
from hashflow.operators.cooccurrence import connected_components, pagerank, pair_counts, restrict_tags, top_pairs
from hashflow.operators.similar import near_duplicates
from hashflow.plans.accounts import reshares
from hashflow.plans.common import statuses


def hashtag_pairs(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """rank, tag_a, tag_b, statuses: the tag pairs held by the most statuses."""
    s = statuses(spark, data_dir, ("line_id", "text")).select("line_id", X.hashtags_of_text(F.col("text")).alias("tags"))
    order = [F.col("statuses").desc(), F.col("tag_a").asc(), F.col("tag_b").asc()]
    best = top_pairs(s, k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
                       "tag_a", "tag_b", "statuses")


def _folded_links(spark: SparkSession, data_dir: str, min_statuses: int) -> DataFrame:
    s = statuses(spark, data_dir, ("line_id", "status_id", "text"), where=F.col("status_id").isNotNull())
    per_status = s.dropDuplicates(["status_id"]).select(
        "status_id", F.array_distinct(X.folded_tags(F.col("text"))).alias("tags"))
    per_status = per_status.where(F.size("tags") > 1)
    # A link needs both tags in at least min_statuses statuses, so rarer tags never pair.
    per_tag = per_status.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("n"))
    frequent = per_tag.where(F.col("n") >= min_statuses)
    counts = pair_counts(restrict_tags(per_status, frequent, key="status_id"))
    return counts.where(F.col("statuses") >= min_statuses)


def hashtag_components(spark: SparkSession, data_dir: str, min_statuses: int = 3) -> DataFrame:
    """tag, component, size: groups of case-folded tags linked by co-occurring in enough statuses."""
    labels = connected_components(_folded_links(spark, data_dir, min_statuses))
    sizes = labels.groupBy("component").agg(F.count("*").cast("bigint").alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("tag"), "component", "size")


def hashtag_clusters(spark: SparkSession, data_dir: str, min_statuses: int = 2) -> DataFrame:
    """tag, topic, topic_size, tag_uses: topics of tags that keep company, named by their most used tag.

    Two tags are linked when at least ``min_statuses`` statuses hold both; a
    topic is a connected group of linked tags.
    """
    labels = connected_components(_folded_links(spark, data_dir, min_statuses))
    uses = statuses(spark, data_dir).select(F.explode(X.folded_tags(F.col("text"))).alias("node")) \
        .groupBy("node").agg(F.count("*").cast("bigint").alias("tag_uses"))
    tagged = labels.join(uses, "node")
    topics = tagged.groupBy("component").agg(
        F.max_by("node", F.struct("tag_uses", F.expr("reverse(node)"))).alias("topic"),
        F.count("*").cast("bigint").alias("topic_size"))
    return tagged.join(topics, "component").select(F.col("node").alias("tag"), "topic", "topic_size", "tag_uses")


def retweet_author_rank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """name, score: PageRank of accounts in the graph of re-shares (re-sharer to origin)."""
    edges = reshares(spark, data_dir).where(F.col("resharer").isNotNull()).select(
        F.col("resharer").alias("src"), F.col("origin").alias("dst"), F.lit(1).alias("weight"))
    return pagerank(edges, damping=damping)


def near_duplicate_messages(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """text_a, text_b, similarity: pairs of distinct texts whose word-triple sets are nearly the same."""
    return near_duplicates(statuses(spark, data_dir), threshold=threshold)
