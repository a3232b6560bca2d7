"""Approximate answers with stated error bounds, and quick inspection samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashflow.functions import text as X
from hashflow.operators.counts import top_k
from hashflow.operators.sketches import keep_fraction, misra_gries
from hashflow.plans.common import statuses, utc_day

# Relative standard deviation of the HyperLogLog++ estimates: a 5% error is five deviations.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC creation day with a hashtag: the estimated number of distinct hashtags."""
    s = statuses(spark, data_dir, ("line_id", "created_at", "text"), where=F.col("created_at").isNotNull())
    tags = s.select(utc_day(F.col("created_at")).alias("day"), F.explode(X.hashtags_of_text(F.col("text"))).alias("h"))
    return tags.groupBy("day").agg(F.approx_count_distinct("h", DISTINCT_RSD).cast("bigint").alias("distinct_hashtags"))


def approx_authors_per_hashtag(spark: SparkSession, data_dir: str, min_occurrences: int = 100) -> DataFrame:
    """Per hashtag with at least ``min_occurrences`` uses: exact uses and estimated distinct authors."""
    s = statuses(spark, data_dir, ("line_id", "author_id", "text"))
    tags = s.select("author_id", F.explode(X.hashtags_of_text(F.col("text"))).alias("hashtag"))
    per_tag = tags.groupBy("hashtag").agg(
        F.count("*").cast("bigint").alias("occurrences"),
        F.approx_count_distinct("author_id", DISTINCT_RSD).cast("bigint").alias("authors"),
    )
    return per_tag.where(F.col("occurrences") >= min_occurrences)


def approx_heavy_hashtags(spark: SparkSession, data_dir: str, k: int = 10, capacity: int = 2000) -> DataFrame:
    """rank, hashtag, estimate: the top hashtags from merged Misra-Gries summaries."""
    tags = statuses(spark, data_dir).select(F.explode(X.hashtags_of_text(F.col("text"))).alias("hashtag"))
    return top_k(misra_gries(tags, "hashtag", capacity), "hashtag", "estimate", k)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: statuses and approximate 50th, 90th and 99th percentile text lengths."""
    s = statuses(spark, data_dir, ("line_id", "lang", "text"))
    q = F.percentile_approx(X.code_points(F.col("text")), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = s.groupBy("lang").agg(F.count("*").cast("bigint").alias("statuses"), q.alias("q"))
    return agg.select("lang", "statuses", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def message_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: statuses, min, max and mean length in code points, and multi-line texts."""
    s = statuses(spark, data_dir, ("line_id", "lang", "text"))
    n = X.code_points(F.col("text"))
    return s.groupBy("lang").agg(
        F.count("*").cast("bigint").alias("statuses"),
        F.min(n).cast("bigint").alias("min_length"),
        F.max(n).cast("bigint").alias("max_length"),
        F.avg(n).alias("avg_length"),
        F.sum(F.when(F.col("text").rlike("[\r\n]"), 1).otherwise(0)).cast("bigint").alias("multiline"),
    )


def sample_statuses(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each status kept independently with probability ``fraction``; the same seed gives the same sample.

    The test is a seeded hash of the line id, applied before copies are
    removed (copies share the id, so they agree), which keeps the
    de-duplication shuffle to the sampled rows.
    """
    return statuses(spark, data_dir, ("line_id", "status_id", "lang", "text"),
                    where=keep_fraction(F.col("line_id"), fraction, seed))
