"""Per-line and per-status tables of the landed feed: parsing, ingestion, splitting, scoring, selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashflow.operators import parse as P
from hashflow.operators.counts import count_hashtags, count_messages, filter_repeated
from hashflow.operators.filters import WIDE_BOX, filter_bbox, filter_feed, filter_language, filter_track
from hashflow.operators.sentiment import filter_negative, score_sentiment
from hashflow.operators.text import extract_hashtags as extract_hashtag_positions
from hashflow.operators.text import split_lines as split_status_lines
from hashflow.operators.text import tokenize_lines as tokenize_status_lines
from hashflow.plans.common import feed_lines, lexicon_entries, statuses
from hashflow.session import fresh_path
from hashflow.sources import FEED_LINES_SCHEMA
from hashflow.versioned import new_version, write_version

STATUS_COLUMNS = ("line_id", "status_id", "lang", "lon", "lat", "text")


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct landed line exactly as received: line_id, line."""
    return P.distinct_lines(feed_lines(spark, data_dir).select("line_id", F.col("value").alias("line")))


def parse_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct landed line with its parse class and, for statuses, the typed fields."""
    return P.parse_statuses(feed_lines(spark, data_dir))


def count_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct landed lines per parse class."""
    return P.count_rejects(feed_lines(spark, data_dir))


def ingest_statuses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed statuses table, the quarantine of other lines and the class counts.

    Returns the statuses table as written.  Each run adds a new version of
    the three tables under ``out_dir`` and readers see the newest, so
    running again leaves one copy in view.
    """
    out = out_dir or fresh_path(spark, "ingest")
    statuses_df, quarantine = P.ingest_statuses(feed_lines(spark, data_dir))
    version = new_version()
    written = spark.read.parquet(write_version(statuses_df, f"{out}/statuses", version=version))
    quarantined = spark.read.parquet(write_version(quarantine, f"{out}/quarantine", version=version))
    classes = written.select(F.lit("ok").alias("parse_status")).unionByName(quarantined.select("parse_status"))
    write_version(classes.groupBy("parse_status").agg(F.count("*").alias("lines")), f"{out}/class_counts",
                  version=version)
    return written


def split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, line_no, line for every line of every status text."""
    return split_status_lines(statuses(spark, data_dir))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, line_no, token_no, token for every U+0020-separated token."""
    return tokenize_status_lines(split_status_lines(statuses(spark, data_dir)))


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, line_no, token_no, hashtag for every token containing '#'."""
    return extract_hashtag_positions(statuses(spark, data_dir))


def score_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, status_id, polarity, subjectivity of every status."""
    s = statuses(spark, data_dir, ("line_id", "status_id", "text"))
    return score_sentiment(s, lexicon_entries(spark, data_dir)).select("line_id", "status_id", "polarity", "subjectivity")


def negative_statuses(spark: SparkSession, data_dir: str, threshold: float = 0.0) -> DataFrame:
    """Statuses with polarity strictly below ``threshold``: line_id, status_id, text, polarity."""
    s = statuses(spark, data_dir, ("line_id", "status_id", "text"))
    scored = score_sentiment(s, lexicon_entries(spark, data_dir))
    return filter_negative(scored, threshold).select("line_id", "status_id", "text", "polarity")


def select_language(spark: SparkSession, data_dir: str, languages=("en",)) -> DataFrame:
    return filter_language(statuses(spark, data_dir, STATUS_COLUMNS), languages)


def select_bbox(spark: SparkSession, data_dir: str, boxes=(WIDE_BOX,)) -> DataFrame:
    return filter_bbox(statuses(spark, data_dir, STATUS_COLUMNS), boxes)


def select_track(spark: SparkSession, data_dir: str, terms=("rain", "heavy rain", "#")) -> DataFrame:
    return filter_track(statuses(spark, data_dir, STATUS_COLUMNS), terms)


def select_feed(spark: SparkSession, data_dir: str, preset: str | None = "wide", languages=None, boxes=None,
                terms=("heavy rain",), combine: str | None = "any") -> DataFrame:
    """Statuses kept by a feed selection; by default the wide preset with the term 'heavy rain'."""
    return filter_feed(statuses(spark, data_dir, STATUS_COLUMNS), preset, languages, boxes, terms, combine)


def hashtag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """hashtag, hashtag_count over all statuses."""
    return count_hashtags(statuses(spark, data_dir))


def message_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """tweet, tweet_count for every distinct line of all statuses."""
    return count_messages(statuses(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str, min_count: int = 3) -> DataFrame:
    """Lines seen at least ``min_count`` times, neither null nor empty."""
    return filter_repeated(count_messages(statuses(spark, data_dir)), min_count)


LANDED_SCHEMA = FEED_LINES_SCHEMA
