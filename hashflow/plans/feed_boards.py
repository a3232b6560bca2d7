"""All-time leaderboards over the landed feed.

Each board reads landed JSON lines with a declared schema, classifies every
line (unparsable lines become a class, never an error), applies the feed
selection and any sentiment test in the same narrow stage, removes copies of
a line on the projected columns only, and counts.  A board is a take-ordered
of the totals, so no global sort happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashflow.functions import text as X
from hashflow.operators.counts import (
    count_hashtags,
    count_keys,
    count_messages,
    filter_repeated,
    top_k,
    top_k_per_group,
)
from hashflow.operators.filters import resolve_selection, selection_condition
from hashflow.operators.rules import match_track_rules, term_yield
from hashflow.operators.sentiment import keep_negative, score_sentiment
from hashflow.operators.text import split_lines
from hashflow.plans.common import lexicon_entries, statuses
from hashflow.sources import read_table
from hashflow.versioned import write_version


def _selected(spark, data_dir, preset=None, languages=None, negative=False, columns=("line_id", "text")):
    cond = selection_condition(resolve_selection(preset, languages=languages))
    then = keep_negative(lexicon_entries(spark, data_dir)) if negative else None
    return statuses(spark, data_dir, columns=columns, where=cond, then=then)


def hashtag_board(selected: DataFrame, k: int = 10) -> DataFrame:
    """``rank, hashtag, hashtag_count`` of the ``k`` most used hashtags."""
    return top_k(count_hashtags(selected), "hashtag", "hashtag_count", k)


def repeated_board(selected: DataFrame, min_count: int = 3, k: int = 10) -> DataFrame:
    """``rank, tweet, tweet_count`` of the ``k`` most repeated lines seen ``min_count`` times or more."""
    return top_k(filter_repeated(count_messages(selected), min_count), "tweet", "tweet_count", k)


def trending_hashtags(spark: SparkSession, data_dir: str, preset: str = "wide", k: int = 10) -> DataFrame:
    """Top hashtags in English statuses inside the wide box."""
    return hashtag_board(_selected(spark, data_dir, preset), k)


def negative_hashtags(spark: SparkSession, data_dir: str, preset: str = "north_america", k: int = 10) -> DataFrame:
    """Top hashtags in negative English statuses from North America."""
    return hashtag_board(_selected(spark, data_dir, preset, negative=True), k)


def language_hashtags(spark: SparkSession, data_dir: str, languages=("en",), k: int = 10) -> DataFrame:
    """Top hashtags in statuses of the given languages, with no location test."""
    return hashtag_board(_selected(spark, data_dir, None, languages=languages), k)


def repeated_messages(spark: SparkSession, data_dir: str, preset: str = "north_america", min_count: int = 3,
                      k: int = 10) -> DataFrame:
    """Most repeated whole lines among English statuses from North America."""
    return repeated_board(_selected(spark, data_dir, preset), min_count, k)


def negative_repeated_messages(spark: SparkSession, data_dir: str, preset: str = "north_america",
                               min_count: int = 3, k: int = 10) -> DataFrame:
    """Most repeated lines among negative English statuses from North America."""
    return repeated_board(_selected(spark, data_dir, preset, negative=True), min_count, k)


def hashtags_by_language(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top hashtags within each language code (null is its own group)."""
    totals = count_hashtags(statuses(spark, data_dir, ("line_id", "lang", "text")), groups=("lang",))
    return top_k_per_group(totals, ["lang"], "hashtag", "hashtag_count", k).select(
        "lang", "rank", "hashtag", "hashtag_count"
    )


def hashtags_by_country(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top hashtags within each ``place.country_code``."""
    s = statuses(spark, data_dir, ("line_id", "text"), extra=("country",)).where(F.col("country").isNotNull())
    totals = count_hashtags(s, groups=("country",))
    return top_k_per_group(totals, ["country"], "hashtag", "hashtag_count", k).select(
        "country", "rank", "hashtag", "hashtag_count"
    )


def hashtags_by_rule(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top hashtags among the statuses each active stored feed rule selects."""
    s = statuses(spark, data_dir, ("line_id", "lang", "lon", "lat", "text"))
    routed = match_track_rules(s, read_table(spark, data_dir, "track_rules"), keep=("text",))
    totals = count_hashtags(routed, groups=("rule_id",))
    return top_k_per_group(totals, ["rule_id"], "hashtag", "hashtag_count", k).select(
        "rule_id", "rank", "hashtag", "hashtag_count"
    )


def folded_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top tags with case and trailing punctuation ignored (``#Spark,`` counts as ``#spark``)."""
    s = statuses(spark, data_dir)
    tags = s.select(F.explode(X.folded_tags(F.col("text"))).alias("tag"))
    return top_k(count_keys(tags, "tag", "tag_count"), "tag", "tag_count", k)


def chart_series(spark: SparkSession, data_dir: str, board: str = "tags", languages=("en",), k: int = 10) -> DataFrame:
    """The label and count arrays of the English hashtag board, from one evaluation."""
    from hashflow.operators.boards import series_of_board

    return series_of_board(language_hashtags(spark, data_dir, languages, k), board, "hashtag", "hashtag_count")


def match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (active rule, status) pair where the rule selects the status."""
    s = statuses(spark, data_dir, ("line_id", "status_id", "lang", "lon", "lat", "text"))
    return match_track_rules(s, read_table(spark, data_dir, "track_rules"))


def track_term_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each track term of the active rules brings in, so that idle terms can be retired."""
    s = statuses(spark, data_dir, ("line_id", "lang", "lon", "lat", "text"))
    return term_yield(s, read_table(spark, data_dir, "track_rules"))


def negative_share_by_hashtag(spark: SparkSession, data_dir: str, languages=("en",), min_statuses: int = 20) -> DataFrame:
    """hashtag, statuses, negative, share: how often the statuses with a common hashtag are negative."""
    s = statuses(spark, data_dir, where=selection_condition(resolve_selection(languages=languages)))
    scored = score_sentiment(s, lexicon_entries(spark, data_dir))
    tags = scored.select((F.col("polarity") < 0).alias("is_negative"),
                         F.explode(F.array_distinct(X.hashtags_of_text(F.col("text")))).alias("hashtag"))
    totals = tags.groupBy("hashtag").agg(F.count("*").alias("statuses"), F.count_if("is_negative").alias("negative"))
    return totals.where(F.col("statuses") >= min_statuses).withColumn("share", F.col("negative") / F.col("statuses"))


def forwarded_lines(spark: SparkSession, data_dir: str, preset: str = "north_america") -> DataFrame:
    """The lines a producer forwards for a feed preset: line_id, line_no, line."""
    return split_lines(_selected(spark, data_dir, preset))


REPLAY_EPOCH = "2026-03-01 00:00:00"


def replay_batch(ts, epoch: str = REPLAY_EPOCH):
    """Whole UTC days from the replay epoch to ``ts``: the batch a landed line replays in."""
    start = F.unix_micros(F.to_timestamp(F.concat(F.lit(epoch), F.lit("+00:00")), "yyyy-MM-dd HH:mm:ssXXX"))
    return F.floor((F.unix_micros(ts) - start) / (86400 * 1_000_000)).cast("bigint")


def board_history(spark: SparkSession, data_dir: str, preset: str = "wide", k: int = 10,
                  out_dir: str | None = None) -> DataFrame:
    """Replay the hashtag board one UTC landing day per batch and keep every daily board.

    The snapshots are written as one ``batch_id`` partition per batch, in a
    new version of the history table; readers see the newest version, so a
    replay replaces every earlier copy of a batch.
    """
    from hashflow.operators.history import board_history as replay
    from hashflow.plans.common import feed_lines
    from hashflow.session import fresh_path

    lines = feed_lines(spark, data_dir)
    last = lines.agg(F.max(replay_batch(F.col("landed_at")))).first()[0]
    sel = selection_condition(resolve_selection(preset))
    s = statuses(spark, data_dir, ("line_id", "landed_at", "text"), where=sel)
    tags = s.select(replay_batch(F.col("landed_at")).alias("batch_id"),
                    F.explode(X.hashtags_of_text(F.col("text"))).alias("hashtag"))
    history = replay(tags, "hashtag", "batch_id", last if last is not None else -1, k, "hashtag_count")
    out = out_dir or fresh_path(spark, "board-history")
    written = spark.read.parquet(write_version(history, out, partition_by=("batch_id",)))
    return written.select(F.col("batch_id").cast("bigint").alias("batch_id"), "rank", "hashtag", "hashtag_count")


def forward_feed_text(spark: SparkSession, data_dir: str, preset: str = "north_america",
                      out_dir: str | None = None) -> DataFrame:
    """Forward the lines of one preset's statuses to a text folder, and count rejected lines.

    Writes ``lines`` (one text line per forwarded line) and ``rejects``
    (lines per parse class) under ``out_dir``; returns line_id, line_no, line.
    """
    from hashflow.operators.parse import count_rejects
    from hashflow.plans.common import feed_lines
    from hashflow.session import fresh_path

    out = out_dir or fresh_path(spark, "forward-feed")
    lines = forwarded_lines(spark, data_dir, preset)
    write_version(lines.select("line"), f"{out}/lines", fmt="text")
    write_version(count_rejects(feed_lines(spark, data_dir)), f"{out}/rejects")
    return lines


def forward_negative_text(spark: SparkSession, data_dir: str, preset: str = "north_america",
                          out_dir: str | None = None) -> DataFrame:
    """Forward negative statuses of a preset with their sentiment; the texts go to a text folder."""
    from hashflow.session import fresh_path

    lex = lexicon_entries(spark, data_dir)
    sel = selection_condition(resolve_selection(preset))
    s = statuses(spark, data_dir, ("line_id", "status_id", "text"), where=sel)
    scored = score_sentiment(s, lex).where("polarity < 0").select("line_id", "status_id", "text", "polarity",
                                                                    "subjectivity")
    out = out_dir or fresh_path(spark, "forward-negative")
    write_version(scored.select("text"), f"{out}/lines", fmt="text")
    return scored
