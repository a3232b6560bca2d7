"""Lines, tokens and hashtag occurrences of status texts, with their positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashflow.functions import text as X


def split_lines(statuses: DataFrame, text: str = "text", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per line of each text: ``line_no`` from 1 and ``line``.

    Empty pieces from leading, trailing or doubled breaks are kept; an empty
    text gives one empty line and a null text gives none.
    """
    return statuses.select(*keep, F.posexplode(X.text_lines(F.col(text))).alias("pos", "line")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def tokenize_lines(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("line_id", "line_no")) -> DataFrame:
    """One row per U+0020-separated token of each line: ``token_no`` from 1 and ``token``."""
    return lines.select(*keep, F.posexplode(X.line_tokens(F.col(line))).alias("pos", "token")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("token_no"), "token"
    )


def extract_hashtags(statuses: DataFrame, text: str = "text") -> DataFrame:
    """Every hashtag occurrence with its position: line_id, line_no, token_no, hashtag."""
    tokens = tokenize_lines(split_lines(statuses, text))
    return tokens.where(X.is_hashtag(F.col("token"))).withColumnRenamed("token", "hashtag")


def explode_hashtags(statuses: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per hashtag occurrence (no positions), keeping the ``keep`` columns."""
    return statuses.select(*keep, F.explode(X.hashtags_of_text(F.col(text))).alias("hashtag"))


def explode_lines(statuses: DataFrame, text: str = "text", keep: tuple[str, ...] = (), name: str = "tweet") -> DataFrame:
    """One row per line of each text (no positions), keeping the ``keep`` columns."""
    return statuses.select(*keep, F.explode(X.text_lines(F.col(text))).alias(name))
