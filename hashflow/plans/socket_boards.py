"""Boards of the line-socket jobs: lines as a forwarder delivers them, per port.

Port 9009 carries lines for the hashtag board, port 9008 lines for the
repeated-line board.  A line is counted once per delivery id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashflow.functions import text as X
from hashflow.operators.counts import count_keys, filter_repeated, query_totals, top_k
from hashflow.operators.parse import distinct_lines
from hashflow.sources import read_table

HASHTAG_PORT = 9009
MESSAGE_PORT = 9008

# The two socket boards as DuckDB SQL over a view ``socket_lines``, for tests.
SOCKET_TRENDING_HASHTAGS_SQL = """
WITH lines AS (SELECT DISTINCT ON (line_id) line_id, line FROM socket_lines WHERE port = 9009 AND line IS NOT NULL),
tokens AS (SELECT unnest(string_split(line, ' ')) AS tok FROM lines),
totals AS (SELECT tok AS hashtag, count(*) AS hashtag_count FROM tokens WHERE contains(tok, '#') GROUP BY tok)
SELECT CAST(row_number() OVER (ORDER BY hashtag_count DESC, hashtag) AS BIGINT) AS rank, hashtag,
       CAST(hashtag_count AS BIGINT) AS hashtag_count
FROM totals ORDER BY hashtag_count DESC, hashtag LIMIT 10
"""

SOCKET_REPEATED_MESSAGES_SQL = """
WITH lines AS (SELECT DISTINCT ON (line_id) line_id, line FROM socket_lines WHERE port = 9008 AND line IS NOT NULL),
totals AS (SELECT line AS tweet, count(*) AS tweet_count FROM lines GROUP BY line)
SELECT CAST(row_number() OVER (ORDER BY tweet_count DESC, tweet) AS BIGINT) AS rank, tweet,
       CAST(tweet_count AS BIGINT) AS tweet_count
FROM totals WHERE tweet_count >= 3 AND tweet <> '' ORDER BY tweet_count DESC, tweet LIMIT 10
"""

DEFAULT_TOTALS_SQL = "select hashtag, hashtag_count from hashtags order by hashtag_count desc, hashtag limit 10"


def port_lines(lines: DataFrame, port: int) -> DataFrame:
    """Distinct deliveries on one port, null lines dropped: line_id, line."""
    return distinct_lines(
        lines.where((F.col("port") == port) & F.col("line").isNotNull()).select("line_id", "line")
    )


def line_hashtag_totals(lines: DataFrame) -> DataFrame:
    tags = lines.select(F.explode(X.hashtags_of_line(F.col("line"))).alias("hashtag"))
    return count_keys(tags, "hashtag", "hashtag_count")


def line_totals(lines: DataFrame) -> DataFrame:
    return count_keys(lines.select(F.col("line").alias("tweet")), "tweet", "tweet_count")


def socket_hashtag_totals(spark: SparkSession, data_dir: str, port: int = HASHTAG_PORT) -> DataFrame:
    return line_hashtag_totals(port_lines(read_table(spark, data_dir, "socket_lines"), port))


def socket_trending_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """rank, hashtag, hashtag_count: the top hashtags of the 9009 lines."""
    return top_k(socket_hashtag_totals(spark, data_dir), "hashtag", "hashtag_count", k)


def socket_repeated_messages(spark: SparkSession, data_dir: str, min_count: int = 3, k: int = 10) -> DataFrame:
    """rank, tweet, tweet_count: the most repeated 9008 lines seen at least ``min_count`` times."""
    totals = line_totals(port_lines(read_table(spark, data_dir, "socket_lines"), MESSAGE_PORT))
    return top_k(filter_repeated(totals, min_count), "tweet", "tweet_count", k)


def totals_sql_board(spark: SparkSession, data_dir: str, sql: str = DEFAULT_TOTALS_SQL) -> DataFrame:
    """A user SQL statement run on the 9009 hashtag totals, exposed as view ``hashtags``."""
    return query_totals(socket_hashtag_totals(spark, data_dir), "hashtags", sql)
