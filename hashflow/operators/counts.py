"""Totals per key and top-k leaderboards.

Totals are hash aggregates with a map-side partial step, so a hot key (a
bot's spam tag, a repeated spam line) is combined inside each task before
the shuffle.  Leaderboards never sort globally: ``top_k`` plans as a
take-ordered, and ``top_k_per_group`` as a window with a group limit that is
applied before its shuffle.  Ties are broken by key ascending in binary
(code point) order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashflow.operators.text import explode_hashtags, explode_lines


def count_keys(df: DataFrame, key: str, name: str, weight: str | None = None,
               groups: tuple[str, ...] = ()) -> DataFrame:
    agg = F.count(F.lit(1)) if weight is None else F.sum(F.col(weight))
    return df.groupBy(*groups, key).agg(agg.cast("bigint").alias(name))


def count_hashtags(statuses: DataFrame, text: str = "text", groups: tuple[str, ...] = ()) -> DataFrame:
    """``hashtag, hashtag_count``: occurrences of every hashtag token (twice in a text counts 2)."""
    return count_keys(explode_hashtags(statuses, text, keep=groups), "hashtag", "hashtag_count", groups=groups)


def count_messages(statuses: DataFrame, text: str = "text", groups: tuple[str, ...] = ()) -> DataFrame:
    """``tweet, tweet_count``: occurrences of every whole line, compared exactly."""
    return count_keys(explode_lines(statuses, text, keep=groups), "tweet", "tweet_count", groups=groups)


def filter_repeated(totals: DataFrame, min_count: int = 3, key: str = "tweet", count: str = "tweet_count") -> DataFrame:
    """Keys with a total of at least ``min_count`` that are neither null nor empty.

    The threshold applies to all-time totals, so it runs after the aggregate.
    A line of spaces is not empty and passes.
    """
    return totals.where((F.col(count) >= min_count) & F.col(key).isNotNull() & (F.col(key) != ""))


def _order(count: str, key: str) -> list[Column]:
    return [F.col(count).desc(), F.col(key).asc()]


def top_k(totals: DataFrame, key: str, count: str, k: int = 10, rank: str = "rank") -> DataFrame:
    """The ``k`` highest totals with an explicit ``rank`` from 1, ties by key ascending."""
    best = totals.orderBy(*_order(count, key)).limit(k)
    ranked = best.withColumn(rank, F.row_number().over(Window.orderBy(*_order(count, key))).cast("bigint"))
    return ranked.select(rank, key, count)


def top_k_per_group(totals: DataFrame, groups: list[str], key: str, count: str, k: int = 10,
                    rank: str = "rank") -> DataFrame:
    """The ``k`` highest totals within each group, with ``rank`` from 1 per group."""
    w = Window.partitionBy(*groups).orderBy(*_order(count, key))
    ranked = totals.withColumn(rank, F.row_number().over(w))
    return ranked.where(F.col(rank) <= k).withColumn(rank, F.col(rank).cast("bigint"))


def query_totals(totals: DataFrame, view: str, sql: str) -> DataFrame:
    """Expose ``totals`` as a temporary view and run a SQL statement on it."""
    totals.createOrReplaceTempView(view)
    return totals.sparkSession.sql(sql)
