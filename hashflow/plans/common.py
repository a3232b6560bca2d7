"""Shared reading steps of the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashflow.operators.parse import ok_statuses
from hashflow.operators.sentiment import load_lexicon
from hashflow.sources import read_table

__all__ = ["feed_lines", "lexicon_entries", "statuses", "utc_hour"]

def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def lexicon_entries(spark: SparkSession, data_dir: str):
    return load_lexicon(read_table(spark, data_dir, "lexicon"))


def statuses(spark: SparkSession, data_dir: str, columns=("line_id", "text"), where: Column | None = None,
             extra: tuple[str, ...] = (), then=None) -> DataFrame:
    """Selected ``ok`` statuses of the landed feed, one per line id, with only ``columns``."""
    return ok_statuses(feed_lines(spark, data_dir), columns=tuple(columns), where=where, extra=extra, then=then)


def utc_hour(ts: Column) -> Column:
    """The start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / 3_600_000_000) * 3_600_000_000)
