"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hashflow.session import fresh_path


def written(table: DataFrame, name: str) -> DataFrame:
    """`table` as a Parquet table under the session's checkpoint folder.

    It is computed once, survives the loss of executors, and Spark knows its size when it plans what follows.
    """
    path = fresh_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)
