"""Replay of an all-time board batch by batch, with idle keys carried forward.

At batch ``b`` the board is the top ``k`` of cumulative totals over batches
``<= b``; a key with no input in ``b`` keeps its total.  Totals never fall,
so a key's total after its change at batch ``c`` can only be on some later
board if it was on the board of ``c``, and to be on the board of ``c`` it
must be among the top ``k`` of the keys that changed at ``c``.  The replay
therefore carries forward only those candidates (at most ``k`` per batch),
each until the key's next change, instead of every key for every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashflow.operators.counts import top_k_per_group


def board_history(occurrences: DataFrame, key: str, batch: str, last_batch: int, k: int = 10,
                  count: str = "count") -> DataFrame:
    """``batch, rank, key, count`` for every batch from the first with input to ``last_batch``."""
    per_batch = occurrences.groupBy(key, batch).agg(F.count("*").alias("_n"))
    w = Window.partitionBy(key).orderBy(batch)
    entries = per_batch.select(
        key, batch,
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias(count),
        F.lead(batch).over(w).alias("_next"),
    )
    candidates = top_k_per_group(entries, [batch], key, count, k)
    until = F.coalesce(F.col("_next") - 1, F.lit(int(last_batch)))
    carried = candidates.select(key, count, F.explode(F.sequence(F.col(batch), until)).alias(batch))
    return top_k_per_group(carried, [batch], key, count, k).select(batch, "rank", key, count)
