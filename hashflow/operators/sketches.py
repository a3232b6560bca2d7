"""Bounded-memory summaries: distinct counts, quantiles, heavy hitters and samples.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``).
* Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``).
* Heavy hitters use mergeable Misra-Gries summaries (Agarwal et al.,
  "Mergeable Summaries", PODS 2012): each task reduces its exact partial
  counts to at most ``capacity`` keys by subtracting the (capacity+1)-th
  largest count; summaries are merged by summing and reducing again.  An
  estimate is below the true count by at most N / (capacity + 1).
* Samples keep a row when a seeded hash of its key falls below the fraction,
  so the sample does not depend on partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashflow.functions.shipping import by_value

HASH_SPACE = float(2**63)


def keep_fraction(key: Column, fraction: float, seed: int) -> Column:
    """Bernoulli-style selection by a seeded 64-bit hash of ``key``."""
    u = F.abs(F.xxhash64(key, F.lit(seed)).cast("double")) / F.lit(HASH_SPACE)
    return u < F.lit(float(fraction))


def _reduce_counts(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    ordered = counts.sort_values(ascending=False)
    cut = ordered.iloc[capacity]
    kept = ordered.iloc[:capacity] - cut
    return kept[kept > 0]


def misra_gries(keys: DataFrame, key: str, capacity: int = 2000) -> DataFrame:
    """``key, estimate`` after merging per-task Misra-Gries summaries of ``capacity`` counters."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = pd.Series(dtype="int64")
        for b in batches:
            part = b[key].value_counts()
            acc = _reduce_counts(acc.add(part, fill_value=0).astype("int64"), capacity)
        yield pd.DataFrame({key: acc.index.astype(object), "estimate": acc.values.astype("int64")})

    schema = f"{key} STRING, estimate BIGINT"
    partial = keys.select(key).where(F.col(key).isNotNull()).mapInPandas(summarize, schema)
    # Summed summaries keep the error bound N / (capacity + 1); their size is
    # at most (tasks x capacity) rows, whatever the number of distinct keys.
    return partial.groupBy(key).agg(F.sum("estimate").cast("bigint").alias("estimate"))


by_value(__name__)
