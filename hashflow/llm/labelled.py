"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLOTS = 1 << 30


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """About `max_rows` labelled documents at most, as (key, text, label); all of them if there are fewer.

    A hash of the key decides who is in the sample, so a retried task picks the same rows. Rows without a label are
    left out and a null text is empty.
    """
    labels = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("label"))
    share = min(1.0, max_rows / max(1, labels.count()))
    slot = F.pmod(F.xxhash64(F.lit(17), F.col(key)), F.lit(_SLOTS))
    chosen = labels.where(slot < int(share * _SLOTS)).dropDuplicates([key])
    texts = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text"))
    return texts.join(chosen, key)
