"""Human sentiment labels: annotator agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashflow.sources import read_table


# The agreement summary as DuckDB SQL over a view ``message_labels``, for tests.
LABEL_AGREEMENT_SQL = """
WITH l AS (SELECT DISTINCT status_id, annotator, negative, labeled_at FROM message_labels),
marked AS (
  SELECT annotator, negative,
    count(*) OVER (PARTITION BY status_id) - count(*) OVER (PARTITION BY status_id, annotator) AS others,
    sum(negative) OVER (PARTITION BY status_id) - sum(negative) OVER (PARTITION BY status_id, annotator) AS others_neg
  FROM l)
SELECT annotator, CAST(count(*) AS BIGINT) AS labels, avg(negative) AS negative_share,
  CAST(sum(CASE WHEN others > 0 THEN 1 ELSE 0 END) AS BIGINT) AS shared,
  CAST(sum(CASE WHEN others > 0 AND ((negative = 1 AND others_neg = others) OR (negative <> 1 AND others_neg = 0))
           THEN 1 ELSE 0 END) AS BIGINT) AS agreed
FROM marked GROUP BY annotator
"""


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per annotator: labels, share negative, labels shared with another annotator, and agreed ones.

    A label is shared when another annotator labelled the same status, and
    agreed when every other annotator's label on that status is the same.
    Windows are per status (a handful of labels each), not per annotator.
    """
    labels = read_table(spark, data_dir, "message_labels").distinct()
    by_status = Window.partitionBy("status_id")
    by_pair = Window.partitionBy("status_id", "annotator")
    marked = labels.select(
        "annotator", "negative",
        (F.count("*").over(by_status) - F.count("*").over(by_pair)).alias("_others"),
        (F.sum("negative").over(by_status) - F.sum("negative").over(by_pair)).alias("_others_neg"),
    )
    shared = F.col("_others") > 0
    agreed = shared & F.when(F.col("negative") == 1, F.col("_others_neg") == F.col("_others")).otherwise(
        F.col("_others_neg") == 0
    )
    return marked.groupBy("annotator").agg(
        F.count("*").cast("bigint").alias("labels"),
        F.avg("negative").cast("double").alias("negative_share"),
        F.sum(F.when(shared, 1).otherwise(0)).cast("bigint").alias("shared"),
        F.sum(F.when(agreed, 1).otherwise(0)).cast("bigint").alias("agreed"),
    )
