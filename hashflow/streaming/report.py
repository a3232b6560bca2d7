"""How a running board fares: a row for each micro-batch, written while the job runs."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from hashflow.versioned import write_partition

_PROGRESS = "input_rows BIGINT, first_arrival TIMESTAMP, keys BIGINT, seconds DOUBLE, batch_id BIGINT"


class BatchReport(StreamingQueryListener):
    """Writes a row for each batch of the query whose input went through :meth:`watch`.

    Register it with ``spark.streams.addListener``; Spark calls it after each
    batch, beside the query, which doesn't wait for it.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.path, self.name = spark, f"{out_dir}/progress", f"arrived-{uuid.uuid4().hex[:8]}"
        self.last, self.changed = -1, threading.Condition()

    def watch(self, rows: DataFrame, time: str) -> DataFrame:
        """The rows as they are; their number and the first value of ``time`` are noted for each batch."""
        return rows.observe(self.name, F.count(F.lit(1)).alias("rows"), F.min(time).alias("first"))

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        arrived = progress.observedMetrics.get(self.name)
        if arrived is None or not arrived["rows"]:
            return
        keys = sum(op.numRowsTotal for op in progress.stateOperators if op.operatorName == "stateStoreSave")
        row = (arrived["rows"], arrived["first"], keys, progress.durationMs["triggerExecution"] / 1000, progress.batchId)
        write_partition(self.spark.createDataFrame([row], _PROGRESS).drop("batch_id"), self.path, batch_id=progress.batchId)
        with self.changed:
            self.last = max(self.last, progress.batchId)
            self.changed.notify_all()

    def wait_for(self, batch_id: int, seconds: float = 60) -> None:
        """Wait until a batch is in the report."""
        with self.changed:
            if not self.changed.wait_for(lambda: self.last >= batch_id, seconds):
                raise TimeoutError(f"no report of batch {batch_id} within {seconds} s")


def read_report(spark: SparkSession, progress_path: str, skipped: list[tuple[int, str]]) -> DataFrame:
    """``batch_id, first_arrival, input_rows, keys, seconds, rows_per_second, error`` of every batch reported."""
    errors = spark.createDataFrame(skipped, "batch_id BIGINT, error STRING")
    rows = spark.read.schema(_PROGRESS).parquet(progress_path).join(F.broadcast(errors), "batch_id", "left")
    return rows.select("batch_id", "first_arrival", "input_rows", "keys", "seconds", (F.col("input_rows") / F.col("seconds")).alias("rows_per_second"), "error")
