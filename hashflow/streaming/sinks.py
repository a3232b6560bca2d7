"""Per-micro-batch publishing of leaderboards.

A :class:`BoardPublisher` is a ``foreachBatch`` callback.  Each batch brings
the new totals of the keys it changed.  Totals never fall, so a key that did
not change can only be on the new board if it was on the last one: the new
board is the best of the last board and of the changed keys, and a batch
costs what it changed, however many keys there are.  From those ``k`` rows it

* writes the chart series row into a table partitioned by board and batch; a
  batch replayed after a restart leaves one copy;
* optionally prints the batch time and the board;
* hands the series row to an optional ``publish`` callback.  With
  ``on_error='skip'`` a failing publish is recorded with its batch id and the
  stream goes on; with ``'fail'`` (the default) the query stops.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashflow.operators.boards import latest_series
from hashflow.operators.counts import filter_repeated, top_k
from hashflow.streaming.boards import saved_totals
from hashflow.versioned import read_newest_partition, read_partition, write_partition

SERIES_SCHEMA = "board STRING, batch_id BIGINT, sLabel ARRAY<STRING>, sData ARRAY<BIGINT>"
SKIP_SCHEMA = "board STRING, batch_id BIGINT, error STRING"


@dataclass
class BoardPublisher:
    board: str
    key: str
    count: str
    out_dir: str
    k: int = 10
    min_count: int | None = None
    publish: Callable[[dict], None] | None = None
    on_error: str = "fail"
    console: bool = False
    skipped: list = field(default_factory=list)
    _last: tuple[int, dict[str, int]] | None = field(default=None, repr=False)

    def __post_init__(self):
        if self.on_error not in ("fail", "skip"):
            raise ValueError("on_error must be 'fail' or 'skip'")
        if not re.fullmatch(r"[A-Za-z0-9_-]+", self.board):
            raise ValueError("a board's name names its folder: use letters, digits, _ and -")

    @property
    def series_path(self) -> str:
        return f"{self.out_dir}/series"

    @property
    def skipped_path(self) -> str:
        return f"{self.out_dir}/skipped"

    @property
    def checkpoint(self) -> str:
        return f"{self.out_dir}/checkpoints/{self.board}"

    def _best(self, totals: DataFrame) -> dict[str, int]:
        if self.min_count is not None:
            totals = filter_repeated(totals, self.min_count, self.key, self.count)
        return {r[self.key]: r[self.count] for r in top_k(totals, self.key, self.count, self.k).collect()}

    def _board_before(self, spark: SparkSession, batch_id: int) -> dict[str, int]:
        """The board after the batch before: kept from then, or read from its series or from the saved totals."""
        if batch_id == 0:
            return {}
        if self._last and self._last[0] == batch_id - 1:
            return self._last[1]
        series = read_partition(spark, self.series_path, SERIES_SCHEMA, board=self.board, batch_id=batch_id - 1)
        row = series.first() if series is not None else None
        shown = {x: n for x, n in zip(row.sLabel, row.sData, strict=True) if n >= (self.min_count or 0)} if row else {}
        if len(shown) >= self.k:
            return shown
        # A board with room may have been cut at a smaller k or a higher minimum; the saved totals know.
        return self._best(saved_totals(spark, self.checkpoint, self.key, self.count, batch_id - 1))

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        new = self._best(changed)
        ranked = sorted((self._board_before(spark, batch_id) | new).items(), key=lambda x: (-x[1], x[0]))[: self.k]
        self._last = batch_id, dict(ranked)
        batch_time = dt.datetime.now(dt.timezone.utc)
        series = {"board": self.board, "batch_id": batch_id, "sLabel": [x for x, _ in ranked], "sData": [n for _, n in ranked]}
        self._write(spark.createDataFrame([tuple(series.values())], SERIES_SCHEMA), self.series_path, batch_id)
        if self.console:
            print(f"-------------------------------------------\nTime: {batch_time:%Y-%m-%d %H:%M:%S}\n"
                  f"-------------------------------------------", flush=True)
            board = [(rank, *x) for rank, x in enumerate(ranked, 1)]
            spark.createDataFrame(board, "rank BIGINT, label STRING, count BIGINT").show(self.k, truncate=False)
        if self.publish is not None:
            try:
                self.publish(series)
            except Exception as err:
                if self.on_error == "fail":
                    raise
                self.skipped.append((batch_id, repr(err)))
                self._write(spark.createDataFrame([(self.board, batch_id, repr(err))], SKIP_SCHEMA), self.skipped_path, batch_id)

    def _write(self, rows: DataFrame, table_dir: str, batch_id: int) -> None:
        write_partition(rows.drop("board", "batch_id"), table_dir, board=self.board, batch_id=batch_id)

    def last_series(self, spark: SparkSession) -> DataFrame:
        """The chart series of the last published batch: board, sLabel, sData."""
        last = read_newest_partition(spark, self.series_path, SERIES_SCHEMA, "batch_id", board=self.board)
        return latest_series(last).select("board", "sLabel", "sData")

    def last_board(self, spark: SparkSession) -> DataFrame:
        """The board of the last published batch: rank, label, count (empty if it had no rows)."""
        ranked = self.last_series(spark).select(F.posexplode(F.arrays_zip("sLabel", "sData")).alias("place", "x"))
        return ranked.select((F.col("place") + 1).cast("bigint").alias("rank"), F.col("x.sLabel").alias("label"), F.col("x.sData").alias("count"))
