"""State per key kept by a user's fold, with values combined before they are sent.

A fold turns each value into a state and merges two states of a key into one.
Merging must not depend on the order or grouping of the values.  Every task
then merges its own values of a key first, and the task that owns the key
gets a few partial states instead of all its values, however hot the key is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from hashflow.functions.shipping import by_value

HELD = 100_000  # keys that a task merges at once before it sends their states on

State = tuple[Any, ...]


@dataclass(frozen=True)
class Fold:
    """``state`` declares the columns of a state, as in ``"total BIGINT, most BIGINT"``; they are never null."""

    state: str
    of_value: Callable[[Any], State]
    merge: Callable[[State, State], State]

    @property
    def names(self) -> list[str]:
        return [column.split()[0] for column in self.state.split(",")]


COUNT = Fold("hashtag_count BIGINT", lambda value: (value,), lambda a, b: (a[0] + b[0],))


def _merged(key: str, value: str, fold: Fold) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def frame(states: dict[str, State]) -> pd.DataFrame:
        return pd.DataFrame([(k, *state) for k, state in states.items()], columns=[key, *fold.names])

    def partly(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict[str, State] = {}
        for batch in batches:
            for k, x in zip(batch[key].tolist(), batch[value].tolist(), strict=True):
                new = fold.of_value(x)
                states[k] = fold.merge(states[k], new) if k in states else new
            if len(states) > HELD:
                yield frame(states)
                states = {}
        yield frame(states)

    return partly


class _Keep(StatefulProcessor):
    """Merges a key's partial states of a batch into its saved state, and emits the new one."""

    def __init__(self, key: str, fold: Fold):
        self.key, self.fold = key, fold

    def init(self, handle) -> None:
        self.saved = handle.getValueState("state", self.fold.state)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        state = tuple(self.saved.get()) if self.saved.exists() else None
        for batch in rows:
            for new in zip(*(batch[name].tolist() for name in self.fold.names), strict=True):
                state = new if state is None else self.fold.merge(state, new)
        self.saved.update(state)
        yield pd.DataFrame([(key[0], *state)], columns=[self.key, *self.fold.names])

    def close(self) -> None:
        pass


def fold_by_key(stream: DataFrame, key: str, value: str, fold: Fold = COUNT) -> DataFrame:
    """``key`` and the fold's columns: the new state of every key that a batch brought values for.

    Run it in ``update`` mode; the states live in the checkpointed state store.
    Rows with a null key are left out.
    """
    schema = f"{key} STRING, {fold.state}"
    keyed = stream.where(F.col(key).isNotNull()).select(F.col(key).cast("string").alias(key), F.col(value).alias(value))
    partial = keyed.mapInPandas(_merged(key, value, fold), schema)
    return partial.groupBy(key).transformWithStateInPandas(_Keep(key, fold), schema, "Update", "none")


by_value(__name__)
