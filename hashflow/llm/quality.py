"""Text quality by a sparse ensemble of rules over text statistics.

A small random forest is grown on a bounded sample of labelled texts. Every path of its trees is a rule, a conjunction
of bounds on statistics. An L1-penalised logistic regression gives weights to the few rules that matter, and these are
compiled into one Spark column expression, so that a score can be read as a sum of named rules.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashflow.llm.text_statistics import STATISTICS, text_statistics


class Rule(NamedTuple):
    """Holds for a text if each named statistic is above `low` and at most `high`."""

    bounds: tuple[tuple[str, float, float], ...]

    def column(self) -> Column:
        out = F.lit(True)
        for name, low, high in self.bounds:
            if low > -math.inf:
                out = out & (F.col(name) > low)
            if high < math.inf:
                out = out & (F.col(name) <= high)
        return out


class QualityRules(NamedTuple):
    """Weighted rules; the score of a text is sigmoid(base + weights of the rules that hold for it)."""

    base: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        total = F.lit(self.base)
        for rule, weight in self.weights.items():
            total = total + F.when(rule.column(), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def with_statistics(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns `keep` and the STATISTICS of the text."""
    rows = docs.select(*keep, F.col(text).alias("_text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_statistics(batch["_text"])
            yield pa.RecordBatch.from_arrays(
                [*(batch[k] for k in keep), *(pa.array(found[:, k]) for k in range(found.shape[1]))], [*keep, *STATISTICS]
            )

    kept = [f"`{name}` {rows.schema[name].dataType.simpleString()}" for name in keep]
    return rows.mapInArrow(measure, ", ".join([*kept, *(f"{name} double" for name in STATISTICS)]))


def tree_rules(node, bounds: dict[str, tuple[float, float]]) -> set[Rule]:
    """The conjunctions on all paths from a tree's root, those that end at inner nodes included."""
    out = {Rule(tuple((name, low, high) for name, (low, high) in sorted(bounds.items())))} if bounds else set()
    if node.subtreeDepth():
        split = node.split()
        name, at = STATISTICS[split.featureIndex()], split.threshold()
        low, high = bounds.get(name, (-math.inf, math.inf))
        out |= tree_rules(node.leftChild(), bounds | {name: (low, min(high, at))})
        out |= tree_rules(node.rightChild(), bounds | {name: (max(low, at), high)})
    return out


def train_quality(sample: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.001) -> QualityRules:
    """Learn rules from a bounded sample with the columns text and label (1: good, 0: bad).

    If the sample holds one class only, or nothing, there are no rules and every score is the share of good texts
    (one half for an empty sample).
    """
    spark = sample.sparkSession
    rows = with_statistics(sample, keep=("label",)).toArrow().to_pandas()
    good = float(rows["label"].mean()) if len(rows) else 0.5
    if rows.empty or not 0 < good < 1:
        return QualityRules(math.log((good + 1e-3) / (1 - good + 1e-3)), {})
    frame = spark.createDataFrame(rows).coalesce(1).select(F.col("label").cast("double").alias("label"), *STATISTICS)
    grown = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird").fit(
        frame.select("label", array_to_vector(F.array(*STATISTICS)).alias("features"))
    )
    rules = sorted(set().union(*(tree_rules(tree._call_java("rootNode"), {}) for tree in grown.trees)))
    held = np.stack([_holds(rule, rows) for rule in rules], axis=1)
    _, first = np.unique(held, axis=1, return_index=True)  # rules that hold for the same texts count once
    rules, held = [rules[k] for k in sorted(first)], held[:, sorted(first)]
    frame = spark.createDataFrame([(float(y), x.tolist()) for y, x in zip(rows["label"], held.astype(float), strict=True)],
                                  "label double, held array<double>").coalesce(1)
    fitted = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60).fit(
        frame.select("label", array_to_vector("held").alias("features"))
    )
    weights = {rule: float(w) for rule, w in zip(rules, fitted.coefficients.toArray(), strict=True) if w}
    return QualityRules(float(fitted.intercept), weights)


def _holds(rule: Rule, rows) -> np.ndarray:
    out = np.ones(len(rows), bool)
    for name, low, high in rule.bounds:
        out &= ((rows[name] > low) & (rows[name] <= high)).to_numpy()
    return out


def score_quality(docs: DataFrame, rules: QualityRules, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, score) of every text, 0 to 1. Null and empty texts are scored by their statistics, which are all zero."""
    return with_statistics(docs, text, (key,)).select(key, rules.score().alias("score"))
