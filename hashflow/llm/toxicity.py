"""Severity of toxic language by cumulative-link ordinal regression on the words of a text.

The features of a text are its distinct words and their beginnings, which inflected forms share, and which of them it
uses again and again: a beginning that harmless words have too may tell nothing unless it is frequent. One weight per feature
is shared by all severity grades; the grades differ only in their thresholds: P(grade >= k) = sigmoid(sum of the text's
weights - threshold k). The expected severity is the sum of these probabilities. An L1 penalty keeps only the features
that explain the grades, so the model stays small whatever the corpus holds. Weights are never negative: harmless words
can't hide toxic ones, and a text isn't toxic for lack of common words. A second fit without the penalty gives the kept
features their full weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashflow.llm.storage import written
from hashflow.llm.text_arrays import IS_BREAK, LOWER, find_words, mix, text_bytes, text_slices

STEMS = (4, 5, 6)  # bytes of a word's beginning that count as a feature
#: How often a text must use a word or beginning for each of its features, and the bits that tell these features apart.
REPEATS = ((1, np.uint64(0)), (2, np.uint64(0x5BD1E995A5A5C3C3)), (4, np.uint64(0x27D4EB2F165667C5)))


class SeverityModel(NamedTuple):
    """Sorted feature hashes, their weights, and the rising thresholds of the grades 1, 2, ..."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, totals: np.ndarray) -> np.ndarray:
        """P(grade >= k) for each text (row) and k = 1, 2, ... (column)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - totals[:, None], -50, 50)))


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words (runs of letters and digits, case ignored) and of their beginnings, and the text of each."""
    words = find_words(data, offsets, IS_BREAK)
    whose = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    length, begun = words.end - words.start, np.zeros(len(words.start), np.uint64)
    hashes, texts = [words.hash], [whose]
    for k in range(max(STEMS)):
        here = LOWER[data[np.minimum(words.start + k, max(len(data) - 1, 0))]].astype(np.uint64)
        begun |= here << np.uint64(8 * k)
        if k + 1 in STEMS:
            longer = length > k + 1
            hashes.append(mix(begun[longer] + np.uint64(k + 1)))
            texts.append(whose[longer])
    return np.concatenate(hashes), np.concatenate(texts)


def _counted(hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, repeated use included, in the order of the texts."""
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    at = np.flatnonzero(new)
    uses = np.diff(np.append(at, len(hashes)))
    hashes = np.concatenate([hashes[at[uses >= least]] ^ bits for least, bits in REPEATS])
    texts = np.concatenate([texts[at[uses >= least]] for least, _ in REPEATS])
    order = np.argsort(texts, kind="stable")
    return hashes[order], texts[order]


def distinct_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct features of each text, and where each text starts."""
    data, offsets = text_bytes(pc.utf8_lower(column))
    parts, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for i, j in text_slices(offsets):
        hashes, texts = _counted(*_features(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]))
        parts.append(hashes)
        counts.append(np.bincount(texts, minlength=j - i))
    return np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int64)


def text_totals(column: pa.Array, model: SeverityModel) -> np.ndarray:
    """Sum of the weights of each text's distinct features."""
    data, offsets = text_bytes(pc.utf8_lower(column))
    out, size = np.zeros(len(column)), len(model.features)
    if not size:
        return out
    used = np.unique(np.concatenate([model.features ^ bits for _, bits in REPEATS]))  # what the model's features count
    for i, j in text_slices(offsets):
        hashes, texts = _features(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        hits = used[np.minimum(np.searchsorted(used, hashes), len(used) - 1)] == hashes
        hashes, texts = _counted(hashes[hits], texts[hits])
        at = np.minimum(np.searchsorted(model.features, hashes), size - 1)
        known = model.features[at] == hashes
        out[i:j] = np.bincount(texts[known], model.weights[at[known]], minlength=j - i)
    return out


def tells(in_bad: np.ndarray | Column, found: np.ndarray | Column, share: float, min_texts: int = 3) -> np.ndarray | Column:
    """Which features are in `min_texts` texts or more and above grade 0 more often than chance explains.

    `found` texts have a feature, `in_bad` of them above grade 0, as `share` of all texts are. Takes arrays and columns.
    """
    excess = in_bad - found * share
    return (found >= min_texts) & (excess > 0) & (excess * excess > 9 * (found * share * (1 - share) + 1e-9))  # 3 standard deviations


def telling_features(features: np.ndarray, first: np.ndarray, grades: np.ndarray, min_texts: int = 3) -> np.ndarray:
    """The features, sorted, that are in `min_texts` texts or more and above grade 0 more often than chance explains."""
    lengths = np.diff(first)
    bad = np.repeat(grades > 0, lengths)
    vocabulary, in_bad = np.unique(features[bad], return_counts=True)  # others can't tell a text above grade 0
    found = in_bad.copy()
    fine = features[~bad]
    for part in np.array_split(fine, len(fine) // 1_000_000 + 1):  # in parts, as the features fill much of the memory
        at = np.minimum(np.searchsorted(vocabulary, part), max(len(vocabulary) - 1, 0))
        if len(vocabulary):
            found += np.bincount(at[vocabulary[at] == part], minlength=len(vocabulary))
    share = float((grades > 0).mean()) if len(grades) else 0.0
    return vocabulary[tells(in_bad, found, share, min_texts)]


def only_features(features: np.ndarray, first: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with no other features than the sorted `chosen` ones."""
    kept = np.zeros(len(features) + 1, np.int32)
    if len(chosen):
        for i in range(0, len(features), 1_000_000):
            part = features[i : i + 1_000_000]
            kept[i + 1 : i + 1 + len(part)] = chosen[np.minimum(np.searchsorted(chosen, part), len(chosen) - 1)] == part
    features = features[kept[1:] > 0]
    return features, np.cumsum(kept, out=kept)[first].astype(np.int64)


def fit_severity(features: np.ndarray, first: np.ndarray, grades: np.ndarray, min_texts: int = 3,
                 penalty: float = 0.001) -> SeverityModel:
    """Fit weights and thresholds to grades 0, 1, 2, ... of texts given by their distinct features.

    Only features of at least `min_texts` texts take part that are in more texts above grade 0 than chance explains.
    Without texts above grade 0 the model finds every text harmless.
    """
    if not grades.max(initial=0):
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([30.0]))
    vocabulary = telling_features(features, first, grades, min_texts)
    features, first = only_features(features, first, vocabulary)
    text, column = np.repeat(np.arange(len(grades)), np.diff(first)), np.searchsorted(vocabulary, features)
    chosen = np.arange(len(vocabulary))
    thresholds = None
    for ridge, lasso, steps in ((0.0, penalty, 300), (1e-5, 0.0, 900)):
        place = np.full(len(vocabulary), -1)
        place[chosen] = np.arange(len(chosen))
        used = place[column] >= 0
        weights, thresholds = _fit(text[used], place[column][used], len(chosen), grades, ridge, lasso, steps)
        chosen, weights = chosen[weights != 0], weights[weights != 0]
    return SeverityModel(vocabulary[chosen], weights, thresholds)


def _fit(text: np.ndarray, column: np.ndarray, size: int, grades: np.ndarray, ridge: float, lasso: float,
         steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Accelerated proximal gradient on the cumulative-link likelihood; text i has the features column[text == i]."""
    n, top = len(grades), int(grades.max())
    reached = grades[:, None] >= np.arange(1, top + 1)[None, :]
    rate = np.clip(reached.mean(axis=0), 1e-4, 1 - 1e-4)
    weights, thresholds = np.zeros(size), -np.log(rate / (1 - rate))
    vector, norm = np.ones(size), 1.0
    for _ in range(12):  # the largest squared singular value of the text-feature matrix bounds the step
        vector = np.bincount(column, np.bincount(text, vector[column], minlength=n)[text], minlength=size)
        norm = float(np.linalg.norm(vector)) or 1.0
        vector /= norm
    step = 4 * n / (top * (norm + n))
    ahead, ahead_thresholds, momentum = weights, thresholds, 1.0
    for _ in range(steps):
        totals = np.bincount(text, ahead[column], minlength=n)
        wrong = 1 / (1 + np.exp(np.clip(ahead_thresholds[None, :] - totals[:, None], -50, 50))) - reached
        slope = np.bincount(column, wrong.sum(axis=1)[text], minlength=size) / n + ridge * ahead
        moved = ahead - step * slope
        moved = np.maximum(moved - step * lasso, 0)  # words can raise the severity only
        moved_thresholds = np.maximum.accumulate(ahead_thresholds + step * wrong.mean(axis=0))
        grown = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        pull = (momentum - 1) / grown
        ahead, ahead_thresholds = moved + pull * (moved - weights), moved_thresholds + pull * (moved_thresholds - thresholds)
        weights, thresholds, momentum = moved, moved_thresholds, grown
    return weights, thresholds


def grade_by_markers(features: np.ndarray, first: np.ndarray, toxic: np.ndarray, grades: int = 3) -> np.ndarray:
    """Severity grades for texts that are only labelled toxic or not.

    Grade 0 is not toxic. A toxic text is graded by how many distinct features it has that mark toxic texts (those of a
    two-grade fit with a positive weight), in equal shares of the toxic texts, ties in the lower grade.
    """
    model = fit_severity(features, first, (toxic > 0).astype(np.int64))
    markers = model.features[model.weights > 0]
    found = np.zeros(len(features) + 1, np.int64)
    np.cumsum(np.isin(features, markers), out=found[1:])
    count = found[first[1:]] - found[first[:-1]]
    out = np.zeros(len(toxic), np.int64)
    if (toxic > 0).any():
        cuts = np.quantile(count[toxic > 0], np.arange(1, grades) / grades, method="lower")
        out[toxic > 0] = 1 + np.searchsorted(cuts, count[toxic > 0], side="left")
    return out


def _feature_rows(words: np.ndarray, first: np.ndarray, labels: pa.Array) -> pa.RecordBatch:
    lists = pa.LargeListArray.from_arrays(pa.array(first), pa.array(words.view(np.int64)))
    return pa.RecordBatch.from_arrays([lists.cast(pa.list_(pa.int64())), labels], ["words", "label"])


def _feature_arrays(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    first = np.zeros(len(lists) + 1, np.int64)
    np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False), out=first[1:])
    return lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64), first


def train_severity(sample: DataFrame, grades: int = 3) -> SeverityModel:
    """Fit the model to a bounded sample with the columns text and label (0: harmless, above: toxic).

    Spark counts the features and picks the telling ones; only these reach the driver, which fits their weights.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _feature_rows(*distinct_features(batch["text"]), batch["label"])

    schema = "words array<bigint>, label int"
    rows = written(sample.select("text", "label").mapInArrow(features, schema), "text-features")
    share = rows.agg(F.avg((F.col("label") > 0).cast("double"))).first()[0] or 0.0
    counts = rows.select(F.explode("words").alias("word"), "label").groupBy("word").agg(
        F.count_if(F.col("label") > 0).alias("in_bad"), F.count("*").alias("found"))
    chosen = np.sort(counts.where(tells(F.col("in_bad"), F.col("found"), share)).select("word").toArrow()["word"].to_numpy().view(np.uint64))

    def telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _feature_rows(*only_features(*_feature_arrays(batch["words"]), chosen), batch["label"])

    found = rows.mapInArrow(telling, schema).toArrow()
    words, first = _feature_arrays(found["words"].combine_chunks())
    return fit_severity(words, first, grade_by_markers(words, first, found["label"].to_numpy(), grades))


def score_severity(docs: DataFrame, model: SeverityModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, severity, toxic) of every text: the expected grade, and whether a grade above 0 is likelier than not.

    Null and empty texts get the severity of a text without words, and are not toxic unless most of the sample was.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = model.chances(text_totals(batch["text"], model))
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(chances.sum(axis=1)), pa.array(chances[:, 0] >= 0.5)], ["key", "severity", "toxic"]
            )

    rows = docs.selectExpr(f"`{key}` as key", f"`{text}` as text")
    return rows.mapInArrow(score, f"key {rows.schema['key'].dataType.simpleString()}, severity double, toxic boolean") \
        .withColumnRenamed("key", key)


def drop_toxic(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """The rows whose text is not toxic, with all their columns."""
    at = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = model.chances(text_totals(batch.column(at), model))
            yield batch.filter(pa.array(chances[:, 0] < 0.5))

    return docs.mapInArrow(keep, docs.schema)
