"""The severity model is fitted to what Spark finds telling; the words of the sample don't all go through the driver."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame

from hashflow.llm.toxicity import distinct_features, fit_severity, grade_by_markers, train_severity


def test_only_telling_features_reach_the_driver(spark, monkeypatch):
    rng = random.Random(5)
    # Made-up texts: many words of their own, and invented ones that mark the toxic texts.
    rows = [(" ".join([*(f"{rng.randrange(1 << 40):x}" for _ in range(200)), *["grumf", "vexlor"][: i % 3]]), int(i % 3 > 0)) for i in range(300)]
    sent = []
    to_arrow = DataFrame.toArrow

    def counted(self):
        table = to_arrow(self)
        sent.append(table.nbytes)
        return table

    monkeypatch.setattr(DataFrame, "toArrow", counted)
    model = train_severity(spark.createDataFrame(rows, "text string, label int").repartition(3))
    words, first = distinct_features(pa.array([text for text, _ in rows]))
    labels = pa.array([label for _, label in rows]).to_numpy()
    whole = fit_severity(words, first, grade_by_markers(words, first, labels))
    assert model.features.tolist() == whole.features.tolist() and abs(model.weights - whole.weights).max() < 1e-6
    assert len(model.features) and sum(sent) < 50_000 < words.nbytes / 10


def test_a_sample_without_rows_finds_every_text_harmless(spark):
    model = train_severity(spark.createDataFrame([], "text string, label int"))
    assert not len(model.features) and model.thresholds.tolist() == [30.0]
