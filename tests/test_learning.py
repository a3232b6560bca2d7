"""The negativity model must tell held-out labelled statuses apart from their text alone."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from pyspark.sql import functions as F

from hashflow.operators.learning import word_weights
from hashflow.plans import models


def test_held_out_statuses_are_told_apart(spark, data_root, tmp_path):
    scored = models.train_negativity_model(spark, str(data_root / "sf0.1"), str(tmp_path / "model")).persist()
    assert scored.where("status_id % 5 != 0 or probability not between 0 and 1").isEmpty()
    area = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="negative").evaluate(scored)
    assert area >= 0.70, area


def test_labelled_texts_are_read_once(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def read(text):
        reads.add(1)
        return text

    # Made-up labelled texts.
    rows = [("good day", 0), ("bad day", 1)] * 6
    labelled = spark.createDataFrame(rows, "text string, negative int").select(read("text").alias("text"), "negative")
    weights = {r.word: (r.weight, r.statuses) for r in word_weights(labelled).collect()}
    assert weights["good"][0] > 0 > weights["bad"][0] and weights["day"][1] == 12
    assert reads.value <= 2 * len(rows), reads.value
