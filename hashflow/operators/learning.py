"""Learning negativity from human labels with Spark ML, from the status text alone.

A status is the set of its lower-cased letter words, hashed to a fixed number
of features, and the classifier is naive Bayes, which needs few labels.  The
fitted pipeline is saved and scores any table with a ``text`` column.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import CountVectorizer, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 15


def status_labels(labels: DataFrame, statuses: DataFrame) -> DataFrame:
    """``status_id, text, negative``: one row per labelled status, label 1 when the mean judgement is >= 0.5.

    Labels are few, so statuses are joined to them before re-deliveries are removed.
    """
    judged = labels.groupBy("status_id").agg((F.avg("negative") >= 0.5).cast("int").alias("negative"))
    return statuses.select("status_id", "text").join(judged, "status_id").dropDuplicates(["status_id"])


def negativity_pipeline(smoothing: float = 3.0) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="_words", pattern=r"\p{L}+", gaps=False, toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_features", numFeatures=FEATURES, binary=True),
        NaiveBayes(featuresCol="_features", labelCol="negative", smoothing=smoothing),
    ])


def train_negativity(train: DataFrame, smoothing: float = 3.0) -> PipelineModel:
    return negativity_pipeline(smoothing).fit(train.where(F.col("text").isNotNull()))


def negative_probability(model: PipelineModel, statuses: DataFrame) -> DataFrame:
    """Adds ``probability``, the model's probability that a status is negative; a null text counts as empty."""
    scored = model.transform(statuses.withColumn("text", F.coalesce("text", F.lit(""))))
    return scored.select(*statuses.columns, vector_to_array("probability")[1].alias("probability"))


def word_weights(labelled: DataFrame, min_statuses: int = 3, reg: float = 0.05) -> DataFrame:
    """``word, weight, statuses``: per-word logistic weights, positive for words of positive statuses.

    A vocabulary model keeps one coefficient per word, so each weight can
    be read back as a lexicon polarity candidate.  The labelled texts are read
    once; their words stay cached.
    """
    tok = RegexTokenizer(inputCol="text", outputCol="_words", pattern=r"\p{L}+", gaps=False, toLowercase=True)
    words = tok.transform(labelled.where(F.col("text").isNotNull()))
    distinct = words.select("negative", F.array_distinct("_words").alias("_words")).persist()
    size = distinct.select(F.explode("_words")).distinct().count()
    cv = CountVectorizer(inputCol="_words", outputCol="_features", vocabSize=max(1, size), minDF=float(min_statuses), binary=True).fit(distinct)
    lr = LogisticRegression(featuresCol="_features", labelCol="negative", regParam=reg, maxIter=100).fit(
        cv.transform(distinct))
    spark = labelled.sparkSession
    vocab = spark.createDataFrame(
        [(w, -float(c)) for w, c in zip(cv.vocabulary, lr.coefficients.toArray())], "word STRING, weight DOUBLE")
    df = distinct.select(F.explode("_words").alias("word")).groupBy("word").agg(
        F.count("*").cast("bigint").alias("statuses"))
    return vocab.join(df, "word")
