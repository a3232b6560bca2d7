"""Jobs that learn from the human sentiment labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashflow.operators.counts import count_hashtags, top_k
from hashflow.operators.filters import resolve_selection, selection_condition
from hashflow.operators.learning import negative_probability, status_labels, train_negativity, word_weights
from hashflow.plans.common import statuses
from hashflow.session import fresh_path
from hashflow.sources import read_table
from hashflow.versioned import new_version

HOLDOUT_MODULUS = 5


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    s = statuses(spark, data_dir, ("line_id", "status_id", "text"))
    return status_labels(read_table(spark, data_dir, "message_labels"), s)


def train_negativity_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit on labelled statuses whose id is not 0 mod 5, save the model, and score the held-out ones.

    Returns status_id, negative (the label), probability of being negative.
    """
    labelled = _labelled(spark, data_dir).persist()
    held = F.pmod(F.col("status_id"), F.lit(HOLDOUT_MODULUS)) == 0
    model = train_negativity(labelled.where(~held))
    model.write().save(f"{model_dir or fresh_path(spark, 'negativity-model')}/{new_version()}")
    scored = negative_probability(model, labelled.where(held))
    return scored.select("status_id", F.col("negative").cast("int"), "probability")


def classify_negative_hashtags(spark: SparkSession, data_dir: str, preset: str = "north_america", k: int = 10,
                               cutoff: float = 0.5) -> DataFrame:
    """rank, hashtag, hashtag_count: top hashtags of the preset's statuses a trained model calls negative."""
    model = train_negativity(_labelled(spark, data_dir))
    sel = selection_condition(resolve_selection(preset))
    s = statuses(spark, data_dir, ("line_id", "text"), where=sel)
    negative = negative_probability(model, s).where(F.col("probability") >= cutoff)
    return top_k(count_hashtags(negative), "hashtag", "hashtag_count", k)


def learned_word_polarity(spark: SparkSession, data_dir: str, min_statuses: int = 3) -> DataFrame:
    """word, weight, statuses, in_lexicon: learned polarity weights of words seen in enough labelled statuses."""
    weights = word_weights(_labelled(spark, data_dir), min_statuses)
    lex = read_table(spark, data_dir, "lexicon").select("word", F.lit(True).alias("in_lexicon"))
    return weights.join(lex, "word", "left").select(
        "word", "weight", "statuses", F.coalesce("in_lexicon", F.lit(False)).alias("in_lexicon"))
