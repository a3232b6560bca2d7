"""Score statuses for sentiment and keep the negative ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashflow.functions import evaluate_once
from hashflow.functions.sentiment import LexiconEntries, lexicon_table, sentiment, sentiment_scores


def load_lexicon(lexicon: DataFrame) -> LexiconEntries:
    """The lexicon rows as tuples, to be read into the plan.

    A lexicon is a word list of a language and does not grow with the feed.
    """
    rows = lexicon.select("word", "kind", "polarity", "subjectivity", "intensity").collect()
    return [(r[0], r[1], r[2], r[3], r[4]) for r in rows if r[0] is not None]


def lexicon_column(lexicon: DataFrame | LexiconEntries) -> Column:
    entries = lexicon if isinstance(lexicon, list) else load_lexicon(lexicon)
    return lexicon_table(entries)


def score_sentiment(statuses: DataFrame, lexicon: DataFrame | LexiconEntries, text: str = "text") -> DataFrame:
    """Add ``polarity`` and ``subjectivity`` columns scored on the whole text."""
    folded = evaluate_once(statuses, _fold=sentiment(F.col(text), lexicon_column(lexicon)))
    polarity, subjectivity = sentiment_scores(F.col("_fold"))
    return evaluate_once(folded, polarity=polarity, subjectivity=subjectivity).drop("_fold")


def negative_condition(lexicon: DataFrame | LexiconEntries, text: str = "text", threshold: float = 0.0) -> Column:
    """Polarity strictly below ``threshold``; a neutral text (0) is not negative.

    Only the sign of the integer score sum matters for the default threshold,
    so the fold is read once.
    """
    folded = sentiment(F.col(text), lexicon_column(lexicon))
    if threshold == 0.0:
        return F.coalesce((folded["n"] > 0) & (folded["ps"] < 0), F.lit(False))
    polarity, _ = sentiment_scores(folded)
    return F.coalesce(polarity < threshold, F.lit(False))


def keep_negative(lexicon: DataFrame | LexiconEntries, text: str = "text", threshold: float = 0.0):
    """A narrow step keeping rows whose text is scored below ``threshold``; the fold runs once per row."""
    lex = lexicon_column(lexicon)

    def step(df: DataFrame) -> DataFrame:
        folded = evaluate_once(df, _fold=sentiment(F.col(text), lex))
        if threshold == 0.0:
            cond = (F.col("_fold.n") > 0) & (F.col("_fold.ps") < 0)
        else:
            cond = sentiment_scores(F.col("_fold"))[0] < threshold
        return folded.where(F.coalesce(cond, F.lit(False))).drop("_fold")

    return step


def filter_negative(scored: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Keep scored statuses with polarity strictly below ``threshold``."""
    return scored.where(F.col("polarity") < threshold)
