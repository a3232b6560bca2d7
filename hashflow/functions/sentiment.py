"""Lexicon sentiment as one JVM-side fold over the words of a text.

Method after Taboada et al., "Lexicon-Based Methods for Sentiment Analysis"
(Computational Linguistics, 2011), with integer lexicon values in hundredths:

1. Words are the runs of Unicode letters in the lower-cased text, with
   apostrophes between two letters (``don't`` is one word); only words of
   kind ``term`` are scored.
2. ``m`` is the previous word's intensity if that word is an ``intensifier``,
   else 100.
3. A term is negated if a ``negator`` is the word just before it, or just
   before its intensifier.
4. Its score is ``clamp(polarity * m, -10000, 10000)``, times -1 if negated,
   else times 2.
5. With ``n`` terms, polarity is ``sum(score) / (20000 n)`` and subjectivity
   is ``sum(min(subjectivity * m, 10000)) / (10000 n)``; both are 0 when
   ``n`` is 0 and null for a null text.  A null subjectivity counts 0.

Sums stay integers until the final division, so results are exact and
independent of evaluation order.  The fold carries the kinds of the two
previous words, so it needs no join or second aggregate and runs unchanged
on streams.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from hashflow.functions.text import sentiment_words

LexiconEntries = list[tuple[str, str, int | None, int | None, int | None]]


ENTRY_TYPE = "struct<kind string, polarity int, subjectivity int, intensity int>"


def lexicon_table(entries: LexiconEntries) -> Column:
    """The lexicon as one constant hash table: an array of small ``word -> entry`` maps.

    Spark searches a map from its start, so one map would cost each word of a
    text the whole lexicon.  Here a word's CRC-32 names its bucket, which holds
    about one entry however many words there are.  The table is one JSON
    literal that the optimizer parses once per query.
    """
    buckets: list[dict] = [{} for _ in range(max(1, len(entries)))]
    for word, kind, polarity, subjectivity, intensity in entries:
        buckets[zlib.crc32(word.encode()) % len(buckets)][word] = {
            "kind": kind, "polarity": polarity, "subjectivity": subjectivity, "intensity": intensity}
    return F.from_json(F.lit(json.dumps(buckets)), f"array<map<string, {ENTRY_TYPE}>>")


def lexicon_entry(lexicon: Column, word: Column) -> Column:
    """The entry of a word in a :func:`lexicon_table`; null for a word outside the lexicon."""
    bucket = F.get(lexicon, F.pmod(F.crc32(word.cast("binary")), F.size(lexicon)).cast("int"))
    return F.try_element_at(bucket, word)


def sentiment(text: Column, lexicon: Column) -> Column:
    """The integer fold of a text under a lexicon table: sums ``ps``, ``ss`` and term count ``n``.

    Evaluate it once per row (see ``evaluate_once``), then read scores with
    :func:`sentiment_scores`.
    """
    words = sentiment_words(text)
    zero = F.struct(
        F.lit(0).cast("bigint").alias("ps"),
        F.lit(0).cast("bigint").alias("ss"),
        F.lit(0).cast("bigint").alias("n"),
        F.lit(None).cast("string").alias("k1"),
        F.lit(None).cast("int").alias("i1"),
        F.lit(None).cast("string").alias("k2"),
    )

    def step(acc: Column, e: Column) -> Column:
        kind = e["kind"]
        after_intensifier = F.coalesce(acc["k1"] == "intensifier", F.lit(False))
        m = F.when(after_intensifier, F.coalesce(acc["i1"], F.lit(100))).otherwise(F.lit(100)).cast("bigint")
        negated = F.coalesce(acc["k1"] == "negator", F.lit(False)) | (
            after_intensifier & F.coalesce(acc["k2"] == "negator", F.lit(False))
        )
        raw = F.coalesce(e["polarity"], F.lit(0)).cast("bigint") * m
        clamped = F.when(raw > 10000, F.lit(10000).cast("bigint")).when(raw < -10000, F.lit(-10000).cast("bigint")).otherwise(raw)
        score = F.when(negated, -clamped).otherwise(clamped * 2)
        subj_raw = F.coalesce(e["subjectivity"], F.lit(0)).cast("bigint") * m
        subj = F.when(subj_raw > 10000, F.lit(10000).cast("bigint")).otherwise(subj_raw)
        is_term = F.coalesce(kind == "term", F.lit(False))
        return F.struct(
            (acc["ps"] + F.when(is_term, score).otherwise(0)).alias("ps"),
            (acc["ss"] + F.when(is_term, subj).otherwise(0)).alias("ss"),
            (acc["n"] + F.when(is_term, 1).otherwise(0)).alias("n"),
            kind.alias("k1"),
            e["intensity"].alias("i1"),
            acc["k1"].alias("k2"),
        )

    # One lookup per word; words outside the lexicon become null entries.
    entries = F.transform(words, lambda w: lexicon_entry(lexicon, w))
    return F.when(text.isNotNull(), F.aggregate(entries, zero, step))


def sentiment_scores(folded: Column) -> tuple[Column, Column]:
    """``(polarity, subjectivity)`` from an evaluated fold; null when the text was null."""
    n = folded["n"]
    polarity = F.when(n == 0, F.lit(0.0)).otherwise(folded["ps"].cast("double") / (n.cast("double") * 20000.0))
    subjectivity = F.when(n == 0, F.lit(0.0)).otherwise(folded["ss"].cast("double") / (n.cast("double") * 10000.0))
    return polarity, subjectivity
