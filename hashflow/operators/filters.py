"""Feed selection: language, bounding boxes and track terms, combined into one predicate.

Rules of matching:

* Language codes match exactly; a null language matches nothing.
* Boxes are ``(west, south, east, north)``, inclusive, tested on the point
  ``(lon, lat)``; a null coordinate matches nothing.  Boxes are OR-ed.
* Track terms are OR-ed and case-insensitive.  The words of a text or term
  are the runs of Unicode letters, digits, ``_`` and ``-`` in its lower-cased
  form; a term with words matches when all its words occur in the text, in
  any order.  A term without words (such as ``#``) is a substring test.
* ``combine='any'`` keeps language AND (box OR term); ``combine='all'``
  keeps all given tests.  A selection that is not given is left out, and
  no selection at all keeps every status.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashflow.functions import text as X

Box = tuple[float, float, float, float]


@dataclass(frozen=True)
class FeedSelection:
    languages: tuple[str, ...] | None = None
    boxes: tuple[Box, ...] | None = None
    terms: tuple[str, ...] | None = None
    combine: str = "any"
    extra: dict = field(default_factory=dict, compare=False)


# Feed presets: the endpoint selections of the hashtag and repeated-line jobs.
WIDE_BOX: Box = (-130.0, -20.0, 100.0, 50.0)
NORTH_AMERICA_BOX: Box = (-166.7, 9.1, -49.2, 72.2)
PRESETS = {
    "wide": FeedSelection(languages=("en",), boxes=(WIDE_BOX,)),
    "north_america": FeedSelection(languages=("en",), boxes=(NORTH_AMERICA_BOX,)),
    "english": FeedSelection(languages=("en",)),
}

TRACK_WORDS_COL = "_track_words"


def _or(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def _and(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def language_condition(languages, lang: str = "lang") -> Column:
    return F.coalesce(F.col(lang).isin(list(languages)), F.lit(False))


def bbox_condition(boxes, lon: str = "lon", lat: str = "lat") -> Column:
    tests = [
        F.col(lon).between(float(w), float(e)) & F.col(lat).between(float(s), float(n))
        for (w, s, e, n) in boxes
    ]
    return F.coalesce(_or(tests), F.lit(False))


def term_condition(term: str, text_words: Column, text: Column) -> Column:
    words = X.track_words(F.lit(term))
    return F.when(
        F.size(words) > 0,
        F.forall(words, lambda w: F.array_contains(text_words, w)),
    ).otherwise(F.coalesce(F.instr(F.lower(text), F.lower(F.lit(term))) > 0, F.lit(False)))


def track_condition(terms, text: str = "text", words: Column | None = None) -> Column:
    text_col = F.col(text)
    words = X.track_words(text_col) if words is None else words
    return F.coalesce(_or([term_condition(t, words, text_col) for t in terms]), F.lit(False))


def selection_condition(sel: FeedSelection, text: str = "text", words: Column | None = None) -> Column:
    """One boolean column for a feed selection (see the module rules)."""
    lang = language_condition(sel.languages) if sel.languages else None
    box = bbox_condition(sel.boxes) if sel.boxes else None
    term = track_condition(sel.terms, text, words) if sel.terms else None
    if sel.combine not in ("any", "all"):
        raise ValueError(f"combine must be 'any' or 'all', not {sel.combine!r}")
    if sel.combine == "all":
        parts = [c for c in (lang, box, term) if c is not None]
    else:
        place = [c for c in (box, term) if c is not None]
        parts = [c for c in (lang, _or(place) if place else None) if c is not None]
    return _and(parts) if parts else F.lit(True)


def _with_words(df: DataFrame, needed: bool, text: str) -> DataFrame:
    return df.withColumn(TRACK_WORDS_COL, X.track_words(F.col(text))) if needed else df


def filter_language(statuses: DataFrame, languages=("en",)) -> DataFrame:
    return statuses.where(language_condition(languages))


def filter_bbox(statuses: DataFrame, boxes=(WIDE_BOX,)) -> DataFrame:
    return statuses.where(bbox_condition(boxes))


def filter_track(statuses: DataFrame, terms=("rain", "heavy rain", "#"), text: str = "text") -> DataFrame:
    df = _with_words(statuses, True, text)
    return df.where(track_condition(terms, text, F.col(TRACK_WORDS_COL))).drop(TRACK_WORDS_COL)


def resolve_selection(preset: str | None = None, languages=None, boxes=None, terms=None,
                      combine: str | None = None) -> FeedSelection:
    """A preset, with any given selection replacing the preset's one."""
    base = PRESETS[preset] if preset else FeedSelection()
    return FeedSelection(
        languages=tuple(languages) if languages is not None else base.languages,
        boxes=tuple(tuple(b) for b in boxes) if boxes is not None else base.boxes,
        terms=tuple(terms) if terms is not None else base.terms,
        combine=combine or base.combine,
    )


def filter_feed(statuses: DataFrame, preset: str | None = "wide", languages=None, boxes=None,
                terms=None, combine: str | None = None, text: str = "text") -> DataFrame:
    """Statuses kept by a feed selection: a named preset and/or explicit tests."""
    sel = resolve_selection(preset, languages, boxes, terms, combine)
    df = _with_words(statuses, bool(sel.terms), text)
    words = F.col(TRACK_WORDS_COL) if sel.terms else None
    out = df.where(selection_condition(sel, text, words))
    return out.drop(TRACK_WORDS_COL) if sel.terms else out
