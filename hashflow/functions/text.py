"""Text splitting rules of the feed, as Spark column expressions.

* Lines: a text is cut at ``\r\n``, ``\r`` or ``\n`` (``\r\n`` is one break),
  keeping empty pieces, as a line-oriented receiver sees it.
* Tokens: a line is cut at U+0020 only; tabs stay inside tokens and doubled
  spaces give empty tokens.
* Hashtags: any token containing ``#`` anywhere, kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_BREAK = r"\r\n|\r|\n"
TOKEN_BREAK = r"[ \r\n]"
# Possessive, so that the match needs no stack however long a word is.
SENTIMENT_WORD = r"\p{L}++(?:'\p{L}++)*+"
TRACK_WORD = r"[\p{L}\p{N}_-]+"
SHINGLE_WORD = r"[\p{L}\p{N}]+"
FOLDED_TAG = r"#([\p{L}\p{N}_]+)"
# A token start is the start of the text or a position after a space or line break.
TOKEN_START = r"(?<![^ \r\n])"
MENTION = TOKEN_START + r"@([A-Za-z0-9_]+)"
LINK_HOST = r"(?i)" + TOKEN_START + r"https?://([^/?# \r\n]*)"
RESHARE_ORIGIN = r"^RT @([A-Za-z0-9_]+):"


def text_lines(col: Column) -> Column:
    """The lines of a text, empty ones included; null text gives null."""
    return F.split(col, LINE_BREAK, -1)


def line_tokens(col: Column) -> Column:
    """The U+0020-separated tokens of one line, empty ones included."""
    return F.split(col, " ", -1)


def is_hashtag(col: Column) -> Column:
    return F.instr(col, "#") > 0


def hashtags_of_text(col: Column) -> Column:
    """All hashtag tokens of a whole text, in order.

    Splitting at spaces and line breaks at once gives the same non-empty
    tokens as splitting lines first, so one pass suffices when positions
    are not needed.
    """
    return F.filter(F.split(col, TOKEN_BREAK, -1), is_hashtag)


def hashtags_of_line(col: Column) -> Column:
    return F.filter(line_tokens(col), is_hashtag)


def sentiment_words(col: Column) -> Column:
    return F.regexp_extract_all(F.lower(col), F.lit(SENTIMENT_WORD), 0)


def track_words(col: Column) -> Column:
    return F.regexp_extract_all(F.lower(col), F.lit(TRACK_WORD), 0)


def folded_tags(col: Column) -> Column:
    """Case-folded tags: each ``#`` followed by letters, digits or ``_``."""
    return F.transform(
        F.regexp_extract_all(col, F.lit(FOLDED_TAG), 1),
        lambda t: F.concat(F.lit("#"), F.lower(t)),
    )


def mentions(col: Column) -> Column:
    """Lower-cased account names of tokens that start with ``@``."""
    return F.transform(F.regexp_extract_all(col, F.lit(MENTION), 1), F.lower)


def link_hosts(col: Column) -> Column:
    """Lower-cased hosts of tokens that start with http:// or https://; empty hosts dropped."""
    return F.filter(
        F.transform(F.regexp_extract_all(col, F.lit(LINK_HOST), 1), F.lower),
        lambda h: F.length(h) > 0,
    )


def reshare_origin(col: Column) -> Column:
    """The lower-cased origin account of a ``RT @name:`` text, else null."""
    name = F.regexp_extract(col, RESHARE_ORIGIN, 1)
    return F.when(name != "", F.lower(name))


def code_points(col: Column) -> Column:
    """Length in Unicode code points (Spark's ``char_length``)."""
    return F.char_length(col)
