"""Typed access to fields of landed JSON lines, evaluated in the JVM.

A landed line is parsed once into a VARIANT.  A field is read only when its
JSON type is the expected one; a field that is absent or of another JSON type
reads as null, so ``"text": 42`` is never turned into the string ``"42"``.

Spark's JSON-to-variant parser stops after the first complete value, so a
line such as ``{"text":"a"}}`` would parse.  :func:`whole_document` parses the
line as the first of two array elements, the second being a hash of the line:
whatever follows the first value keeps the hash from being found there.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII controls 9-13 and 28-31,
# NEL, and the Unicode separator categories.
WHITE_SPACE = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]"

# Epoch milliseconds of the years 1 to 9999; other values are no timestamp.
MIN_MILLIS, MAX_MILLIS = -62_135_596_800_000, 253_402_300_799_999

NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")


def strip_white(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode aware).

    Only the first and last characters are tested on most lines; the
    replacement runs on padded lines alone.
    """
    padded = F.substring(col, 1, 1).rlike(WHITE_SPACE) | F.substring(col, -1, 1).rlike(WHITE_SPACE)
    return F.when(padded, F.regexp_replace(col, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")).otherwise(col)


def is_blank(col: Column) -> Column:
    return F.coalesce(col, F.lit("")).rlike(rf"^{WHITE_SPACE}*$")


def parse_with_mark(trimmed: Column) -> Column:
    """A VARIANT array of the line's value and its hash; see :func:`whole_document`."""
    return F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit(","), F.xxhash64(trimmed).cast("string"), F.lit("]")))


def whole_document(pair: Column, trimmed: Column) -> Column:
    """The line's value as a VARIANT, or null if the line is anything but exactly one JSON value."""
    return F.when(F.try_variant_get(pair, "$[1]", "bigint") == F.xxhash64(trimmed), field(pair, "$[0]"))


def field(v: Column, path: str) -> Column:
    """The sub-value at a JSON path, as a VARIANT (null when absent)."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column, path: str) -> Column:
    """Spark's name for the JSON type at ``path``: STRING, BIGINT, OBJECT<...>, VOID for null."""
    return F.schema_of_variant(field(v, path))


def string_field(v: Column, path: str) -> Column:
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def integer_field(v: Column, path: str) -> Column:
    return F.when(json_type(v, path) == "BIGINT", F.try_variant_get(v, path, "bigint"))


def number_field(v: Column, path: str) -> Column:
    t = json_type(v, path)
    return F.when(t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL"), F.try_variant_get(v, path, "double"))


def epoch_millis_string(v: Column, path: str) -> Column:
    """A string field holding epoch milliseconds, as a TIMESTAMP; null outside the years 1 to 9999."""
    s = string_field(v, path)
    ms = F.when(s.rlike(r"^-?[0-9]{1,18}$"), s.cast("bigint"))
    return F.timestamp_millis(F.when(ms.between(MIN_MILLIS, MAX_MILLIS), ms))
