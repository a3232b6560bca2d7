"""Decoding of the dashboard's form fields: Python list literals.

The dashboard receives ``label`` and ``data`` as Python list literals, such
as ``['#a', 'x y']`` and ``[5, 3]`` (Python 2 clients send ``[u'#a']``).
Python's literal grammar (quotes, escapes, string prefixes) has no Spark SQL
equivalent, so each field is decoded by Python's own literal evaluator in an
Arrow-batched pandas UDF.  Only literals are evaluated, never code.
"""

from __future__ import annotations

import ast

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from hashflow.functions.shipping import by_value
from pyspark.sql import types as T

DECODED = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("counts", T.ArrayType(T.LongType())),
    ]
)


def _joined_surrogates(text: str) -> str:
    """Python 2 literals write a character beyond U+FFFF as two escapes; make it one character."""
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le")


def _literal_list(text: str, item_type: type):
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if not isinstance(value, list):
        return None
    try:
        value = [_joined_surrogates(x) if isinstance(x, str) else x for x in value]
    except UnicodeDecodeError:  # half of a surrogate pair is no character
        return None
    for x in value:
        if item_type is int:
            if not isinstance(x, int) or isinstance(x, bool) or not (-(2**63) <= x < 2**63):
                return None
        elif not isinstance(x, item_type):
            return None
    return value


def decode_post(label: str | None, data: str | None) -> tuple[str, list | None, list | None]:
    """Status and decoded lists of one post, by the first failing check."""
    if data is None:
        return ("no_data", None, None)
    if label is None:
        return ("no_label", None, None)
    labels = _literal_list(label, str)
    counts = _literal_list(data, int)
    if labels is None or counts is None:
        return ("bad_literal", None, None)
    if len(labels) != len(counts):
        return ("length_mismatch", None, None)
    return ("ok", labels, counts)


@F.pandas_udf(DECODED)
def _decode(label: pd.Series, data: pd.Series) -> pd.DataFrame:
    out = [decode_post(lab if isinstance(lab, str) else None, dat if isinstance(dat, str) else None)
           for lab, dat in zip(label, data)]
    return pd.DataFrame(out, columns=["status", "labels", "counts"])


def decode_fields(label: Column, data: Column) -> Column:
    """``struct(status, labels, counts)`` of a post's ``label`` and ``data`` fields."""
    return _decode(label, data)


by_value(__name__)
