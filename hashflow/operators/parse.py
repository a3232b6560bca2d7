"""Classify landed feed lines and extract typed status fields.

Each landed line gets one parse class, the first that matches:

``blank``      the value is empty or only white space
``malformed``  the trimmed value is not exactly one JSON document
``no_text``    not an object, or no top-level ``text`` key
``bad_text``   ``text`` is null or not a string
``ok``         a status (empty text is ok)

Classification is a narrow, per-row projection.  Copies of a line (rows with
the same ``line_id``) are removed *after* projecting to the needed columns
and applying any selection, so the de-duplication shuffle carries as little
as possible.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashflow.functions import evaluate_once
from hashflow.functions import json_fields as J

PARSE_CLASSES = ("blank", "malformed", "no_text", "bad_text", "ok")

STATUS_FIELDS = ("status_id", "created_at", "lang", "lon", "lat", "author_id", "text")

DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def _allow_duplicate_keys(df: DataFrame) -> None:
    # A repeated key keeps its last value, as most JSON readers do.
    df.sparkSession.conf.set(DUPLICATE_KEYS_CONF, "true")


def _parse_status(value: Column, doc: Column) -> Column:
    text_type = J.json_type(doc, "$.text")
    return (
        F.when(J.is_blank(value), "blank")
        .when(doc.isNull(), "malformed")
        .when(J.field(doc, "$.text").isNull(), "no_text")
        .when(text_type != "STRING", "bad_text")
        .otherwise("ok")
    )


def _status_columns(doc: Column) -> dict[str, Column]:
    return {
        "status_id": J.integer_field(doc, "$.id"),
        "created_at": J.epoch_millis_string(doc, "$.timestamp_ms"),
        "lang": J.string_field(doc, "$.lang"),
        "lon": J.number_field(doc, "$.coordinates.coordinates[0]"),
        "lat": J.number_field(doc, "$.coordinates.coordinates[1]"),
        "author_id": J.integer_field(doc, "$.user.id"),
        "text": J.string_field(doc, "$.text"),
    }


EXTRA_FIELDS = {
    "country": lambda d: J.string_field(d, "$.place.country_code"),
    "screen_name": lambda d: J.string_field(d, "$.user.screen_name"),
    "reply_to": lambda d: J.integer_field(d, "$.in_reply_to_status_id"),
    "delete_id": lambda d: J.integer_field(d, "$.delete.status.id"),
    "limit_track": lambda d: J.integer_field(d, "$.limit.track"),
}


def classify_lines(lines: DataFrame, value: str = "value", extra: tuple[str, ...] = ()) -> DataFrame:
    """Add ``parse_status`` and the status fields to every landed line (no de-duplication).

    Status fields are null unless the line is ``ok``.  ``extra`` names further
    typed fields to read while the line is parsed: ``country``,
    ``screen_name``, ``reply_to``, ``delete_id`` (a delete notice) and ``limit_track``
    (a rate-limit notice); those are read from any parsed object.

    Each line is parsed once; the class and fields are produced together so
    that selections on them never parse the line again.
    """
    _allow_duplicate_keys(lines)
    staged = evaluate_once(lines, _trimmed=J.strip_white(F.col(value)))
    staged = evaluate_once(staged, _pair=J.parse_with_mark(F.col("_trimmed")))
    staged = evaluate_once(staged, _doc=J.whole_document(F.col("_pair"), F.col("_trimmed")))
    doc = F.col("_doc")
    staged = evaluate_once(staged, parse_status=_parse_status(F.col(value), doc))
    ok = F.col("parse_status") == "ok"
    fields = {name: F.when(ok, expr) for name, expr in _status_columns(doc).items()}
    valid = F.col("parse_status").isin("no_text", "bad_text", "ok")
    for name in extra:
        fields[name] = F.when(valid, EXTRA_FIELDS[name](doc))
    return evaluate_once(staged, **fields).drop("_trimmed", "_pair", "_doc")


def distinct_lines(df: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per line id.

    Rows sharing a line id are exact copies, so a whole-row ``distinct`` keeps
    one per id; it runs as a hash aggregate on the row (no sort), and a scan
    already partitioned by ``key`` needs no further shuffle.
    """
    return df.distinct()


def parse_statuses(lines: DataFrame) -> DataFrame:
    """One row per distinct line id: its parse class and, for ``ok`` lines, the status fields."""
    cols = ["line_id", "parse_status", *STATUS_FIELDS]
    return distinct_lines(classify_lines(lines).select(*cols))


def ok_statuses(lines: DataFrame, columns: tuple[str, ...] = ("line_id", *STATUS_FIELDS),
                extra: tuple[str, ...] = (), where: Column | None = None,
                then: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The ``ok`` lines as statuses, one per distinct line id.

    ``where`` (and then ``then``, a further narrow step such as a sentiment
    test) is applied before de-duplication, together with the projection to
    ``columns``, so only the selected statuses' needed columns are shuffled.
    """
    df = classify_lines(lines, extra=extra).where(F.col("parse_status") == "ok")
    if where is not None:
        df = df.where(where)
    if then is not None:
        df = then(df)
    return distinct_lines(df.select(*columns, *[e for e in extra if e not in columns]))


def count_rejects(lines: DataFrame) -> DataFrame:
    """Distinct lines per parse class, for the classes that occur."""
    classes = distinct_lines(classify_lines(lines).select("line_id", "parse_status"))
    return classes.groupBy("parse_status").agg(F.count("*").alias("lines"))


def ingest_statuses(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed lines into a typed statuses table and a quarantine of the rest.

    Returns ``(statuses, quarantine)``.  Statuses carry ``landed_at``; the
    quarantine keeps the raw value with its class.  Both have one row per line id.
    """
    classified = classify_lines(lines)
    statuses = distinct_lines(
        classified.where(F.col("parse_status") == "ok").select("line_id", *STATUS_FIELDS, "landed_at")
    )
    quarantine = distinct_lines(
        classified.where(F.col("parse_status") != "ok").select(
            "line_id", "parse_status", "landed_at", "landed_file", "value"
        )
    )
    return statuses, quarantine
