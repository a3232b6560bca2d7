import pytest

from hashflow.operators.filters import filter_feed, filter_track
from hashflow.operators.rules import match_track_rules

# Made-up statuses placed on and around the preset boxes.
ROWS = [
    (1, "en", -74.0, 40.7, "Heavy rain today"),
    (2, "en", -130.0, -20.0, "corner #edge"),
    (3, "en", -150.0, 61.2, "rain, so HEAVY"),
    (4, "es", 2.17, 41.39, "lluvia #tiempo"),
    (5, "en", None, None, "heavy rain #wet"),
    (6, None, -74.0, 40.7, "heavy training"),
    (7, "en", 100.1, 0.0, "outside"),
]
SCHEMA = "line_id bigint, lang string, lon double, lat double, text string"


@pytest.fixture()
def statuses(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def ids(df):
    return sorted(r.line_id for r in df.collect())


@pytest.mark.parametrize(
    "kwargs, expected",
    [
        (dict(preset="english"), [1, 2, 3, 5, 7]),
        (dict(preset="wide"), [1, 2]),
        (dict(preset="north_america"), [1, 3]),
        (dict(preset=None, terms=["heavy rain"]), [1, 3, 5]),
        (dict(preset=None, terms=["#"]), [2, 4, 5]),
        (dict(preset="wide", terms=["heavy rain"], combine="any"), [1, 2, 3, 5]),
        (dict(preset="wide", terms=["heavy rain"], combine="all"), [1]),
        (dict(preset=None), [1, 2, 3, 4, 5, 6, 7]),
    ],
)
def test_feed_selections(statuses, kwargs, expected):
    assert ids(filter_feed(statuses, **kwargs)) == expected


def test_track_terms_default(statuses):
    assert ids(filter_track(statuses)) == [1, 2, 3, 4, 5]


def test_stored_rules(spark, statuses):
    rules = spark.createDataFrame(
        [
            (1, "wide", ["en"], [(-130.0, -20.0, 100.0, 50.0)], [], "any", True),
            (2, "none", None, None, None, "any", True),
            (3, "strict", ["en"], [(-75.0, 40.0, -73.0, 41.0)], ["rain"], "all", True),
            (4, "off", ["en"], None, None, "any", False),
        ],
        "rule_id bigint, name string, languages array<string>, "
        "boxes array<struct<west:double,south:double,east:double,north:double>>, terms array<string>, "
        "combine string, active boolean",
    )
    pairs = sorted((r.rule_id, r.line_id) for r in match_track_rules(statuses, rules, keep=()).collect())
    assert pairs == [(1, 1), (1, 2)] + [(2, i) for i in range(1, 8)] + [(3, 1)]
