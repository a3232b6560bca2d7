import pytest

from hashflow.operators.sentiment import filter_negative, score_sentiment

# A small made-up lexicon (values in hundredths) and the scores each text must get.
LEXICON = [
    ("good", "term", 70, 60, None), ("great", "term", 80, 75, None), ("best", "term", 100, 30, None),
    ("bad", "term", -70, 65, None), ("slow", "term", -30, 40, None), ("stupid", "term", -80, 100, None),
    ("idiot", "term", -80, 80, None), ("very", "intensifier", None, None, 130), ("not", "negator", None, None, None),
    ("no", "negator", None, None, None), ("never", "negator", None, None, None),
    ("isn't", "negator", None, None, None),
]
EXPECTED = [
    ("good", 0.7, 0.6), ("bad", -0.7, 0.65), ("not good", -0.35, 0.6), ("very bad", -0.91, 0.845),
    ("not very bad", 0.455, 0.845), ("great but slow", 0.25, 0.575), ("good bad", 0.0, 0.625),
    ("very best", 1.0, 0.39), ("plain", 0.0, 0.0), ("Isn't good", -0.35, 0.6), ("isn' good'", 0.7, 0.6),
    ("", 0.0, 0.0), (None, None, None),
]


@pytest.fixture()
def scored(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(EXPECTED)], "line_id bigint, text string")
    return score_sentiment(df, LEXICON)


def test_scores(scored):
    got = {r.line_id: (r.polarity, r.subjectivity) for r in scored.collect()}
    for i, (_, p, s) in enumerate(EXPECTED):
        if p is None:
            assert got[i] == (None, None)
        else:
            assert got[i][0] == pytest.approx(p, abs=1e-12) and got[i][1] == pytest.approx(s, abs=1e-12)


def test_negative_is_strict(scored):
    assert sorted(r.text for r in filter_negative(scored).collect()) == ["Isn't good", "bad", "not good", "very bad"]


def test_large_lexicons_find_every_word(spark):
    words = ["w" + "".join(chr(97 + int(d)) for d in str(i)) for i in range(5000)]
    lexicon = [(w, "term", i % 100, 50, None) for i, w in enumerate(words)]
    df = spark.createDataFrame([(i, w + " zzz") for i, w in enumerate(words)], "line_id bigint, text string")
    for r in score_sentiment(df, lexicon).collect():
        assert (r.polarity, r.subjectivity) == (pytest.approx(r.line_id % 100 / 100), 0.5)
