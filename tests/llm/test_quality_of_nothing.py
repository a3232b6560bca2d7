"""Quality rules from a sample without rows."""

from hashflow.llm.quality import score_quality, train_quality


def test_an_empty_sample_gives_every_text_one_half(spark):
    rules = train_quality(spark.createDataFrame([], "doc_id long, text string, label int"))
    docs = spark.createDataFrame([(1, "made up"), (2, None)], "doc_id long, text string")
    assert [abs(r.score - 0.5) < 0.01 for r in score_quality(docs, rules).collect()] == [True, True]
    assert score_quality(docs.limit(0), rules).collect() == []
