"""Mixing sources against shares worked out one by one; the texts are made up for these tests."""

import random

import pytest
from hashflow.llm.source_mixing import fill_targets, mix_sources, mixed_texts


def shares(sizes, weights, total, epochs):
    target, open_sources = {}, {s for s in sizes if weights[s] > 0}
    while open_sources:
        left = total - sum(target.values())
        unit = left / sum(weights[s] for s in open_sources)
        above = {s for s in open_sources if unit * weights[s] >= epochs * sizes[s]}
        target |= {s: epochs * sizes[s] for s in above} if above else {s: unit * weights[s] for s in open_sources}
        open_sources = open_sources - above if above else set()
    return {s: target.get(s, 0) for s in sizes}


def test_targets_are_shared_by_weight_below_the_caps(spark):
    rng = random.Random(4)
    for total_share, epochs in ((1.5, 2), (0.3, 1), (3, 2), (1, 1), (0, 2)):
        sizes = {f"s{i}": rng.choice([0, 5, 100, 1000, 20000]) for i in range(12)}
        weights = {s: rng.choice([0, 1, 2, 3]) for s in sizes}
        table = spark.createDataFrame([(s, sizes[s], float(weights[s])) for s in sizes], "source string, size long, weight double")
        total = total_share * sum(sizes.values())
        found = {r.source: r.target for r in fill_targets(table, total, epochs).collect()}
        assert found == pytest.approx(shares(sizes, weights, total, epochs))


def test_sources_give_their_targets_to_the_word(spark):
    rng = random.Random(5)
    docs = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.choice([None, "", " x\n", "one  two\tthree four ", "w " * 40]), "extra", 1) for i in range(400)]
    table = spark.createDataFrame(docs, "doc_id long, source string, text string, copies string, size int")
    weights = spark.createDataFrame([("a", 1.0), ("b", 5.0), (None, 2.0)], "source string, weight double")
    mix = mix_sources(table, weights, share=0.9, epochs=3)
    rows = mix.collect()
    assert sorted(r.id for r in rows) == list(range(400))
    for source in ("a", "b", "c", None):
        mine = [r for r in rows if r.source == source]
        taken = sum(r.copies * r.size + r.rest for r in mine)
        assert {r.source_size for r in mine} == {sum(r.size for r in mine)}
        assert abs(taken - mine[0].target) <= 0.5
        assert sum(0 < r.rest < r.size for r in mine) <= 1
        assert all(r.copies * r.size + r.rest <= 3 * r.size for r in mine)
    assert set(map(tuple, rows)) == set(map(tuple, mix_sources(table.repartition(7), weights, share=0.9, epochs=3).collect()))
    texts = mixed_texts(table, mix)
    assert texts.columns == table.columns
    assert sum(len((r.text or "").split()) for r in texts.collect()) == sum(r.copies * r.size + r.rest for r in rows)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mix_sources(docs, spark.createDataFrame([], "source string, weight double")).collect() == []
