"""Operators over tables of documents on small tables made up for these tests, odd rows included."""

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hashflow.llm.components import connected
from hashflow.llm.decontamination import drop_leaks, find_leaks
from hashflow.llm.fingerprints import count_differences, digests, with_next_text
from hashflow.llm.line_dedup import drop_boilerplate
from hashflow.llm.near_duplicates import drop_near_duplicates, near_duplicates
from hashflow.llm.packing import pack, token_pieces
from hashflow.llm.token_ids import tokenizer_file

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)], schema)


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n))


def shingle_sets(texts):
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        yield {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "two words", "Two  WORDS", "two word"]
    for _ in range(6):
        base = sentence(rng, 120).split()
        for k in range(12):  # copies that drift apart, so that groups hang together by chains
            base[rng.randrange(120)] = "changed"
            texts.append(" ".join(base))
            texts.append(" ".join(base) if k % 4 == 0 else sentence(rng, 20))
    sets, group = list(shingle_sets(texts)), list(range(len(texts)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                x, y = sorted((root(i), root(j)))
                group[y] = x
    found = {r.id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, texts), 85).collect()}
    assert found == {i: (len(s), root(i)) for i, s in enumerate(sets)}


def test_rows_without_an_id_stay_and_hide_no_others(spark):
    text, other = "one text that stands here several times over", "another text that nobody else has written"
    rows = [(5, text), (None, text), (3, text), (None, other), (7, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = sorted(map(str, map(tuple, drop_near_duplicates(docs).collect())))
    assert kept == sorted(map(str, [(3, text), (None, text), (None, other), (7, None), (None, None)]))


def test_long_chains_are_one_component(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1000, 1001)]
    found = {r.id: r.root for r in connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(1, 301)} | {1001: 1000}
    assert connected(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_boilerplate_goes_and_everything_else_stays(spark):
    texts = [f"Menu\nown line {i}\n\n  Menu \nend {i}" for i in range(20)] + [None, "", "Menu"]
    docs = documents(spark, texts).withColumnRenamed("lang", "lines").withColumnRenamed("n_chars", "host")
    out = drop_boilerplate(docs)
    assert out.columns == docs.columns
    got = {r.doc_id: r.text for r in out.collect()}
    assert got == {i: f"own line {i}\n\nend {i}" for i in range(20)} | {20: None, 21: "", 22: ""}


def test_long_lines_and_lines_of_small_sites_are_boilerplate_at_a_lower_count(spark):
    notice = "This site is run by volunteers, who thank you for reading and for telling others about it."
    large = [(f"{notice if i < 6 else i}\n{'Yes.' if i < 12 else -i}\nown {i}", "large") for i in range(200)]
    small = [(f"Home\nown {i}", "small") for i in range(4)] + [("a long page\nfirst", "two"), ("a long page\nsecond", "two")]
    docs = spark.createDataFrame(large + small, "text string, source string")
    left = [(r.source, line) for r in drop_boilerplate(docs, count_as="n").collect() for line in r.text.split("\n")]
    assert ("large", notice) not in left and left.count(("large", "Yes.")) == 12
    assert ("small", "Home") not in left and left.count(("two", "a long page")) == 2


def test_copies_of_one_page_are_not_boilerplate(spark):
    texts = ["one\ntwo"] * 30 + [f"page {i}" for i in range(30)]
    assert {r.text for r in drop_boilerplate(documents(spark, texts)).collect()} == set(texts)


def test_benchmark_questions_are_found_with_other_values(spark):
    question = "A train leaves the old station at 9 and travels 120 km before it stops, how long does the whole journey take?"
    other = "a train leaves the old station at 11 and travels 85 miles before it stops, how long does the whole journey take"
    twice = "The farmer Tom has 5 brown cows and 5 white cows on the green field behind the house."
    rng = random.Random(6)
    texts = [question, f"{sentence(rng, 50)}\n{other} {sentence(rng, 50)}", sentence(rng, 300), None, "", "a train leaves",
             twice.replace("5", "8"), twice.replace("5", "8", 1)]
    benchmark = spark.createDataFrame([(1, question), (2, question), (3, None), (4, "short one"), (5, twice)], "item_id int, text string")
    docs = documents(spark, texts)
    leaks = {r.id: r.item_id for r in find_leaks(docs, benchmark).collect()}
    assert leaks == {0: 1, 1: 1, 6: 5} or leaks == {0: 1, 1: 1, 6: 5, 7: 5}
    assert {r.doc_id for r in drop_leaks(docs, benchmark).collect()} == set(range(8)) - set(leaks)
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_a_short_benchmark_question_does_not_shorten_the_runs_of_others(spark):
    long = "the old farmer walks slowly over the wide green field behind his house every single morning"
    benchmark = spark.createDataFrame([(1, long), (2, "why do cats sleep so long")], "item_id int, text string")
    texts = ["we saw the wide green field behind his car", "tell me why do cats sleep so long", f"see {long}"]
    assert {r.id: r.item_id for r in find_leaks(documents(spark, texts), benchmark).collect()} == {1: 2, 2: 1}


def test_short_and_numeric_benchmark_questions_are_found_as_a_whole(spark):
    short, numbers = "What is the capital of France?", "Add 3 red, 4 blue, 5 green, 6 pink, 7 grey, 8 gold, 9 teal"
    sums, general = "12 + 30 = ?", "How many legs does a spider named Tom have?"
    benchmark = spark.createDataFrame(list(enumerate([short, numbers, sums, general, "?"])), "item_id int, text string")
    texts = [f'They asked, "{short}" and left.', "What is the capital of Spain?", f"First: {numbers}.", "Is 12 + 30 = 42?", "12 + 31",
             "We ask: How many legs does a spider named Ann have? Eight.", f'They asked, "{general}"', "What is the capital of", "?"]
    leaks = {r.id: (r.runs, r.item_id) for r in find_leaks(documents(spark, texts), benchmark).collect()}
    assert leaks == {0: (1, 0), 2: (1, 1), 3: (1, 2), 5: (1, 3), 6: (1, 3)}


def test_most_digests_stay_when_a_word_is_put_in_at_the_start(spark):
    rng = random.Random(8)
    sentences = " ".join(f"{sentence(rng, 12)}." for _ in range(20))
    plain = " ".join(f"{sentence(rng, 9)} any" for _ in range(20))
    rows = spark.createDataFrame([(sentences,), (plain,)], "text string").select(
        digests(F.col("text")).alias("x"), digests(F.concat(F.lit("new "), "text")).alias("y"))
    assert [r.n for r in rows.select(F.size(F.array_intersect("x", "y")).alias("n")).collect()] == [19, 19]


@pytest.mark.parametrize("texts", [[], [None], ["", "word " * 5000, None, "a b c", "a b c"]])
def test_packing_places_all_tokens(spark, texts):
    pieces = token_pieces(documents(spark, texts), tokenizer_file("byte_bpe_50k.json"), capacity=64)
    rows = pack(pieces, 64).collect()
    assert {r.id for r in rows} == set(range(len(texts)))
    used = {}
    for r in rows:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in used.values():
        places.sort()
        assert [a for a, _ in places] == np.cumsum([0, *(n for _, n in places[:-1])]).tolist() and sum(n for _, n in places) <= 64
    assert all(r.ids_crc32 == zlib.crc32(b"\0\0\0\0") for r in rows if not texts[r.id])


def test_next_document_and_decoded_differences(spark):
    rng = random.Random(7)
    texts = ["\n".join(sentence(rng, 20) for _ in range(n)) for n in (1, 3, 8, 40, 400)] + [None, ""]
    docs = documents(spark, texts)
    rows = {r.id: r for r in with_next_text(docs).collect()}
    plain = [t or "" for t in texts]
    assert {i: (r.text, r.next_text) for i, r in rows.items()} == {i: (t, plain[(i + 1) % len(plain)]) for i, t in enumerate(plain)}
    pairs = with_next_text(docs).selectExpr("id", "'next' as kind", "found as x", "next_found as y")
    got = {r.id: r.differing for r in count_differences(pairs).collect()}
    assert got == {i: len(set(r.found) ^ set(r.next_found)) for i, r in rows.items()}
    assert with_next_text(docs.limit(0)).count() == 0
    assert docs.where("text is null or text = ''").select(digests("text").alias("d")).where("size(d) > 0").count() == 0
