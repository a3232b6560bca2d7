from pyspark.sql import functions as F

from hashflow.functions import text as X
from hashflow.operators.counts import count_hashtags, count_messages, filter_repeated, top_k
from hashflow.operators.text import extract_hashtags, split_lines, tokenize_lines

# Made-up status texts with the awkward cases of the splitting rules.
TEXTS = ["#spark is fast #data", "#Spark #spark, C# #  #data", "a\t#tab #a#b", "one #data\ntwo #nl",
         "http://x.test/p#frag #año", "", "x\r\ny\rz\n", "  lead  trail  "]


def _df(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id bigint, text string")


def test_lines_and_tokens_round_trip(spark):
    df = _df(spark, TEXTS)
    lines = split_lines(df)
    back = lines.groupBy("line_id").agg(F.array_join(F.array_sort(F.collect_list(F.struct("line_no", "line"))).getField("line"), "\n").alias("t"))
    got = {r.line_id: r.t for r in back.collect()}
    for i, t in enumerate(TEXTS):
        assert got[i] == t.replace("\r\n", "\n").replace("\r", "\n")
    tokens = tokenize_lines(lines)
    rejoined = tokens.groupBy("line_id", "line_no").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("token_no", "token"))).getField("token"), " ").alias("l"))
    expect = {(r.line_id, r.line_no): r.line for r in lines.collect()}
    assert {(r.line_id, r.line_no): r.l for r in rejoined.collect()} == expect


def test_hashtag_rule_keeps_any_token_with_hash(spark):
    tags = [r.hashtag for r in extract_hashtags(_df(spark, TEXTS[:5])).orderBy("line_id", "line_no", "token_no").collect()]
    assert tags == ["#spark", "#data", "#Spark", "#spark,", "C#", "#", "#data", "a\t#tab", "#a#b", "#data", "#nl",
                    "http://x.test/p#frag", "#año"]


def test_board_order_and_ties(spark):
    board = top_k(count_hashtags(_df(spark, TEXTS[:5])), "hashtag", "hashtag_count", 10).collect()
    assert [(r.rank, r.hashtag, r.hashtag_count) for r in board] == [
        (1, "#data", 3), (2, "#", 1), (3, "#Spark", 1), (4, "#a#b", 1), (5, "#año", 1), (6, "#nl", 1),
        (7, "#spark", 1), (8, "#spark,", 1), (9, "C#", 1), (10, "a\t#tab", 1)]


def test_repeated_lines_rules(spark):
    texts = ["same", "same", "twice", "twice", "", "", "", None, "same", "Same", "same ", "head\nfoot", "foot",
             "x\r\nfoot", "foot", " ", " ", " "]
    totals = filter_repeated(count_messages(_df(spark, texts)))
    got = {r.tweet: r.tweet_count for r in totals.collect()}
    assert got == {"same": 3, "foot": 4, " ": 3}


def test_mentions_links_and_origins(spark):
    df = spark.createDataFrame([("RT @Ann_1: hi @bob, mail@x.y @ https://Ex.Test/p?q http://h.io#f HTTPS://",)], "t string")
    r = df.select(X.mentions(F.col("t")).alias("m"), X.link_hosts(F.col("t")).alias("h"),
                  X.reshare_origin(F.col("t")).alias("o"), X.folded_tags(F.lit("#A#b ##c C# #Año,")).alias("f")).first()
    assert r.m == ["ann_1", "bob"]
    assert r.h == ["ex.test", "h.io"]
    assert r.o == "ann_1"
    assert r.f == ["#a", "#b", "#c", "#año"]
