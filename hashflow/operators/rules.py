"""Stored feed rules, found through an index instead of trying every rule on every status.

Each rule is listed under keys that a status must have to be selected by it: a word of each track term, the map cells of
each box, its languages. A status is joined with the rules of its own keys, and only those are tested. The work for a
status so depends on the rules that come near it, not on how many are stored, and Spark broadcasts the index only while
it is small.

The rules of matching are those of ``hashflow.operators.filters``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashflow.functions import evaluate_once
from hashflow.functions import text as X

SIGN = r"[^\p{L}\p{N}_-]"  # a character that is part of no track word
LEVELS = 10  # cell sizes of the map: 360 degrees, 180, 90, ...
EVERY_STATUS = ""  # the key that all statuses have


def _cell(level: Column, x: Column, y: Column) -> Column:
    return F.concat_ws(" ", F.lit("cell"), level, x, y)


def _cell_number(degrees: Column, level: Column) -> Column:
    """Which cell a coordinate is in; all places beyond the map share its outermost cells."""
    cells = F.pow(F.lit(2.0), level)
    return F.floor(F.greatest(F.lit(-1.0), F.least(cells, (degrees + 180) / 360 * cells))).cast("int")


def _box_keys(box: Column) -> Column:
    """The cells a box touches, in the finest size that is no smaller than the box: four, or a few more for the largest."""
    side = F.greatest(box["east"] - box["west"], box["north"] - box["south"], F.lit(1e-9))
    level = F.greatest(F.lit(0), F.least(F.lit(LEVELS - 1), F.floor(F.log2(F.lit(360.0) / side)))).cast("int")

    def cells(low: str, high: str) -> Column:
        return F.sequence(_cell_number(box[low], level), _cell_number(box[high], level))

    return F.flatten(F.transform(cells("west", "east"), lambda x: F.transform(
        cells("south", "north"), lambda y: _cell(level, x, y))))


def _term_key(words: Column, term: Column) -> Column:
    """The longest word of a term, as long words are rarer; the first character of a term without words."""
    longest = F.array_max(F.transform(words, lambda w: F.struct(F.length(w).alias("length"), w.alias("word"))))
    return F.coalesce(longest["word"], F.substring(F.lower(term), 1, 1))


def rule_index(track_rules: DataFrame) -> DataFrame:
    """``key, rule_id, name, languages, boxes, boxed, term, term_words`` of the active rules.

    A rule selects a status if one of its rows does: by language, by ``term`` if it has one, and by place if ``boxed``.
    """
    given = {name: F.coalesce(F.size(name) > 0, F.lit(False)) for name in ("languages", "boxes", "terms")}
    rules = track_rules.where("active").select(
        "rule_id", "name", "languages", "boxes", "terms", *[test.alias(f"has_{name}") for name, test in given.items()],
        F.when(F.col("combine").isin("any", "all"), F.col("combine") == "all")
        .otherwise(F.raise_error(F.concat(F.lit("combine must be 'any' or 'all', not "), "combine")).cast("boolean")).alias("all"))
    kept = ["rule_id", "name", "languages", "boxes"]
    none = F.lit(None).cast("string")
    by_term = rules.select(*kept, (F.col("all") & F.col("has_boxes")).alias("boxed"),
                           F.explode(F.array_distinct("terms")).alias("term")).where("term is not null")
    by_term = by_term.withColumn("term_words", X.track_words(F.col("term")))
    by_term = by_term.withColumn("key", _term_key(F.col("term_words"), F.col("term")))
    right_way = F.filter("boxes", lambda b: (b["west"] <= b["east"]) & (b["south"] <= b["north"]))
    by_box = rules.where("has_boxes and not (all and has_terms)").select(
        *kept, F.lit(True).alias("boxed"), none.alias("term"), F.lit(None).cast("array<string>").alias("term_words"),
        F.explode(F.array_distinct(F.flatten(F.transform(right_way, _box_keys)))).alias("key"))
    languages = F.transform("languages", lambda code: F.concat(F.lit("lang "), code))
    others = rules.where("not has_boxes and not has_terms").select(
        *kept, F.lit(False).alias("boxed"), none.alias("term"), F.lit(None).cast("array<string>").alias("term_words"),
        F.explode(F.when(F.col("has_languages"), F.array_distinct(languages)).otherwise(F.array(F.lit(EVERY_STATUS)))).alias("key"))
    return by_term.unionByName(by_box).unionByName(others)


def _status_keys(text: str) -> Column:
    # One lambda for all sizes keeps the generated code small enough for the JVM to compile.
    place = F.when(F.col("lon").isNotNull() & F.col("lat").isNotNull(), F.transform(
        F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda k: _cell(k, _cell_number(F.col("lon"), k), _cell_number(F.col("lat"), k))))
    signs = F.regexp_extract_all(F.lower(text), F.lit(SIGN), 0)
    other = F.array(F.lit(EVERY_STATUS), F.concat(F.lit("lang "), "lang"))
    parts = [F.coalesce(part, F.array().cast("array<string>")) for part in (F.col("_words"), signs, place)]
    return F.array_distinct(F.concat(other, *parts))


def rule_hits(statuses: DataFrame, track_rules: DataFrame, keep: tuple[str, ...] = (), text: str = "text") -> DataFrame:
    """``rule_id, name, line_id, term, in_box`` and the columns `keep`: what lets a status into a rule.

    One row for each track term that a selected status matches, and rows with a null term where the rule selects it
    without one (the same row may come more than once). ``in_box`` tells whether a box of the rule holds the status.
    """
    columns = dict.fromkeys(("line_id", "lang", "lon", "lat", text, *keep))
    keyed = evaluate_once(statuses.select(*columns), _words=X.track_words(F.col(text)))
    keyed = keyed.select("*", F.explode(_status_keys(text)).alias("_key"))
    index = rule_index(track_rules).select(F.struct("*").alias("_rule"), F.col("key").alias("_rule_key"))
    rule = F.col("_rule")
    spoken = F.coalesce(F.size(rule["languages"]) == 0, F.lit(True)) | F.array_contains(rule["languages"], F.col("lang"))
    in_box = F.coalesce(F.exists(rule["boxes"], lambda b: F.col("lon").between(b["west"], b["east"])
                                 & F.col("lat").between(b["south"], b["north"])), F.lit(False))
    matched = F.when(rule["term"].isNull(), True).when(
        F.size(rule["term_words"]) > 0, F.forall(rule["term_words"], lambda w: F.array_contains("_words", w))
    ).otherwise(F.instr(F.lower(text), F.lower(rule["term"])) > 0)
    found = keyed.join(index, F.col("_key") == F.col("_rule_key")).where(spoken & matched & (~rule["boxed"] | in_box))
    return found.select(rule["rule_id"].alias("rule_id"), rule["name"].alias("name"), "line_id",
                        rule["term"].alias("term"), in_box.alias("in_box"), *[c for c in keep if c != "line_id"])


def match_track_rules(statuses: DataFrame, track_rules: DataFrame, keep: tuple[str, ...] = ("status_id",),
                      text: str = "text") -> DataFrame:
    """One row per (rule, status) pair where an active rule selects the status, with the columns `keep`."""
    return rule_hits(statuses, track_rules, keep, text).select("rule_id", "line_id", "name", *keep).distinct()


def term_yield(statuses: DataFrame, track_rules: DataFrame, text: str = "text") -> DataFrame:
    """``rule_id, term, matched, only_term``: what each track term of the active rules brings in.

    ``matched`` counts the statuses its rule selects that match the term; ``only_term`` those of them that the rule would
    lose without the term, as no other term of the rule matches and no box lets them in.
    """
    listed = track_rules.where("active").select("rule_id", F.explode(F.array_distinct("terms")).alias("term"))
    either = track_rules.where("active").select("rule_id", (F.col("combine") == "any").alias("either"))
    hits = rule_hits(statuses, track_rules, text=text).where("term is not null")
    lines = hits.groupBy("rule_id", "line_id").agg(F.collect_set("term").alias("terms"), F.any_value("in_box").alias("in_box"))
    alone = (F.size("terms") == 1) & ~(F.col("either") & F.col("in_box"))
    counted = lines.join(either, "rule_id").select("rule_id", alone.alias("alone"), F.explode("terms").alias("term")) \
        .groupBy("rule_id", "term").agg(F.count("*").alias("matched"), F.count_if("alone").alias("only_term"))
    return listed.where("term is not null").join(counted, ["rule_id", "term"], "left").na.fill(0, ["matched", "only_term"])
