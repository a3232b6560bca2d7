"""Document fingerprints that tell how much two versions differ: invertible Bloom lookup sketches of paragraphs.

A text is a set of digests of short runs of words. A run ends with its line, its sentence or a word in y, so the text itself
says where, and runs are the same again soon after an edit, also in text without sentences. A digest is
added (by exclusive or) to three cells of a small table. Adding the tables of two texts takes away what they share and
leaves the digests in which they differ. A cell with a single digest gives it away, for a digest holds a check of itself;
taking it out of its other cells frees more cells, until all differing digests are recovered. Long texts have more tables,
and some bits of a digest choose among them. If a table gets stuck, its digests alone are hashed anew and dealt to two
tables, and what even these don't give back is counted. All of this is done by SQL expressions inside one row; no text is
grouped or sent to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN = 32  # words in a digest at most
#: Words that end no run, as long as another word of the line follows, and then one more word.
_RUN = r"(?:\S++(?<![.!?y])[^\S\n]++(?=\S)){0,%d}+\S++[^\S\n]*+" % (RUN - 1)
DIGESTS_PER_TABLE = 8  # at the first try, if two texts have nothing in common
_ROUNDS = 8

#: A digest is 40 bits of a hash and 24 bits that check them.
_IS_DIGEST = "xxhash64(shiftrightunsigned(c, 24)) & 16777215L = c & 16777215L"
#: The cells of a table, three rows of eight, each as the condition that a digest d belongs to it.
_CELLS = [f"d & {7 << 24 + 6 * row}L = {cell << 24 + 6 * row}L" for row in range(3) for cell in range(8)]


def digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's runs of words; none for a blank text."""
    runs = F.regexp_extract_all(text, F.lit(_RUN), F.lit(0))
    hashes = F.transform(runs, lambda run: F.xxhash64(F.rtrim(run)))
    return F.array_distinct(F.transform(hashes, _as_digest))


def _as_digest(h: Column) -> Column:
    check = F.xxhash64(F.shiftrightunsigned(h, 24)).bitwiseAND(F.lit((1 << 24) - 1))
    return h.bitwiseAND(F.lit(-(1 << 24))).bitwiseOR(check)


def _table(found: str) -> str:
    """SQL: the cells of the table that holds the digests of an array."""
    return "array({})".format(", ".join(f"aggregate(filter({found}, d -> {cell}), 0L, (a, d) -> a ^ d)" for cell in _CELLS))


def fingerprint(found: str) -> Column:
    """A text's table of 24 cells as hexadecimal digits, for a column of digests."""
    return F.expr(f"array_join(transform({_table(found)}, c -> lpad(hex(c), 16, '0')), '')")


def _recovered(own: str) -> str:
    """SQL: how many digests the table of an array gives back; null if peeling gets stuck.

    `rest` is what all digests that are still in the table add up to, so a table is done when that is 0.
    """
    add = "0L, (a, d) -> a ^ d"
    taken = "array({})".format(", ".join(f"aggregate(filter(p, d -> {cell}), s.cells[{i}], (a, d) -> a ^ d)" for i, cell in enumerate(_CELLS)))
    # One round: the digests that stand alone in a cell are taken out of all their cells, unless they are the last ones.
    step = (
        f"transform(array(array_distinct(filter(s.cells, c -> c != 0 and {_IS_DIGEST}))), p -> transform(array(s.rest ^ aggregate(p, {add})), rest -> "
        f"named_struct('cells', if(rest = 0 or size(p) = 0, s.cells, {taken}), 'found', s.found + size(p), 'rest', rest, 'stuck', size(p) = 0))[0])[0]"
    )
    return (
        f"if(aggregate({own}, {add}) = 0, 0, aggregate(sequence(1, {_ROUNDS}), "
        f"named_struct('cells', {_table(own)}, 'found', 0, 'rest', aggregate({own}, {add}), 'stuck', false), "
        f"(s, r) -> if(s.rest = 0 or s.stuck, s, {step}), s -> if(s.rest = 0, s.found, null)))"
    )


def differing(x: str, y: str) -> Column:
    """How many digests two texts differ in, for two columns of digests.

    What the texts share is in their tables twice and cancels out.
    """
    both = f"concat({x}, {y})"
    # Dealt out in two steps, so that a long text's digests aren't gone through once for each of its many tables.
    heaps, bits = f"int(ceil(sqrt(1 + size({x}) div {DIGESTS_PER_TABLE} + size({y}) div {DIGESTS_PER_TABLE})))", "shiftrightunsigned(d, 44)"
    dealt = f"transform(sequence(0, n - 1), h -> filter({both}, d -> {bits} % n = h))"
    own = f"flatten(transform({dealt}, heap -> transform(sequence(0, n - 1), t -> filter(heap, d -> {bits} div n % n = t))))"
    anew = f"transform(own, d -> xxhash64(d) & {-1 << 24}L | xxhash64(shiftrightunsigned(xxhash64(d), 24)) & 16777215L)"
    halves = f"transform(array({anew}), all -> transform(array(0L, 1L), half -> filter(all, d -> shiftrightunsigned(d, 63) = half)))[0]"
    again = f"aggregate(transform({halves}, part -> {_recovered('part')}), 0, (a, b) -> a + b)"
    counted = "2 * size(array_distinct(own)) - size(own)"  # no digest is there more than twice
    each = f"transform({own}, own -> coalesce({_recovered('own')}, {again}, {counted}))"
    return F.expr(f"transform(array({heaps}), n -> aggregate({each}, 0, (a, b) -> a + b))[0]")


def with_next_text(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(id, text, found, next_text, next_found, part, after): each document beside the one with the next id; the last one's is the first.

    `found` are a text's digests; rows are in order of `after` and id in each `part`. Documents are dealt out in ranges of ids, and the first of a range goes to the range
    before it, too.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    shares = F.array(*(F.lit(k / parts) for k in range(parts)))
    found = rows.agg(F.min("id").alias("first"), F.percentile_approx("id", shares, 10 * parts).alias("bounds")).first()
    if found["first"] is None:
        bounds = F.array(F.lit(0).cast("bigint"))
        last = 0
    else:
        starts = sorted({found["first"], *found["bounds"]})
        bounds, last = F.array(*map(F.lit, starts)).cast("array<bigint>"), len(starts) - 1
    part = F.size(F.filter(bounds, lambda b: b <= F.col("id"))) - 1
    rows = rows.withColumn("found", digests(F.col("text"))).withColumn("part", part)
    own = F.struct("part", F.lit(0).alias("after"))
    before = F.when(F.col("part") == 0, F.struct(F.lit(last).alias("part"), F.lit(1).alias("after"))).otherwise(
        F.struct((F.col("part") - 1).alias("part"), F.lit(1).alias("after")))
    places = F.when(F.array_contains(bounds, F.col("id")), F.array(own, before)).otherwise(F.array(own))
    placed = rows.select("id", "text", "found", F.explode(places).alias("place")).select("id", "text", "found", "place.*")
    following = F.lead(F.struct("text", "found")).over(Window.partitionBy("part").orderBy("after", "id"))
    return placed.withColumn("next", following).where("after = 0").select(
        "id", "text", "found", F.col("next.text").alias("next_text"), F.col("next.found").alias("next_found"), "part", "after")


def count_differences(pairs: DataFrame) -> DataFrame:
    """(id, kind, differing) of rows (id, kind, x, y) with two arrays of digests."""
    return pairs.select("id", "kind", differing("x", "y").alias("differing"))


def likeness(differing: str, x: str, y: str) -> Column:
    """Jaccard similarity of two texts' digests from how many differ; 1 for two texts without any."""
    both = F.size(x) + F.size(y)
    return F.when(both == 0, 1.0).otherwise((both - F.col(differing)) / (both + F.col(differing)))
