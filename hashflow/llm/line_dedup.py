"""Removal of site boilerplate: lines that stand on a large share of a host's pages.

Lines are counted for each host, by distinct page text, so that copies of one page don't turn its lines into
boilerplate. The longer a line is, the less likely pages share it by chance, so the smaller is the share that counts as
large. A host has few boilerplate lines however many pages it has: their number is bounded by the mean length of its
pages divided by the ratio. They fit in one short list for each host, which the pages are joined with; the texts
themselves are never grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashflow.llm.storage import written

SHORT = 10  # characters of a line up to which the whole ratio holds; it is a tenth of that for a line ten times as long
FEW_PAGES = 3  # a line on fewer pages may as well come from two versions of one page


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, host: str = "source", text: str = "text", max_ratio: float = 0.1,
                      min_pages: int = 5) -> DataFrame:
    """(host, lines): keys of the lines found in a large share of the host's distinct pages.

    That is more than `max_ratio` for a line of up to SHORT characters and less in proportion for a longer one. The line
    must also stand on `min_pages` pages, or on FEW_PAGES if these are more than half of the host's.
    Lines are compared without blanks around them; blank lines don't count. Pages without a host form one of their own.
    """
    pages = docs.where(F.col(text).isNotNull()).select(F.col(host).alias("host"), F.xxhash64(text).alias("page"),
                                                       F.col(text).alias("text"))
    lines = pages.select("host", "page", F.explode(F.array_distinct(F.transform(F.split("text", "\n"), F.trim))).alias("line"))
    found = (
        lines.where("line != ''").select("host", "page", _line_key(F.col("line")).alias("line"), F.length("line").alias("length")).distinct()
        .groupBy("host", "line").agg(F.count("*").alias("found"), F.max("length").alias("length"))
        .where(F.col("found") >= min(FEW_PAGES, min_pages))
    )
    totals = pages.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    large = F.col("found") * F.greatest(F.col("length"), F.lit(SHORT)) > max_ratio * SHORT * F.col("pages")
    enough = (F.col("found") >= min_pages) | (2 * F.col("found") > F.col("pages"))
    often = found.join(totals, found["host"].eqNullSafe(totals["host"])).where(large & enough)
    return often.groupBy(found["host"]).agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(docs: DataFrame, host: str = "source", text: str = "text", max_ratio: float = 0.1,
                     min_pages: int = 5, count_as: str | None = None) -> DataFrame:
    """All rows and columns, with the boilerplate lines of each row's host taken out of its text.

    Other lines keep their order and blanks. A text of boilerplate only becomes empty, a null text stays null. With
    `count_as`, a column of that name tells how many lines went.
    """
    # Written first, so that Spark knows its size and broadcasts it only if it is small.
    often = written(boilerplate_lines(docs, host, text, max_ratio, min_pages), "boilerplate-lines")
    joined = docs.join(often, docs[host].eqNullSafe(often["host"]), "left")
    lines = F.split(docs[text], "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(often["lines"], _line_key(line)))
    some = F.coalesce(F.size(often["lines"]), F.lit(0)) > 0
    cleaned = F.when(some, F.array_join(kept, "\n")).otherwise(docs[text]).alias(text)
    columns = [cleaned if name == text else docs[name] for name in docs.columns]
    if count_as:
        columns.append(F.when(some & docs[text].isNotNull(), F.size(lines) - F.size(kept)).otherwise(0).alias(count_as))
    return joined.select(*columns)
