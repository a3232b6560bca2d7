"""Mixing the sources of a corpus to target weights, by capped water-filling.

The words of the mix are shared out among the sources by weight. A source can't give more than a number of epochs over its
own words, so sources above that are held there and the others share what is left by weight, until none is above. What a
source gives is then whole repetitions of all its documents, and of the rest as many documents as it takes, in an order
drawn by a seed; the last of them is taken in part, so every source gives its target to the word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashflow.llm.storage import written

_PARTS = 4096  # parts of a source's drawn order that are summed up apart, so that a large source isn't one task


def fill_targets(sources: DataFrame, total: float, epochs: float) -> DataFrame:
    """`sources` (any columns, among them size and weight) with the target of each, in words.

    The targets add up to `total`, or to all that the sources can give in `epochs` if that is less. A source whose weight
    is null or not above 0 gets nothing. Only two sums a round reach the driver, however many sources there are.
    """
    weight, cap = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).cast("double"), F.col("size") * F.lit(float(epochs))
    level = 0.0  # words for each unit of weight; it only rises, so a source once at its cap stays there
    while True:
        full = cap <= weight * F.lit(level)
        held, open_weight = sources.agg(F.sum(F.when(full, F.when(weight > 0, cap))), F.sum(F.when(~full, weight))).first()
        if not open_weight:
            break
        risen = (total - (held or 0.0)) / open_weight
        if risen <= level * (1 + 1e-12):
            break
        level = risen
    return sources.withColumn("target", F.when(weight > 0, F.least(cap, weight * F.lit(level))).otherwise(0.0))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, epochs: float = 4.0, seed: int = 0, text: str = "text",
                source: str = "source", key: str = "doc_id") -> DataFrame:
    """(id, source, size, source_size, target, copies, rest): how often each document is in the mix.

    The mix has `share` times the words of all documents. `weights` has a row (source, weight) for each source, a null one too;
    a source without a row gets nothing. A document is in the mix `copies` times as a whole, and then its first `rest` words
    once more. Words are runs of non-blank characters; a null text has none. The same seed gives the same mix.
    """
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("bigint")
    drawn = F.xxhash64(F.lit(seed), F.col(key))
    sized = docs.select(F.col(key).alias("id"), F.col(source).alias("source"), words.alias("size"), drawn.alias("drawn"))
    sized = written(sized.withColumn("part", F.pmod("drawn", F.lit(_PARTS))), "document-sizes")
    parts = written(sized.groupBy("source", "part").agg(F.sum("size").alias("part_size")), "source-parts")
    sources = parts.groupBy("source").agg(F.sum("part_size").alias("size"))
    wanted = weights.select(F.col("source").alias("_source"), "weight")
    sources = written(sources.join(wanted, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"), "source-sizes")
    total = share * (sources.agg(F.sum("size")).first()[0] or 0)
    targets = fill_targets(sources, total, epochs).select(
        F.col("source").alias("_source"), F.col("size").alias("source_size"), "target",
        F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0).cast("bigint").alias("copies"))
    before = F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")
    parts = parts.withColumn("before", before).join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("source").alias("_source"), F.col("part").alias("_part"), "source_size", "target", "copies",
        (F.round("target").cast("bigint") - F.col("copies") * F.col("source_size") - F.col("before")).alias("left"))
    ranked = sized.withColumn("ahead", F.sum("size").over(Window.partitionBy("source", "part").orderBy("drawn", "id", "size").rowsBetween(
        Window.unboundedPreceding, 0)) - F.col("size"))
    return ranked.join(parts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part"))).select(
        "id", "source", "size", "source_size", "target", "copies",
        F.greatest(F.lit(0), F.least("size", F.col("left") - F.col("ahead"))).cast("bigint").alias("rest"))


def mixed_texts(docs: DataFrame, mix: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The mix itself: a row with all columns of `docs` for each time a document is in it, its text cut where `rest` says so."""
    last = F.when((F.col("copies") < F.col("_time")) & (F.col("rest") < F.col("size")), F.col("rest")).cast("int").alias("_words")
    times = F.expr("explode(sequence(1, copies + if(rest > 0, 1, 0)))").alias("_time")
    plan = mix.where("copies > 0 or rest > 0").select("*", times).select(F.col("id").alias("_id"), last)
    first = F.regexp_extract(text, r"^[\x20\x09-\x0D]*+", 0)
    words = F.regexp_extract_all(F.col(text), F.lit(r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"), F.lit(0))
    cut = F.when(F.col("_words").isNull(), F.col(text)).otherwise(F.concat(first, F.array_join(F.slice(words, F.lit(1), F.col("_words")), "")))
    return docs.join(plan, F.col(key) == F.col("_id")).withColumn(text, cut).select(*docs.columns)
