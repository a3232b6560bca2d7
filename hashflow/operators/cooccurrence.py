"""Hashtags that appear together: pair counts, linked groups, and PageRank over a weighted graph.

Pairs are formed inside one status's set of distinct tags (a per-row array
expression, no join), then counted with a partial aggregate.  Components
and PageRank iterate joins and aggregates on DataFrames; lineage is cut with
reliable checkpoints under the session's checkpoint root, so a lost executor
recomputes at most one block of iterations.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashflow.session import enable_reliable_checkpoints


def tag_pairs(tags: Column) -> Column:
    """Every unordered pair of distinct tags, as ``struct(tag_a, tag_b)`` with ``tag_a < tag_b``."""
    distinct = F.array_sort(F.array_distinct(tags))
    return F.flatten(
        F.transform(
            distinct,
            lambda x, i: F.transform(
                F.slice(distinct, i + 2, F.greatest(F.size(distinct), F.lit(1))),
                lambda y: F.struct(x.alias("tag_a"), y.alias("tag_b")),
            ),
        )
    )


def pair_counts(holders: DataFrame, tags: str = "tags") -> DataFrame:
    """``tag_a, tag_b, statuses``: how many rows of ``holders`` hold both tags."""
    pairs = holders.select(F.explode(tag_pairs(F.col(tags))).alias("p")).select("p.tag_a", "p.tag_b")
    return pairs.groupBy("tag_a", "tag_b").agg(F.count("*").cast("bigint").alias("statuses"))


def restrict_tags(holders: DataFrame, keep: DataFrame, tags: str = "tags", key: str = "line_id") -> DataFrame:
    """``holders`` (``key``, ``tags``) with only the tags of ``keep`` (``tag``), where at least two are left."""
    each = holders.select(key, F.explode(tags).alias("tag")).join(keep.select("tag"), "tag", "left_semi")
    return each.groupBy(key).agg(F.collect_set("tag").alias(tags)).where(F.size(tags) > 1)


def top_pairs(holders: DataFrame, k: int = 20, tags: str = "tags", key: str = "line_id", probe_tags: int = 500) -> DataFrame:
    """``tag_a, tag_b, statuses`` of the ``k`` pairs held by the most rows, exactly, without forming every pair.

    A pair is held by at most as many rows as its rarer tag.  Pairs among the
    ``probe_tags`` most common tags give a lower bound ``L`` on the k-th best
    pair count; every pair of the true top ``k`` then has both tags in at
    least ``L`` rows, so pairs are formed only among those tags.
    """
    distinct = holders.select(key, F.array_distinct(F.col(tags)).alias(tags)).where(F.size(tags) > 1)
    per_tag = distinct.select(F.explode(tags).alias("tag")).groupBy("tag").agg(F.count("*").alias("n"))
    probe = per_tag.orderBy(F.col("n").desc(), F.col("tag")).limit(probe_tags)
    order = [F.col("statuses").desc(), F.col("tag_a").asc(), F.col("tag_b").asc()]
    best = pair_counts(restrict_tags(distinct, probe, tags, key)).orderBy(*order).limit(k).collect()
    bound = best[-1]["statuses"] if len(best) == k else 1
    frequent = per_tag.where(F.col("n") >= bound)
    return pair_counts(restrict_tags(distinct, frequent, tags, key)).orderBy(*order).limit(k)


def connected_components(edges: DataFrame, src: str = "tag_a", dst: str = "tag_b",
                         checkpoint_every: int = 4) -> DataFrame:
    """``node, component``: each node labelled with the smallest node of its connected component.

    Minimum-label propagation: every round each node takes the smallest label
    among itself and its neighbours, until no label changes.
    """
    spark = edges.sparkSession
    enable_reliable_checkpoints(spark)
    both = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).unionByName(
        edges.select(F.col(dst).alias("a"), F.col(src).alias("b"))
    ).distinct().checkpoint()
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node")).checkpoint()
    held = labels
    for round_no in count():
        offered = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(
            F.min("component").alias("offer"))
        updated = labels.join(offered.withColumnRenamed("a", "node"), "node", "left").select(
            "node", F.least("component", F.coalesce("offer", "component")).alias("component"),
            (F.col("offer") < F.col("component")).alias("_changed"))
        updated = updated.checkpoint() if (round_no + 1) % checkpoint_every == 0 else updated.persist()
        changed = updated.where(F.col("_changed")).count()  # over all rows, so that the round before isn't needed any more
        held.unpersist()
        held, labels = updated, updated.select("node", "component")
        if changed == 0:
            break
    return labels


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight", damping: float = 0.85,
             tolerance: float = 1e-10, checkpoint_every: int = 10) -> DataFrame:
    """``name, score``: weighted PageRank with uniform teleport; dangling mass is spread uniformly.

    Each step reads the previous scores once (the dangling mass comes along
    as a number computed by the previous step's action), so the plan grows
    by one join and one aggregate per step; it is cut with a reliable
    checkpoint every ``checkpoint_every`` steps.  Iteration stops when the L1
    change of a step falls below ``tolerance``, which it does for any damping
    below 1, as each step shrinks it by that factor.  Scores sum to 1.
    Joins are merge joins: a step that broadcast its scores would send them
    through the driver every time.
    """
    spark = edges.sparkSession
    enable_reliable_checkpoints(spark)
    e = edges.groupBy(src, dst).agg(F.sum(weight).cast("double").alias("w"))
    nodes = e.select(F.col(src).alias("name")).unionByName(e.select(F.col(dst).alias("name"))).distinct()
    out = e.groupBy(src).agg(F.sum("w").alias("out_w"))
    flagged = nodes.join(out.select(F.col(src).alias("name"), F.lit(True).alias("has_out")), "name", "left").select(
        "name", F.coalesce("has_out", F.lit(False)).alias("has_out")).checkpoint()
    n = flagged.count()
    if n == 0:
        return flagged.select("name", F.lit(0.0).alias("score"))
    norm = e.join(out, src).select(F.col(src).alias("s"), F.col(dst).alias("d"),
                                   (F.col("w") / F.col("out_w")).alias("p")).checkpoint()
    ranks = flagged.withColumn("score", F.lit(1.0 / n)).checkpoint()
    dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
    teleport = (1.0 - damping) / n
    for step in count(1):
        contrib = norm.join(ranks.select(F.col("name").alias("s"), "score").hint("merge"), "s").groupBy("d").agg(
            F.sum(F.col("p") * F.col("score")).alias("c"))
        base = teleport + damping * dangling / n
        new = flagged.join(contrib.withColumnRenamed("d", "name").hint("merge"), "name", "left").select(
            "name", "has_out", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("score"))
        new = new.checkpoint() if step % checkpoint_every == 0 else new.persist()
        stats = new.alias("x").join(ranks.alias("y").hint("merge"), "name").agg(
            F.sum(F.when(~F.col("x.has_out"), F.col("x.score")).otherwise(0.0)).alias("dm"),
            F.sum(F.abs(F.col("x.score") - F.col("y.score"))).alias("delta"),
        ).first()
        ranks.unpersist()
        ranks, dangling = new, stats["dm"]
        if stats["delta"] < tolerance:
            break
    return ranks.select("name", "score")
