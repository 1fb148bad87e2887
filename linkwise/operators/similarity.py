"""Product-pair similarity in the product projection: Adamic-Adar and Jaccard.

Scores with at least one common neighbour come from a two-hop self-join of
the projection (work is the sum over products of degree squared; adaptive
execution splits the join of a hub product across tasks), aggregated once
for both scores. Pairs with no common neighbour score 0; when they are asked
for, all unordered pairs are enumerated with balanced circular offsets over a
dense product numbering (every product emits about half the others), never
with a cross join, and the sparse scores are joined onto them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwise.operators.graph import projection_degrees
from linkwise.operators.indexing import with_dense_index


def _symmetric(proj: DataFrame) -> DataFrame:
    return (proj.select(F.col("src").alias("a"), F.col("dst").alias("b"))
            .unionByName(proj.select(F.col("dst").alias("a"), F.col("src").alias("b"))))


def common_neighbour_scores(nodes: DataFrame, proj: DataFrame) -> DataFrame:
    """(product_u, product_v, common, AA_score, jaccard) for pairs u < v with a common neighbour.

    Adjacent pairs are included; callers drop them where the definition asks.
    """
    deg = projection_degrees(nodes, proj)
    sym = _symmetric(proj)
    hub = sym.join(deg.select(F.col("id").alias("a"), F.col("degree").alias("dw")), "a")
    left = hub.select(F.col("a").alias("w"), F.col("b").alias("product_u"), "dw")
    right = hub.select(F.col("a").alias("w"), F.col("b").alias("product_v"))
    paths = left.join(right, "w").where(F.col("product_u") < F.col("product_v"))
    agg = paths.groupBy("product_u", "product_v").agg(
        F.count(F.lit(1)).alias("common"),
        F.sum(1.0 / F.log(F.col("dw"))).alias("AA_score"))
    du = deg.select(F.col("id").alias("product_u"), F.col("degree").alias("du"))
    dv = deg.select(F.col("id").alias("product_v"), F.col("degree").alias("dv"))
    return (agg.join(du, "product_u").join(dv, "product_v")
            .select("product_u", "product_v", F.col("common").cast("long").alias("common"), "AA_score",
                    (F.col("common") / (F.col("du") + F.col("dv") - F.col("common"))).alias("jaccard")))


def all_pairs(nodes: DataFrame) -> DataFrame:
    """Every unordered pair (product_u < product_v) of distinct ids in ``nodes.id``.

    Ids are numbered 0..P-1; id i pairs with (i + d) mod P for d = 1..floor((P-1)/2),
    plus d = P/2 when P is even and i < P/2. Each pair appears once and each
    id emits about P/2 pairs, so no task carries a lopsided share.
    """
    idx = with_dense_index(nodes.select("id").distinct(), ["id"], "i").persist()
    p = idx.count()
    if p < 2:
        idx.unpersist()
        return nodes.sparkSession.createDataFrame([], "product_u string, product_v string")
    half = (p - 1) // 2
    offsets = F.sequence(F.lit(1), F.lit(half)) if half >= 1 else F.array().cast("array<int>")
    if p % 2 == 0:
        offsets = F.when(F.col("i") < p // 2, F.concat(offsets, F.array(F.lit(p // 2)))).otherwise(offsets)
    emitted = idx.select(F.col("id").alias("x"), F.explode(offsets).alias("d"), "i").select(
        "x", ((F.col("i") + F.col("d")) % p).alias("j"))
    other = idx.select(F.col("i").alias("j"), F.col("id").alias("y"))
    pairs = emitted.join(other, "j")
    return pairs.select(F.least("x", "y").alias("product_u"), F.greatest("x", "y").alias("product_v"))


def candidate_pairs(nodes: DataFrame, proj: DataFrame) -> DataFrame:
    """All unordered non-adjacent product pairs, with their common-neighbour count (0 included)."""
    return product_similarity(nodes, proj).select("product_u", "product_v", "common")


def product_similarity(nodes: DataFrame, proj: DataFrame, include_zero: bool = True,
                       non_adjacent: bool = True) -> DataFrame:
    """(product_u, product_v, common, AA_score, jaccard).

    ``non_adjacent`` keeps only pairs not linked in the projection;
    ``include_zero`` adds the pairs without common neighbours with scores 0.
    """
    sparse = common_neighbour_scores(nodes, proj)
    linked = proj.select(F.least("src", "dst").alias("product_u"), F.greatest("src", "dst").alias("product_v"))
    if include_zero:
        base = all_pairs(nodes)
        if non_adjacent:
            base = base.join(linked, ["product_u", "product_v"], "left_anti")
        out = (base.join(sparse, ["product_u", "product_v"], "left")
               .select("product_u", "product_v",
                       F.coalesce("common", F.lit(0)).cast("long").alias("common"),
                       F.coalesce("AA_score", F.lit(0.0)).alias("AA_score"),
                       F.coalesce("jaccard", F.lit(0.0)).alias("jaccard")))
    else:
        out = sparse.join(linked, ["product_u", "product_v"], "left_anti") if non_adjacent else sparse
    return out


def adamic_adar(nodes: DataFrame, proj: DataFrame) -> DataFrame:
    return product_similarity(nodes, proj).select("product_u", "product_v", "AA_score")


def jaccard(nodes: DataFrame, proj: DataFrame) -> DataFrame:
    return product_similarity(nodes, proj).select("product_u", "product_v", "jaccard")
