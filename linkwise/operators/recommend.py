"""Item-based scoring of unseen products and per-user top-k lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkwise.functions.columns import round_score
from linkwise.operators.indexing import with_dense_index

AGGREGATIONS = ("sum", "mean")


def symmetrize(pairs: DataFrame, metric: str = "AA_score") -> DataFrame:
    """(src, dst, score): each scored pair seen from both of its products."""
    if metric not in pairs.columns:
        raise ValueError(f"pair table lacks metric column {metric!r}")
    both = F.explode(F.array(
        F.struct(F.col("product_u").alias("src"), F.col("product_v").alias("dst")),
        F.struct(F.col("product_v").alias("src"), F.col("product_u").alias("dst"))))
    return pairs.select(both.alias("e"), F.col(metric).cast("double").alias("score")).select(
        "e.src", "e.dst", "score")


def item_scores(train_edges: DataFrame, products: DataFrame, sym: DataFrame, aggregation: str = "sum") -> DataFrame:
    """Score each unseen product for each user from pair scores with the user's products.

    ``train_edges``: the user's history (user_id, product_id). ``products``: the
    candidate products (product vertices of the graph). ``sym``: (src, dst,
    score). A candidate needs at least one score-table pair with a history
    product; ``sum`` adds those scores (zeros included), ``mean`` divides by
    the number of such pairs.
    """
    if aggregation not in AGGREGATIONS:
        raise ValueError(f"unknown aggregation {aggregation!r}; use one of {AGGREGATIONS}")
    hist = train_edges.select("user_id", F.col("product_id").alias("src")).distinct()
    scored = hist.join(sym, "src").select("user_id", F.col("dst").alias("product_id"), "score")
    scored = (scored.join(hist.select("user_id", F.col("src").alias("product_id")), ["user_id", "product_id"], "left_anti")
              .join(products.select("product_id"), "product_id", "left_semi"))
    value = F.sum("score") if aggregation == "sum" else F.sum("score") / F.count(F.lit(1))
    return scored.groupBy("user_id", "product_id").agg(value.cast("double").alias("score"))


def top_k(scores: DataFrame, k: int = 10) -> DataFrame:
    """Each user's k best rows by score rounded to 9 places (desc), ties by product_id.

    The rank filter is pushed below the shuffle (a per-partition top-k runs
    first), so only k rows per user and partition move.
    """
    w = Window.partitionBy("user_id").orderBy(round_score(F.col("score")).desc(), F.col("product_id"))
    return (scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("user_id", "product_id", "score", F.col("rank").cast("int").alias("rank")))


def top_k_without_zero_pairs(train_edges: DataFrame, products: DataFrame, proj: DataFrame, pairs: DataFrame,
                             metric: str = "AA_score", aggregation: str = "sum", k: int = 10) -> DataFrame:
    """The top k of :func:`item_scores` over the table of all non-adjacent pairs, without building that table.

    ``pairs`` holds only the pairs with a common neighbour (u < v, not linked
    in ``proj``); every other non-adjacent pair scores 0. For a user u with
    history H and a candidate c outside H, the full table has one pair per
    history product not adjacent to c, so the mean's denominator is
    |H| - |H & N(c)|, and c is a candidate at all only if that is positive.
    Users with fewer than k positive candidates are padded with zero-score
    candidates in product_id order: the smallest ids that are neither in H,
    nor positive, nor adjacent to all of H. Those lie among the first
    k + |H| + positives + min(degree of a history product) products, so each
    such user scans a bounded range of a dense product numbering instead of
    the whole catalogue.
    """
    if aggregation not in AGGREGATIONS:
        raise ValueError(f"unknown aggregation {aggregation!r}; use one of {AGGREGATIONS}")
    # The inputs are read several times below; written once to the checkpoint
    # folder, each reference is a leaf instead of a copy of their lineage.
    hist = train_edges.select("user_id", F.col("product_id").alias("h")).distinct().checkpoint(eager=True)
    n_hist = hist.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_h"))
    adj = (proj.select(F.col("src").alias("a"), F.col("dst").alias("b"))
           .unionByName(proj.select(F.col("dst").alias("a"), F.col("src").alias("b"))).distinct()
           .checkpoint(eager=True))
    cand_products = products.select("product_id").distinct().checkpoint(eager=True)
    sym = symmetrize(pairs, metric).select(F.col("src").alias("h"), F.col("dst").alias("product_id"), "score")
    pos = (hist.join(sym, "h")
           .join(hist.select("user_id", F.col("h").alias("product_id")), ["user_id", "product_id"], "left_anti")
           .join(cand_products, "product_id", "left_semi")
           .groupBy("user_id", "product_id").agg(F.sum("score").alias("s")).checkpoint(eager=True))
    if aggregation == "mean":
        linked = (hist.join(adj.withColumnRenamed("a", "h").withColumnRenamed("b", "product_id"), "h")
                  .join(pos.select("user_id", "product_id"), ["user_id", "product_id"], "left_semi")
                  .groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("n_adj")))
        pos = (pos.join(n_hist, "user_id").join(linked, ["user_id", "product_id"], "left")
               .select("user_id", "product_id",
                       (F.col("s") / (F.col("n_h") - F.coalesce("n_adj", F.lit(0)))).alias("score")))
    else:
        pos = pos.select("user_id", "product_id", F.col("s").alias("score"))
    pos = pos.checkpoint(eager=True)
    n_pos = pos.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_pos"))
    deg = adj.groupBy(F.col("a").alias("h")).agg(F.count(F.lit(1)).alias("d"))
    min_deg = hist.join(deg, "h", "left").groupBy("user_id").agg(F.min(F.coalesce("d", F.lit(0))).alias("md"))
    short = (n_hist.join(n_pos, "user_id", "left").join(min_deg, "user_id")
             .select("user_id", "n_h", (F.lit(k) - F.coalesce("n_pos", F.lit(0))).alias("r"),
                     F.coalesce("n_pos", F.lit(0)).alias("np"), "md")
             .where(F.col("r") > 0))
    idx = with_dense_index(cand_products, ["product_id"], "slot").checkpoint(eager=True)
    n_products = idx.count()
    scan = short.select("user_id", "n_h", "r", F.explode(F.sequence(
        F.lit(0), F.least(F.col("r") + F.col("n_h") + F.col("np") + F.col("md"), F.lit(n_products)) - 1)
    ).alias("slot"))
    slots = (scan.join(idx, "slot")
             .join(hist.select("user_id", F.col("h").alias("product_id")), ["user_id", "product_id"], "left_anti")
             .join(pos.select("user_id", "product_id"), ["user_id", "product_id"], "left_anti"))
    covered = (slots.select("user_id", "product_id")
               .join(adj.withColumnRenamed("a", "product_id").withColumnRenamed("b", "h"), "product_id")
               .join(hist, ["user_id", "h"], "left_semi")
               .groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("n_adj")))
    zeros = (slots.join(covered, ["user_id", "product_id"], "left")
             .where(F.col("n_h") - F.coalesce("n_adj", F.lit(0)) > 0)
             .withColumn("_r", F.row_number().over(Window.partitionBy("user_id").orderBy("slot")))
             .where(F.col("_r") <= F.col("r"))
             .select("user_id", "product_id", F.lit(0.0).alias("score")))
    return top_k(pos.unionByName(zeros), k)
