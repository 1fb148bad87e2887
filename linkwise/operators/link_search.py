"""The most likely links of every user, over a whole catalogue, without scoring every pair.

The link model is linear before its logistic step: a pair's score is a part of
the user, a part of the product and a bonus for a common community. So all
users of a community rank products alike, and a user's best products stand at the head of
two lists: all products by their part, and those of the user's community.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkwise.operators.centrality import BROADCAST_STATE_ROWS
from linkwise.operators.indexing import with_dense_index
from linkwise.operators.supervised import FEATURES, MEASURES, LinkModel, pair_features

DECIMALS = 9


def _part(link: LinkModel, kind: str) -> Column:
    """What a user or product adds to the score of each of its pairs."""
    weights = dict(zip(FEATURES, map(float, link.model.coefficients.toArray())))
    terms = [F.lit(0.0)]
    for m in MEASURES:
        mean, sd = link.scaler.stats[f"{kind}_{m}"]
        if sd > 0:
            terms.append(F.coalesce((F.col(m).cast("double") - mean) / sd, F.lit(0.0)) * weights[f"{kind}_{m}"])
    return reduce(add, terms)


def _community_terms(link: LinkModel) -> tuple[float, float]:
    """Score terms of a pair from different communities and from the same one."""
    mean, sd = link.scaler.stats["same_community"]
    weight = float(link.model.coefficients.toArray()[FEATURES.index("same_community")])
    return (-mean / sd * weight, (1 - mean) / sd * weight) if sd > 0 else (0.0, 0.0)


def top_links(link: LinkModel, entities: DataFrame, edges: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, product_id, score, rank): each user's ``k`` most likely products among those without an edge.

    ``entities`` has the features of all users and products, ``edges`` the known
    pairs. Scores are compared at nine decimals, ties go to the smaller id. A
    user with n known products reads k + n places of both lists; whoever could still find an equal or
    better one further down reads twice as many in the next round. What is
    left, about k rows per user, is scored by the model itself.
    """
    apart, together = _community_terms(link)
    products = entities.where("side = 'product'").select("id", "community", (-_part(link, "product")).alias("cost"))
    products = with_dense_index(products, ["cost", "id"], "place")
    products = with_dense_index(products, ["community", "place"], "in_order").checkpoint()
    n_products = products.count()
    first = products.where("community IS NOT NULL").groupBy("community").agg(
        F.min("in_order").alias("first"), F.count(F.lit(1)).alias("members")).checkpoint()
    small = F.broadcast if n_products <= BROADCAST_STATE_ROWS else lambda df: df
    known = edges.select("user_id", "product_id").distinct()
    users = (entities.where("side = 'user'").select(F.col("id").alias("user_id"), "community", _part(link, "user").alias("own"))
             .join(known.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_known")), "user_id", "left")
             .join(first, "community", "left")
             .select("user_id", "community", "own", "first", F.coalesce("members", F.lit(0)).alias("members"),
                     (F.coalesce("n_known", F.lit(0)) + k).alias("depth")).checkpoint())

    score = lambda cost, term: 1 / (1 + F.exp(-(F.col("own") - cost + term + float(link.model.intercept))))
    places = lambda n: F.explode(F.when(n > 0, F.sequence(F.lit(0).cast("long"), n - 1)))
    by_score = Window.partitionBy("user_id").orderBy(F.desc("score"))
    found = None
    while not users.isEmpty():
        overall = (users.withColumn("place", places(F.least("depth", F.lit(n_products))))
                   .join(small(products.select("place", "id", "cost", F.col("community").alias("theirs"))), "place")
                   .withColumn("end", F.col("place") + 1 == F.col("depth")))
        near = (users.withColumn("step", places(F.least("depth", "members"))).withColumn("in_order", F.col("first") + F.col("step"))
                .join(small(products.select("in_order", "id", "cost", F.col("community").alias("theirs"))), "in_order")
                .withColumn("end", (F.col("step") + 1 == F.col("depth")) & (F.col("depth") < F.col("members"))))
        term = F.when(F.col("community") == F.col("theirs"), together).otherwise(apart)
        columns = ["user_id", "id", score(F.col("cost"), term).alias("score")]
        # The last place read bounds everything below it: in the first list as a product of another community.
        read = (overall.select(*columns, F.when(F.col("end") & (F.col("depth") < n_products), score(F.col("cost"), F.lit(apart))).alias("below"))
                .unionByName(near.select(*columns, F.when(F.col("end"), F.col("score")).alias("below"))).checkpoint())
        below = read.groupBy("user_id").agg(F.max("below").alias("below"))
        fresh = (read.groupBy("user_id", F.col("id").alias("product_id")).agg(F.max("score").alias("score"))
                 .join(known, ["user_id", "product_id"], "left_anti").withColumn("n", F.row_number().over(by_score)))
        # Sums in another order may differ in the last digits, so a little more than the ties is kept.
        least = fresh.where(F.col("n") == k).select("user_id", (F.col("score") - 2 * 10.0 ** -DECIMALS).alias("least"))
        settled = below.join(least, "user_id", "left").withColumn(
            "settled", F.col("below").isNull() | F.coalesce(F.col("below") < F.col("least"), F.lit(False))).checkpoint()
        part = (fresh.join(settled.where("settled"), "user_id").where(F.col("least").isNull() | (F.col("score") >= F.col("least")))
                .select("user_id", "product_id").checkpoint())
        found = part if found is None else found.unionByName(part)
        users = (users.join(settled.where("NOT settled").select("user_id"), "user_id", "left_semi")
                 .withColumn("depth", F.col("depth") * 2).checkpoint())
    if found is None:
        return edges.sparkSession.createDataFrame([], "user_id string, product_id string, score double, rank int")
    order = Window.partitionBy("user_id").orderBy(F.desc(F.round("score", DECIMALS)), "product_id")
    return (link.predict(pair_features(found, entities)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("user_id", "product_id", "score", "rank"))
