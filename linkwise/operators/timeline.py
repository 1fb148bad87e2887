"""What users review next, tested in the order in which they really did."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwise.operators.indexing import with_dense_index

NEXT_KS = (1, 3, 5, 10, 20, 50)


def product_sequences(reviews: DataFrame) -> DataFrame:
    """(user_id, product_id, at, previous, last): each user's products by first review, ties by product.

    ``previous`` is the product directly before; ``last`` marks the end of a
    sequence of two or more. Neighbours are found by their place in one order over all users,
    so a user with very many reviews is spread over tasks like the rest.
    """
    first = (reviews.where("user_id IS NOT NULL AND product_id IS NOT NULL AND text IS NOT NULL AND event_time IS NOT NULL "
                           "AND rating IS NOT NULL AND NOT isnan(rating)")
             .groupBy("user_id", "product_id").agg(F.min("event_time").alias("event_time")))
    placed = with_dense_index(first, ["user_id", "event_time", "product_id"], "at").select("user_id", "product_id", "at").checkpoint()
    other = lambda shift, name: placed.select("user_id", (F.col("at") + shift).alias("at"), F.col("product_id").alias(name))
    return (placed.join(other(1, "previous"), ["user_id", "at"], "left").join(other(-1, "following"), ["user_id", "at"], "left")
            .select("user_id", "product_id", "at", "previous",
                    (F.col("following").isNull() & F.col("previous").isNotNull()).alias("last")).checkpoint())


def _hits(method: str, tested: DataFrame, better: DataFrame, ks: tuple[int, ...]) -> DataFrame:
    """One row per k; ``tested(user_id, place)`` counts from 1 and is null where the target has no score.

    ``better(user_id, n)``: candidates before the target that the user knows already, which don't compete.
    """
    rank = F.col("place") - F.coalesce("n", F.lit(0))
    sums = tested.join(better, "user_id", "left").agg(
        F.count(F.lit(1)).alias("users"), *[F.count_if(rank <= k).alias(f"k{k}") for k in ks])
    return sums.select("users", F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"k{k}").alias("hits")) for k in ks]))
                       .alias("row")).select(F.lit(method).alias("method"), "row.k", "users", "row.hits",
                                             F.when(F.col("users") > 0, F.col("row.hits") / F.col("users")).alias("hit_rate"))


def next_product_hits(reviews: DataFrame, ks: tuple[int, ...] = NEXT_KS) -> DataFrame:
    """(method, k, users, hits, hit_rate): how often each user's latest product is among the first k suggestions.

    ``popular`` suggests by the number of users with a product in their
    history, ``next`` by the number of users who went on to it directly from the tested user's last
    known product; ties by id. No list of suggestions is built: a target's rank is
    its place among all candidates less the better ones that the user has reviewed already.
    """
    steps = product_sequences(reviews)
    history = steps.where("NOT last").select("user_id", "product_id", "previous")
    targets = steps.where("last").select("user_id", F.col("product_id").alias("target"), F.col("previous").alias("latest"))

    counts = history.groupBy("product_id").agg((-F.count(F.lit(1))).alias("score"))
    popular = with_dense_index(counts, ["score", "product_id"], "place").select("product_id", (F.col("place") + 1).alias("place")).checkpoint()
    tested = targets.join(popular.withColumnRenamed("product_id", "target"), "target", "left").select("user_id", "place").checkpoint()
    known = history.join(popular.withColumnRenamed("place", "other"), "product_id").select("user_id", "other")
    better = tested.join(known, "user_id").where("other < place").groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    out = _hits("popular", tested, better, ks)

    moves = (history.where("previous IS NOT NULL").groupBy(F.col("previous").alias("latest"), "product_id")
             .agg((-F.count(F.lit(1))).alias("score")))
    moves = with_dense_index(moves, ["latest", "score", "product_id"], "at").select("latest", "product_id", "at").checkpoint()
    start = moves.groupBy("latest").agg(F.min("at").alias("start"))
    moves = moves.join(start, "latest").select("latest", "product_id", (F.col("at") - F.col("start") + 1).alias("place")).checkpoint()
    tested = (targets.join(moves.withColumnRenamed("product_id", "target"), ["latest", "target"], "left")
              .select("user_id", "latest", "place").checkpoint())
    better = (tested.where("place > 1").join(history.select("user_id", "product_id"), "user_id")
              .join(moves.withColumnRenamed("place", "other"), ["latest", "product_id"]).where("other < place")
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    return out.unionByName(_hits("next", tested.select("user_id", "place"), better, ks))
