"""Accounts that keep reviewing the same products at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwise.operators.centrality import connected_components, index_graph
from linkwise.operators.indexing import with_dense_index


def _beside_others(events: DataFrame, length: int) -> DataFrame:
    """The rows of ``events`` (u, p, at) that may lie within ``length`` of another user's row on the same product.

    Times are cut into spans of that length. A row stays if another user has one in its span or in one next to it.
    """
    span = F.floor(F.col("at") / length)
    around = events.select("p", F.explode(F.array(span - 1, span, span + 1)).alias("span"), "u")
    shared = around.groupBy("p", "span").agg(F.min("u").alias("a"), F.max("u").alias("b")).where("a < b").select("p", "span")
    return events.withColumn("span", span).join(shared, ["p", "span"], "left_semi").drop("span")


def _product_pairs(rows: DataFrame) -> DataFrame:
    """(u, token) for every two products of a user in the same part, a token standing for both products and their times."""
    rows = rows.distinct()
    one, two = (rows.select("u", "level", "part", F.col("p").alias(f"p{i}"), F.col("cell").alias(f"c{i}")) for i in (1, 2))
    return (one.join(two, ["u", "level", "part"]).where("p1 < p2")
            .select("u", F.xxhash64("level", "p1", "p2", "c1", "c2").alias("token")))


def _candidates(near: DataFrame, length: int) -> DataFrame:
    """(u, v) with u < v, among them all users that meet on enough products.

    ``near``: (u, p, at, m, needed), m being the user's number of products there
    and needed how many a partner must share. Few users meet on two given
    products, however popular these are, so users are brought together by
    pairs of products. A user with m products has m^2 / 2 of them. But if products are
    dealt into fewer parts than two partners share, some part holds two of the shared ones,
    and pairs within a part suffice. The number of parts is a power of two
    (``level``) below what the user with more products needs. The other one
    can't know it, and pairs up its products for each number that it could be.
    """
    bits = lambda c: F.length(F.bin(c - 1)) - 1
    dealt = (near.withColumn("level", F.explode(F.sequence(bits(F.col("needed")), bits(F.col("m")))))
             .withColumn("part", F.pmod(F.xxhash64("p"), F.expr("shiftleft(1L, level)"))))
    cell = lambda at: F.floor(at / (4 * length))
    at = F.col("at")
    own = dealt.select("u", "level", "part", "p", cell(at).alias("cell"))
    reach = dealt.select("u", "level", "part", "p", F.explode(F.array_distinct(F.array(cell(at - length), cell(at + length)))).alias("cell"))
    return (_product_pairs(own).join(_product_pairs(reach).withColumnRenamed("u", "v"), "token").where("u < v")
            .select("u", "v").distinct())


def partner_meetings(reviews: DataFrame, hours: int = 168, min_products: int = 2, min_percent: int = 10) -> DataFrame:
    """(user_u, user_v, product_id) for user_u < user_v: the products on which two partners met.

    ``reviews``: (user_id, product_id, event_time). Partners met on at least
    ``min_products`` products (two or more) and on ``min_percent`` % of those that either of
    them reviewed. A popular product brings together far too many users to
    compare them all; see :func:`_candidates` for those that are compared.
    """
    if min_products < 2:
        raise ValueError("partners must meet on two products or more")
    length = hours * 3_600_000_000
    named = (reviews.where("user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL")
             .select("user_id", "product_id", F.unix_micros("event_time").alias("at")).distinct().checkpoint())
    users = with_dense_index(named.select("user_id").distinct(), ["user_id"], "u").checkpoint()
    products = with_dense_index(named.select("product_id").distinct(), ["product_id"], "p").checkpoint()
    events = named.join(users, "user_id").join(products, "product_id").select("u", "p", "at").checkpoint()
    pairs = events.select("u", "p").distinct()
    sizes = (pairs.groupBy("u").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("needed", F.greatest(F.lit(min_products), F.ceil(F.col("n") * min_percent / 100))).checkpoint())
    near = events
    for _ in range(2):  # users who drop out leave others alone
        near = _beside_others(near.select("u", "p", "at"), length)
        enough = near.groupBy("u").agg(F.countDistinct("p").alias("m")).join(sizes, "u").where("m >= needed")
        near = near.join(enough.select("u", "m", "needed"), "u").checkpoint()
    counts = near.select("u", "m").distinct()
    # The user with fewer products is looked up first.
    sides = (_candidates(near, length).join(counts, "u").join(counts.select(F.col("u").alias("v"), F.col("m").alias("mv")), "v")
             .select(F.when(F.col("m") <= F.col("mv"), F.col("u")).otherwise(F.col("v")).alias("x"),
                     F.when(F.col("m") <= F.col("mv"), F.col("v")).otherwise(F.col("u")).alias("y")))
    times = lambda x: near.groupBy(F.col("u").alias(x), "p").agg(F.collect_list("at").alias(f"{x}_at"))
    met = (sides.join(times("x"), "x").join(times("y"), ["y", "p"])
           .where(F.exists("x_at", lambda a: F.exists("y_at", lambda b: F.abs(a - b) <= length)))
           .select(F.least("x", "y").alias("u"), F.greatest("x", "y").alias("v"), "p").checkpoint())
    size = lambda x: sizes.select(F.col("u").alias(x), F.col("n").alias(f"n_{x}"), F.col("needed").alias(f"needed_{x}"))
    likely = (met.groupBy("u", "v").agg(F.count(F.lit(1)).alias("met")).join(size("u"), "u").join(size("v"), "v")
              .where("met >= needed_u AND met >= needed_v").checkpoint())
    common = (likely.select("u", "v").join(pairs, "u").join(pairs.withColumnRenamed("u", "v"), ["v", "p"])
              .groupBy("u", "v").agg(F.count(F.lit(1)).alias("common")))
    partners = likely.join(common, ["u", "v"]).where(100 * F.col("met") >= min_percent * (F.col("n_u") + F.col("n_v") - F.col("common")))
    name = lambda x: users.select(F.col("u").alias(x), F.col("user_id").alias(f"user_{x}"))
    return (met.join(partners.select("u", "v"), ["u", "v"]).join(name("u"), "u").join(name("v"), "v").join(products, "p")
            .select("user_u", "user_v", "product_id"))


def coordinated_reviewers(reviews: DataFrame, hours: int = 168, min_products: int = 2, min_percent: int = 10) -> DataFrame:
    """(user_id, group_id, group_size, partners, products) of every user with a partner; see :func:`partner_meetings`.

    A group holds all users that partners connect, named by its smallest user.
    """
    met = partner_meetings(reviews, hours, min_products, min_percent).checkpoint()
    both = met.select("product_id", F.explode(F.array(
        F.struct(F.col("user_u").alias("user_id"), F.col("user_v").alias("partner")),
        F.struct(F.col("user_v").alias("user_id"), F.col("user_u").alias("partner")))).alias("x")).select("x.*", "product_id")
    users = both.groupBy("user_id").agg(F.countDistinct("partner").alias("partners"), F.countDistinct("product_id").alias("products"))
    # The graph tools know two kinds of vertices, so every user stands on both sides and is linked to itself.
    links = both.select("user_id", F.col("partner").alias("product_id")).unionByName(
        users.select("user_id", F.col("user_id").alias("product_id"))).distinct()
    sides = users.select(F.explode(F.array(F.lit("user"), F.lit("product"))).alias("type"), F.col("user_id").alias("id"))
    groups = connected_components(index_graph(sides, links)).where("type = 'user'").select(
        F.col("id").alias("user_id"), F.regexp_replace("component", r"^[a-z]+\|", "").alias("group_id"),
        (F.col("size") / 2).cast("long").alias("group_size"))
    return users.join(groups, "user_id").select("user_id", "group_id", "group_size", "partners", "products")
