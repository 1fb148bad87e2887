"""Products that share reviewers: counts, the closest partners of each product, and links beyond chance."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkwise.operators.indexing import with_dense_index

# Most products of one user in a list that meets the others.
BLOCK = 2_000
# Number of most active users that are known by a bit of their own in each product.
HEAVY = 63
# Pairs of products that one task counts.
PAIRS_PER_TASK = 2_000_000
# Up to this many products, what is known of each (six numbers) is sent to every task.
BROADCAST_PRODUCTS = 4_000_000


def reviewer_counts(edges: DataFrame) -> DataFrame:
    """(product_id, reviewers) of distinct (user_id, product_id) rows."""
    return edges.groupBy("product_id").agg(F.count(F.lit(1)).alias("reviewers"))


def number_products(edges: DataFrame, needs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Products numbered from the least to the most reviewed, with their place in the order of ids, and the (user_id, p) rows from which their pairs are found.

    ``needs`` (product_id, reviewers, need): a pair counts if it shares at least ``need`` users, for both
    products. Such a pair still shares a user when each product leaves out its need - 1 most
    active users. These make most pairs, so they are left out where they are among the :data:`HEAVY` most active of
    all; ``heavy`` has a bit for each of those in a product, ``spared`` for those left out.
    """
    active = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "user_id").take(HEAVY)
    bits = F.broadcast(edges.sparkSession.createDataFrame([(r.user_id, 1 << i) for i, r in enumerate(active)], "user_id string, bit long"))
    total = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda x, y: x + y)
    marks = edges.join(bits, "user_id").groupBy("product_id").agg(F.sort_array(F.collect_list("bit")).alias("bits"))
    placed = with_dense_index(needs.where("need <= reviewers"), ["product_id"], "place")
    products = (with_dense_index(placed, ["reviewers", "place"], "p").join(marks, "product_id", "left")
                .withColumn("bits", F.coalesce("bits", F.array().cast("array<long>")))
                .select(F.col("p").cast("int").alias("p"), "place", "product_id", "reviewers", F.col("need").cast("int").alias("need"),
                        total(F.col("bits")).alias("heavy"), total(F.slice("bits", 1, F.col("need").cast("int") - 1)).alias("spared"))
                .checkpoint())
    rows = (edges.join(products.select("product_id", "p", "spared"), "product_id").join(bits, "user_id", "left")
            .where(F.col("spared").bitwiseAND(F.coalesce("bit", F.lit(0))) == 0).select("user_id", "p").checkpoint())
    return products, rows


def _common(edges: DataFrame, needs: DataFrame, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """(u, a, v, b, common) of all pairs that share enough users, and the products.

    ``u`` and ``v`` are the places of both, ``a`` and ``b`` their reviewers.

    Every task counts the pairs of some products. It gets the lists of products of their users, so
    no table of pairs is shuffled. A pair belongs to the less reviewed product, which keeps popular ones from filling a task.
    """
    products, rows = number_products(edges, needs)
    sizes = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = math.ceil((sizes.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 1) / PAIRS_PER_TASK)
    own = rows.groupBy("user_id", F.pmod(F.hash("p"), F.lit(parts)).alias("part")).agg(F.collect_list("p").alias("own"))
    others = (rows.join(sizes, "user_id").groupBy("user_id", F.pmod(F.hash("p"), F.ceil(F.col("n") / block)))
              .agg(F.collect_list("p").alias("others")))
    seen = (own.join(others, "user_id").select("part", "own", "others").repartitionById(parts, "part")
            .select("part", F.explode("own").alias("x"), "others").select("part", "x", F.explode("others").alias("y")).where("x < y")
            .groupBy("part", "x", "y").agg(F.count(F.lit(1)).alias("seen")))
    send = F.broadcast if products.count() <= BROADCAST_PRODUCTS else lambda df: df
    for end in ("x", "y"):
        seen = seen.join(send(products.select(F.col("p").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in ("need", "heavy", "spared", "place", "reviewers")])), end)
    left_out = F.col("heavy_x").bitwiseAND(F.col("heavy_y")).bitwiseAND(F.col("spared_x").bitwiseOR(F.col("spared_y")))
    in_order = F.col("place_x") < F.col("place_y")
    pick = lambda c, first, then: F.when(in_order, F.col(f"{c}_{first}")).otherwise(F.col(f"{c}_{then}"))
    return seen.withColumn("common", F.col("seen") + F.bit_count(left_out)).where(F.col("common") >= F.greatest("need_x", "need_y")).select(
        pick("place", "x", "y").alias("u"), pick("reviewers", "x", "y").alias("a"),
        pick("place", "y", "x").alias("v"), pick("reviewers", "y", "x").alias("b"), "common"), products


def _named(rows: DataFrame, products: DataFrame, **names: str) -> DataFrame:
    """``rows`` with the ids of the products whose places are in the columns ``names``, under the names given there."""
    for place, name in names.items():
        rows = rows.join(products.select(F.col("place").alias(place), F.col("product_id").alias(name)), place)
    return rows


def common_reviewers(edges: DataFrame, min_common: int = 1, block: int = BLOCK) -> DataFrame:
    """(product_u, product_v, common) for product_u < product_v that share at least ``min_common`` users.

    ``edges``: distinct (user_id, product_id).
    """
    found = _common(edges, reviewer_counts(edges).withColumn("need", F.lit(min_common)), block)
    return _named(*found, u="product_u", v="product_v").select("product_u", "product_v", "common")


def also_reviewed(edges: DataFrame, k: int = 10, min_common: int = 2) -> DataFrame:
    """(product_id, rank, also_id, common, jaccard): per product the ``k`` others with the most similar reviewers.

    Similarity is the number of shared users over that of users with at least
    one of the two; ties go to more shared users, then to the smaller id.
    """
    pairs, products = _common(edges, reviewer_counts(edges).withColumn("need", F.lit(min_common)))
    pairs = pairs.withColumn("jaccard", F.col("common") / (F.col("a") + F.col("b") - F.col("common")))
    both = pairs.select("common", "jaccard", F.explode(F.array(
        F.struct(F.col("u").alias("product"), F.col("v").alias("also")),
        F.struct(F.col("v").alias("product"), F.col("u").alias("also")))).alias("ends"))
    order = Window.partitionBy("product").orderBy(F.desc("jaccard"), F.desc("common"), "also")
    top = both.select("ends.*", "common", "jaccard").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return _named(top, products, product="product_id", also="also_id").select("product_id", "rank", "also_id", "common", "jaccard")


def _log_factorial(n: np.ndarray) -> np.ndarray:
    """Natural logarithm of n! by Stirling's series, which is exact to the last digits from 10 on."""
    x = n + 1.0
    small = np.where(x < 10, 10 - np.floor(x), 0)
    below = np.zeros_like(x)
    for i in range(10):
        below += np.where(i < small, np.log(x + i), 0.0)
    x = x + small
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7) + 1 / (1188 * x**9)
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + series - below


def log10_overlap_chance(users, a, b, common) -> np.ndarray:
    """log10 of the chance that random sets of ``a`` and ``b`` of all ``users`` share at least ``common``.

    The upper tail of the hypergeometric distribution: its first term from log
    factorials, the others from the ratio of neighbours, until they no longer count.
    """
    n, a, b, c = (np.asarray(v, np.float64) for v in (users, a, b, common))
    f = _log_factorial
    first = (f(a) - f(c) - f(a - c)) + (f(n - a) - f(b - c) - f(np.maximum(n - a - b + c, 0))) - (f(n) - f(b) - f(n - b))
    total, term, i = np.ones_like(first), np.ones_like(first), c.copy()
    live = np.arange(len(first))
    while len(live):
        x = i[live]
        term[live] *= (a[live] - x) * (b[live] - x) / ((x + 1) * (n[live] - a[live] - b[live] + x + 1))
        total[live] += term[live]
        i[live] += 1
        # Terms first grow where the overlap is below the expected one; they count until they shrink below a rounding error.
        live = live[(term[live] > 1e-17 * total[live])]
    return (first + np.log(total)) / np.log(10)


def fewest_shared(users: int, reviewers, bound: float) -> np.ndarray:
    """The fewest shared users, for products with ``reviewers`` of all ``users``, whose chance can have a log10 below ``bound``.

    The chance is least with a partner all of whose users are shared. More than ``reviewers`` means never.
    """
    a, f = np.asarray(reviewers, np.float64), _log_factorial
    # A little above the bound, since large logarithms are rounded.
    rare = lambda c: (f(a) - f(a - c) + f(users - c) - f(np.full_like(a, users))) / np.log(10) < bound + 1e-5
    low, high = np.zeros_like(a), a.copy()
    while (high - low > 1).any():
        middle = np.floor((low + high) / 2)
        low, high = np.where(rare(middle), low, middle), np.where(rare(middle), middle, high)
    return np.where(rare(high), high, a + 1).astype(np.int64)


def significant_links(edges: DataFrame, level: float = 0.01) -> DataFrame:
    """(product_u, product_v, common, expected, log10_p): pairs that share more users than chance explains.

    p is the chance of at least that many shared users, were both products'
    reviewers drawn at random. A pair stays when p is below ``level`` over the number of all pairs
    of products (Bonferroni), so about one run in a hundred keeps any pair that is due to chance.
    """
    sizes = reviewer_counts(edges).checkpoint()
    products, users = sizes.count(), edges.select("user_id").distinct().count()
    if products < 2:
        bound = 0.0
    else:
        bound = float(np.log10(level) - np.log10(products * (products - 1) / 2))
    need = F.pandas_udf(lambda a: pd.Series(fewest_shared(users, a, bound)), "long")
    chance = F.pandas_udf(lambda a, b, c: pd.Series(log10_overlap_chance(np.full(len(a), users), a, b, c)), "double")
    pairs, known = _common(edges, sizes.withColumn("need", need("reviewers")))
    pairs = pairs.withColumn("expected", F.col("a") * F.col("b") / F.lit(float(users)))
    # An overlap up to the expected one is never rare; this spares most pairs of popular products.
    links = pairs.where("common > expected").withColumn("log10_p", chance("a", "b", "common")).where(F.col("log10_p") < bound)
    return (_named(links, known, u="product_u", v="product_v")
            .select("product_u", "product_v", "common", "expected", "log10_p"))
