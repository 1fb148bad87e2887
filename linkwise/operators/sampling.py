"""Repeatable draws of exact sizes, independent of partitioning.

Every draw orders rows by an MD5 key of (seed, purpose, ids), so the same seed
gives the same rows on any cluster.

- ``lowest_n``: the n rows with the smallest key overall. Rows are counted per
  4-hex-digit key prefix (65,536 buckets, a tiny table), whole buckets below
  the boundary are taken, and only the boundary bucket is ranked.
- ``per_group_draw``: for each group, m distinct items of a shared pool
  without replacement, excluding the group's own items. The pool is numbered
  0..P-1; each group walks it in its own pseudo-random order i -> (a*i + b) mod
  q (q the smallest prime >= P, skipping numbers >= P) and keeps the first m
  items it is allowed to take. A group touches only m + |excluded| + (q - P)
  pool slots, so there is no group x pool join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkwise.functions.columns import sample_key
from linkwise.operators.indexing import with_dense_index

PREFIX_DIGITS = 4


def lowest_n(df: DataFrame, n: int, key: F.Column, tie_cols: list[str]) -> DataFrame:
    """The ``n`` rows with the smallest ``key`` (ties by ``tie_cols``)."""
    if n <= 0:
        return df.limit(0)
    keyed = df.withColumn("_k", key).withColumn("_b", F.substring("_k", 1, PREFIX_DIGITS))
    buckets = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cum = buckets.select("_b", "_n", F.sum("_n").over(w).alias("_cum")).where(F.col("_cum") - F.col("_n") < n)
    # at most 65,536 rows: the buckets that hold the n smallest keys
    bound = cum.agg(F.max("_b").alias("b"), F.max("_cum").alias("c")).collect()[0]
    if bound.b is None:
        return keyed.drop("_k", "_b")
    below = keyed.where(F.col("_b") < bound.b)
    taken_below = cum.where(F.col("_b") < bound.b).agg(F.sum("_n")).collect()[0][0] or 0
    edge = keyed.where(F.col("_b") == bound.b)
    rank = F.row_number().over(Window.partitionBy("_b").orderBy("_k", *tie_cols))
    edge = edge.withColumn("_r", rank).where(F.col("_r") <= n - taken_below).drop("_r")
    return below.unionByName(edge).drop("_k", "_b")


def _next_prime(p: int) -> int:
    def is_prime(x: int) -> bool:
        if x < 2:
            return False
        if x % 2 == 0:
            return x == 2
        f = 3
        while f * f <= x:
            if x % f == 0:
                return False
            f += 2
        return True
    q = max(p, 2)
    while not is_prime(q):
        q += 1
    return q


def per_group_draw(groups: DataFrame, pool: DataFrame, excluded: DataFrame, group_col: str,
                   item_col: str, seed: int, purpose: str) -> DataFrame:
    """Draw ``m`` distinct pool items per group, avoiding the group's excluded items.

    ``groups``: (group_col, m) with the wanted count; ``pool``: (item_col) distinct
    items; ``excluded``: (group_col, item_col). Returns (group_col, item_col).
    A group gets min(m, allowed pool items) rows.
    """
    spark = groups.sparkSession
    idx = with_dense_index(pool.select(item_col).distinct(), [item_col], "_slot").persist()
    p = idx.count()
    if p == 0:
        return spark.createDataFrame([], f"{group_col} string, {item_col} string")
    q = _next_prime(p)
    excl_in_pool = excluded.select(group_col, item_col).distinct().join(idx.select(item_col), item_col)
    n_excl = excl_in_pool.groupBy(group_col).agg(F.count(F.lit(1)).alias("_x"))
    g = (groups.where(F.col("m") > 0).join(n_excl, group_col, "left")
         .withColumn("_x", F.coalesce("_x", F.lit(0)))
         .withColumn("_h", sample_key(seed, purpose, group_col)))
    # per group: multiplier a in [1, q-1], offset b in [0, q-1], from the hash
    g = (g.withColumn("_a", (F.conv(F.substring("_h", 1, 12), 16, 10).cast("long") % (q - 1)) + 1)
          .withColumn("_b0", F.conv(F.substring("_h", 13, 12), 16, 10).cast("long") % q)
          .withColumn("_t", F.least(F.lit(q), F.col("m") + F.col("_x") + F.lit(q - p))))
    steps = g.select(group_col, "m", "_a", "_b0", F.explode(F.sequence(F.lit(0), F.col("_t") - 1)).alias("_i"))
    # (a * i + b) mod q without overflow: a, i < q <= 2^31
    steps = steps.withColumn("_slot", F.pmod(F.col("_a") * F.col("_i") + F.col("_b0"), F.lit(q))).where(
        F.col("_slot") < p)
    cand = steps.join(idx, "_slot").join(excl_in_pool, [group_col, item_col], "left_anti")
    ranked = cand.withColumn("_r", F.row_number().over(Window.partitionBy(group_col).orderBy("_i")))
    return ranked.where(F.col("_r") <= F.col("m")).select(group_col, item_col)
