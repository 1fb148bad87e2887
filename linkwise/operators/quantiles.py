"""Exact quantiles by linear interpolation, without gathering a group into one task.

Spark's exact ``percentile`` aggregate holds every value of a group in one
task's memory; one rating may hold a third of all reviews. Here values are
first reduced to (group, value, count) with map-side combining, then ranked
by a two-level running count: the distinct values are range-partitioned in
(group, value) order, each partition sums its own counts, and offsets come
from a table with one row per partition. Each distinct value then knows the
ranks it covers within its group, and the order statistics a quantile needs
are found by joining a small per-group table of target ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Per-group target tables up to this many rows (a few per group and
# probability) are broadcast to the distinct values; larger ones are shuffled.
MAX_BROADCAST_TARGETS = 1_000_000


def exact_quantiles(df: DataFrame, group_cols: list[str], value: str, probs: list[float],
                    names: list[str] | None = None) -> DataFrame:
    """(group_cols..., n, one column per probability): quantiles of the non-null values.

    ``names`` names the quantile columns (default ``q0``, ``q1``, ...). Groups
    without a value give no row. With no group columns the result has one
    row (or none for an empty input).
    """
    names = names or [f"q{i}" for i in range(len(probs))]
    spark = df.sparkSession
    keys = list(group_cols) or ["_all"]
    base = df.select(*[F.col(c) for c in group_cols], F.col(value).cast("double").alias("_x"))
    if not group_cols:
        base = base.withColumn("_all", F.lit(0))
    counts = base.where(F.col("_x").isNotNull()).groupBy(*keys, "_x").agg(F.count(F.lit(1)).alias("_c"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(parts, *keys, "_x").withColumn("_pid", F.spark_partition_id()).checkpoint(
        eager=True)
    local = Window.partitionBy("_pid").orderBy(*keys, "_x").rowsBetween(Window.unboundedPreceding, 0)
    totals = ranged.groupBy("_pid").agg(F.sum("_c").alias("_t"))
    # one row per partition
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    cum = (ranged.select(*keys, "_x", "_c", "_pid", F.sum("_c").over(local).alias("_lc"))
           .join(F.broadcast(offsets), "_pid")
           .select(*keys, "_x", "_c", (F.col("_lc") + F.col("_off")).alias("_hi")))
    groups = cum.groupBy(*keys).agg(F.sum("_c").alias("n"), F.min(F.col("_hi") - F.col("_c")).alias("_start"))
    # values cover 0-based ranks [lo, hi) within their group
    covered = cum.join(groups.select(*keys, "_start"), keys).select(
        *keys, "_x", (F.col("_hi") - F.col("_c") - F.col("_start")).alias("_lo"),
        (F.col("_hi") - F.col("_start")).alias("_up"))
    targets = groups.select(*keys, "n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("q"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])).alias("t"))
    targets = targets.select(*keys, "n", "t.q", ((F.col("n") - 1) * F.col("t.p")).alias("_pos"))
    targets = targets.select(*keys, "n", "q", "_pos", F.floor("_pos").cast("long").alias("_k"))
    ranks = targets.select(*keys, "q", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("_k").alias("rank")),
        F.struct(F.lit(1).alias("side"), F.least(F.col("_k") + 1, F.col("n") - 1).alias("rank")))).alias("r")
    ).select(*keys, "q", "r.side", "r.rank")
    n_targets = ranks.count()
    ranks = F.broadcast(ranks) if n_targets <= MAX_BROADCAST_TARGETS else ranks
    found = (covered.join(ranks, keys).where((F.col("rank") >= F.col("_lo")) & (F.col("rank") < F.col("_up")))
             .groupBy(*keys, "q").agg(F.max(F.when(F.col("side") == 0, F.col("_x"))).alias("_a"),
                                      F.max(F.when(F.col("side") == 1, F.col("_x"))).alias("_b")))
    interp = (targets.join(found, [*keys, "q"])
              .select(*keys, "n", "q", (F.col("_a") + (F.col("_pos") - F.col("_k")) * (F.col("_b") - F.col("_a")))
                      .alias("_v")))
    wide = interp.groupBy(*keys, "n").agg(*[F.max(F.when(F.col("q") == i, F.col("_v"))).alias(name)
                                            for i, name in enumerate(names)])
    return wide.select(*group_cols, F.col("n").cast("long").alias("n"), *names)
