"""Hold-out split of the review graph for link prediction, and its diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwise.functions.columns import sample_key
from linkwise.operators.sampling import lowest_n


def eligible_edges(edges: DataFrame, min_degree: int = 2) -> DataFrame:
    """Edges whose user and product both have degree >= ``min_degree`` before any removal."""
    pairs = edges.select("user_id", "product_id").distinct()
    users = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("du")).where(F.col("du") >= min_degree)
    prods = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("dp")).where(F.col("dp") >= min_degree)
    return pairs.join(users.select("user_id"), "user_id", "left_semi").join(
        prods.select("product_id"), "product_id", "left_semi").select("user_id", "product_id")


def holdout_size(n_edges: int, n_eligible: int, fraction: float) -> int:
    """min(floor(E * fraction), eligible), with the float product truncated as computed."""
    return min(int(n_edges * fraction), n_eligible)


def holdout_edges(edges: DataFrame, fraction: float = 0.10, min_degree: int = 2, seed: int = 42) -> DataFrame:
    """Exactly n eligible edges with the smallest MD5 of 'seed|split|user_id|product_id'."""
    pairs = edges.select("user_id", "product_id").distinct()
    eligible = eligible_edges(pairs, min_degree).persist()
    n = holdout_size(pairs.count(), eligible.count(), fraction)
    key = sample_key(seed, "split", "user_id", "product_id")
    return lowest_n(eligible, n, key, ["user_id", "product_id"])


def training_graph(edges: DataFrame, hidden: DataFrame) -> DataFrame:
    """Edges that are not hidden (all edge columns kept); the vertex table stays whole."""
    return edges.join(hidden.select("user_id", "product_id"), ["user_id", "product_id"], "left_anti")


def split_report(n_vertices: int, n_edges: int, n_eligible: int, n_removed: int,
                 lcc_before: int, lcc_after: int, spark) -> DataFrame:
    """One row describing the split and grading the loss of the largest component."""
    ratio = lcc_after / lcc_before if lcc_before else float("nan")
    grade = "preserved" if ratio >= 0.95 else ("slight loss" if ratio >= 0.85 else "significant loss")
    row = (n_edges, n_eligible, n_removed, (n_removed / n_edges) if n_edges else float("nan"),
           lcc_before, lcc_after, (lcc_before / n_vertices) if n_vertices else float("nan"),
           (lcc_after / n_vertices) if n_vertices else float("nan"), ratio, grade)
    return spark.createDataFrame([row], "total_edges bigint, eligible bigint, removed bigint, fraction double, "
                                        "lcc_before bigint, lcc_after bigint, share_before double, "
                                        "share_after double, ratio double, grade string")


def holdout_coverage(hidden: DataFrame, scored: DataFrame) -> DataFrame:
    """Distinct held-out products, scored products (``scored`` has column id), both, and held out only (one row)."""
    h = hidden.select(F.col("product_id").alias("p")).distinct().withColumn("h", F.lit(True))
    s = scored.select(F.col("id").alias("p")).distinct().withColumn("s", F.lit(True))
    both = h.join(s, "p", "full")
    return both.agg(
        F.count(F.when(F.col("h"), 1)).cast("long").alias("hidden_products"),
        F.count(F.when(F.col("s"), 1)).cast("long").alias("scored_products"),
        F.count(F.when(F.col("h") & F.col("s"), 1)).cast("long").alias("both"),
        F.count(F.when(F.col("h") & F.col("s").isNull(), 1)).cast("long").alias("hidden_only"))
