"""Profiles of the review-level table and of pair tables (the numbers behind charts)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwise.functions.columns import parse_price
from linkwise.operators.graph import projection_degrees
from linkwise.operators.quantiles import exact_quantiles

PROFILE_COLS = ["average_rating", "rating_number", "price"]
CORR_COLS = ["rating", "average_rating", "rating_number", "price"]


def with_numeric_price(df: DataFrame) -> DataFrame:
    return df.withColumn("price", parse_price(F.col("price")))


def _long_values(df: DataFrame, cols, by: str = "rating") -> DataFrame:
    vals = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in cols]))
    return df.select(F.col(by).alias("rating"), vals.alias("v")).select("v.column", "rating", "v.x").where(
        F.col("x").isNotNull())


def _box(long: DataFrame, quartiles: DataFrame) -> DataFrame:
    q = quartiles.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = long.join(q, ["column", "rating"])
    lo_f, hi_f = F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr")
    inside = (F.col("x") >= lo_f) & (F.col("x") <= hi_f)
    return j.groupBy("column", "rating", "n", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("x"))).alias("lo"), F.max(F.when(inside, F.col("x"))).alias("hi"),
        F.count(F.when(~inside, 1)).cast("long").alias("n_outliers")).select(
        "column", "rating", "n", "q1", "median", "q3", "lo", "hi", "n_outliers")


def box_stats(df: DataFrame, cols=PROFILE_COLS) -> DataFrame:
    """Exact quartiles (linear interpolation), whiskers and outlier counts per (column, rating).

    Quartiles come from :func:`exact_quantiles`, so a rating that holds most
    reviews is never gathered into one task.
    """
    long = _long_values(df, cols)
    quart = exact_quantiles(long, ["column", "rating"], "x", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    return _box(long, quart)


def box_stats_approx(df: DataFrame, cols=PROFILE_COLS, accuracy: int = 10_000) -> DataFrame:
    """As :func:`box_stats` with quartiles from a mergeable sketch (rank error about 1/accuracy of n)."""
    long = _long_values(df, cols)
    quart = long.groupBy("column", "rating").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy).alias("qs")).select(
        "column", "rating", "n", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"),
        F.col("qs")[2].alias("q3"))
    return _box(long, quart)


def correlation_matrix(df: DataFrame, cols=CORR_COLS) -> DataFrame:
    """Pearson r for every ordered pair of columns over rows where both are non-null."""
    aggs = []
    for a in cols:
        for b in cols:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            both = x.isNotNull() & y.isNotNull()
            xa, yb = F.when(both, x), F.when(both, y)
            cov = F.covar_samp(xa, yb)
            r = F.when((F.count(xa) >= 2) & (F.stddev_samp(xa) > 0) & (F.stddev_samp(yb) > 0),
                       cov / (F.stddev_samp(xa) * F.stddev_samp(yb)))
            aggs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r")))
    return df.agg(F.array(*aggs).alias("m")).select(F.explode("m").alias("m")).select("m.*")


def score_histogram(pairs: DataFrame, cols=("AA_score", "jaccard"), bins: int = 50, zero_pairs: int = 0) -> DataFrame:
    """(column, bin, lo, hi, count): equal-width bins over min..max, last bin closed, empty bins 0.

    ``zero_pairs`` is the number of further pairs that score 0 and are not in the table.
    """
    spark = pairs.sparkSession
    pairs = pairs.select(*cols, F.lit(1).cast("long").alias("_pairs"))
    if zero_pairs:
        pairs = pairs.unionByName(spark.range(1).select(*[F.lit(0.0).alias(c) for c in cols],
                                                        F.lit(zero_pairs).cast("long").alias("_pairs")))
    out = None
    for c in cols:
        mn, mx = pairs.agg(F.min(c), F.max(c)).collect()[0]
        if mn is None:
            continue
        lo, hi = (mn - 0.5, mx + 0.5) if mn == mx else (float(mn), float(mx))
        width = (hi - lo) / bins
        # The quotient may round over an edge: compare with the edges as they are listed.
        q = F.floor((F.col(c) - lo) / width)
        q = q - F.when(F.col(c) < F.lit(lo) + q * width, 1).otherwise(0)
        q = q + F.when(F.col(c) >= F.lit(lo) + (q + 1) * width, 1).otherwise(0)
        b = F.greatest(F.least(q.cast("int") + 1, F.lit(bins)), F.lit(1))
        counts = pairs.where(F.col(c).isNotNull()).groupBy(b.alias("bin")).agg(F.sum("_pairs").alias("count"))
        edges = spark.range(1, bins + 1).select(
            F.col("id").cast("int").alias("bin"), (F.lit(lo) + (F.col("id") - 1) * width).alias("lo"),
            F.when(F.col("id") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("id") * width).alias("hi"))
        part = edges.join(counts, "bin", "left").select(
            F.lit(c).alias("column"), "bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], "column string, bin int, lo double, hi double, count bigint")
    return out


def pair_table_degrees(pairs: DataFrame) -> DataFrame:
    """Degrees in the graph whose edges are the distinct rows of a pair table."""
    und = pairs.select(F.least("product_u", "product_v").alias("src"),
                       F.greatest("product_u", "product_v").alias("dst")).where(F.col("src") != F.col("dst")).distinct()
    nodes = pairs.select(F.explode(F.array("product_u", "product_v")).alias("id")).distinct()
    return projection_degrees(nodes, und)


def non_adjacent_degrees(nodes: DataFrame, proj: DataFrame) -> DataFrame:
    """:func:`pair_table_degrees` of the table of all pairs not linked in ``proj``, without building it.

    A node is paired with every other one except its neighbours; nodes in no pair are left out.
    """
    n = nodes.count()
    return projection_degrees(nodes, proj).select("id", (F.lit(n - 1) - F.col("degree")).alias("degree")).where(
        "degree > 0")


def degree_summary(deg: DataFrame) -> DataFrame:
    """(n, mean, p25, p50, p75) of the degrees (id, degree) of a graph (one row)."""
    stats = deg.agg(F.count(F.lit(1)).cast("long").alias("n"), F.avg("degree").alias("mean")).withColumn(
        "_k", F.lit(1))
    q = exact_quantiles(deg, [], "degree", [0.25, 0.5, 0.75], ["p25", "p50", "p75"]).drop("n").withColumn(
        "_k", F.lit(1))
    return stats.join(q, "_k", "left").select("n", "mean", "p25", "p50", "p75")


def degree_histogram(deg: DataFrame) -> DataFrame:
    """(degree, products) for degree 0..max of the degrees (id, degree) of a graph, zero-filled."""
    counts = deg.groupBy("degree").agg(F.count(F.lit(1)).alias("products"))
    mx = deg.agg(F.max("degree")).collect()[0][0]
    spark = deg.sparkSession
    if mx is None:
        return spark.createDataFrame([], "degree bigint, products bigint")
    return spark.range(0, mx + 1).select(F.col("id").alias("degree")).join(counts, "degree", "left").select(
        F.col("degree").cast("long"), F.coalesce("products", F.lit(0)).cast("long").alias("products"))


def rating_profile(df: DataFrame, cols) -> DataFrame:
    """(score, rating, box statistics, r): how each column is spread per rating, and its correlation with it.

    ``r`` is Pearson's over all rows, null where the column or the rating never changes.
    """
    def r(c: str):
        varies = (F.min(c) < F.max(c)) & (F.min("rating") < F.max("rating"))
        x = F.col(c).cast("double")
        pearson = F.try_divide(F.covar_pop(x, "rating"), F.stddev_pop(x) * F.stddev_pop("rating"))
        return F.struct(F.lit(c).alias("score"), F.when(varies, pearson).alias("r"))
    related = df.agg(F.array(*[r(c) for c in cols]).alias("all")).select(F.explode("all").alias("x")).select("x.*")
    return (box_stats(df, cols).withColumnRenamed("column", "score").join(F.broadcast(related), "score")
            .select("score", "rating", "n", "q1", "median", "q3", "lo", "hi", "n_outliers", "r"))
