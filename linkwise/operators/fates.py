"""What becomes of the raw rows: why each is set aside, and how thresholds would shape the graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwise.operators.prepare import PRODUCT_COLS, REVIEW_KEY, activity_filter

REVIEW_FATES = ("kept", "repeat", "incomplete", "inactive", "unlisted")
PRODUCT_FATES = ("kept", "repeat", "incomplete")


def _fates(rows: DataFrame, key: list[str], fate) -> DataFrame:
    """(seq, fate) of the first row of every combination of ``key``; all other rows are repeats of these."""
    first = rows.groupBy(*key).agg(F.min("seq").alias("seq"))
    missing = F.lit(False)
    for c in key:
        missing = missing | F.col(c).isNull()
    return fate(first.withColumn("fate", F.when(missing, "incomplete").otherwise("kept")))


def review_fates(reviews: DataFrame, listed: DataFrame, min_user: int, min_product: int) -> DataFrame:
    """(seq, fate) of every first review; ``listed`` holds the ``product_id`` of all clean catalogue rows.

    The first reason that applies counts: incomplete, inactive (below the
    activity thresholds), unlisted (no catalogue row), else kept.
    """
    def judge(first: DataFrame) -> DataFrame:
        first = first.checkpoint()
        clean = first.where("fate = 'kept'").drop("fate").withColumnRenamed("seq", "first_seq")
        active = activity_filter(clean, min_user, min_product).select(F.col("first_seq").alias("seq"), "product_id")
        active = active.join(listed.distinct().withColumn("is_listed", F.lit(True)), "product_id", "left")
        active = active.select("seq", F.when(F.col("is_listed"), "kept").otherwise("unlisted").alias("of_active"))
        return first.select("seq", "fate").join(active, "seq", "left").select(
            "seq", F.when(F.col("fate") == "incomplete", F.col("fate")).otherwise(F.coalesce("of_active", F.lit("inactive"))).alias("fate"))
    return _fates(reviews, REVIEW_KEY, judge)


def product_fates(products: DataFrame) -> DataFrame:
    """(seq, fate) of every first catalogue row: incomplete or kept."""
    return _fates(products, PRODUCT_COLS, lambda first: first.select("seq", "fate"))


def with_fate(raw: DataFrame, fates: DataFrame, source: str) -> DataFrame:
    """Raw rows with ``source`` and ``fate``; rows that are no first row are repeats."""
    return (raw.join(fates, "seq", "left").drop("seq")
            .withColumns({"source": F.lit(source), "fate": F.coalesce("fate", F.lit("repeat"))}))


def threshold_sweep(clean: DataFrame, listed: DataFrame, min_users: tuple[int, ...], min_products: tuple[int, ...]) -> DataFrame:
    """Size of the review graph under every pair of activity thresholds, from one pass over the reviews.

    A threshold pair keeps what lies at or above it in both directions. So every
    review, user, product and pair is counted once, in the cell of the highest
    thresholds that it passes, and each figure is a sum over higher cells. A
    user counts from the highest product threshold among their listed products,
    a product from the highest user threshold among its reviewers.
    """
    def passed(n: Column, bounds: tuple[int, ...]) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, sorted(bounds))), lambda b: b <= n))

    rows = activity_filter(clean, 0, 0).select("user_id", "product_id", passed(F.col("n_user"), min_users).alias("u"),
                                               passed(F.col("n_product"), min_products).alias("p")).checkpoint()
    pairs = rows.distinct().join(listed.distinct(), "product_id", "left_semi").checkpoint()
    count = F.count(F.lit(1)).alias("n")
    cells = [rows.groupBy("u", "p").agg(count).withColumn("what", F.lit("reviews")),
             pairs.groupBy("u", "p").agg(count).withColumn("what", F.lit("edges")),
             pairs.groupBy("user_id", "u").agg(F.max("p").alias("p")).groupBy("u", "p").agg(count).withColumn("what", F.lit("users")),
             pairs.groupBy("product_id", "p").agg(F.max("u").alias("u")).groupBy("u", "p").agg(count)
             .withColumn("what", F.lit("products"))]
    cells = cells[0].unionByName(cells[1]).unionByName(cells[2]).unionByName(cells[3])
    grid = clean.sparkSession.createDataFrame(
        [(i + 1, j + 1, a, b) for i, a in enumerate(sorted(min_users)) for j, b in enumerate(sorted(min_products))],
        "i int, j int, min_user long, min_product long")
    # At most one cell per threshold pair and figure: every cell adds to all pairs at or below it.
    reached = (cells.withColumn("i", F.explode(F.when(F.col("u") > 0, F.sequence(F.lit(1), F.col("u")))))
               .withColumn("j", F.explode(F.when(F.col("p") > 0, F.sequence(F.lit(1), F.col("p"))))))
    figures = ("reviews", "users", "products", "edges")
    sums = reached.groupBy("i", "j").agg(*[F.sum(F.when(F.col("what") == f, F.col("n"))).alias(f) for f in figures])
    return grid.join(sums, ["i", "j"], "left").select("min_user", "min_product",
                                                      *[F.coalesce(f, F.lit(0)).cast("long").alias(f) for f in figures])
