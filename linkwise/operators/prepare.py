"""Cleaning, the activity filter and the catalogue join.

All de-duplication is a ``groupBy`` on the full key, which Spark pre-aggregates
on the map side, so repeated rows of a hot product or user are collapsed
before any shuffle. The activity filter counts by aggregation, not by a
window, so a product holding a large share of all rows never lands in one
task; the join back of those counts is left to adaptive execution, which
broadcasts the count tables when they are small and splits skewed partitions
when they are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwise.functions.columns import normalize_label

REVIEW_KEY = ["user_id", "product_id", "rating", "text"]
PRODUCT_COLS = ["product_id", "main_category", "average_rating", "rating_number", "price", "categories"]
ENRICHED_COLS = REVIEW_KEY + PRODUCT_COLS[1:]


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """One row per distinct (user_id, product_id, rating, text) without nulls.

    ``first_seq`` is the stored position of the first input row giving that
    combination. Empty or blank text is kept; text is compared exactly.
    """
    complete = reviews.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                             & F.col("rating").isNotNull() & ~F.isnan("rating")
                             & F.col("text").isNotNull())
    return complete.groupBy(*REVIEW_KEY).agg(F.min("seq").alias("first_seq"))


def clean_products(products: DataFrame) -> DataFrame:
    """Distinct complete catalogue rows with normalised category fields.

    Repeats are removed over the six raw columns first, then rows with a null
    are dropped (a null price drops the row; an empty price string or an empty
    category list does not), and only then are ``main_category`` and each
    ``categories`` element lower-cased and stripped, so two rows that become
    equal through normalisation both stay. ``first_seq`` is the stored position
    of the row's first occurrence.
    """
    complete = products
    for c in PRODUCT_COLS:
        complete = complete.where(F.col(c).isNotNull())
    distinct = complete.groupBy(*PRODUCT_COLS).agg(F.min("seq").alias("first_seq"))
    return distinct.select(
        "product_id",
        normalize_label(F.col("main_category")).alias("main_category"),
        "average_rating",
        "rating_number",
        "price",
        F.transform("categories", normalize_label).alias("categories"),
        "first_seq",
    )


def activity_filter(clean: DataFrame, min_user: int = 60, min_product: int = 1200) -> DataFrame:
    """Clean reviews whose user and product both reach their row counts.

    Counts are taken once over the clean reviews (not repeated until stable).
    A count equal to the threshold passes.
    """
    users = (clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_user"))
             .where(F.col("n_user") >= min_user))
    products = (clean.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_product"))
                .where(F.col("n_product") >= min_product))
    return clean.join(users, "user_id").join(products, "product_id")


def enrich_reviews(active: DataFrame, products: DataFrame) -> DataFrame:
    """Join active reviews to every clean catalogue row of their product.

    Reviews of products without a clean catalogue row drop out; a product with
    two clean rows yields two rows per review. Exact repeats of the joined rows
    are removed. ``review_seq`` and ``product_seq`` keep the order the rows
    would have in the stored tables (review position, then catalogue row).
    """
    joined = active.select(*REVIEW_KEY, F.col("first_seq").alias("review_seq")).join(
        products.withColumnRenamed("first_seq", "product_seq"), "product_id")
    order = F.struct("review_seq", "product_seq")
    return (joined.groupBy(*ENRICHED_COLS)
            .agg(F.min(order).alias("_o"))
            .select(*ENRICHED_COLS, F.col("_o.review_seq").alias("review_seq"),
                    F.col("_o.product_seq").alias("product_seq")))


def select_similarity_metric(pairs: DataFrame, metric: str | None = "AA_score") -> DataFrame:
    """Check a product-pair score table and pick the score column.

    With ``metric`` given it must be a column; with none, the first column
    whose name starts with ``aa`` or ``jacc`` (any case) is used. A missing key
    column or metric raises ``ValueError``.
    """
    cols = pairs.columns
    missing = [c for c in ("product_u", "product_v") if c not in cols]
    if missing:
        raise ValueError(f"pair table lacks key columns {missing}")
    if metric is None:
        found = [c for c in cols if c.lower().startswith(("aa", "jacc"))]
        if not found:
            raise ValueError("pair table has no Adamic-Adar or Jaccard column")
        metric = found[0]
    elif metric not in cols:
        raise ValueError(f"pair table lacks metric column {metric!r}")
    return pairs.select("product_u", "product_v", F.col(metric).cast("double").alias("score"))
