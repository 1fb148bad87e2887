"""Jobs over all clean reviews or over the raw rows, each a function of (spark, data_dir).

Unlike most of :mod:`linkwise.plans.jobs`, these don't depend on the activity
thresholds of the review graph, except where they report on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwise.functions.sentiment import SENTIMENT_COLS
from linkwise.operators import (
    centrality, coordination, coreviews, factors, fates, link_search, profile, ratings, supervised, timeline)
from linkwise.plans import jobs
from linkwise.plans.pipeline import DEFAULT_MIN_PRODUCT, DEFAULT_MIN_USER, table_path
from linkwise.session import checkpoint_dir, workspace_dir
from linkwise.sources import files
from linkwise.sources.schemas import RAW_PRODUCT_SCHEMA, RAW_REVIEW_SCHEMA

USER_STEPS = (1, 2, 5, 10, 20, 30, 60)
PRODUCT_STEPS = (1, 2, 5, 10, 20, 50, 100, 200, 500, 1200)


def _pairs(spark, data_dir) -> DataFrame:
    """Every reviewed (user_id, product_id) once."""
    checkpoint_dir(spark)
    return jobs.pipeline(spark, data_dir).clean_reviews.select("user_id", "product_id").distinct().checkpoint()


def core_numbers(spark, data_dir):
    """Degree and core number of every user and product, to cut k-core datasets from the full review graph."""
    pairs = _pairs(spark, data_dir)
    vertices = (pairs.select(F.lit("user").alias("type"), F.col("user_id").alias("id")).distinct()
                .unionByName(pairs.select(F.lit("product").alias("type"), F.col("product_id").alias("id")).distinct()))
    return centrality.core_numbers(centrality.index_graph(vertices, pairs))


def adjusted_product_ratings(spark, data_dir):
    """Every product's plain mean rating and the one that an average user would give it."""
    checkpoint_dir(spark)
    return ratings.adjusted_ratings(jobs.pipeline(spark, data_dir).clean_reviews)


def rating_prediction_experiment(spark, data_dir):
    """How well the mean, product means and adjusted ratings predict each user's latest rating."""
    checkpoint_dir(spark)
    return ratings.predict_last_ratings(jobs.pipeline(spark, data_dir).reviews)


def catalogue_link_recommendations(spark, data_dir, k: int = 10):
    """Each user's ``k`` most likely products among all that they haven't reviewed, by the stored link model.

    The model is fitted and stored with its scaling, then loaded again to score. The list is stored too.
    """
    checkpoint_dir(spark)
    p, key = jobs.pipeline(spark, data_dir), jobs.source_key(data_dir)
    if p.edges.isEmpty():
        top = spark.createDataFrame([], "user_id string, product_id string, score double, rank int")
    else:
        jobs.fit_link_model(spark, data_dir)
        link = supervised.load_link_model(spark, workspace_dir(spark, key, "models", "link_model"))
        entities = supervised.entity_features(jobs.node_features(spark, data_dir), None).checkpoint()
        top = link_search.top_links(link, entities, p.edges, k)
    return jobs.stored(top, key, "recommendations", "catalogue_links")


def next_product_experiment(spark, data_dir):
    """How often users' latest products are found by popularity and by what others reviewed next."""
    checkpoint_dir(spark)
    return timeline.next_product_hits(jobs.pipeline(spark, data_dir).reviews)


def also_reviewed_products(spark, data_dir, k: int = 10, min_common: int = 2):
    """Per product the ``k`` others whose reviewers overlap most with its own."""
    return coreviews.also_reviewed(_pairs(spark, data_dir), k, min_common)


def significant_product_links(spark, data_dir, level: float = 0.01):
    """Product pairs that share more reviewers than chance explains."""
    return coreviews.significant_links(_pairs(spark, data_dir), level)


def activity_threshold_sweep(spark, data_dir, min_users=USER_STEPS, min_products=PRODUCT_STEPS):
    """Reviews, users, products and edges of the review graph under every pair of activity thresholds."""
    checkpoint_dir(spark)
    p = jobs.pipeline(spark, data_dir)
    return fates.threshold_sweep(p.clean_reviews, p.clean_products.select("product_id"), min_users, min_products)


def quarantine_report(spark, data_dir, min_user: int = DEFAULT_MIN_USER, min_product: int = DEFAULT_MIN_PRODUCT):
    """Number of raw rows per source and fate.

    Every row that isn't kept is stored with all its columns in the table
    ``quarantine`` of the work folder, parted by source and fate.
    """
    checkpoint_dir(spark)
    p = jobs.pipeline(spark, data_dir, min_user, min_product)
    raw = {name: files.with_stored_position(files.read_raw(spark, table_path(data_dir, name), schema))
           for name, schema in (("reviews", RAW_REVIEW_SCHEMA), ("products", RAW_PRODUCT_SCHEMA))}
    judged = {"reviews": fates.review_fates(p.reviews, p.clean_products.select("product_id"), min_user, min_product),
              "products": fates.product_fates(p.products)}
    judged = {name: f.checkpoint() for name, f in judged.items()}
    rows = [fates.with_fate(raw[name], judged[name], name) for name in raw]
    path = workspace_dir(spark, jobs.source_key(data_dir), "quarantine")
    (rows[0].unionByName(rows[1], allowMissingColumns=True).where("fate <> 'kept'")
     .write.mode("overwrite").partitionBy("source", "fate").parquet(path))
    every = spark.createDataFrame([("reviews", f) for f in fates.REVIEW_FATES] + [("products", f) for f in fates.PRODUCT_FATES],
                                  "source string, fate string")
    kept = [judged[name].where("fate = 'kept'").select(F.lit(name).alias("source"), "fate") for name in raw]
    gone = spark.read.parquet(path).select("source", "fate")
    counts = gone.unionByName(kept[0]).unionByName(kept[1]).groupBy("source", "fate").agg(F.count(F.lit(1)).alias("n"))
    return every.join(counts, ["source", "fate"], "left").select("source", "fate", F.coalesce("n", F.lit(0)).alias("n_rows"))


def sentiment_profile(spark, data_dir, min_user: int = DEFAULT_MIN_USER, min_product: int = DEFAULT_MIN_PRODUCT):
    """Box statistics of every sentiment score per star rating, with the score's correlation with the rating."""
    rows = jobs.pipeline(spark, data_dir, min_user, min_product, with_sentiment=True).enriched
    return profile.rating_profile(rows, SENTIMENT_COLS)


def coordinated_reviewers(spark, data_dir, hours: int = 168, min_products: int = 2, min_percent: int = 10):
    """Groups of accounts that keep reviewing the same products within ``hours`` of each other."""
    checkpoint_dir(spark)
    return coordination.coordinated_reviewers(jobs.pipeline(spark, data_dir).reviews, hours, min_products, min_percent)


def learned_link_vectors(spark, data_dir, length: int = 10, k: int = 10):
    """A vector for every user and product; each user's ``k`` best unseen products are stored beside them."""
    pairs = _pairs(spark, data_dir)
    if pairs.isEmpty():
        return spark.createDataFrame([], "type string, id string, vector array<double>")
    model, users, products = factors.fit_vectors(pairs, length)
    key = jobs.source_key(data_dir)
    jobs.stored(factors.suggest(model, users, products, pairs, k), key, "recommendations", "learned_vectors")
    return jobs.stored(factors.vectors(model, users, products), key, "models", "link_vectors")
