"""Declared schemas of the raw inputs and of the typed tables the jobs store.

Identifiers are always strings: an all-digit id such as ``0012`` must keep its
leading zeros, which schema inference would lose.
"""

from pyspark.sql import types as T

RAW_REVIEW_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("parent_asin", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("images", T.ArrayType(T.StringType())),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("helpful_vote", T.LongType()),
    T.StructField("verified_purchase", T.BooleanType()),
])

RAW_PRODUCT_SCHEMA = T.StructType([
    T.StructField("parent_asin", T.StringType()),
    T.StructField("main_category", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("average_rating", T.DoubleType()),
    T.StructField("rating_number", T.LongType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("description", T.ArrayType(T.StringType())),
    T.StructField("price", T.StringType()),
    T.StructField("images", T.ArrayType(T.StringType())),
    T.StructField("videos", T.ArrayType(T.StringType())),
    T.StructField("store", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("details", T.StringType()),
    T.StructField("bought_together", T.StringType()),
    T.StructField("subtitle", T.StringType()),
    T.StructField("author", T.StringType()),
])

LEXICON_SCHEMA = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("kind", T.StringType()),
])

EXPERIMENT_SCHEMA = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("aggregation", T.StringType()),
    T.StructField("test_fraction", T.DoubleType()),
    T.StructField("min_degree", T.IntegerType()),
    T.StructField("top_k", T.IntegerType()),
    T.StructField("ks", T.ArrayType(T.IntegerType())),
    T.StructField("neg_per_positive", T.IntegerType()),
    T.StructField("extra_candidates", T.IntegerType()),
    T.StructField("auc_neg_multiplier", T.IntegerType()),
    T.StructField("seed", T.LongType()),
])

# Typed review table stored by ingestion: the columns the analytics read,
# plus the stored position that defines "first" and "last".
REVIEW_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("text", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("seq", T.LongType()),
])

PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("main_category", T.StringType()),
    T.StructField("average_rating", T.DoubleType()),
    T.StructField("rating_number", T.LongType()),
    T.StructField("price", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("seq", T.LongType()),
])

TOPK_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
])

METRICS_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
])
