"""Item-based recommendations: the top k without zero pairs equals the top k over the full pair table."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from conftest import normalized_rows
from linkwise.operators import graph as G
from linkwise.operators import holdout as H
from linkwise.operators import recommend as R
from linkwise.operators import similarity as L
from linkwise.plans.pipeline import ReviewPipeline


def _both(spark, train, nodes, proj, metric, aggregation, k):
    full = L.product_similarity(nodes, proj)
    sparse = L.product_similarity(nodes, proj, include_zero=False)
    products = nodes.select(F.col("id").alias("product_id"))
    dense = R.top_k(R.item_scores(train, products, R.symmetrize(full, metric), aggregation), k)
    lean = R.top_k_without_zero_pairs(train, products, proj, sparse, metric, aggregation, k)
    return normalized_rows(dense.collect()), normalized_rows(lean.collect())


@pytest.mark.parametrize("metric,aggregation,k", [("AA_score", "sum", 3), ("jaccard", "mean", 4),
                                                  ("AA_score", "mean", 10)])
def test_random_graph(spark, metric, aggregation, k):
    rnd = random.Random(k)
    edges = sorted({(f"u{u}", f"p{rnd.randint(0, 14):02d}") for u in range(12) for _ in range(rnd.randint(1, 4))})
    df = spark.createDataFrame(edges, "user_id string, product_id string")
    proj = G.project_products(df)
    nodes = spark.createDataFrame([(f"p{i:02d}",) for i in range(16)], "id string")
    train = H.training_graph(df, H.holdout_edges(df, 0.2, 1, 7))
    dense, lean = _both(spark, train, nodes, proj, metric, aggregation, k)
    assert lean == dense


def test_review_graph(spark, sf001):
    p = ReviewPipeline(spark, sf001, 2, 10)
    edges = p.edges.checkpoint()
    train = H.training_graph(edges, H.holdout_edges(edges, 0.10, 2, 42)).checkpoint()
    nodes, proj = p.product_nodes.checkpoint(), p.product_projection.checkpoint()
    dense, lean = _both(spark, train, nodes, proj, "AA_score", "sum", 10)
    assert len(dense) > 0 and lean == dense
