"""Spark jobs against the DuckDB statements of what they return, at sf0.01 and
on the odd-rows tables (nulls, repeated rows and repeated keys).

The activity thresholds are lowered to 2 reviews per user and 10 per product
so the review graph is not empty at these scales.
"""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import data_root, normalized_rows
from linkwise.operators import graph as G
from linkwise.operators import holdout as H
from linkwise.operators import recommend as R
from linkwise.operators import similarity as L
from linkwise.operators.prepare import ENRICHED_COLS, REVIEW_KEY
from linkwise.plans import sql_statements as Q
from linkwise.plans.pipeline import ReviewPipeline

PARAMS = {"min_user": 2, "min_product": 10}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def pipe(spark, folder):
    return ReviewPipeline(spark, folder, **PARAMS)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for name in ("reviews", "products", "lexicon", "experiments"):
        con.execute(f"create view {name} as select * from read_parquet('{os.path.join(folder, name)}.parquet')")
    return con


def _hidden(p):
    return H.holdout_edges(p.edges, 0.10, 2, 42)


def _spark_side(p, name):
    if name == "clean_reviews":
        return p.clean_reviews.select(*REVIEW_KEY, "first_seq")
    if name == "clean_products":
        return p.clean_products.drop("first_seq")
    if name == "activity_filter":
        return p.active.select(*REVIEW_KEY, "n_user", "n_product")
    if name == "enrich_reviews":
        return p.enriched.select(*ENRICHED_COLS)
    if name == "project_users":
        return p.user_projection
    if name == "project_products":
        return p.product_projection
    if name == "node_degrees":
        return G.node_degrees(p.vertices, p.edges)
    if name == "degree_centrality":
        return G.degree_centrality(p.vertices, p.edges)
    if name == "user_history":
        return G.user_history(p.vertices, p.edges)
    if name == "graph_summary":
        return G.graph_summary(p.vertices, p.edges, p.user_projection, p.product_projection)
    if name == "eligible_edges":
        return H.eligible_edges(p.edges, 2)
    if name == "holdout_edges":
        return _hidden(p)
    if name == "training_graph":
        return H.training_graph(p.edges, _hidden(p)).select("user_id", "product_id")
    if name == "product_similarity":
        return L.product_similarity(p.product_nodes, p.product_projection).select(
            "product_u", "product_v", "common", "AA_score", "jaccard")
    train = H.training_graph(p.edges, _hidden(p))
    sym = R.symmetrize(L.product_similarity(p.product_nodes, p.product_projection), "AA_score")
    products = p.product_nodes.select(F.col("id").alias("product_id"))
    scores = R.item_scores(train, products, sym, "sum")
    if name == "item_scores_sum":
        return scores
    if name == "top_k_recommendations":
        sparse = L.product_similarity(p.product_nodes, p.product_projection, include_zero=False)
        return R.top_k_without_zero_pairs(train, products, p.product_projection, sparse, "AA_score", "sum", 10)
    raise KeyError(name)


STATEMENTS = {
    "clean_reviews": Q.CLEAN_REVIEWS,
    "clean_products": Q.CLEAN_PRODUCTS,
    "activity_filter": Q.ACTIVITY_FILTER,
    "enrich_reviews": Q.ENRICH_REVIEWS,
    "project_users": Q.PROJECT_USERS,
    "project_products": Q.PROJECT_PRODUCTS,
    "node_degrees": Q.NODE_DEGREES,
    "degree_centrality": Q.DEGREE_CENTRALITY,
    "user_history": Q.USER_HISTORY,
    "graph_summary": Q.GRAPH_SUMMARY,
    "eligible_edges": Q.ELIGIBLE_EDGES,
    "holdout_edges": Q.HOLDOUT_EDGES,
    "training_graph": Q.TRAINING_GRAPH,
    "product_similarity": Q.PRODUCT_SIMILARITY,
    "item_scores_sum": Q.ITEM_SCORES_SUM,
    "top_k_recommendations": Q.TOP_K,
}


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql(pipe, duck, name):
    got = _spark_side(pipe, name)
    expected = duck.execute(Q.render(STATEMENTS[name], **PARAMS)).fetchall()
    rows = got.collect()
    assert len(rows) > 0, f"{name}: empty at the test thresholds"
    assert normalized_rows(rows) == normalized_rows(expected)


def test_registered_statements_are_known():
    assert set(Q.ORACLE_SQL) - set(STATEMENTS) == {"candidate_pairs", "adamic_adar", "jaccard_similarity"}
