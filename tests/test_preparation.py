"""Cleaning, activity filter, catalogue join, vertices and edges on small rows with odd cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkwise.functions.columns import parse_price
from linkwise.operators import graph as G
from linkwise.operators.prepare import activity_filter, clean_products, clean_reviews, enrich_reviews

REVIEW_SCHEMA = "user_id string, product_id string, rating double, text string, event_time timestamp, seq bigint"
PRODUCT_SCHEMA = ("product_id string, main_category string, average_rating double, rating_number bigint, "
                  "price string, categories array<string>, seq bigint")
T0, T1 = dt.datetime(2020, 1, 1), dt.datetime(2021, 6, 1)


def test_clean_reviews_rules(spark):
    rows = [
        ("u1", "0012", 5.0, "Great", T0, 0),
        ("u1", "0012", 5.0, "Great", T1, 1),      # differs only in time: same review
        ("u1", "0012", 5.0, "great", T0, 2),      # case matters
        ("u2", "0012", 4.0, None, T0, 3),         # null text: dropped
        ("u2", "0012", 4.0, "", T0, 4),           # empty text: kept
        ("u3", "0012", None, "x", T0, 5),         # null rating: dropped
        ("u3", "0012", float("nan"), "x", T0, 6),  # NaN rating: dropped
        (None, "0012", 3.0, "x", T0, 7),
    ]
    out = {(r.user_id, r.product_id, r.rating, r.text): r.first_seq
           for r in clean_reviews(spark.createDataFrame(rows, REVIEW_SCHEMA)).collect()}
    assert out == {("u1", "0012", 5.0, "Great"): 0, ("u1", "0012", 5.0, "great"): 2, ("u2", "0012", 4.0, ""): 4}


def test_clean_products_normalises_after_dedup(spark):
    rows = [
        ("p1", "\t Books\n", 4.0, 10, "12.99", ["\t Books\n", "Fiction "], 0),
        ("p1", "\t Books\n", 4.0, 10, "12.99", ["\t Books\n", "Fiction "], 1),
        ("p1", "books", 4.0, 10, "12.99", ["books", "fiction"], 2),  # equal only after normalising: both stay
        ("p2", "Toys", 3.0, 5, None, [], 3),                          # null price: dropped
        ("p3", "Toys", 3.0, 5, "", [], 4),                            # empty price and list: kept
    ]
    out = sorted((r.product_id, r.main_category, tuple(r.categories), r.price)
                 for r in clean_products(spark.createDataFrame(rows, PRODUCT_SCHEMA)).collect())
    assert out == [("p1", "books", ("books", "fiction"), "12.99"), ("p1", "books", ("books", "fiction"), "12.99"),
                   ("p3", "toys", (), "")]


def test_activity_filter_is_one_pass_and_inclusive(spark):
    rows = ([("a", "p", 1.0, f"t{i}", T0, i) for i in range(3)]
            + [("b", "p", 1.0, "t", T0, 10), ("b", "q", 1.0, "t", T0, 11), ("b", "q", 2.0, "t", T0, 12)])
    clean = clean_reviews(spark.createDataFrame(rows, REVIEW_SCHEMA))
    out = activity_filter(clean, min_user=3, min_product=4).collect()
    # users a and b have 3 rows each, product p has 4 and q has 2
    assert sorted((r.user_id, r.product_id, r.n_user, r.n_product) for r in out) == [
        ("a", "p", 3, 4), ("a", "p", 3, 4), ("a", "p", 3, 4), ("b", "p", 3, 4)]


def test_join_fans_out_and_vertices_take_first_row(spark):
    reviews = spark.createDataFrame([("u1", "p1", 5.0, "a", T0, 0), ("u1", "p1", 2.0, "b", T0, 1),
                                     ("u2", "p9", 5.0, "c", T0, 2)], REVIEW_SCHEMA)
    products = spark.createDataFrame([("p1", "A", 4.0, 10, "1.00", [], 0), ("p1", "B", 3.0, 20, "2.00", [], 1)],
                                     PRODUCT_SCHEMA)
    active = activity_filter(clean_reviews(reviews), 1, 1)
    enriched = enrich_reviews(active, clean_products(products)).cache()
    assert enriched.count() == 4  # two reviews x two catalogue rows; p9 is unlisted
    vertices = {(r.type, r.id): r.main_category for r in G.build_vertices(enriched).collect()}
    assert vertices == {("product", "p1"): "a", ("user", "u1"): None}
    edges = G.build_edges(enriched).collect()
    assert [(e.user_id, e.product_id, e.rating) for e in edges] == [("u1", "p1", 2.0)]


def test_same_id_for_user_and_product_gives_two_vertices(spark):
    reviews = spark.createDataFrame([("0012", "0012", 5.0, "a", T0, 0)], REVIEW_SCHEMA)
    products = spark.createDataFrame([("0012", "x", 4.0, 1, "1", [], 0)], PRODUCT_SCHEMA)
    enriched = enrich_reviews(activity_filter(clean_reviews(reviews), 1, 1), clean_products(products))
    assert sorted((r.type, r.id) for r in G.build_vertices(enriched).collect()) == [("product", "0012"),
                                                                                   ("user", "0012")]


@pytest.mark.parametrize("text,value", [("12.99", 12.99), (" 10 ", 10.0), ("0", 0.0), ("n/a", None),
                                        ("None", None), ("", None), ("$1,234.00", None), (None, None)])
def test_parse_price(spark, text, value):
    got = spark.createDataFrame([(text,)], "p string").select(parse_price(F.col("p"))).collect()[0][0]
    assert got == value
