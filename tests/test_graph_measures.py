"""Graph measures on a small hand-sized graph with known values.

Graph: u1-A, u1-B, u2-B, u2-C, u2-D, u3-C, u3-D, u4-D, u4-E, u5-F
(11 vertices, 10 edges, components of 9 and 2).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import edge_rows
from linkwise.operators import centrality as C
from linkwise.operators import graph as G
from linkwise.operators import similarity as L

EDGES = edge_rows("u1:A B", "u2:B C D", "u3:C D", "u4:D E", "u5:F")

# node: (degree, degree centrality, PageRank, closeness, eigenvector)
EXPECTED = {
    "u1": (2, 0.2, 0.100399, 0.278261, 0.152094),
    "u2": (3, 0.3, 0.124340, 0.426667, 0.507813),
    "u3": (2, 0.2, 0.085437, 0.304762, 0.384207),
    "u4": (2, 0.2, 0.095230, 0.304762, 0.267167),
    "u5": (1, 0.1, 0.090909, 0.100000, 0.000000),
    "A": (1, 0.1, 0.056306, 0.213333, 0.065825),
    "B": (2, 0.2, 0.091536, 0.355556, 0.285602),
    "C": (2, 0.2, 0.085177, 0.320000, 0.386058),
    "D": (3, 0.3, 0.125649, 0.400000, 0.501685),
    "E": (1, 0.1, 0.054109, 0.228571, 0.115628),
    "F": (1, 0.1, 0.090909, 0.100000, 0.000000),
}


@pytest.fixture(scope="module")
def graph(spark):
    edges = spark.createDataFrame(EDGES, "user_id string, product_id string")
    enriched = edges.select("user_id", "product_id", F.lit(5.0).alias("rating"), F.lit("").alias("main_category"),
                            F.lit(4.0).alias("average_rating"), F.lit(10).cast("long").alias("rating_number"),
                            F.lit("1.0").alias("price"), F.lit(0).cast("long").alias("review_seq"),
                            F.lit(0).cast("long").alias("product_seq"))
    vertices = G.build_vertices(enriched).cache()
    return vertices, edges, C.index_graph(vertices, edges)


def _by_id(df, col):
    return {r.id: r[col] for r in df.collect()}


def test_degrees(graph):
    vertices, edges, _ = graph
    got = _by_id(G.node_degrees(vertices, edges), "degree")
    assert got == {k: v[0] for k, v in EXPECTED.items()}
    cent = _by_id(G.degree_centrality(vertices, edges), "deg")
    for k, v in EXPECTED.items():
        assert cent[k] == pytest.approx(v[1])


@pytest.mark.parametrize("measure,col,pos,tol", [
    (C.pagerank, "pagerank", 2, 1e-4),
    (C.closeness_centrality, "closeness", 3, 1e-6),
    (C.eigenvector_centrality, "eig", 4, 1e-4),
])
def test_centralities(graph, measure, col, pos, tol):
    got = _by_id(measure(graph[2]), col)
    assert set(got) == set(EXPECTED)
    for k, v in EXPECTED.items():
        assert got[k] == pytest.approx(v[pos], abs=tol), k


def test_pagerank_sums_to_one(graph):
    total = C.pagerank(graph[2]).agg(F.sum("pagerank")).collect()[0][0]
    assert total == pytest.approx(1.0, abs=1e-9)


def test_components(graph):
    rows = {r.id: (r.component, r.size) for r in C.connected_components(graph[2]).collect()}
    assert rows["u5"] == ("product|F", 2) and rows["F"] == ("product|F", 2)
    assert {rows[k] for k in EXPECTED if k not in ("u5", "F")} == {("product|A", 9)}


def test_projections(graph):
    _, edges, _ = graph
    users = sorted(tuple(r) for r in G.project_users(edges).collect())
    products = sorted(tuple(r) for r in G.project_products(edges).collect())
    assert users == [("u1", "u2"), ("u2", "u3"), ("u2", "u4"), ("u3", "u4")]
    assert products == [("A", "B"), ("B", "C"), ("B", "D"), ("C", "D"), ("D", "E")]


def test_similarity_of_non_adjacent_pairs(spark, graph):
    _, edges, _ = graph
    nodes = spark.createDataFrame([(p,) for p in "ABCDEF"], "id string")
    sim = {(r.product_u, r.product_v): (r.common, r.AA_score, r.jaccard)
           for r in L.product_similarity(nodes, G.project_products(edges)).collect()}
    # 15 pairs of six products, five of them linked
    assert len(sim) == 10
    for pair, jac in [(("A", "C"), 1 / 2), (("A", "D"), 1 / 3), (("B", "E"), 1 / 3), (("C", "E"), 1 / 2)]:
        common, aa, j = sim[pair]
        assert common == 1 and aa == pytest.approx(0.910239, abs=1e-6) and j == pytest.approx(jac)
    for pair in [("A", "E"), ("A", "F"), ("B", "F"), ("C", "F"), ("D", "F"), ("E", "F")]:
        assert sim[pair] == (0, 0.0, 0.0)


def test_all_pairs_enumerates_each_pair_once(spark):
    for n in (1, 2, 3, 6, 7):
        nodes = spark.createDataFrame([(f"p{i:02d}",) for i in range(n)], "id string")
        pairs = [tuple(r) for r in L.all_pairs(nodes).collect()]
        assert len(pairs) == len(set(pairs)) == n * (n - 1) // 2
        assert all(u < v for u, v in pairs)


def test_pagerank_needs_no_long_swing_between_users_and_products(spark):
    users, products = [f"u{i}" for i in range(12)], ["A", "B"]
    vertices = spark.createDataFrame([("user", u) for u in users + ["alone"]] + [("product", p) for p in products], "type string, id string")
    edges = spark.createDataFrame([(u, p) for u in users for p in products], "user_id string, product_id string")
    got = {r.id: r.pagerank for r in C.pagerank(C.index_graph(vertices, edges), tol=1e-9, absolute_tol=True, max_iter=4).collect()}
    # x = t + 0.85 * 2 * y / 12 for a user, y = t + 0.85 * 12 * x / 2 for a product, t for the vertex alone
    t = got["alone"]
    assert got["u0"] == pytest.approx(t + 0.85 * 2 * got["A"] / 12)
    assert got["A"] == pytest.approx(t + 0.85 * 12 * got["u0"] / 2)
    assert sum(got.values()) == pytest.approx(1.0)
