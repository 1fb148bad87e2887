"""The user-product review graph and its one-sided projections.

Vertices are keyed by (type, id): a user and a product with the same id stay
two vertices. Edges are one per distinct (user_id, product_id) pair. First and
last rows are chosen with ``min_by`` / ``max_by`` aggregates over the stored
order, which Spark computes partially on the map side, so a product with a
large share of all reviews does not end up as one huge group in one task.

Small projections are self-joins of the edge table on the shared side with
``src < dst``. Such a join meets a pair once per common neighbour, so where popular
products would make it meet very many, the links are found as bits
(see :mod:`linkwise.operators.link_matrix`) and each pair is written once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwise.functions.sentiment import SENTIMENT_COLS
from linkwise.operators.indexing import with_dense_index
from linkwise.operators.link_matrix import SIDE, LinkMatrix, pays_off

VERTEX_COLS = ["id", "type", "main_category", "average_rating", "rating_number", "price"]
# Pairs of edges from which on a projection is made without joining them.
JOINED_PAIRS = 20_000_000
EDGE_COLS = ["user_id", "product_id", "rating", *SENTIMENT_COLS]


@dataclass
class ReviewGraph:
    """Vertex table (id, type, catalogue attributes) and edge table (user_id, product_id, ...)."""

    vertices: DataFrame
    edges: DataFrame

    def persist(self) -> "ReviewGraph":
        return ReviewGraph(self.vertices.persist(), self.edges.persist())

    def with_edges(self, edges: DataFrame) -> "ReviewGraph":
        return ReviewGraph(self.vertices, edges)


def _order(df: DataFrame):
    return F.struct("review_seq", "product_seq")


def build_vertices(enriched: DataFrame) -> DataFrame:
    """One vertex per product (attributes of its first row) and one per user."""
    attrs = F.struct("main_category", "average_rating", "rating_number", "price")
    products = (enriched.groupBy("product_id")
                .agg(F.min_by(attrs, _order(enriched)).alias("a"))
                .select(F.col("product_id").alias("id"), F.lit("product").alias("type"),
                        "a.main_category", "a.average_rating", "a.rating_number", "a.price"))
    users = (enriched.select(F.col("user_id").alias("id")).distinct()
             .select("id", F.lit("user").alias("type"),
                     F.lit(None).cast("string").alias("main_category"),
                     F.lit(None).cast("double").alias("average_rating"),
                     F.lit(None).cast("long").alias("rating_number"),
                     F.lit(None).cast("string").alias("price")))
    return products.unionByName(users)


def build_edges(enriched: DataFrame) -> DataFrame:
    """One edge per reviewed pair; rating (and sentiment, if present) of the pair's last row."""
    value_cols = ["rating"] + [c for c in SENTIMENT_COLS if c in enriched.columns]
    last = F.max_by(F.struct(*value_cols), _order(enriched))
    out = (enriched.groupBy("user_id", "product_id").agg(last.alias("v"))
           .select("user_id", "product_id", *[F.col(f"v.{c}").alias(c) for c in value_cols]))
    for c in SENTIMENT_COLS:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("double"))
    return out.select(*EDGE_COLS)


def _project(edges: DataFrame, shared: str, side: str) -> DataFrame:
    e = edges.select(shared, side).distinct()
    ids, members = e.select(F.col(side).alias("id")).distinct(), e.select(F.col(side).alias("id"), F.col(shared).alias("shared"))
    n = ids.count()
    if pays_off(n, members, JOINED_PAIRS):
        index = with_dense_index(ids, ["id"], "vid").checkpoint(eager=True)
        return LinkMatrix.build(index, members, math.ceil(n / SIDE)).pairs()
    a = e.select(F.col(shared), F.col(side).alias("src"))
    b = e.select(F.col(shared), F.col(side).alias("dst"))
    return (a.join(b, shared).where(F.col("src") < F.col("dst"))
            .select("src", "dst").distinct())


def project_users(edges: DataFrame) -> DataFrame:
    """Unweighted user projection: (src, dst), src < dst, for users sharing a product."""
    return _project(edges, "product_id", "user_id")


def project_products(edges: DataFrame) -> DataFrame:
    """Unweighted product projection: (src, dst), src < dst, for products sharing a user."""
    return _project(edges, "user_id", "product_id")


def graph_summary(vertices: DataFrame, edges: DataFrame, user_proj: DataFrame,
                  product_proj: DataFrame) -> DataFrame:
    """Node and edge counts of the bipartite graph and both projections (three rows).

    The four counts are one-row aggregates fetched together in one job.
    """
    spark = vertices.sparkSession
    v = vertices.agg(F.lit("v").alias("part"), F.count(F.lit(1)).alias("a"),
                     F.count(F.when(F.col("type") == "user", 1)).alias("b"),
                     F.count(F.when(F.col("type") == "product", 1)).alias("c"))
    counts = [df.agg(F.lit(name).alias("part"), F.count(F.lit(1)).alias("a"), F.lit(0).cast("long").alias("b"),
                     F.lit(0).cast("long").alias("c"))
              for name, df in (("e", edges), ("u", user_proj), ("p", product_proj))]
    got = {r.part: r for r in v.unionByName(counts[0]).unionByName(counts[1]).unionByName(counts[2]).collect()}
    rows = [("bipartite", got["v"].a, got["e"].a), ("users", got["v"].b, got["u"].a),
            ("products", got["v"].c, got["p"].a)]
    return spark.createDataFrame(rows, "graph string, nodes bigint, edges bigint")


def endpoint_degrees(edges: DataFrame) -> DataFrame:
    """(type, id, degree) for every vertex with at least one edge."""
    users = edges.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    products = edges.groupBy(F.col("product_id").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    return (users.select(F.lit("user").alias("type"), "id", "degree")
            .unionByName(products.select(F.lit("product").alias("type"), "id", "degree")))


def node_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct neighbours of each vertex; 0 for a vertex without edges."""
    return (vertices.select("type", "id")
            .join(endpoint_degrees(edges), ["type", "id"], "left")
            .select("type", "id", F.coalesce("degree", F.lit(0)).cast("long").alias("degree")))


def projection_degrees(nodes: DataFrame, proj: DataFrame) -> DataFrame:
    """(id, degree) in a projection, isolated nodes with 0. ``nodes`` has column id."""
    ends = proj.select(F.explode(F.array("src", "dst")).alias("id"))
    deg = ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))
    return nodes.select("id").join(deg, "id", "left").select(
        "id", F.coalesce("degree", F.lit(0)).cast("long").alias("degree"))


def user_history(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Sorted product set of each user vertex, with its size."""
    hist = edges.groupBy("user_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    users = vertices.where(F.col("type") == "user").select(F.col("id").alias("user_id"))
    return (users.join(hist, "user_id", "left")
            .select("user_id", F.coalesce("products", F.array().cast("array<string>")).alias("products"))
            .withColumn("n_products", F.size("products").cast("long")))


def degree_centrality(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """degree / (N - 1) with N all vertices of both types; 0 when N = 1."""
    n = vertices.count()
    deg = node_degrees(vertices, edges)
    scale = 1.0 / (n - 1) if n > 1 else 0.0
    return deg.select("type", "id", (F.col("degree") * F.lit(scale)).alias("deg"))
