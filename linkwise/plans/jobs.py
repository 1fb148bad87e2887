"""Jobs of the review-graph workload, each a function of (spark, data_dir).

``data_dir`` holds the input tables as Parquet (reviews, products, lexicon,
experiments). Jobs that store tables write them under the session's work
folder (see :func:`linkwise.session.workspace_dir`), replacing earlier runs,
and return what they stored read back. Parameters default to the standard
settings: activity thresholds 60 reviews per user and 1,200 per product, 10 %
of eligible edges held out with minimum degree 2, seed 42.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwise.functions.sentiment import SENTIMENT_COLS, review_sentiment as score_sentiment
from linkwise.operators import centrality as C
from linkwise.operators import community as M
from linkwise.operators import evaluate as E
from linkwise.operators import graph as G
from linkwise.operators import holdout as H
from linkwise.operators import profile as D
from linkwise.operators import recommend as R
from linkwise.operators import similarity as L
from linkwise.operators import supervised as P
from linkwise.operators.prepare import ENRICHED_COLS, REVIEW_KEY, select_similarity_metric as pick_metric
from linkwise.plans.pipeline import DEFAULT_MIN_PRODUCT, DEFAULT_MIN_USER, ReviewPipeline, table_path
from linkwise.session import workspace_dir
from linkwise.sources import files as S
from linkwise.sources.schemas import EXPERIMENT_SCHEMA

_PIPELINES: dict = {}
# Largest total change of a PageRank round at its end: with damping 0.85 the values are then within 1e-6.
PAGERANK_TOL = 1.5e-7
_log = logging.getLogger(__name__)


def reset_shared_stages() -> None:
    """Forget the stages shared between jobs, so the next job builds from the raw tables."""
    _PIPELINES.clear()


def _input_state(spark: SparkSession, data_dir: str) -> tuple:
    """Names, sizes and times of the files that the shared stages are built from."""
    found = []
    for name in ("reviews", "products", "lexicon"):
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            found += [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(path)]
    return tuple(sorted(found))


def _shared(spark: SparkSession, data_dir: str, key: tuple, build):
    """What ``build`` made for ``key`` earlier, or anew when input files have changed since."""
    state = _input_state(spark, data_dir)
    held = _PIPELINES.get(key)
    if held is None or held[0] != state:
        for old in vars(held[1]).values() if held else ():
            if isinstance(old, DataFrame):
                old.unpersist()
        held = _PIPELINES[key] = (state, build())
    return held[1]


def pipeline(spark: SparkSession, data_dir: str, min_user: int = DEFAULT_MIN_USER,
             min_product: int = DEFAULT_MIN_PRODUCT, with_sentiment: bool = False) -> ReviewPipeline:
    """Shared pipeline per (session, folder, thresholds), so jobs in one session reuse stages until the input changes."""
    key = (id(spark), data_dir, min_user, min_product, with_sentiment)
    return _shared(spark, data_dir, key,
                   lambda: ReviewPipeline(spark, data_dir, min_user, min_product, with_sentiment))


def source_key(data_dir: str) -> str:
    """Folder name for the outputs made from ``data_dir``, so results for two inputs can be held together."""
    return hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:12]


def stored(df: DataFrame, *parts: str) -> DataFrame:
    """Write ``df`` under the work folder (replacing) and return it read back."""
    return S.store_table(df, workspace_dir(df.sparkSession, *parts))


# ------------------------------------------------------------------ ingestion

def ingest_reviews(spark, data_dir):
    """Store the typed review table (user_id, product_id, rating, text, event_time, seq) and read it back."""
    return S.ingest_reviews(spark, table_path(data_dir, "reviews"), workspace_dir(spark, source_key(data_dir), "tables", "reviews"))


def ingest_products(spark, data_dir):
    """Store the typed catalogue table: the six columns the analytics read, plus seq."""
    return S.ingest_products(spark, table_path(data_dir, "products"), workspace_dir(spark, source_key(data_dir), "tables", "products"))


def stage_reviews_parquet(spark, data_dir, rows_per_file: int = 100_000):
    """Convert the raw reviews into Parquet parts of at most ``rows_per_file`` rows, all columns unchanged."""
    return S.stage_parquet(spark, table_path(data_dir, "reviews"), workspace_dir(spark, source_key(data_dir), "staged", "reviews"),
                           rows_per_file)


def export_tagged_results(spark, data_dir, tag: str = "default", base: str = "recommendations_topk",
                          table: DataFrame | None = None):
    """Write a result table (by default the top-k recommendations) as headed CSV
    '<base>__<tag>' and read it back with its declared schema."""
    folder = workspace_dir(spark, source_key(data_dir), "exports")
    df = table if table is not None else top_k_recommendations(spark, data_dir)
    path = S.write_table(df, folder, base, tag)
    return S.read_table(spark, path, df.schema)


# ------------------------------------------------------------------ preparation

def clean_reviews(spark, data_dir):
    """One row per distinct complete (user_id, product_id, rating, text), with the position of its first copy."""
    return pipeline(spark, data_dir).clean_reviews.select(*REVIEW_KEY, "first_seq")


def clean_products(spark, data_dir):
    """Distinct complete catalogue rows with lower-cased, stripped category fields."""
    return pipeline(spark, data_dir).clean_products.drop("first_seq")


def activity_filter(spark, data_dir, min_user: int = DEFAULT_MIN_USER, min_product: int = DEFAULT_MIN_PRODUCT):
    """Clean reviews whose user and product both reach their review counts (one pass), with both counts."""
    return pipeline(spark, data_dir, min_user, min_product).active.select(*REVIEW_KEY, "n_user", "n_product")


def enrich_reviews(spark, data_dir, min_user: int = DEFAULT_MIN_USER, min_product: int = DEFAULT_MIN_PRODUCT):
    """Active reviews joined to every clean catalogue row of their product, exact repeats removed."""
    return pipeline(spark, data_dir, min_user, min_product).enriched.select(*ENRICHED_COLS)


def review_sentiment(spark, data_dir):
    """Sentiment of every clean review (text dropped after scoring)."""
    p = pipeline(spark, data_dir)
    return score_sentiment(p.clean_reviews, p.lexicon, "first_seq", drop_text=True)


def build_review_subsample(spark, data_dir, min_user: int = DEFAULT_MIN_USER, min_product: int = DEFAULT_MIN_PRODUCT):
    """Review-level analysis table (catalogue attributes and sentiment), with graph and projections stored."""
    p = pipeline(spark, data_dir, min_user, min_product, with_sentiment=True)
    _store_graph(p, "subsample")
    cols = ["rating", "product_id", "user_id", "main_category", "average_rating", "rating_number", "price",
            "categories", *SENTIMENT_COLS]
    return stored(p.enriched.select(*cols), source_key(data_dir), "subsample", "reviews")


def _store_graph(p: ReviewPipeline, name: str) -> dict:
    t = S.save_graph(workspace_dir(p.spark, source_key(p.data_dir), name), vertices=p.vertices, edges=p.edges,
                     user_projection=p.user_projection, product_projection=p.product_projection)
    return {"vertices": t["vertices"], "edges": t["edges"], "users": t["user_projection"],
            "products": t["product_projection"]}


def build_review_graph(spark, data_dir, min_user: int = DEFAULT_MIN_USER, min_product: int = DEFAULT_MIN_PRODUCT):
    """Store vertex, edge and projection tables; return the size report over the stored tables."""
    p = pipeline(spark, data_dir, min_user, min_product, with_sentiment=True)
    t = _store_graph(p, "graph")
    return G.graph_summary(t["vertices"], t["edges"], t["users"], t["products"])


def build_vertices(spark, data_dir):
    """Store one vertex per product (attributes of its first row) and per user."""
    return stored(pipeline(spark, data_dir).vertices, source_key(data_dir), "graph", "vertices")


def build_edges(spark, data_dir):
    """Store one edge per reviewed pair with the rating and sentiment of its last review."""
    return stored(pipeline(spark, data_dir, with_sentiment=True).edges, source_key(data_dir), "graph", "edges")


def project_users(spark, data_dir):
    """Store the user projection: users linked when they reviewed a common product."""
    return stored(pipeline(spark, data_dir).user_projection, source_key(data_dir), "graph", "user_projection")


def project_products(spark, data_dir):
    """Store the product projection: products linked when a common user reviewed both."""
    return stored(pipeline(spark, data_dir).product_projection, source_key(data_dir), "graph", "product_projection")


def graph_summary(spark, data_dir):
    """Node and edge counts of the review graph and both projections."""
    p = pipeline(spark, data_dir)
    return G.graph_summary(p.vertices, p.edges, p.user_projection, p.product_projection)


def node_degrees(spark, data_dir):
    """Number of distinct neighbours of every vertex of the review graph."""
    p = pipeline(spark, data_dir)
    return G.node_degrees(p.vertices, p.edges)


def user_history(spark, data_dir):
    """Sorted set of products each user reviewed, with its size."""
    p = pipeline(spark, data_dir)
    return G.user_history(p.vertices, p.edges)


def connected_components(spark, data_dir):
    """Component of every vertex, labelled by its smallest 'type|id', with the component size."""
    return C.connected_components(pipeline(spark, data_dir).index)


def degree_centrality(spark, data_dir):
    """Degree over (N - 1) for every vertex of the review graph."""
    p = pipeline(spark, data_dir)
    return G.degree_centrality(p.vertices, p.edges)


def pagerank(spark, data_dir):
    """PageRank of every vertex of the review graph (damping 0.85)."""
    return C.pagerank(pipeline(spark, data_dir).index, tol=PAGERANK_TOL, absolute_tol=True)


def closeness_centrality(spark, data_dir):
    """Closeness of every vertex, scaled by the share of the graph it reaches."""
    return C.closeness_centrality(pipeline(spark, data_dir).index)


def eigenvector_centrality(spark, data_dir):
    """Unit-length leading eigenvector of the adjacency matrix, 0 outside the leading components."""
    return C.eigenvector_centrality(pipeline(spark, data_dir).index)


def graph_measures(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(type, id, deg, pagerank, closeness, eig) of a graph, all vertices included."""
    g = C.index_graph(vertices, edges)
    comp = C.component_ids(g)
    out = (G.degree_centrality(vertices, edges)
           .join(C.pagerank(g, tol=PAGERANK_TOL, absolute_tol=True), ["type", "id"])
           .join(C.closeness_centrality(g), ["type", "id"])
           .join(C.eigenvector_centrality(g, comp=comp), ["type", "id"]))
    return out.select("type", "id", "deg", "pagerank", "closeness", "eig").checkpoint(eager=True)


def training_graph_measures(spark, data_dir, fraction: float = 0.10, min_degree: int = 2, seed: int = 42):
    """Degree, PageRank, closeness and eigenvector centrality of every vertex without the hidden links."""
    p = pipeline(spark, data_dir)
    hidden = H.holdout_edges(p.edges, fraction, min_degree, seed)
    return graph_measures(p.vertices, H.training_graph(p.edges, hidden))


# ------------------------------------------------------------------ similarity

def _similarity_table(p: ReviewPipeline) -> DataFrame:
    key = "_similarity"
    if key not in p.__dict__:
        p.__dict__[key] = L.product_similarity(p.product_nodes, p.product_projection).persist(StorageLevel.MEMORY_AND_DISK)
    return p.__dict__[key]


def candidate_pairs(spark, data_dir):
    """All non-adjacent product pairs of the product projection with their common-neighbour count."""
    return _similarity_table(pipeline(spark, data_dir)).select("product_u", "product_v", "common")


def adamic_adar(spark, data_dir):
    """Adamic-Adar score of every non-adjacent product pair."""
    return _similarity_table(pipeline(spark, data_dir)).select("product_u", "product_v", "AA_score")


def jaccard_similarity(spark, data_dir):
    """Jaccard coefficient of every non-adjacent product pair."""
    return _similarity_table(pipeline(spark, data_dir)).select("product_u", "product_v", "jaccard")


def product_similarity(spark, data_dir):
    """Store the product-pair table with both Adamic-Adar and Jaccard scores."""
    t = _similarity_table(pipeline(spark, data_dir)).select("product_u", "product_v", "AA_score", "jaccard")
    return stored(t, source_key(data_dir), "similarity", "products_projection")


def select_similarity_metric(spark, data_dir, metric: str | None = "AA_score"):
    """The pair table's keys and its chosen score column, checking that both exist."""
    return pick_metric(product_similarity(spark, data_dir), metric)


def symmetrize_scores(spark, data_dir, metric: str = "AA_score"):
    """Each scored product pair from both of its products."""
    return R.symmetrize(_similarity_table(pipeline(spark, data_dir)), metric)


# ------------------------------------------------------------------ communities

def _side_communities(p: ReviewPipeline, edges: DataFrame, side: str) -> DataFrame:
    """Louvain communities of the projection of ``edges`` on the user or product vertices."""
    nodes, shared = (p.product_nodes, "user_id") if side == "product" else (p.user_nodes, "product_id")
    return M.projection_communities(nodes, edges.select(F.col(f"{side}_id").alias("id"), F.col(shared).alias("shared")))


def _communities(p: ReviewPipeline, side: str) -> DataFrame:
    key = f"_comm_{side}"
    if key not in p.__dict__:
        p.__dict__[key] = _side_communities(p, p.edges, side)
    return p.__dict__[key]


def product_communities(spark, data_dir):
    """Louvain communities of the product projection, numbered by size."""
    return _communities(pipeline(spark, data_dir), "product")


def user_communities(spark, data_dir):
    """Louvain communities of the user projection, numbered by size."""
    return _communities(pipeline(spark, data_dir), "user")


def community_stability(spark, data_dir, fraction: float = 0.10, min_degree: int = 2, seed: int = 42):
    """Agreement (adjusted Rand index) of the full-graph and training-graph communities, per side.

    Shows how much the hold-out split moves the community features the link
    model uses: 1 means the same partition, about 0 no more agreement than
    chance.
    """
    p = pipeline(spark, data_dir)
    users, products = _training_communities(p, fraction, min_degree, seed)
    out = None
    for side, full, train in (("product", _communities(p, "product"), products),
                              ("user", _communities(p, "user"), users)):
        row = M.adjusted_rand(full, train).select(F.lit(side).alias("side"), "n", "adjusted_rand",
                                                  F.col("communities_a").alias("communities_full"),
                                                  F.col("communities_b").alias("communities_train"))
        out = row if out is None else out.unionByName(row)
    return out


def community_sizes(spark, data_dir):
    """Members per community and the number of communities, for both projections."""
    p = pipeline(spark, data_dir)
    return M.community_sizes(_communities(p, "product"), _communities(p, "user"))


def community_top_categories(spark, data_dir, n: int = 5):
    """The ``n`` most common main categories of each product community."""
    p = pipeline(spark, data_dir)
    return M.community_top_categories(_communities(p, "product"), p.vertices, n)


def community_avg_price(spark, data_dir):
    """Mean plain, non-zero catalogue price of each product community."""
    p = pipeline(spark, data_dir)
    return M.community_avg_price(_communities(p, "product"), p.vertices)


# ------------------------------------------------------------------ hold-out split

def _hidden(p: ReviewPipeline, fraction=0.10, min_degree=2, seed=42) -> DataFrame:
    key = f"_hidden_{fraction}_{min_degree}_{seed}"
    if key not in p.__dict__:
        p.__dict__[key] = H.holdout_edges(p.edges, fraction, min_degree, seed).checkpoint(eager=True)
    return p.__dict__[key]


def eligible_edges(spark, data_dir, min_degree: int = 2):
    """Edges whose two ends both have at least ``min_degree`` neighbours."""
    return H.eligible_edges(pipeline(spark, data_dir).edges, min_degree)


def holdout_edges(spark, data_dir, fraction: float = 0.10, min_degree: int = 2, seed: int = 42):
    """Store the hidden links: an exact, repeatable fraction of the eligible edges."""
    return stored(_hidden(pipeline(spark, data_dir), fraction, min_degree, seed), source_key(data_dir), "split", "hidden_links")


def training_graph(spark, data_dir, fraction: float = 0.10, min_degree: int = 2, seed: int = 42):
    """Store the review graph without the hidden links."""
    p = pipeline(spark, data_dir)
    train = H.training_graph(p.edges, _hidden(p, fraction, min_degree, seed)).select("user_id", "product_id")
    return stored(train, source_key(data_dir), "split", "training_edges")


def split_report(spark, data_dir, fraction: float = 0.10, min_degree: int = 2, seed: int = 42):
    """Sizes of the split and how much it shrinks the largest component, with a grade."""
    p = pipeline(spark, data_dir)
    hidden = _hidden(p, fraction, min_degree, seed)
    train = H.training_graph(p.edges, hidden)
    n_v = p.vertices.count()
    before = C.largest_component_size(p.index)
    after = C.largest_component_size(C.index_graph(p.vertices, train))
    return H.split_report(n_v, p.edges.count(), H.eligible_edges(p.edges, min_degree).count(), hidden.count(),
                          before, after, spark)


def holdout_coverage(spark, data_dir, min_user: int = DEFAULT_MIN_USER, min_product: int = DEFAULT_MIN_PRODUCT):
    """Hidden products against the products of the pair-score table."""
    p = pipeline(spark, data_dir, min_user, min_product)
    return H.holdout_coverage(_hidden(p), D.non_adjacent_degrees(p.product_nodes, p.product_projection))


# ------------------------------------------------------------------ item-based recommendation

def _item_scores(p: ReviewPipeline, metric="AA_score", aggregation="sum", fraction=0.10, min_degree=2, seed=42):
    hidden = _hidden(p, fraction, min_degree, seed)
    train = H.training_graph(p.edges, hidden)
    products = p.product_nodes.select(F.col("id").alias("product_id"))
    return R.item_scores(train, products, R.symmetrize(_similarity_table(p), metric), aggregation)


def item_scores_sum(spark, data_dir, metric: str = "AA_score"):
    """Per user and unseen product, the sum of its pair scores with the user's training products."""
    return _item_scores(pipeline(spark, data_dir), metric, "sum")


def item_scores_mean(spark, data_dir, metric: str = "AA_score"):
    """Per user and unseen product, the mean of its pair scores with the user's training products."""
    return _item_scores(pipeline(spark, data_dir), metric, "mean")


def _sparse_similarity(p: ReviewPipeline) -> DataFrame:
    """Non-adjacent product pairs with at least one common neighbour, with both scores."""
    key = "_sparse_similarity"
    if key not in p.__dict__:
        p.__dict__[key] = L.product_similarity(p.product_nodes, p.product_projection, include_zero=False).checkpoint(
            eager=True)
    return p.__dict__[key]


def _lean_top_k(p: ReviewPipeline, metric="AA_score", aggregation="sum", fraction=0.10, min_degree=2, seed=42,
                k=10) -> DataFrame:
    """Top k of the item scores over all non-adjacent pairs, computed without the zero-score pairs."""
    train = H.training_graph(p.edges, _hidden(p, fraction, min_degree, seed))
    products = p.product_nodes.select(F.col("id").alias("product_id"))
    return R.top_k_without_zero_pairs(train, products, p.product_projection, _sparse_similarity(p), metric,
                                      aggregation, k)


def top_k_recommendations(spark, data_dir, k: int = 10):
    """Each user's k best products by item_scores_sum (computed without materialising zero-score pairs)."""
    return _lean_top_k(pipeline(spark, data_dir), k=k)


def similarity_recommendations(spark, data_dir, fraction: float = 0.10, min_degree: int = 2, seed: int = 42,
                               metric: str = "AA_score", aggregation: str = "sum", k: int = 10,
                               tag: str | None = None):
    """Split, score unseen products from full-graph pair scores (non-adjacent pairs), keep top k."""
    if metric not in ("AA_score", "jaccard"):
        raise ValueError(f"unknown metric {metric!r}")
    if aggregation not in R.AGGREGATIONS:
        raise ValueError(f"unknown aggregation {aggregation!r}")
    p = pipeline(spark, data_dir)
    stored(_hidden(p, fraction, min_degree, seed), source_key(data_dir), "runs", tag or "untagged", "hidden_links")
    top = _lean_top_k(p, metric, aggregation, fraction, min_degree, seed, k)
    return stored(top, source_key(data_dir), "runs", tag or "untagged", "recommendations_topk")


def training_similarity_recommendations(spark, data_dir, fraction: float = 0.10, min_degree: int = 2,
                                        seed: int = 42, metric: str = "AA_score", aggregation: str = "sum",
                                        k: int = 10, tag: str | None = None, min_user: int = DEFAULT_MIN_USER,
                                        min_product: int = DEFAULT_MIN_PRODUCT):
    """Item-based top k scored on the training graph's projection, adjacent pairs included."""
    if metric not in ("AA_score", "jaccard"):
        raise ValueError(f"unknown metric {metric!r}")
    p = pipeline(spark, data_dir, min_user, min_product)
    hidden = _hidden(p, fraction, min_degree, seed)
    train = H.training_graph(p.edges, hidden).persist(StorageLevel.MEMORY_AND_DISK)
    proj = G.project_products(train)
    pairs = L.product_similarity(p.product_nodes, proj, include_zero=False, non_adjacent=False)
    products = p.product_nodes.select(F.col("id").alias("product_id"))
    scores = R.item_scores(train, products, R.symmetrize(pairs, metric), aggregation)
    return stored(R.top_k(scores, k), source_key(data_dir), "runs", tag or "training", "recommendations_topk")


# ------------------------------------------------------------------ evaluation

def _default_eval_inputs(spark, data_dir):
    p = pipeline(spark, data_dir)
    return similarity_recommendations(spark, data_dir), _hidden(p)


def user_hits(spark, data_dir, k: int = 10):
    """Hits of each evaluated user's top-k recommendations among their hidden links."""
    recs, hidden = _default_eval_inputs(spark, data_dir)
    return E.user_hits(recs, hidden, k)


def precision_recall_at_k(spark, data_dir, ks=E.DEFAULT_KS):
    """Mean precision and recall over evaluated users at each cut-off."""
    recs, hidden = _default_eval_inputs(spark, data_dir)
    return E.precision_recall_at_k(recs, hidden, ks)


def hits_histogram(spark, data_dir, ks=E.DEFAULT_KS):
    """Number of evaluated users with each hit count at the largest cut-off."""
    recs, hidden = _default_eval_inputs(spark, data_dir)
    return E.hits_histogram(recs, hidden, ks)


def auc_pairs(spark, data_dir, multiplier: int = 3, seed: int = 42):
    """Hidden links and sampled non-hidden products of each hidden user, scored and labelled."""
    recs, hidden = _default_eval_inputs(spark, data_dir)
    return E.auc_pairs(recs, hidden, multiplier, seed)


def roc_auc(spark, data_dir):
    """Area under the ROC curve of the labelled pairs, ties counting one half."""
    return E.roc_auc(auc_pairs(spark, data_dir))


def roc_curve(spark, data_dir):
    """ROC points of the labelled pairs, from (0, 0) through each distinct score."""
    return E.roc_curve(auc_pairs(spark, data_dir))


def metrics_table(spark, data_dir, ks=E.DEFAULT_KS, tag: str | None = None):
    """Store precision@k and recall@k for each cut-off, then AUC."""
    recs, hidden = _default_eval_inputs(spark, data_dir)
    return stored(E.metrics_table(recs, hidden, ks), source_key(data_dir), "runs", tag or "untagged", "evaluation_metrics")


# ------------------------------------------------------------------ supervised link prediction

def _node_features(p: ReviewPipeline) -> DataFrame:
    """Review-level rows with both ends' measures (full graph) and a row key."""
    key = "_node_features"
    if key not in p.__dict__:
        rows = p.enriched.select("user_id", "product_id", "rating",
                                 F.concat_ws("-", "review_seq", "product_seq").alias("row_key"))
        measures = graph_measures(p.vertices, p.edges)
        feats = P.node_features(rows, measures, _communities(p, "user"), _communities(p, "product"))
        p.__dict__[key] = feats.checkpoint(eager=True)
    return p.__dict__[key]


def _training_communities(p: ReviewPipeline, fraction: float, min_degree: int, seed: int):
    """(user communities, product communities) of the training graph's projections."""
    key = f"_train_communities_{fraction}_{min_degree}_{seed}"
    if key not in p.__dict__:
        train = H.training_graph(p.edges, _hidden(p, fraction, min_degree, seed)).checkpoint(eager=True)
        p.__dict__[key] = _side_communities(p, train, "user"), _side_communities(p, train, "product")
    return p.__dict__[key]


def _training_node_features(p: ReviewPipeline, fraction: float, min_degree: int, seed: int) -> DataFrame:
    """Review-level rows with both ends' measures and communities computed on the training graph.

    Degree, PageRank, closeness, eigenvector centrality and the communities of
    both projections see only the training edges, so a hidden link cannot
    raise the features of its own ends.
    """
    key = f"_train_features_{fraction}_{min_degree}_{seed}"
    if key not in p.__dict__:
        train = H.training_graph(p.edges, _hidden(p, fraction, min_degree, seed)).checkpoint(eager=True)
        rows = p.enriched.select("user_id", "product_id", "rating",
                                 F.concat_ws("-", "review_seq", "product_seq").alias("row_key"))
        measures = graph_measures(p.vertices, train)
        users, products = _training_communities(p, fraction, min_degree, seed)
        p.__dict__[key] = P.node_features(rows, measures, users, products).checkpoint(eager=True)
    return p.__dict__[key]


def training_communities(spark, data_dir, fraction: float = 0.10, min_degree: int = 2, seed: int = 42):
    """Communities of the user and product projections of the training graph (side, id, community, modularity).

    The projections are built after the hidden edges are removed, so the
    same-community feature of a pair does not reflect its own hidden link.
    Numbered as product_communities and user_communities.
    """
    users, products = _training_communities(pipeline(spark, data_dir), fraction, min_degree, seed)
    return (products.select(F.lit("product").alias("side"), "id", "community", "modularity")
            .unionByName(users.select(F.lit("user").alias("side"), "id", "community", "modularity")))


def node_features(spark, data_dir):
    """Store review-level rows with both ends' graph measures and communities."""
    feats = _node_features(pipeline(spark, data_dir)).drop("row_key")
    return stored(feats, source_key(data_dir), "features", "node_features")


def training_positives(spark, data_dir, fraction: float = 0.10, min_degree: int = 2, seed: int = 42):
    """Feature rows of reviews whose pair is not hidden."""
    p = pipeline(spark, data_dir)
    return P.training_positives(_node_features(p), _hidden(p, fraction, min_degree, seed)).select(
        "user_id", "product_id", *P.NODE_FEATURE_COLS)


def subsample_positives(spark, data_dir, fraction: float = 1.0, seed: int = 42):
    """round(n * fraction) training positives, drawn repeatably."""
    p = pipeline(spark, data_dir)
    pos = P.training_positives(_node_features(p), _hidden(p))
    return P.subsample_positives(pos, fraction, seed).select("user_id", "product_id")


def entity_features(spark, data_dir):
    """One feature row per user and product, with a fallback for entities of hidden links."""
    p = pipeline(spark, data_dir)
    hidden = _hidden(p)
    return P.entity_features(P.training_positives(_node_features(p), hidden), _node_features(p), hidden)


def sample_negatives(spark, data_dir, per_positive: int = 2, seed: int = 42):
    """Unreviewed products drawn per user as negative examples."""
    p = pipeline(spark, data_dir)
    return P.sample_negatives(P.training_positives(_node_features(p), _hidden(p)), per_positive, seed)


def pair_features(spark, data_dir):
    """Features of the test candidates (hidden products plus random unseen ones)."""
    p = pipeline(spark, data_dir)
    hidden = _hidden(p)
    pos = P.training_positives(_node_features(p), hidden)
    ent = P.entity_features(pos, _node_features(p), hidden)
    return P.pair_features(P.test_candidates(hidden, pos).select("user_id", "product_id"), ent)


# Unseen products scored per test user when an experiment names no number.
EXTRA_CANDIDATES = 100


class SupervisedRun:
    """All stages of one supervised run, built once."""

    def __init__(self, spark, data_dir, fraction=0.10, min_degree=2, per_positive=2, extra=None,
                 train_fraction=1.0, seed=42, leak_free=False):
        p = pipeline(spark, data_dir)
        self.spark = spark
        self.hidden = _hidden(p, fraction, min_degree, seed)
        feats = _training_node_features(p, fraction, min_degree, seed) if leak_free else _node_features(p)
        self.positives = P.training_positives(feats, self.hidden).persist(StorageLevel.MEMORY_AND_DISK)
        self.sub = P.subsample_positives(self.positives, train_fraction, seed)
        self.entities = P.entity_features(self.positives, feats, self.hidden).checkpoint(eager=True)
        self.negatives = P.sample_negatives(self.sub, per_positive, seed)
        self.train = P.training_set(P.pair_features(self.sub.select("user_id", "product_id"), self.entities),
                                    P.pair_features(self.negatives, self.entities)).checkpoint(eager=True)
        self._model = None
        self.extra, self.seed = EXTRA_CANDIDATES if extra is None else extra, seed

    @property
    def model(self) -> P.LinkModel:
        if self._model is None:
            self._model = P.fit_link_model(self.train)
        return self._model

    def candidates(self) -> DataFrame:
        return P.test_candidates(self.hidden, self.positives, self.extra, self.seed)

    def scores(self) -> DataFrame:
        feats = P.pair_features(self.candidates().select("user_id", "product_id"), self.entities)
        if feats.isEmpty():
            raise ValueError("no candidate pair to score")
        return self.model.predict(feats)


def _supervised(spark, data_dir, **kw) -> SupervisedRun:
    key = ("supervised", id(spark), data_dir, tuple(sorted(kw.items())))
    return _shared(spark, data_dir, key, lambda: SupervisedRun(spark, data_dir, **kw))


def training_set(spark, data_dir):
    """Labelled training rows: positives 1, sampled negatives 0, nine features each."""
    return _supervised(spark, data_dir).train


def standardize_features(spark, data_dir):
    """Mean and population deviation of each training feature."""
    return P.Standardizer.fit(_supervised(spark, data_dir).train).table(spark)


def fit_link_model(spark, data_dir):
    """Fit the class-balanced logistic regression; its coefficients and intercept.

    Model and feature scaling are stored together; :func:`linkwise.operators.supervised.load_link_model`
    reads them back to score new pairs.
    """
    run = _supervised(spark, data_dir)
    folder = workspace_dir(spark, source_key(data_dir), "models", "link_model")
    P.save_link_model(run.model, folder)
    return run.model.coefficients(spark)


def test_candidates(spark, data_dir):
    """Pairs the link model scores for each hidden user: hidden products plus random unseen ones."""
    return _supervised(spark, data_dir).candidates()


def predict_links(spark, data_dir):
    """Link probability of every scored candidate pair."""
    return _supervised(spark, data_dir).scores()


def supervised_recommendations(spark, data_dir, fraction: float = 0.10, min_degree: int = 5, per_positive: int = 2,
                               extra: int = 100, train_fraction: float = 1.0, k: int = 10, seed: int = 42,
                               tag: str | None = None):
    """Store each evaluated user's ``k`` test candidates with the highest link probability."""
    run = _supervised(spark, data_dir, fraction=fraction, min_degree=min_degree, per_positive=per_positive,
                      extra=extra, train_fraction=train_fraction, seed=seed)
    return stored(R.top_k(run.scores(), k), source_key(data_dir), "runs", tag or "supervised", "recommendations_topk")


# ------------------------------------------------------------------ experiments

def _experiments(spark, data_dir) -> list:
    return spark.read.schema(EXPERIMENT_SCHEMA).parquet(table_path(data_dir, "experiments")).orderBy("tag").collect()


def run_experiment(spark, data_dir, row) -> DataFrame:
    """Metrics (tag, metric, value) of one experiments row."""
    if row.method == "similarity":
        recs = similarity_recommendations(spark, data_dir, row.test_fraction, row.min_degree, row.seed,
                                          row.metric, row.aggregation, row.top_k, row.tag)
        hidden = _hidden(pipeline(spark, data_dir), row.test_fraction, row.min_degree, row.seed)
    elif row.method == "supervised":
        recs = supervised_recommendations(spark, data_dir, row.test_fraction, row.min_degree, row.neg_per_positive,
                                          row.extra_candidates, 1.0, row.top_k, row.seed, row.tag)
        hidden = _hidden(pipeline(spark, data_dir), row.test_fraction, row.min_degree, row.seed)
    else:
        raise ValueError(f"unknown method {row.method!r} in experiment {row.tag!r}")
    stored(hidden, source_key(data_dir), "runs", row.tag, "hidden_links")
    metrics = E.metrics_table(recs, hidden, list(row.ks), row.auc_neg_multiplier, row.seed)
    metrics = stored(metrics.withColumn("pos", F.monotonically_increasing_id()), source_key(data_dir), "runs", row.tag, "evaluation_metrics")
    return metrics.orderBy("pos").select(F.lit(row.tag).alias("tag"), "metric", "value")


def _pick(spark, data_dir, method: str, tag: str | None):
    rows = [r for r in _experiments(spark, data_dir) if r.method == method]
    if tag is not None:
        rows = [r for r in rows if r.tag == tag]
    elif any(r.tag == "default" for r in rows):
        rows = [r for r in rows if r.tag == "default"]
    if not rows:
        raise ValueError(f"no {method} experiment{' ' + tag if tag else ''}")
    return rows[0]


def similarity_experiment(spark, data_dir, tag: str | None = None):
    """Metrics of one similarity experiments row, stored under its tag."""
    return run_experiment(spark, data_dir, _pick(spark, data_dir, "similarity", tag))


def supervised_experiment(spark, data_dir, tag: str | None = None):
    """Metrics of one supervised experiments row, stored under its tag."""
    return run_experiment(spark, data_dir, _pick(spark, data_dir, "supervised", tag))


def leak_free_supervised_experiment(spark, data_dir, tag: str | None = None):
    """A link-model experiment whose graph features come from the training graph only.

    Same split, sampling, model and evaluation as :func:`supervised_experiment`
    for the chosen experiments row, but degree, PageRank, closeness,
    eigenvector centrality and communities are computed without the hidden
    edges. Metrics are stored and returned under the tag '<tag>__leakfree'.
    """
    row = _pick(spark, data_dir, "supervised", tag)
    run = _supervised(spark, data_dir, fraction=row.test_fraction, min_degree=row.min_degree,
                      per_positive=row.neg_per_positive, extra=row.extra_candidates, train_fraction=1.0,
                      seed=row.seed, leak_free=True)
    run_tag = f"{row.tag}__leakfree"
    recs = stored(R.top_k(run.scores(), row.top_k), source_key(data_dir), "runs", run_tag, "recommendations_topk")
    metrics = E.metrics_table(recs, run.hidden, list(row.ks), row.auc_neg_multiplier, row.seed)
    metrics = stored(metrics.withColumn("pos", F.monotonically_increasing_id()), source_key(data_dir), "runs", run_tag,
                     "evaluation_metrics")
    return metrics.orderBy("pos").select(F.lit(run_tag).alias("tag"), "metric", "value")


def experiment_grid(spark, data_dir):
    """Every experiments row on one shared review graph; the union of their metrics.

    A row that cannot run (an unknown method, metric or aggregation, or a
    split that leaves nothing to evaluate) is an error for that row alone: it
    is reported in the log and contributes no metrics. With no row left the
    result is an empty table. What became of every row is stored in the table
    ``runs/experiment_status`` (tag, status), the status being ``done`` or the error.
    """
    out, status = None, []
    for row in _experiments(spark, data_dir):
        try:
            m = run_experiment(spark, data_dir, row)
        except ValueError as exc:
            _log.warning("experiment %s not run: %s", row.tag, exc)
            status.append((row.tag, str(exc)))
            continue
        status.append((row.tag, "done"))
        out = m if out is None else out.unionByName(m)
    stored(spark.createDataFrame(status, "tag string, status string"), source_key(data_dir), "runs", "experiment_status")
    if out is None:
        return spark.createDataFrame([], "tag string, metric string, value double")
    return out


# ------------------------------------------------------------------ profiles

def _profile_rows(spark, data_dir) -> DataFrame:
    return D.with_numeric_price(pipeline(spark, data_dir).enriched)


def box_stats(spark, data_dir):
    """Exact box-plot statistics of catalogue attributes per review rating."""
    return D.box_stats(_profile_rows(spark, data_dir))


def box_stats_approx(spark, data_dir):
    """Box-plot statistics with sketch quartiles, for very large inputs."""
    return D.box_stats_approx(_profile_rows(spark, data_dir))


def correlation_matrix(spark, data_dir):
    """Pearson correlation of every pair of numeric review-level columns."""
    return D.correlation_matrix(_profile_rows(spark, data_dir))


def score_histogram(spark, data_dir, min_user: int = DEFAULT_MIN_USER, min_product: int = DEFAULT_MIN_PRODUCT):
    """Fifty equal-width bins of both pair scores; pairs without a common neighbour are counted, not built."""
    p = pipeline(spark, data_dir, min_user, min_product)
    n, scored = p.product_nodes.count(), _sparse_similarity(p)
    return D.score_histogram(scored, zero_pairs=n * (n - 1) // 2 - p.product_projection.count() - scored.count())


def degree_summary(spark, data_dir, min_user: int = DEFAULT_MIN_USER, min_product: int = DEFAULT_MIN_PRODUCT):
    """Degree statistics of the graph formed by the pair-score table."""
    p = pipeline(spark, data_dir, min_user, min_product)
    return D.degree_summary(D.non_adjacent_degrees(p.product_nodes, p.product_projection))


def degree_histogram(spark, data_dir, min_user: int = DEFAULT_MIN_USER, min_product: int = DEFAULT_MIN_PRODUCT):
    """Products at each degree of the graph formed by the pair-score table."""
    p = pipeline(spark, data_dir, min_user, min_product)
    return D.degree_histogram(D.non_adjacent_degrees(p.product_nodes, p.product_projection))
