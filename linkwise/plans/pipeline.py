"""The preparation pipeline: raw tables to the review graph and its projections.

``ReviewPipeline`` builds each stage lazily, once, and shares it between the
jobs that need it: clean reviews, clean catalogue, activity filter, catalogue
join, sentiment, vertices, edges and projections.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwise.functions.sentiment import sentiment_scores
from linkwise.operators import graph as G
from linkwise.operators.centrality import GraphIndex, index_graph
from linkwise.operators.prepare import activity_filter, clean_products, clean_reviews, enrich_reviews
from linkwise.sources.files import read_products, read_reviews
from linkwise.sources.schemas import LEXICON_SCHEMA

DEFAULT_MIN_USER = 60
DEFAULT_MIN_PRODUCT = 1200


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


class ReviewPipeline:
    """Lazily built stages of the review graph over one data folder.

    ``data_dir`` holds ``reviews``, ``products`` and ``lexicon`` as Parquet.
    """

    def __init__(self, spark: SparkSession, data_dir: str, min_user: int = DEFAULT_MIN_USER,
                 min_product: int = DEFAULT_MIN_PRODUCT, with_sentiment: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.min_user = min_user
        self.min_product = min_product
        self.with_sentiment = with_sentiment

    # ------------------------------------------------------------ inputs
    @cached_property
    def reviews(self) -> DataFrame:
        return read_reviews(self.spark, table_path(self.data_dir, "reviews"))

    @cached_property
    def products(self) -> DataFrame:
        return read_products(self.spark, table_path(self.data_dir, "products"))

    @cached_property
    def lexicon(self) -> DataFrame:
        return self.spark.read.schema(LEXICON_SCHEMA).parquet(table_path(self.data_dir, "lexicon"))

    # ------------------------------------------------------------ stages
    @cached_property
    def clean_reviews(self) -> DataFrame:
        return clean_reviews(self.reviews).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def clean_products(self) -> DataFrame:
        return clean_products(self.products)

    @cached_property
    def active(self) -> DataFrame:
        return activity_filter(self.clean_reviews, self.min_user, self.min_product)

    @cached_property
    def enriched(self) -> DataFrame:
        """Review-level rows with catalogue attributes (and sentiment when asked for)."""
        df = enrich_reviews(self.active, self.clean_products)
        if self.with_sentiment:
            # scored once per clean review (its stored position identifies it)
            # and joined to the catalogue rows of that review
            scored = sentiment_scores(self.active.select("first_seq", "text"), self.lexicon, ["first_seq"])
            df = df.join(scored.withColumnRenamed("first_seq", "review_seq"), "review_seq", "left")
        return df.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def vertices(self) -> DataFrame:
        return G.build_vertices(self.enriched).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def edges(self) -> DataFrame:
        return G.build_edges(self.enriched).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def user_projection(self) -> DataFrame:
        return G.project_users(self.edges)

    @cached_property
    def product_projection(self) -> DataFrame:
        return G.project_products(self.edges).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def product_nodes(self) -> DataFrame:
        return self.vertices.where(F.col("type") == "product").select("id")

    @cached_property
    def user_nodes(self) -> DataFrame:
        return self.vertices.where(F.col("type") == "user").select("id")

    @cached_property
    def index(self) -> GraphIndex:
        return index_graph(self.vertices, self.edges)

    def graph(self) -> G.ReviewGraph:
        return G.ReviewGraph(self.vertices, self.edges)
