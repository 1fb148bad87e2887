"""Supervised link prediction: graph features per pair, sampled negatives and a
class-balanced logistic regression fitted with MLlib.

The model minimises C * sum_i w_i * logloss_i + 1/2 * ||beta||^2 with C = 1,
an unpenalised intercept and w_i = n / (2 * n_class(label_i)). The weights
sum to n, and MLlib minimises (1 / sum w) * sum w_i * logloss_i +
regParam / 2 * ||beta||^2, so on standardised features the same optimum is
reached with regParam = 1 / n, no elastic net and MLlib's own
standardisation off.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwise.functions.columns import sample_key
from linkwise.operators.sampling import lowest_n, per_group_draw

MEASURES = ["deg", "pagerank", "closeness", "eig"]
FEATURES = [f"user_{m}" for m in MEASURES] + [f"product_{m}" for m in MEASURES] + ["same_community"]
NODE_FEATURE_COLS = ([f"user_{m}" for m in MEASURES] + ["user_community"]
                     + [f"product_{m}" for m in MEASURES] + ["product_community"])


def node_features(rows: DataFrame, measures: DataFrame, user_comm: DataFrame, product_comm: DataFrame) -> DataFrame:
    """Attach both ends' measures and communities to review-level rows.

    ``rows``: (user_id, product_id, rating, ...); ``measures``: (type, id, deg,
    pagerank, closeness, eig); communities: (id, community). Unknown vertices
    give nulls; every input row is kept.
    """
    def side(kind: str, comm: DataFrame, key: str) -> DataFrame:
        m = measures.where(F.col("type") == kind).select(
            F.col("id").alias(key), *[F.col(c).alias(f"{kind}_{c}") for c in MEASURES])
        c = comm.select(F.col("id").alias(key), F.col("community").cast("long").alias(f"{kind}_community"))
        return m.join(c, key, "full")
    out = rows.join(side("user", user_comm, "user_id"), "user_id", "left")
    out = out.join(side("product", product_comm, "product_id"), "product_id", "left")
    return out.select(*rows.columns, *NODE_FEATURE_COLS)


def training_positives(features: DataFrame, hidden: DataFrame) -> DataFrame:
    """Feature rows whose (user_id, product_id) is not a hidden pair."""
    return features.join(hidden.select("user_id", "product_id"), ["user_id", "product_id"], "left_anti")


def subsample_positives(positives: DataFrame, fraction: float = 1.0, seed: int = 42,
                        row_key: str = "row_key") -> DataFrame:
    """round(n * fraction) rows (half to even), each at most once, by hashed row key."""
    if fraction >= 1.0:
        return positives
    n = round(positives.count() * fraction)
    return lowest_n(positives, n, sample_key(seed, "positives", F.col(row_key).cast("string")), [row_key])


def entity_features(train: DataFrame, all_rows: DataFrame, hidden: DataFrame | None = None) -> DataFrame:
    """(side, id, deg, pagerank, closeness, eig, community), one row per entity.

    Entities of the training rows take their (constant) measures from them;
    entities of hidden links absent from training fall back to all rows.
    """
    def per_side(df: DataFrame, kind: str) -> DataFrame:
        key = f"{kind}_id"
        return df.groupBy(F.col(key).alias("id")).agg(
            *[F.first(F.col(f"{kind}_{m}"), ignorenulls=True).alias(m) for m in MEASURES],
            F.first(F.col(f"{kind}_community"), ignorenulls=True).alias("community")).withColumn("side", F.lit(kind))
    out = None
    for kind in ("user", "product"):
        base = per_side(train, kind)
        if hidden is not None:
            need = hidden.select(F.col(f"{kind}_id").alias("id")).distinct().join(base.select("id"), "id", "left_anti")
            extra = per_side(all_rows.join(need.withColumnRenamed("id", f"{kind}_id"), f"{kind}_id", "left_semi"), kind)
            base = base.unionByName(extra)
        out = base if out is None else out.unionByName(base)
    return out.select("side", "id", *MEASURES, F.col("community").cast("long").alias("community"))


def sample_negatives(positives: DataFrame, per_positive: int = 2, seed: int = 42,
                     exclude: DataFrame | None = None) -> DataFrame:
    """Per user, min(per_positive * distinct positive products, unseen pool products) unseen products.

    Hidden pairs are not barred by default; ``exclude`` (user_id, product_id)
    names further pairs, such as the hidden links, that must not be drawn.
    """
    pos = positives.select("user_id", "product_id").distinct()
    pool = pos.select("product_id").distinct()
    want = pos.groupBy("user_id").agg((F.count(F.lit(1)) * per_positive).alias("m"))
    barred = pos if exclude is None else pos.unionByName(exclude.select("user_id", "product_id")).distinct()
    return per_group_draw(want, pool, barred, "user_id", "product_id", seed, "negatives")


def pair_features(pairs: DataFrame, entities: DataFrame) -> DataFrame:
    """Both ends' measures and same_community for (user_id, product_id) pairs; unknown ends dropped."""
    u = entities.where(F.col("side") == "user").select(
        F.col("id").alias("user_id"), *[F.col(m).alias(f"user_{m}") for m in MEASURES], F.col("community").alias("_cu"))
    p = entities.where(F.col("side") == "product").select(
        F.col("id").alias("product_id"), *[F.col(m).alias(f"product_{m}") for m in MEASURES],
        F.col("community").alias("_cp"))
    out = pairs.join(u, "user_id").join(p, "product_id")
    same = F.when(F.col("_cu").isNotNull() & F.col("_cp").isNotNull() & (F.col("_cu") == F.col("_cp")), 1).otherwise(0)
    extra = [c for c in pairs.columns if c not in ("user_id", "product_id")]
    return out.select("user_id", "product_id", *extra, *FEATURES[:-1], same.cast("int").alias("same_community"))


def training_set(pos_features: DataFrame, neg_features: DataFrame) -> DataFrame:
    cols = ["user_id", "product_id", "label", *FEATURES]
    return (pos_features.withColumn("label", F.lit(1)).select(*cols)
            .unionByName(neg_features.withColumn("label", F.lit(0)).select(*cols)))


@dataclass
class Standardizer:
    """Means and population deviations of the training features; z = (x - mean) / sd, 0 when sd = 0."""

    stats: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, cols=FEATURES) -> "Standardizer":
        row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                     *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).collect()[0]
        return cls({c: (float(row[f"m_{c}"] or 0.0), float(row[f"s_{c}"] or 0.0)) for c in cols})

    def transform(self, df: DataFrame) -> DataFrame:
        out = df
        for c, (mu, sd) in self.stats.items():
            z = (F.col(c).cast("double") - mu) / sd if sd > 0 else F.lit(0.0)
            out = out.withColumn(c, F.coalesce(z, F.lit(0.0)) if sd > 0 else z)
        return out

    def table(self, spark) -> DataFrame:
        return spark.createDataFrame([(c, mu, sd) for c, (mu, sd) in self.stats.items()],
                                     "feature string, mean double, sd double")


@dataclass
class LinkModel:
    scaler: Standardizer
    model: LogisticRegressionModel

    def coefficients(self, spark) -> DataFrame:
        rows = [(c, float(v)) for c, v in zip(FEATURES, self.model.coefficients.toArray())]
        rows.append(("intercept", float(self.model.intercept)))
        return spark.createDataFrame(rows, "term string, coefficient double")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """(user_id, product_id, score): probability of a link."""
        z = self.scaler.transform(pairs)
        vec = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(z)
        scored = self.model.transform(vec)
        return scored.select("user_id", "product_id",
                             vector_to_array("probability")[1].cast("double").alias("score"))


def save_link_model(link: LinkModel, folder: str) -> None:
    """Store regression and feature scaling under ``folder``, replacing an earlier model."""
    link.model.write().overwrite().save(f"{folder}/regression")
    link.scaler.table(SparkSession.active()).coalesce(1).write.mode("overwrite").parquet(f"{folder}/scaler")


def load_link_model(spark: SparkSession, folder: str) -> LinkModel:
    """The model stored by :func:`save_link_model`, ready to score new pairs."""
    rows = {r.feature: (r.mean, r.sd) for r in spark.read.parquet(f"{folder}/scaler").collect()}
    return LinkModel(Standardizer({c: rows[c] for c in FEATURES}), LogisticRegressionModel.load(f"{folder}/regression"))


def fit_link_model(train: DataFrame, max_iter: int = 1000) -> LinkModel:
    """Standardise, weight classes to balance, and fit the L2 logistic regression."""
    scaler = Standardizer.fit(train)
    z = scaler.transform(train)
    counts = {r["label"]: r["count"] for r in z.groupBy("label").count().collect()}
    n = sum(counts.values())
    if len(counts) < 2:
        raise ValueError("training set needs both labels")
    weight = F.when(F.col("label") == 1, n / (2.0 * counts[1])).otherwise(n / (2.0 * counts[0]))
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        z.withColumn("w", weight).withColumn("label", F.col("label").cast("double")))
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="w", regParam=1.0 / n,
                            elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=max_iter,
                            tol=1e-10)
    return LinkModel(scaler, lr.fit(data))


def test_candidates(hidden: DataFrame, positives: DataFrame, extra: int = 100, seed: int = 42) -> DataFrame:
    """(user_id, product_id, is_hidden): hidden products plus up to ``extra`` unseen pool products per user."""
    truth = hidden.select("user_id", "product_id").distinct()
    pos = positives.select("user_id", "product_id").distinct()
    pool = pos.select("product_id").distinct()
    want = truth.select("user_id").distinct().withColumn("m", F.lit(extra))
    drawn = per_group_draw(want, pool, pos, "user_id", "product_id", seed, "candidates")
    both = truth.withColumn("h", F.lit(True)).unionByName(drawn.withColumn("h", F.lit(False)))
    return both.groupBy("user_id", "product_id").agg(F.max("h").alias("is_hidden"))
