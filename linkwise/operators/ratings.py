"""Product ratings freed from the leniency of the users who gave them, and a test of how well they predict."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwise.operators.centrality import BROADCAST_STATE_ROWS
from linkwise.operators.iterate import StateKeeper

RIDGE = 5.0


def _state(df: DataFrame, rows: int) -> DataFrame:
    """One number per product or user, sent whole to every task where its count is known to be small."""
    return F.broadcast(df) if rows <= BROADCAST_STATE_ROWS else df


def fit_offsets(rows: DataFrame, ridge: float = RIDGE, tol: float = 1e-10, max_rounds: int = 500
                ) -> tuple[float | None, DataFrame, DataFrame]:
    """The mean rating m, user offsets (user_id, offset) and product offsets (product_id, offset).

    They minimise the sum over ``rows(user_id, product_id, rating)`` of
    (rating - m - a_u - b_p)^2 plus ``ridge`` times the sum of all squared
    offsets. Given the products, every user's offset has a closed form, so only
    the products' equations are solved, by conjugate gradients. A round is two
    aggregations over the distinct pairs: products to users and back. The
    driver sees four sums per round. Without rows the mean is null.
    """
    mean = rows.agg(F.avg("rating")).first()[0]
    pairs = (rows.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating") - F.lit(mean)).alias("g")).checkpoint())
    weight = (F.sum("n") + ridge).alias("d")
    users = pairs.groupBy("user_id").agg(weight, F.sum("g").alias("g")).checkpoint()
    products = pairs.groupBy("product_id").agg(weight, F.sum("g").alias("g")).checkpoint()
    n_users, n_products = users.count(), products.count()

    def seen_by_users(values: DataFrame, name: str) -> DataFrame:
        """Per user the weighted sum of a product column."""
        return (pairs.join(_state(values.select("product_id", name), n_products), "product_id")
                .groupBy("user_id").agg(F.sum(F.col("n") * F.col(name)).alias("seen")))

    def through_users(sums: DataFrame) -> DataFrame:
        """Per product what ``sums(user_id, seen)`` send back, each user's share by its weight."""
        share = users.join(sums, "user_id").select("user_id", (F.col("seen") / F.col("d")).alias("share"))
        return (pairs.join(_state(share, n_users), "user_id").groupBy("product_id")
                .agg(F.sum(F.col("n") * F.col("share")).alias("back")))

    start = products.join(through_users(users.select("user_id", F.col("g").alias("seen"))), "product_id").select(
        "product_id", "d", F.lit(0.0).alias("x"), (F.col("g") - F.col("back")).alias("r"))
    state = StateKeeper(start.withColumn("p", F.col("r") / F.col("d")).checkpoint())
    error = first = state.current.agg(F.sum(F.col("r") ** 2 / F.col("d"))).first()[0] or 0.0
    for _ in range(max_rounds):
        if error <= tol ** 2 * first or error < 1e-300:
            break
        # q is the product equations' matrix times p. The sums give the step, the next error and the next direction.
        turned = (state.current.join(through_users(seen_by_users(state.current, "p")), "product_id")
                  .withColumn("q", F.col("d") * F.col("p") - F.col("back")).drop("back").checkpoint())
        over_d = lambda a, b: F.sum(F.col(a) * F.col(b) / F.col("d"))
        pq, before, rq, qq = turned.agg(F.sum(F.col("p") * F.col("q")), over_d("r", "r"), over_d("r", "q"), over_d("q", "q")).first()
        step = before / pq
        error = max(before - 2 * step * rq + step ** 2 * qq, 0.0)
        r = F.col("r") - step * F.col("q")
        state.advance(turned.select("product_id", "d", (F.col("x") + step * F.col("p")).alias("x"), r.alias("r"),
                                    (r / F.col("d") + error / before * F.col("p")).alias("p")), written=True)
        state.release_previous()
    else:
        raise RuntimeError(f"offsets did not settle in {max_rounds} rounds")
    found = state.current.select("product_id", F.col("x").alias("offset"))
    given = users.join(seen_by_users(found, "offset"), "user_id")
    return mean, given.select("user_id", ((F.col("g") - F.col("seen")) / F.col("d")).alias("offset")), found


def adjusted_ratings(clean: DataFrame, ridge: float = RIDGE) -> DataFrame:
    """(product_id, n_reviews, mean_rating, adjusted_rating): the last is what an average user would give."""
    mean, _, products = fit_offsets(clean, ridge)
    plain = clean.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("mean_rating"))
    return plain.join(products, "product_id").select("product_id", "n_reviews", "mean_rating",
                                                     (F.col("offset") + F.lit(mean)).alias("adjusted_rating"))


def predict_last_ratings(reviews: DataFrame, ridge: float = RIDGE) -> DataFrame:
    """(method, tested, rmse, mae): each user's latest rating predicted from all earlier ones.

    Of several reviews of a pair the latest counts, at equal times the highest
    rating. Users with two or more products have their latest review hidden, at
    equal times that of the greatest product. ``mean`` predicts the mean training
    rating, ``product`` the product's own mean and ``adjusted`` the mean plus the
    offsets of user and product; what has no training row falls back to the mean.
    """
    rows = (reviews.where("user_id IS NOT NULL AND product_id IS NOT NULL AND text IS NOT NULL AND event_time IS NOT NULL "
                          "AND rating IS NOT NULL AND NOT isnan(rating)")
            .groupBy("user_id", "product_id").agg(F.max(F.struct("event_time", "rating")).alias("last"))
            .select("user_id", "product_id", "last.*").checkpoint())
    hidden = (rows.groupBy("user_id").agg(F.max(F.struct("event_time", "product_id", "rating")).alias("last"),
                                          F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("user_id", "last.product_id", "last.rating"))
    train = rows.join(hidden, ["user_id", "product_id"], "left_anti").select("user_id", "product_id", "rating").checkpoint()
    mean, users, products = fit_offsets(train, ridge)
    own = train.groupBy("product_id").agg(F.avg("rating").alias("own"))
    base = F.lit(mean)
    offset = lambda c: F.coalesce(c, F.lit(0.0))
    tested = (hidden.join(own, "product_id", "left").join(products.withColumnRenamed("offset", "b"), "product_id", "left")
              .join(users.withColumnRenamed("offset", "a"), "user_id", "left"))
    guesses = {"mean": base, "product": F.coalesce("own", base), "adjusted": base + offset(F.col("a")) + offset(F.col("b"))}
    errors = tested.agg(F.count(F.lit(1)).alias("tested"), *[
        f.alias(f"{name}_{kind}") for name, guess in guesses.items()
        for kind, f in (("rmse", F.sqrt(F.avg((F.col("rating") - guess) ** 2))), ("mae", F.avg(F.abs(F.col("rating") - guess))))])
    return errors.select(F.explode(F.array(*[F.struct(
        F.lit(name).alias("method"), F.col("tested").alias("tested"), F.col(f"{name}_rmse").alias("rmse"),
        F.col(f"{name}_mae").alias("mae")) for name in guesses])).alias("row")).select("row.*")
