"""Rating offsets against a dense least-squares solution."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from linkwise.operators import ratings


def dense_offsets(rows, ridge=5.0):
    users, products = (sorted({r[i] for r in rows}) for i in (0, 1))
    mean = float(np.mean([r[2] for r in rows]))
    a = np.zeros((len(rows), len(users) + len(products)))
    for i, (u, p, _) in enumerate(rows):
        a[i, users.index(u)] = a[i, len(users) + products.index(p)] = 1
    x = np.linalg.solve(a.T @ a + ridge * np.eye(a.shape[1]), a.T @ (np.array([r[2] for r in rows]) - mean))
    return mean, dict(zip(users, x)), dict(zip(products, x[len(users):]))


def random_rows(seed, n=400):
    rnd = random.Random(seed)
    # One product has a third of the rows; "a" is a user and a product.
    return [(rnd.choice("abcdefghijklmnopqrstuvwxyz") + rnd.choice(["", "1", "2"]),
             "hot" if rnd.random() < 1 / 3 else rnd.choice(["a", "x", "y", "z", "v", "w", "é"]) + rnd.choice(["", "9"]),
             float(rnd.randint(1, 5))) for _ in range(n)]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_offsets_equal_dense_solution(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(ratings, "BROADCAST_STATE_ROWS", broadcast_rows)
    rows = random_rows(1)
    mean, a, b = dense_offsets(rows)
    df = spark.createDataFrame(rows, "user_id string, product_id string, rating double").repartition(3)
    got_mean, users, products = ratings.fit_offsets(df)
    assert got_mean == pytest.approx(mean)
    assert {r.user_id: r.offset for r in users.collect()} == pytest.approx(a, abs=1e-8)
    assert {r.product_id: r.offset for r in products.collect()} == pytest.approx(b, abs=1e-8)


def test_adjusted_ratings(spark):
    rows = random_rows(2)
    schema = "user_id string, product_id string, rating double"
    mean, _, b = dense_offsets(rows)
    for r in ratings.adjusted_ratings(spark.createDataFrame(rows, schema)).collect():
        own = [x[2] for x in rows if x[1] == r.product_id]
        assert (r.n_reviews, r.mean_rating, r.adjusted_rating) == pytest.approx((len(own), np.mean(own), mean + b[r.product_id]))
    equal = ratings.adjusted_ratings(spark.createDataFrame([(u, p, 4.0) for u, p, _ in rows], schema)).collect()
    assert {r.adjusted_rating for r in equal} == {4.0}
    assert ratings.adjusted_ratings(spark.createDataFrame([], schema)).count() == 0


def test_prediction_of_last_ratings(spark):
    rnd = random.Random(3)
    day = lambda: dt.datetime(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 5))
    raw = [(*r, "", day()) for r in random_rows(4)] + [("solo", "only", 1.0, "", day()), ("solo", None, 5.0, "", day()),
                                                       ("u", "x", None, "", day()), ("u", "x", 3.0, None, day())]
    df = spark.createDataFrame(raw, "user_id string, product_id string, rating double, text string, event_time timestamp")
    latest = {}
    for u, p, r, t, at in raw:
        if None not in (u, p, r, t):
            latest[u, p] = max(latest.get((u, p), (at, r)), (at, r))
    hidden = {}
    for (u, p), (at, r) in latest.items():
        if sum(k[0] == u for k in latest) > 1:
            hidden[u] = max(hidden.get(u, (at, p, r)), (at, p, r))
    train = [(u, p, r) for (u, p), (_, r) in latest.items() if hidden.get(u, (0, None))[1] != p]
    mean, a, b = dense_offsets(train)
    own = {p: np.mean([r for _, q, r in train if q == p]) for _, p, _ in train}
    guess = {"mean": lambda u, p: mean, "product": lambda u, p: own.get(p, mean),
             "adjusted": lambda u, p: mean + a.get(u, 0) + b.get(p, 0)}
    got = {r.method: r for r in ratings.predict_last_ratings(df).collect()}
    assert set(got) == set(guess)
    for name, f in guess.items():
        errors = np.array([r - f(u, p) for u, (_, p, r) in hidden.items()])
        assert got[name].tested == len(hidden)
        assert (got[name].rmse, got[name].mae) == pytest.approx((np.sqrt(np.mean(errors**2)), np.mean(np.abs(errors))))
    nothing = ratings.predict_last_ratings(df.limit(0)).collect()
    assert [(r.tested, r.rmse, r.mae) for r in nothing] == [(0, None, None)] * 3
