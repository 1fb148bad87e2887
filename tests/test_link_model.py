"""The link model against a NumPy solve of its objective, and exact-size draws."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkwise.operators import supervised as P
from linkwise.operators.sampling import lowest_n, per_group_draw
from linkwise.functions.columns import sample_key


def _newton(x, y, w, iters=50):
    """argmin sum_i w_i * logloss_i + 0.5 * ||beta||^2, intercept unpenalised."""
    n, d = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros(d + 1)
    pen = np.eye(d + 1)
    pen[d, d] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ theta))
        grad = xb.T @ (w * (p - y)) + pen @ theta
        hess = xb.T @ (xb * (w * p * (1 - p))[:, None]) + pen
        theta -= np.linalg.solve(hess, grad)
    return theta


def test_fit_matches_newton(spark):
    rnd = np.random.default_rng(4)
    n = 300
    feats = rnd.normal(size=(n, 8))
    logits = feats @ rnd.normal(size=8) * 0.8 - 1.0
    y = (rnd.random(n) < 1 / (1 + np.exp(-logits))).astype(int)
    same = (rnd.random(n) < 0.3).astype(int)
    rows = [(f"u{i}", f"p{i}", int(y[i]), *map(float, feats[i]), int(same[i])) for i in range(n)]
    schema = "user_id string, product_id string, label int, " + ", ".join(
        f"{c} double" for c in P.FEATURES[:-1]) + ", same_community int"
    train = spark.createDataFrame(rows, schema)
    model = P.fit_link_model(train)
    got = {r.term: r.coefficient for r in model.coefficients(spark).collect()}

    x = np.hstack([feats, same[:, None]]).astype(float)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    counts = np.bincount(y)
    w = np.where(y == 1, n / (2.0 * counts[1]), n / (2.0 * counts[0]))
    theta = _newton(z, y, w)
    for i, c in enumerate(P.FEATURES):
        assert got[c] == pytest.approx(theta[i], abs=1e-4), c
    assert got["intercept"] == pytest.approx(theta[-1], abs=1e-4)
    stats = {r.feature: (r.mean, r.sd) for r in model.scaler.table(spark).collect()}
    assert stats["same_community"] == pytest.approx((same.mean(), same.std()))
    scores = model.predict(train).agg(F.min("score"), F.max("score")).collect()[0]
    assert 0.0 <= scores[0] <= scores[1] <= 1.0


def test_constant_feature_scales_to_zero(spark):
    rows = [(f"u{i}", "p", i % 2, 1.0, float(i), 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0) for i in range(20)]
    schema = "user_id string, product_id string, label int, " + ", ".join(
        f"{c} double" for c in P.FEATURES[:-1]) + ", same_community int"
    df = spark.createDataFrame(rows, schema)
    scaler = P.Standardizer.fit(df)
    out = scaler.transform(df).select("user_deg", "user_pagerank").collect()
    assert all(r.user_deg == 0.0 for r in out)
    assert scaler.stats["user_deg"] == (1.0, 0.0)


def test_lowest_n_exact_and_repeatable(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"))
    for n in (0, 1, 17, 2500, 5000, 6000):
        got = lowest_n(df, n, sample_key(42, "t", "k"), ["k"]).collect()
        assert len(got) == min(n, 5000)
        want = sorted(df.select("k", sample_key(42, "t", "k").alias("h")).collect(), key=lambda r: (r.h, r.k))
        assert sorted(r.k for r in got) == sorted(r.k for r in want[:n])


def test_per_group_draw_sizes_and_exclusions(spark):
    rnd = random.Random(1)
    pool = spark.createDataFrame([(f"p{i:03d}",) for i in range(40)], "product_id string")
    excluded = [(f"u{u}", f"p{i:03d}") for u in range(10) for i in rnd.sample(range(40), rnd.randint(0, 40))]
    groups = spark.createDataFrame([(f"u{u}", rnd.randint(0, 50)) for u in range(10)], "user_id string, m int")
    ex = spark.createDataFrame(excluded, "user_id string, product_id string")
    got = per_group_draw(groups, pool, ex, "user_id", "product_id", 42, "t").collect()
    again = per_group_draw(groups, pool, ex, "user_id", "product_id", 42, "t").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
    want = {r.user_id: r.m for r in groups.collect()}
    bad = set(excluded)
    for u, m in want.items():
        mine = [r.product_id for r in got if r.user_id == u]
        allowed = 40 - len({p for uu, p in bad if uu == u})
        assert len(mine) == len(set(mine)) == min(m, allowed)
        assert not any((u, p) in bad for p in mine)


def test_negatives_sizes_and_exclusions(spark):
    pos = spark.createDataFrame([("u1", "A"), ("u1", "B"), ("u2", "A"), ("u3", "C"), ("u3", "D"), ("u4", "A"),
                                 ("u4", "B"), ("u4", "C"), ("u4", "D")], "user_id string, product_id string")
    got = P.sample_negatives(pos, 2, 42).collect()
    mine = {}
    for r in got:
        mine.setdefault(r.user_id, []).append(r.product_id)
    # pool A-D; u4 has every product, so it gets none
    assert {u: len(v) for u, v in mine.items()} == {"u1": 2, "u2": 2, "u3": 2}
    assert not set(mine["u1"]) & {"A", "B"} and "A" not in mine["u2"]
    hidden = spark.createDataFrame([("u2", "B"), ("u2", "C")], "user_id string, product_id string")
    barred = P.sample_negatives(pos, 2, 42, exclude=hidden).collect()
    assert sorted(r.product_id for r in barred if r.user_id == "u2") == ["D"]
