"""Profiles: exact quantiles against NumPy, box statistics, correlations, histograms and degree reports."""

from __future__ import annotations

import random

import numpy as np
import pytest

from linkwise.operators import profile as D
from linkwise.operators.quantiles import exact_quantiles


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(3)
    rows = [(g, float(rnd.choice([rnd.randint(0, 9), rnd.random() * 100]))) for g in range(5)
            for _ in range(rnd.randint(1, 400))]
    rows += [(9, None), (7, 4.0)]
    df = spark.createDataFrame(rows, "g int, x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r.g: r for r in exact_quantiles(df, ["g"], "x", probs).collect()}
    assert set(got) == {0, 1, 2, 3, 4, 7}
    for g, row in got.items():
        xs = np.array([x for gg, x in rows if gg == g and x is not None])
        assert row.n == len(xs)
        for i, p in enumerate(probs):
            assert row[f"q{i}"] == pytest.approx(np.quantile(xs, p, method="linear"), abs=1e-9)


def test_box_stats_fixture(spark):
    # values 1..7 and 100 in one rating
    df = spark.createDataFrame([(5.0, float(v), 1.0, "1") for v in [1, 2, 3, 4, 5, 6, 7, 100]],
                               "rating double, average_rating double, rating_number double, price string")
    rows = {r.column: r for r in D.box_stats(D.with_numeric_price(df)).collect()}
    r = rows["average_rating"]
    assert (r.n, r.q1, r.median, r.q3, r.lo, r.hi, r.n_outliers) == (8, 2.75, 4.5, 6.25, 1.0, 7.0, 1)
    assert rows["price"].median == 1.0 and rows["price"].n_outliers == 0


def test_correlation_of_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 5.0), (2.0, 2.0, 5.0, 1.0), (3.0, 2.0, 7.0, None)],
                               "rating double, average_rating double, rating_number double, price double")
    r = {(x.col_a, x.col_b): x.r for x in D.correlation_matrix(df).collect()}
    assert r[("rating", "rating_number")] == pytest.approx(1.0)
    assert r[("rating", "average_rating")] is None
    assert r[("price", "rating")] == pytest.approx(-1.0)
    assert len(r) == 16


def test_score_histogram_bins(spark):
    df = spark.createDataFrame([(float(v), 0.5) for v in range(11)], "AA_score double, jaccard double")
    rows = {(x.column, x.bin): x for x in D.score_histogram(df, bins=5).collect()}
    assert [rows[("AA_score", b)]["count"] for b in range(1, 6)] == [2, 2, 2, 2, 3]
    assert rows[("jaccard", 1)].lo == 0.0 and rows[("jaccard", 5)].hi == 1.0
    assert sum(rows[("jaccard", b)]["count"] for b in range(1, 6)) == 11


def test_degree_reports(spark):
    pairs = spark.createDataFrame([("A", "B"), ("A", "C"), ("A", "D"), ("B", "C"), ("C", "B")],
                                  "product_u string, product_v string")
    s = D.degree_summary(D.pair_table_degrees(pairs)).collect()[0]
    # degrees A 3, B 2, C 2, D 1
    assert (s.n, s.mean, s.p25, s.p50, s.p75) == (4, 2.0, 1.75, 2.0, 2.25)
    assert sorted(tuple(r) for r in D.degree_histogram(D.pair_table_degrees(pairs)).collect()) == [(0, 0), (1, 1), (2, 2), (3, 1)]


def test_histogram_counts_agree_with_listed_edges(spark):
    from linkwise.operators.profile import score_histogram

    values = [i / 100 for i in range(101)]
    pairs = spark.createDataFrame([(v,) for v in values], "AA_score double")
    for r in score_histogram(pairs, cols=("AA_score",)).collect():
        inside = [v for v in values if r.lo <= v < r.hi or r.bin == 50 and v == r.hi]
        assert r["count"] == len(inside), (r.bin, r.lo, r.hi)
