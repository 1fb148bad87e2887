"""Steps between the review graph and the link model, on rows small enough to follow by hand."""

from __future__ import annotations

import tempfile

import pytest

from linkwise.operators import holdout as H
from linkwise.operators import supervised as P

PAIR = "user_id string, product_id string"
MEASURES = [("user", "u1", 2, .1, .2, .3), ("user", "u2", 1, .4, .5, .6), ("user", "u3", 1, .7, .8, .9),
            ("product", "a", 3, .01, .02, .03), ("product", "b", 1, .04, .05, .06)]


@pytest.fixture(scope="module")
def features(spark):
    """Reviews u1-a (twice), u1-b, u2-a, u3-a and x-a, whose user has no measures; u3 has no community."""
    rows = spark.createDataFrame([("u1", "a", 5.0, 1), ("u1", "a", 4.0, 2), ("u1", "b", 3.0, 3), ("u2", "a", 1.0, 4),
                                  ("u3", "a", 2.0, 5), ("x", "a", 2.0, 6)], f"{PAIR}, rating double, row_key long")
    measures = spark.createDataFrame(MEASURES, "type string, id string, deg long, pagerank double, closeness double, eig double")
    users = spark.createDataFrame([("u1", 0), ("u2", 1)], "id string, community int")
    products = spark.createDataFrame([("a", 0), ("b", 1)], "id string, community int")
    return P.node_features(rows, measures, users, products).cache()


@pytest.fixture(scope="module")
def hidden(spark):
    return spark.createDataFrame([("u1", "b"), ("u3", "a")], PAIR)


def test_every_review_gets_the_measures_of_both_ends(features):
    got = {r.row_key: r for r in features.collect()}
    assert len(got) == features.count() == 6
    assert (got[3].user_deg, got[3].product_eig, got[3].user_community, got[3].product_community) == (2, .06, 0, 1)
    assert got[5].user_pagerank == .7 and got[5].user_community is None
    assert got[6].user_deg is None and got[6].product_deg == 3


def test_positives_leave_out_every_review_of_a_hidden_pair(features, hidden):
    positives = P.training_positives(features, hidden)
    assert sorted(r.row_key for r in positives.collect()) == [1, 2, 4, 6]
    half = [{r.row_key for r in P.subsample_positives(positives, 0.5, 7).collect()} for _ in range(2)]
    assert len(half[0]) == 2 and half[0] == half[1] < {1, 2, 4, 6}
    assert P.subsample_positives(positives, 1.0).count() == 4


def test_hidden_entities_fall_back_to_all_rows(features, hidden):
    train = P.training_positives(features, hidden)
    assert {(r.side, r.id) for r in P.entity_features(train, features).collect()} == {
        ("user", "u1"), ("user", "u2"), ("user", "x"), ("product", "a")}
    got = {(r.side, r.id): r for r in P.entity_features(train, features, hidden).collect()}
    assert set(got) == {("user", "u1"), ("user", "u2"), ("user", "u3"), ("user", "x"), ("product", "a"), ("product", "b")}
    assert got["user", "u3"].closeness == .8 and got["product", "b"].community == 1


def test_pairs_share_a_community_only_if_both_have_one(spark, features, hidden):
    entities = P.entity_features(features, features)
    pairs = spark.createDataFrame([("u1", "a"), ("u1", "b"), ("u2", "b"), ("u3", "a"), ("nobody", "a")], PAIR)
    got = {(r.user_id, r.product_id): r for r in P.pair_features(pairs, entities).collect()}
    assert {k: r.same_community for k, r in got.items()} == {("u1", "a"): 1, ("u1", "b"): 0, ("u2", "b"): 1, ("u3", "a"): 0}
    train = P.training_set(P.pair_features(pairs.limit(2), entities), P.pair_features(pairs.where("user_id = 'u2'"), entities))
    assert sorted((r.user_id, r.label) for r in train.collect()) == [("u1", 1), ("u1", 1), ("u2", 0)]
    assert train.columns == ["user_id", "product_id", "label", *P.FEATURES]


def test_candidates_are_hidden_links_and_unseen_products(spark):
    positives = spark.createDataFrame([("u1", p) for p in "abc"] + [("u2", p) for p in "defg"], PAIR)
    hidden = spark.createDataFrame([("u1", "d"), ("u1", "z")], PAIR)
    got = {(r.user_id, r.product_id): r.is_hidden for r in P.test_candidates(hidden, positives, 100).collect()}
    assert got == {("u1", "d"): True, ("u1", "z"): True, ("u1", "e"): False, ("u1", "f"): False, ("u1", "g"): False}
    few = P.test_candidates(hidden, positives, 1).collect()
    assert len(few) in (2, 3) and sum(r.is_hidden for r in few) == 2


def test_stored_model_scores_as_the_fitted_one(spark, features):
    entities = P.entity_features(features, features)
    pairs = spark.createDataFrame([("u1", "a"), ("u1", "b"), ("u2", "a"), ("u2", "b"), ("u3", "b")], PAIR)
    rows = P.pair_features(pairs, entities)
    model = P.fit_link_model(P.training_set(rows.where("product_id = 'a'"), rows.where("product_id = 'b'")))
    folder = tempfile.mkdtemp(prefix="linkwise-model-")
    P.save_link_model(model, folder)
    scores = [{(r.user_id, r.product_id): r.score for r in m.predict(rows).collect()}
              for m in (model, P.load_link_model(spark, folder))]
    assert scores[0] == scores[1] and len(scores[0]) == 5
    assert min(s for (_, p), s in scores[0].items() if p == "a") > max(s for (_, p), s in scores[0].items() if p == "b")


@pytest.mark.parametrize("after, grade", [(95, "preserved"), (94, "slight loss"), (85, "slight loss"), (84, "significant loss")])
def test_split_report_grades_the_largest_component(spark, after, grade):
    row = H.split_report(200, 400, 300, 40, 100, after, spark).first()
    assert (row.fraction, row.share_before, row.share_after, row.ratio, row.grade) == (.1, .5, after / 200, after / 100, grade)


def test_coverage_counts_products_once(spark, hidden):
    scored = spark.createDataFrame([("a",), ("a",), ("c",)], "id string")
    assert tuple(H.holdout_coverage(hidden.unionByName(hidden), scored).first()) == (2, 2, 1, 1)
