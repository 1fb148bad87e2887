"""Reports over all reviews against plain Python versions on small random tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from linkwise.operators import centrality, coreviews, fates, link_search, profile, timeline
from linkwise.operators.supervised import FEATURES, MEASURES, LinkModel, Standardizer, pair_features
from linkwise.plans import jobs, review_jobs


def random_edges(seed: int, users: int = 40, products: int = 25) -> list[tuple[str, str]]:
    """Pairs with one user who has reviewed nearly everything and one product that most users have."""
    rnd = random.Random(seed)
    edges = {(f"u{u}", f"p{min(int(rnd.expovariate(0.15)), products - 1)}") for u in range(users) for _ in range(rnd.randint(1, 8))}
    return sorted(edges | {("u0", f"p{p}") for p in range(products - 1)} | {("p1", "p1"), ("é", "p1")})


@pytest.mark.parametrize("broadcast_rows, partitions", [(1_000_000, None), (0, 6)])
def test_core_numbers_equal_peeling(spark, broadcast_rows, partitions):
    edges = random_edges(1)
    near = defaultdict(set)
    for u, p in edges:
        near["user", u].add(("product", p))
        near["product", p].add(("user", u))
    degree, core, k = {v: len(n) for v, n in near.items()}, {}, 0
    while near:
        v = min(near, key=lambda x: len(near[x]))
        k = max(k, len(near[v]))
        core[v] = k
        for w in near.pop(v):
            near[w].discard(v)
    core["user", "lonely"] = degree["user", "lonely"] = 0
    vertices = spark.createDataFrame(list(core), "type string, id string")
    g = centrality.index_graph(vertices, spark.createDataFrame(edges, "user_id string, product_id string"), partitions, broadcast_rows)
    got = {(r.type, r.id): (r.degree, r.core) for r in centrality.core_numbers(g).collect()}
    assert got == {v: (degree[v], core[v]) for v in core} and max(core.values()) > 2


@pytest.mark.parametrize("block", [4, 2000])
def test_partners_and_links_by_shared_reviewers(spark, monkeypatch, block):
    edges = random_edges(2, users=120) + [(f"s{i}", p) for i in range(12) for p in ("s1", "s2")]
    df = spark.createDataFrame(edges, "user_id string, product_id string").repartition(4)
    who = defaultdict(set)
    for u, p in edges:
        who[p].add(u)
    common = {(a, b): len(who[a] & who[b]) for a in who for b in who if a < b and who[a] & who[b]}
    got = coreviews.common_reviewers(df, block=block)
    assert sorted(map(tuple, got.collect())) == sorted((*k, n) for k, n in common.items())

    want = []
    for p in who:
        near = [(-len(who[p] & who[q]) / len(who[p] | who[q]), -len(who[p] & who[q]), q) for q in who
                if q != p and len(who[p] & who[q]) >= 2]
        want += [(p, i, q, -c, -j) for i, (j, c, q) in enumerate(sorted(near)[:3], 1)]
    assert sorted(map(tuple, coreviews.also_reviewed(df, k=3).collect())) == sorted(want)

    n, pairs, expected = len({u for u, _ in edges}), len(who) * (len(who) - 1) // 2, {}
    for (x, y), c in common.items():
        a, b = len(who[x]), len(who[y])
        chance = sum(Fraction(math.comb(a, i) * math.comb(n - a, b - i), math.comb(n, b)) for i in range(c, min(a, b) + 1))
        if chance < Fraction(5, 10) / pairs:
            expected[x, y] = (c, a * b / n, math.log10(chance))
    links = {(r.product_u, r.product_v): (r.common, r.expected, r.log10_p) for r in coreviews.significant_links(df, 0.5).collect()}
    assert set(links) == set(expected) and links
    for k, v in links.items():
        assert v == pytest.approx(expected[k], rel=1e-9)


def test_very_active_users_do_not_make_pairs_that_cannot_count(spark):
    # u0 has all products, the others have one each: only s0 and s1 share more than u0.
    edges = [("u0", f"p{i}") for i in range(200)] + [(f"u{i % 50 + 1}-{i}", f"p{i}") for i in range(200)]
    edges += [(u, p) for u in ("u0", "s", "t") for p in ("s0", "s1")]
    df = spark.createDataFrame(edges, "user_id string, product_id string")
    needs = coreviews.reviewer_counts(df).selectExpr("*", "2 AS need")
    rows = coreviews.number_products(df, needs)[1]
    met = sum(n * (n - 1) // 2 for n in Counter(r.user_id for r in rows.collect()).values())
    assert met <= 2
    assert [tuple(r) for r in coreviews.common_reviewers(df, 2).collect()] == [("s0", "s1", 3)]


def test_fewest_shared_users_of_a_rare_link():
    users, bound = 60, -4.0
    for a, got in enumerate(coreviews.fewest_shared(users, np.arange(1, 61), bound), 1):
        rare = [c for c in range(1, a + 1) if math.log10(Fraction(math.comb(a, c), math.comb(users, c))) < bound]
        assert got == (rare[0] if rare else a + 1)


def test_chance_of_very_rare_overlaps():
    got = coreviews.log10_overlap_chance([10**9, 50, 50], [5000, 30, 30], [4000, 25, 25], [3000, 5, 25])
    exact = math.comb(30, 25) / math.comb(50, 25)
    assert got[0] < -10_000 and np.isfinite(got[0])
    assert got[1:] == pytest.approx([0, math.log10(exact)], abs=1e-12)


def random_reviews(seed: int, n: int = 500) -> list[tuple]:
    rnd = random.Random(seed)
    rows = [(f"u{min(int(rnd.expovariate(0.08)), 60)}", f"p{min(int(rnd.expovariate(0.2)), 30)}", float(rnd.randint(1, 5)),
             rnd.choice(["good", "bad", ""]), dt.datetime(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 40))) for _ in range(n)]
    rows += rows[:30] + [(None, "p1", 1.0, "", rows[0][4]), ("u1", "p99", None, "x", rows[0][4]), ("u1", "p98", 2.0, "x", None)]
    rnd.shuffle(rows)
    return rows


REVIEWS = "user_id string, product_id string, rating double, text string, event_time timestamp"


def test_next_products_equal_full_suggestion_lists(spark):
    rows = random_reviews(3)
    first = {}
    for u, p, r, t, at in rows:
        if None not in (u, p, r, t, at):
            first[u, p] = min(first.get((u, p), at), at)
    by_user = defaultdict(list)
    for (u, p), at in sorted(first.items(), key=lambda x: (x[0][0], x[1], x[0][1])):
        by_user[u].append(p)
    tested = {u: (s[:-1], s[-1]) for u, s in by_user.items() if len(s) > 1}
    history = {u: tested[u][0] if u in tested else s for u, s in by_user.items()}
    popular, moves = Counter(p for h in history.values() for p in h), defaultdict(Counter)
    for h in history.values():
        for a, b in zip(h, h[1:]):
            moves[a][b] += 1
    want = {}
    for method in ("popular", "next"):
        ranks = []
        for known, target in tested.values():
            scores = popular if method == "popular" else moves[known[-1]]
            order = sorted((p for p in scores if p not in known), key=lambda p: (-scores[p], p))
            ranks.append(order.index(target) + 1 if target in order else math.inf)
        for k in timeline.NEXT_KS:
            hits = sum(r <= k for r in ranks)
            want[method, k] = (len(tested), hits, hits / len(tested))
    df = spark.createDataFrame(rows, REVIEWS).repartition(5)
    assert {(r.method, r.k): (r.users, r.hits, r.hit_rate) for r in timeline.next_product_hits(df).collect()} == want
    nothing = timeline.next_product_hits(df.limit(0)).collect()
    assert len(nothing) == 12 and {(r.users, r.hits, r.hit_rate) for r in nothing} == {(0, 0, None)}


def test_threshold_sweep_equals_separate_filters(spark):
    clean = sorted({r[:4] for r in random_reviews(4) if None not in r[:4]})
    listed = [(f"p{i}",) for i in range(0, 31, 2)] * 2
    steps = (1, 3, 9, 20), (1, 5, 30)
    df = spark.createDataFrame(clean, "user_id string, product_id string, rating double, text string")
    got = fates.threshold_sweep(df, spark.createDataFrame(listed, "product_id string"), *steps).collect()
    users, products = Counter(r[0] for r in clean), Counter(r[1] for r in clean)
    want = set()
    for a in steps[0]:
        for b in steps[1]:
            kept = [r for r in clean if users[r[0]] >= a and products[r[1]] >= b]
            pairs = {r[:2] for r in kept if (r[1],) in listed}
            want.add((a, b, len(kept), len({u for u, _ in pairs}), len({p for _, p in pairs}), len(pairs)))
    assert {tuple(r) for r in got} == want and len(got) == 12


def test_quarantine_accounts_for_every_row(spark, odd_dir):
    counts = {(r.source, r.fate): r.n_rows for r in review_jobs.quarantine_report(spark, odd_dir, 2, 10).collect()}
    p = jobs.pipeline(spark, odd_dir, 2, 10)
    raw = {s: spark.read.parquet(f"{odd_dir}/{s}.parquet") for s in ("reviews", "products")}
    assert len(counts) == 8
    for source, table in raw.items():
        assert sum(n for (s, _), n in counts.items() if s == source) == table.count()
    listed = p.clean_products.select("product_id").distinct()
    assert counts["reviews", "kept"] == p.active.join(listed, "product_id", "left_semi").count() > 0
    assert counts["reviews", "kept"] + counts["reviews", "unlisted"] == p.active.count()
    assert counts["reviews", "inactive"] == p.clean_reviews.count() - p.active.count()
    assert counts["products", "kept"] == p.clean_products.count()
    keys = ["user_id", "parent_asin", "rating", "text"]
    assert counts["reviews", "repeat"] == raw["reviews"].count() - raw["reviews"].select(keys).distinct().count()
    stored = spark.read.parquet(review_jobs.workspace_dir(spark, jobs.source_key(odd_dir), "quarantine"))
    assert set(stored.columns) == {*raw["reviews"].columns, *raw["products"].columns, "source", "fate"}
    assert stored.count() == sum(n for (_, f), n in counts.items() if f != "kept")


@pytest.mark.parametrize("seed", [1, 2])
def test_top_links_equal_full_scoring(spark, seed):
    rnd = random.Random(seed)
    edges = random_edges(seed, users=30, products=40)
    users, products = sorted({u for u, _ in edges}), sorted({p for _, p in edges} | {f"q{i}" for i in range(30)})
    # Few different feature values, so that many scores tie.
    entity = lambda side, i: (side, i, *[float(rnd.randint(0, 2)) for _ in MEASURES], rnd.choice([0, 1, 2, None]))
    entities = spark.createDataFrame([entity("user", u) for u in users] + [entity("product", p) for p in products],
                                     "side string, id string, deg double, pagerank double, closeness double, eig double, community long")
    train = [(float(rnd.random() < 0.5), *[float(rnd.randint(0, 3)) for _ in FEATURES[:-1]], rnd.randint(0, 1)) for _ in range(80)]
    # Once a common community speaks for a link and once against it.
    train = [(float(r[-1] == seed - 1) if rnd.random() < 0.8 else r[0], *r[1:]) for r in train]
    df = spark.createDataFrame(train, ["label", *FEATURES])
    scaler = Standardizer.fit(df)
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(scaler.transform(df))
    link = LinkModel(scaler, LogisticRegression(regParam=0.01).fit(data))

    known = spark.createDataFrame(edges, "user_id string, product_id string")
    pairs = [(u, p) for u in users for p in products if (u, p) not in set(edges)]
    scored = defaultdict(list)
    for r in link.predict(pair_features(spark.createDataFrame(pairs, known.schema), entities)).collect():
        scored[r.user_id].append((-round(r.score, 9), r.product_id))
    want = {(u, i, p) for u, s in scored.items() for i, (_, p) in enumerate(sorted(s)[:5], 1)}
    got = link_search.top_links(link, entities, known, k=5).collect()
    assert {(r.user_id, r.rank, r.product_id) for r in got} == want and len(got) == len(want)


def test_rating_profile(spark):
    rows = [(float(r), r * 0.1 + i * 0.01, 1.0) for r in (1, 3, 5) for i in range(5)]
    got = profile.rating_profile(spark.createDataFrame(rows, "rating double, pos double, neg double"), ["pos", "neg"]).collect()
    assert len(got) == 6 and {r.n for r in got} == {5}
    r = np.corrcoef([x[0] for x in rows], [x[1] for x in rows])[0, 1]
    assert all(x.r == pytest.approx(r) if x.score == "pos" else x.r is None for x in got)
    assert [x.median for x in got if x.score == "pos" and x.rating == 3] == [pytest.approx(0.32)]
