"""Graph measures on random bipartite graphs against independent NumPy computations.

The graph has a random component, an exact copy of it (so two components tie
for the largest spectral radius), a small star and one vertex without edges.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkwise.operators import centrality as C


def _random_graph(seed: int):
    rnd = random.Random(seed)
    edges = set()
    for u in range(12):
        for p in rnd.sample(range(7), rnd.randint(1, 4)):
            edges.add((f"u{u:02d}", f"p{p:02d}"))
    copy = {(f"c{u}", f"q{p}") for u, p in edges}
    star = {("s0", "x0"), ("s1", "x0"), ("s2", "x0")}
    edges = sorted(edges | copy | star)
    users = sorted({u for u, _ in edges}) + ["lonely"]
    products = sorted({p for _, p in edges})
    return edges, users, products


def _dense(edges, users, products):
    nodes = [("user", u) for u in users] + [("product", p) for p in products]
    pos = {v: i for i, v in enumerate(nodes)}
    a = np.zeros((len(nodes), len(nodes)))
    for u, p in edges:
        i, j = pos[("user", u)], pos[("product", p)]
        a[i, j] = a[j, i] = 1.0
    return nodes, a


def _pagerank(a, alpha=0.85):
    n = len(a)
    deg = a.sum(axis=1)
    m = np.zeros((n, n))
    for j in range(n):
        m[:, j] = a[:, j] / deg[j] if deg[j] > 0 else 1.0 / n
    return np.linalg.solve(np.eye(n) - alpha * m, np.full(n, (1 - alpha) / n))


def _eigen(a):
    x = np.full(len(a), 1.0 / np.sqrt(len(a)))
    for _ in range(20000):
        x = (a + np.eye(len(a))) @ x
        x /= np.linalg.norm(x)
    # components of smaller radius decay slowly here; the limit drops them
    return x


def _closeness(a):
    n = len(a)
    dist = np.where(a > 0, 1.0, np.inf)
    np.fill_diagonal(dist, 0.0)
    for k in range(n):
        dist = np.minimum(dist, dist[:, [k]] + dist[[k], :])
    out = []
    for i in range(n):
        reach = dist[i][np.isfinite(dist[i])]
        r, s = len(reach), reach.sum()
        out.append(0.0 if s == 0 else ((r - 1) / s) * ((r - 1) / (n - 1)))
    return np.array(out)


@pytest.fixture(scope="module", params=[(3, None), (11, 32)])
def case(request, spark):
    seed, partitions = request.param
    edges, users, products = _random_graph(seed)
    vertices = spark.createDataFrame([(u, "user") for u in users] + [(p, "product") for p in products],
                                     "id string, type string")
    e = spark.createDataFrame(edges, "user_id string, product_id string")
    nodes, a = _dense(edges, users, products)
    if partitions is None:
        return C.index_graph(vertices, e), nodes, a
    # 32 tasks per round and no broadcast: hubs are split over salts
    g = C.index_graph(vertices, e, partitions=partitions, broadcast_rows=0)
    assert g.hot.count() > 0
    return g, nodes, a


def _values(df, col):
    return {(r.type, r.id): r[col] for r in df.collect()}


def test_pagerank(case):
    g, nodes, a = case
    got = _values(C.pagerank(g, tol=1e-9, max_iter=500), "pagerank")
    want = _pagerank(a)
    for v, x in zip(nodes, want):
        assert got[v] == pytest.approx(x, abs=1e-6), v


def test_eigenvector(case):
    g, nodes, a = case
    got = _values(C.eigenvector_centrality(g, tol=1e-12), "eig")
    want = _eigen(a)
    lam = np.linalg.eigvalsh(a).max()
    for v, x in zip(nodes, want):
        assert got[v] == pytest.approx(x, abs=1e-5), v
    vec = np.array([got[v] for v in nodes])
    assert np.linalg.norm(vec) == pytest.approx(1.0)
    assert np.linalg.norm(a @ vec - lam * vec) < 1e-5


def test_closeness(case):
    g, nodes, a = case
    got = _values(C.closeness_centrality(g, words_per_batch=1), "closeness")
    for v, x in zip(nodes, _closeness(a)):
        assert got[v] == pytest.approx(x, abs=1e-12), v


def test_components(case):
    g, nodes, a = case
    got = {(r.type, r.id): r.size for r in C.connected_components(g).collect()}
    n_comp, labels = _labels(a)
    for i, v in enumerate(nodes):
        assert got[v] == int((labels == labels[i]).sum())
    assert len({r.component for r in C.connected_components(g).select("component").collect()}) == n_comp


def _labels(a):
    n = len(a)
    labels = np.arange(n)
    changed = True
    while changed:
        changed = False
        for i in range(n):
            for j in np.nonzero(a[i])[0]:
                if labels[j] < labels[i]:
                    labels[i] = labels[j]
                    changed = True
    return len(set(labels.tolist())), labels


def test_pagerank_total(case):
    g, _, _ = case
    assert C.pagerank(g).agg(F.sum("pagerank")).collect()[0][0] == pytest.approx(1.0)


def test_pagerank_stop_rules(case):
    g, nodes, a = case
    want = _pagerank(a)
    fixed = _values(C.pagerank(g, rounds=200), "pagerank")
    absolute = _values(C.pagerank(g, tol=1e-10, absolute_tol=True, max_iter=400), "pagerank")
    for v, x in zip(nodes, want):
        assert fixed[v] == pytest.approx(x, abs=1e-8)
        assert absolute[v] == pytest.approx(x, abs=1e-8)
