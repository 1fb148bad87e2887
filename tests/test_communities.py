"""Louvain communities and the per-community summaries."""

from __future__ import annotations

import random
import re

import pytest

from linkwise.operators import community as M
from linkwise.operators import graph as G


def _run(spark, nodes, edges):
    n = spark.createDataFrame([(x,) for x in nodes], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    rows = M.louvain(n, e).collect()
    return {r.id: r.community for r in rows}, rows[0].modularity


def test_two_triangles(spark):
    edges = [("0", "1"), ("1", "2"), ("0", "2"), ("3", "4"), ("4", "5"), ("3", "5"), ("2", "3")]
    part, q = _run(spark, list("012345") + ["9"], edges)
    assert q == pytest.approx(5 / 14)
    assert part["0"] == part["1"] == part["2"] and part["3"] == part["4"] == part["5"]
    assert part["0"] != part["3"]
    # sizes 3, 3, 1: ties broken by the smallest member id; the isolated node is alone
    assert (part["0"], part["3"], part["9"]) == (0, 1, 2)


def test_rounds_keep_the_size_known_to_the_planner(spark, capsys):
    nodes = spark.createDataFrame([(f"{i:02}",) for i in range(8)], "id string")
    ring = spark.createDataFrame([(f"{i:02}", f"{(i + 1) % 8:02}") for i in range(8)], "src string, dst string")
    found = M.louvain(nodes, ring)
    capsys.readouterr()
    found.explain("cost")
    sizes = re.findall(r"sizeInBytes=([\d.E+]+ \w+)", capsys.readouterr().out)
    assert sizes and all(s.endswith((" B", " KiB")) and "E" not in s for s in sizes)


def test_planted_communities(spark):
    rnd = random.Random(5)
    groups = [[f"g{g}n{i}" for i in range(8)] for g in range(4)]
    edges = set()
    for members in groups:
        for a in range(8):
            for b in range(a + 1, 8):
                if rnd.random() < 0.8:
                    edges.add((members[a], members[b]))
    for g in range(4):
        edges.add((groups[g][0], groups[(g + 1) % 4][1]))
    nodes = [x for m in groups for x in m]
    part, q = _run(spark, nodes, sorted(edges))
    for members in groups:
        assert len({part[x] for x in members}) == 1
    assert len(set(part.values())) == 4
    assert q > 0.6
    again, q2 = _run(spark, nodes, sorted(edges))
    assert again == part and q2 == q


def test_communities_of_a_projection_equal_those_of_its_pairs(spark, monkeypatch):
    rnd, n = random.Random(3), 1100  # more than one block of the matrix
    members = [(f"u{u}", f"k{u % 3 * 3 + rnd.randrange(3)}") for u in range(n) for _ in range(2)] + [("u0", "k8")]
    who = {}
    for u, k in members:
        who.setdefault(k, set()).add(u)
    pairs = sorted({(a, b) for us in who.values() for a in us for b in us if a < b})
    nodes = [f"u{u}" for u in range(n + 2)]
    ids, df = spark.createDataFrame([(x,) for x in nodes], "id string"), spark.createDataFrame(members, "id string, shared string")
    want = M.louvain(ids, spark.createDataFrame(pairs, "src string, dst string"), max_levels=2, max_rounds=2).collect()
    monkeypatch.setattr(M, "louvain", None)  # the pairs must not be built
    got = M.projection_communities(ids, df, max_levels=2, max_rounds=2).collect()
    assert sorted(got) == sorted(want) and len(got) == n + 2


def test_projection_without_joining_edges(spark, monkeypatch):
    rnd = random.Random(3)
    edges = sorted({(f"u{rnd.randrange(1500)}", f"p{rnd.randrange(300)}") for _ in range(2500)} | {("alone", "p-own"), ("é", "p1")})
    df = spark.createDataFrame(edges, "user_id string, product_id string")
    want = [sorted(map(tuple, project(df).collect())) for project in (G.project_users, G.project_products)]
    monkeypatch.setattr(G, "JOINED_PAIRS", 0)
    monkeypatch.setattr(G, "pays_off", lambda n, members, least: least == 0)
    got = [sorted(map(tuple, project(df).collect())) for project in (G.project_users, G.project_products)]
    assert got == want and want[0] and want[1]


def test_summaries(spark):
    part = spark.createDataFrame([("A", 0), ("B", 0), ("C", 0), ("D", 1)], "id string, community bigint")
    users = spark.createDataFrame([("u1", 0)], "id string, community bigint")
    vertices = spark.createDataFrame(
        [("A", "product", "books", "0"), ("B", "product", "books", "n/a"), ("C", "product", "", "10"),
         ("D", "product", None, "20"), ("u1", "user", None, None)],
        "id string, type string, main_category string, price string")
    sizes = sorted(tuple(r) for r in M.community_sizes(part, users).collect())
    assert sizes == [("product", 0, 3, 2), ("product", 1, 1, 2), ("user", 0, 1, 1)]
    top = [tuple(r) for r in M.community_top_categories(part, vertices).collect()]
    assert top == [(0, 1, "books", 2, 100.0)]
    prices = sorted(tuple(r) for r in M.community_avg_price(part, vertices).collect())
    assert prices == [(0, 10.0, 1), (1, 20.0, 1)]


def _pair_counting_ari(a, b):
    ids = sorted(a)
    n11 = n10 = n01 = n00 = 0
    for i in range(len(ids)):
        for j in range(i + 1, len(ids)):
            sa, sb = a[ids[i]] == a[ids[j]], b[ids[i]] == b[ids[j]]
            n11 += sa and sb
            n10 += sa and not sb
            n01 += sb and not sa
            n00 += not sa and not sb
    total = n11 + n10 + n01 + n00
    expected = (n11 + n10) * (n11 + n01) / total
    best = ((n11 + n10) + (n11 + n01)) / 2
    return 1.0 if best == expected else (n11 - expected) / (best - expected)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_adjusted_rand_matches_pair_counting(spark, seed):
    rnd = random.Random(seed)
    ids = [f"n{i}" for i in range(40)]
    a = {i: rnd.randint(0, 4) for i in ids}
    b = {i: a[i] if rnd.random() < 0.6 else rnd.randint(0, 6) for i in ids}
    pa = spark.createDataFrame(list(a.items()), "id string, community bigint")
    pb = spark.createDataFrame(list(b.items()), "id string, community bigint")
    row = M.adjusted_rand(pa, pb).collect()[0]
    assert row.n == 40 and row.communities_a == len(set(a.values())) and row.communities_b == len(set(b.values()))
    assert row.adjusted_rand == pytest.approx(_pair_counting_ari(a, b))
    same = M.adjusted_rand(pa, pa).collect()[0]
    assert same.adjusted_rand == pytest.approx(1.0)
