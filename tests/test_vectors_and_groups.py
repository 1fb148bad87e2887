"""Learned vectors against their objective, and coordinated accounts against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np

from linkwise.operators import coordination


def test_groups_equal_comparison_of_all_pairs(spark):
    rnd, start = random.Random(2), dt.datetime(2021, 1, 1)
    rows = [(f"u{rnd.randrange(40)}", "hot" if rnd.random() < 0.3 else f"p{rnd.randrange(60)}",
             start + dt.timedelta(hours=rnd.randrange(3000))) for _ in range(400)]
    # Made-up accounts that act together, some exactly 168 hours apart and some just beyond.
    for g in range(4):
        for i in range(3):
            rows += [(f"g{g}_{i}", f"p{g * 7 + j}", start + dt.timedelta(hours=168 * i + 300 * j, microseconds=g * i)) for j in range(3)]
    rows += rows[:20] + [("u1", "p1", None), (None, "p1", start)]
    df = spark.createDataFrame(rows, "user_id string, product_id string, event_time timestamp").repartition(3)
    at = defaultdict(lambda: defaultdict(list))
    for u, p, t in rows:
        if u and t:
            at[u][p].append(t)
    met = {}
    for u in at:
        for v in at:
            both = {p for p in at[u] if p in at[v] and any(abs(a - b) <= dt.timedelta(hours=168) for a in at[u][p] for b in at[v][p])}
            if u != v and len(both) >= 2 and 10 * len(both) >= len(set(at[u]) | set(at[v])):
                met[u, v] = both
    group = {u: u for u, _ in met}
    for _ in group:
        for u, v in met:
            group[u] = group[v] = min(group[u], group[v])
    want = {(u, group[u], sum(g == group[u] for g in group.values()), sum(a == u for a, _ in met),
             len(set().union(*[p for (a, _), p in met.items() if a == u]))) for u in group}
    assert {tuple(r) for r in coordination.coordinated_reviewers(df).collect()} == want and len(want) > 6
    assert coordination.coordinated_reviewers(df.limit(0)).count() == 0


def test_users_of_popular_products_are_not_all_compared(spark):
    """600 made-up users review the same three products, one every two days; only those within a week meet."""
    day = 86_400_000_000
    near = spark.range(600).selectExpr("id AS u", "explode(array(1L, 2L, 3L)) AS p", f"id * 2 * {day} + p AS at", "3L AS m", "2L AS needed")
    pairs = {tuple(r) for r in coordination._candidates(near, 7 * day).collect()}
    assert {(a, b) for a in range(600) for b in range(a + 1, min(600, a + 4))} <= pairs
    assert len(pairs) < 600 * 30
