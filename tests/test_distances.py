"""Distances from all vertices at once, against a plain search from each."""

from collections import deque

import numpy as np

from linkwise.operators import distances


def test_reach_over_several_tiles_and_batches(spark, monkeypatch):
    n, rng = 2300, np.random.default_rng(3)
    pairs = {(int(a), int(b)) for a, b in rng.integers(0, n - 100, (4000, 2)) if a != b}  # the last vertices stay alone
    near = [set() for _ in range(n)]
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    want = {}
    for v in range(0, n, 23):
        far, queue = {v: 0}, deque([v])
        while queue:
            x = queue.popleft()
            for y in near[x] - far.keys():
                far[y] = far[x] + 1
                queue.append(y)
        want[v] = len(far) - 1, sum(far.values())
    adj = spark.createDataFrame([(a, b) for a in range(n) for b in near[a]], "src long, dst long")
    vertices = spark.range(n).toDF("vid")
    whole = {r.vid: (r.r, r.S) for r in distances.reach(vertices, adj, n, 4).collect()}
    assert {v: whole[v] for v in want} == want
    monkeypatch.setattr(distances, "WIDTH", 1024)  # three batches of one tile's width
    parted = {r.vid: (r.r, r.S) for r in distances.reach(vertices, adj, n, 4, batch_bits=1).collect()}
    assert parted == whole
