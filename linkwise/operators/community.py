"""Modularity communities (Louvain) of a projection, and per-community summaries.

Louvain (Blondel et al. 2008) as DataFrame rounds. In a round every node
computes, with one join of the weighted edges to the current assignment and a
``groupBy`` per (node, neighbouring community), the community that gains the
most modularity: 2m * k_i,c - k_i * tot_c (tot_c without the node). Moving all
nodes at once can swap pairs forever, so a round moves the movers in a
hash-chosen subset (all first, then halves) and is kept only if modularity
rises. When no round helps, communities are contracted into weighted nodes
(self weights keep their internal edges) and the next level starts. Levels
stop when modularity gains less than ``min_gain``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkwise.functions.columns import hash_fraction, sample_key
from linkwise.functions.columns import parse_price
from linkwise.operators.indexing import with_dense_index
from linkwise.operators.iterate import static_plans, written
from linkwise.operators.link_matrix import SIDE, LinkMatrix, pays_off


# Up to this many nodes, the per-node state (a few numbers per node) is
# broadcast to the edge table instead of shuffled to it.
BROADCAST_NODES = 1_000_000


def _ship(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


@dataclass
class WeightedEdges:
    """Weighted links as rows (a, b, w), in both directions; offers the same steps as :class:`LinkMatrix`."""

    rows: DataFrame
    small: bool = False

    def inside(self, state: DataFrame) -> DataFrame:
        """One row ``x``: the weight of links between nodes of the same community, both directions."""
        ca = _ship(state.select(F.col("a"), F.col("c").alias("ca")), self.small)
        cb = _ship(state.select(F.col("a").alias("b"), F.col("c").alias("cb")), self.small)
        return (self.rows.join(ca, "a").join(cb, "b").where(F.col("ca") == F.col("cb"))
                .agg(F.coalesce(F.sum("w"), F.lit(0.0)).alias("x")))

    def best_groups(self, state: DataFrame, totals: DataFrame, m: float, resolution: float) -> DataFrame:
        """(a, c0, g, c1, stay): the community that gains most for each node, its gain, and that of staying in ``c0``."""
        cb = _ship(state.select(F.col("a").alias("b"), F.col("c")), self.small)
        links = self.rows.where(F.col("a") != F.col("b")).join(cb, "b").groupBy("a", "c").agg(F.sum("w").alias("kin"))
        own = state.select("a", "c", F.lit(0.0).alias("kin"))
        opts = links.unionByName(own).groupBy("a", "c").agg(F.sum("kin").alias("kin"))
        me = _ship(state.select("a", F.col("c").alias("c0"), "k"), self.small)
        opts = (opts.join(me, "a").join(_ship(totals, self.small), "c")
                .withColumn("tot_x", F.col("tot") - F.when(F.col("c") == F.col("c0"), F.col("k")).otherwise(0.0))
                .withColumn("gain", 2.0 * m * F.col("kin") - resolution * F.col("k") * F.col("tot_x")))
        best = opts.groupBy("a", "c0").agg(
            F.max(F.struct(F.col("gain"), (-F.col("c")).alias("nc"))).alias("b"),
            F.max(F.when(F.col("c") == F.col("c0"), F.col("gain"))).alias("stay"))
        return best.select("a", "c0", F.col("b.gain").alias("g"), (-F.col("b.nc")).alias("c1"), "stay")

    def between(self, state: DataFrame) -> DataFrame:
        """(ca, cb, w): weight of the links from community to community."""
        ca = state.select("a", F.col("c").alias("ca"))
        cb = state.select(F.col("a").alias("b"), F.col("c").alias("cb"))
        return self.rows.join(ca, "a").join(cb, "b").groupBy("ca", "cb").agg(F.sum("w").alias("w"))


def _modularity(state: DataFrame, W: WeightedEdges | LinkMatrix, m: float, resolution: float) -> float:
    """Q of assignment ``state`` (a, c, k, s) on the weighted graph W.

    The weight inside communities and the community totals are two one-row
    aggregates, fetched together in one job.
    """
    inside = W.inside(state).select(F.lit(0).alias("part"), "x", F.lit(0.0).alias("y"))
    totals = (state.groupBy("c").agg(F.sum("k").alias("t"), F.sum("s").alias("s"))
              .agg(F.lit(1).alias("part"), F.coalesce(F.sum("s"), F.lit(0.0)).alias("x"),
                   F.coalesce(F.sum(F.col("t") * F.col("t")), F.lit(0.0)).alias("y")))
    got = {r.part: (r.x, r.y) for r in inside.unionByName(totals).collect()}
    selfw, sq = got[1]
    return (got[0][0] / 2.0 + selfw) / m - resolution * sq / (4.0 * m * m)


def _one_level(state: DataFrame, W: WeightedEdges | LinkMatrix, m: float, resolution: float, seed: int, level: int,
               max_rounds: int):
    """Local moving on one level. Returns (state, q, moved_any)."""
    q = _modularity(state, W, m, resolution)
    moved_any = False
    fraction = 1.0
    rnd = 0
    while rnd < max_rounds:
        rnd += 1
        tot = state.groupBy("c").agg(F.sum("k").alias("tot"))
        best = W.best_groups(state, tot, m, resolution)
        movers = written(best.where((F.col("c1") != F.col("c0")) & (F.col("g") > F.col("stay") + 1e-9)))
        if movers.isEmpty():
            break
        accepted = False
        while fraction >= 1.0 / 64:
            pick = movers.where(hash_fraction(sample_key(seed, f"louvain-{level}-{rnd}-{fraction}", F.col("a").cast("string"))) < fraction)
            if fraction < 1.0 and pick.isEmpty():
                fraction /= 2
                continue
            moves = pick.select("a", F.col("c1").alias("cn"))
            cand = written(state.join(moves, "a", "left").select("a", F.coalesce("cn", "c").alias("c"), "k", "s"))
            q_new = _modularity(cand, W, m, resolution)
            if q_new > q + 1e-12:
                state, q, moved_any, accepted = cand, q_new, True, True
                fraction = min(1.0, fraction * 2)
                break
            fraction /= 2
        if not accepted:
            break
    return state, q, moved_any


def louvain(nodes: DataFrame, edges: DataFrame, resolution: float = 1.0, seed: int = 0,
            min_gain: float = 1e-7, max_levels: int = 32, max_rounds: int = 64) -> DataFrame:
    """(id, community, modularity) for an unweighted undirected graph.

    ``nodes``: (id); ``edges``: (src, dst). Nodes without edges stay alone.
    Communities are numbered 0, 1, ... by size descending, ties by smallest
    member id. ``modularity`` is Q of the returned partition on the input graph.

    The rounds run with statically planned joins, in tasks sized from the
    edge count (see :func:`linkwise.operators.iterate.static_plans`).
    """
    spark = nodes.sparkSession
    n_edges = edges.count()
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")),
                max(1, math.ceil(2 * n_edges / EDGE_ROWS_PER_TASK)))
    with static_plans(spark, parts):
        idx = _numbered(nodes)
        und = (edges.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
               .where(F.col("u") != F.col("v")).distinct())
        ids_u = idx.select(F.col("id").alias("u"), F.col("vid").alias("a"))
        ids_v = idx.select(F.col("id").alias("v"), F.col("vid").alias("b"))
        e = und.join(ids_u, "u").join(ids_v, "v").select("a", "b")
        rows = (e.select("a", "b", F.lit(1.0).alias("w"))
                .unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"), F.lit(1.0).alias("w")))
                .checkpoint(eager=True))
        W = WeightedEdges(rows, idx.count() <= BROADCAST_NODES)
        return _louvain(idx, W, rows.groupBy("a").agg(F.sum("w").alias("k")), resolution, seed, min_gain, max_levels, max_rounds)


def projection_communities(nodes: DataFrame, members: DataFrame, resolution: float = 1.0, seed: int = 0,
                           min_gain: float = 1e-7, max_levels: int = 32, max_rounds: int = 64) -> DataFrame:
    """:func:`louvain` of the graph that links two ids with a common ``shared`` value in ``members`` (id, shared).

    Where popular values link most ids with each other, the pairs are held as
    bits (see :mod:`linkwise.operators.link_matrix`); the result is the same.
    """
    spark = nodes.sparkSession
    members = members.distinct().checkpoint(eager=True)
    n = nodes.select("id").distinct().count()
    if not (n <= BROADCAST_NODES and pays_off(n, members)):
        ends = [members.select("shared", F.col("id").alias(x)) for x in ("src", "dst")]
        pairs = ends[0].join(ends[1], "shared").where("src < dst").select("src", "dst").distinct()
        return louvain(nodes, pairs.checkpoint(eager=True), resolution, seed, min_gain, max_levels, max_rounds)
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(n / SIDE))
    idx = _numbered(nodes)
    W = LinkMatrix.build(idx, members, parts)
    with static_plans(spark, parts):
        return _louvain(idx, W, W.degrees(), resolution, seed, min_gain, max_levels, max_rounds)


# Weighted edge rows per task in the rounds of Louvain.
EDGE_ROWS_PER_TASK = 2_000_000


def _numbered(nodes: DataFrame) -> DataFrame:
    return written(with_dense_index(nodes.select("id").distinct(), ["id"], "vid"))


def _louvain(idx: DataFrame, W: WeightedEdges | LinkMatrix, degrees: DataFrame, resolution: float, seed: int, min_gain: float,
             max_levels: int, max_rounds: int) -> DataFrame:
    """Rounds and levels over the numbered nodes ``idx`` (id, vid) with unweighted links ``W`` and ``degrees`` (a, k)."""
    links, small = W, idx.count() <= BROADCAST_NODES
    first = written(idx.select(F.col("vid").alias("a")).join(degrees, "a", "left")
                    .select("a", F.col("a").alias("c"), F.coalesce("k", F.lit(0.0)).alias("k"), F.lit(0.0).alias("s")))
    m = (first.agg(F.sum("k")).collect()[0][0] or 0.0) / 2.0
    member = idx.select("vid", F.col("vid").alias("a"))
    if m > 0:
        state, q_prev = first, None
        for level in range(max_levels):
            state, q, moved = _one_level(state, W, m, resolution, seed, level, max_rounds)
            member = written(member.join(state.select("a", "c"), "a").select("vid", F.col("c").alias("a")))
            if not moved or (q_prev is not None and q - q_prev < min_gain):
                break
            q_prev = q
            # contract: communities become nodes
            mapped = written(W.between(state))
            inner = mapped.where(F.col("ca") == F.col("cb")).select(F.col("ca").alias("a"), (F.col("w") / 2.0).alias("si"))
            W = WeightedEdges(mapped.where(F.col("ca") != F.col("cb")).select(F.col("ca").alias("a"), F.col("cb").alias("b"), "w"), small)
            state = written(state.groupBy(F.col("c").alias("a")).agg(F.sum("k").alias("k"), F.sum("s").alias("s0"))
                            .join(inner, "a", "left")
                            .select("a", F.col("a").alias("c"), "k", (F.col("s0") + F.coalesce("si", F.lit(0.0))).alias("s")))
    assigned = idx.join(member, "vid").select("id", "vid", F.col("a").alias("raw"))
    # number communities by size descending, then smallest member id
    comms = assigned.groupBy("raw").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("first"))
    comms = comms.withColumn("neg", -F.col("size"))
    numbered = with_dense_index(comms, ["neg", "first"], "community").select("raw", "community")
    out = assigned.join(numbered, "raw").select("id", "vid", F.col("community").cast("long").alias("community"))
    out = written(out)
    final = first.select("a", "k", "s").join(out.select(F.col("vid").alias("a"), F.col("community").alias("c")), "a")
    q = _modularity(final, links, m, resolution) if m > 0 else float("nan")
    return out.select("id", "community", F.lit(q).cast("double").alias("modularity"))


def community_sizes(product_part: DataFrame, user_part: DataFrame) -> DataFrame:
    """(side, community, size, n_communities) for both projections."""
    def one(part: DataFrame, side: str) -> DataFrame:
        sizes = part.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
        n = sizes.count()
        return sizes.select(F.lit(side).alias("side"), "community", F.col("size").cast("long").alias("size"),
                            F.lit(n).cast("long").alias("n_communities"))
    return one(product_part, "product").unionByName(one(user_part, "user"))


def community_top_categories(part: DataFrame, vertices: DataFrame, n: int = 5) -> DataFrame:
    """(community, rank, category, count, pct): most common main categories per product community."""
    cats = (vertices.where(F.col("type") == "product")
            .select("id", "main_category")
            .where(F.col("main_category").isNotNull() & (F.col("main_category") != "")))
    counted = part.join(cats, "id").groupBy("community", F.col("main_category").alias("category")).agg(
        F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("community").orderBy(F.col("count").desc(), F.col("category"))
    tot = Window.partitionBy("community")
    return (counted.withColumn("rank", F.row_number().over(w))
            .withColumn("pct", 100.0 * F.col("count") / F.sum("count").over(tot))
            .where(F.col("rank") <= n)
            .select("community", F.col("rank").cast("int").alias("rank"), "category",
                    F.col("count").cast("long").alias("count"), "pct"))


def community_avg_price(part: DataFrame, vertices: DataFrame) -> DataFrame:
    """(community, avg_price, n_priced): mean of plain, non-zero catalogue prices."""
    prices = vertices.where(F.col("type") == "product").select("id", parse_price(F.col("price")).alias("p"))
    counted = F.when(F.col("p").isNotNull() & (F.col("p") != 0), F.col("p"))
    return (part.join(prices, "id", "left").groupBy("community")
            .agg(F.avg(counted).alias("avg_price"), F.count(counted).cast("long").alias("n_priced")))


def _pairs(c):
    """Number of unordered pairs among ``c`` members."""
    return c * (c - 1) / 2.0


def adjusted_rand(part_a: DataFrame, part_b: DataFrame) -> DataFrame:
    """(n, adjusted_rand, communities_a, communities_b) of two partitions (id, community) of the same ids.

    Pair counts come from the contingency table of the two labellings (one
    ``groupBy``), so no pair of members is ever enumerated; the three sums
    are one-row aggregates fetched together in one job. Ids present in only
    one partition are left out. Two labellings that are both trivial (all
    singletons, or one block) score 1; fewer than two ids give null.
    """
    spark = part_a.sparkSession
    both = (part_a.select("id", F.col("community").alias("ca"))
            .join(part_b.select("id", F.col("community").alias("cb")), "id"))
    cells = both.groupBy("ca", "cb").agg(F.count(F.lit(1)).alias("nij")).checkpoint(eager=True)
    index = cells.agg(F.lit("cells").alias("part"), F.sum(_pairs(F.col("nij"))).alias("x"),
                      F.sum("nij").alias("y"))
    rows = (cells.groupBy("ca").agg(F.sum("nij").alias("ai"))
            .agg(F.lit("a").alias("part"), F.sum(_pairs(F.col("ai"))).alias("x"), F.count(F.lit(1)).alias("y")))
    cols = (cells.groupBy("cb").agg(F.sum("nij").alias("bj"))
            .agg(F.lit("b").alias("part"), F.sum(_pairs(F.col("bj"))).alias("x"), F.count(F.lit(1)).alias("y")))
    got = {r.part: (r.x or 0.0, r.y or 0) for r in index.unionByName(rows).unionByName(cols).collect()}
    idx, n = got["cells"]
    a, ka = got["a"]
    b, kb = got["b"]
    if n < 2:
        ari = None
    else:
        expected = a * b / _pairs(n)
        best = (a + b) / 2.0
        ari = 1.0 if best == expected else (idx - expected) / (best - expected)
    return spark.createDataFrame([(int(n), ari, int(ka), int(kb))],
                                 "n bigint, adjusted_rand double, communities_a bigint, communities_b bigint")
