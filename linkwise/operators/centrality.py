"""Vertex numbering, connected components and centralities of the review graph.

All algorithms work on an index of the graph: vertices numbered 0..N-1 in
'type|id' order and a symmetric adjacency table of number pairs. Each round
is a join of the adjacency table with the current state and a ``groupBy`` on
the target vertex; the driver only sees convergence scalars.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkwise.operators.distances import BATCH_BITS, reach
from linkwise.operators.indexing import with_dense_index
from linkwise.operators.iterate import StateKeeper, static_plans, written


# Adjacency rows per task in the rounds of an iteration (about 50 MB of state
# and messages); small graphs run in few tasks, large ones in up to the
# session's shuffle partitions.
ADJACENCY_ROWS_PER_TASK = 2_000_000

# Up to this many rows, the state of a round (a few numbers per row, under
# 40 MB) is broadcast instead of shuffled to the adjacency.
BROADCAST_STATE_ROWS = 1_000_000


@dataclass
class GraphIndex:
    vmap: DataFrame  # type, id, vid
    adj: DataFrame  # src, dst, salt (both directions)
    n: int
    user_product: DataFrame  # u, p: each edge once, from its user vertex to its product vertex
    n_edges: int
    hot: DataFrame  # vid, salts: hub vertices whose edges are split over several salts
    partitions: int  # tasks per round; the adjacency is hash-partitioned on (src, salt) into this many
    broadcast_rows: int = BROADCAST_STATE_ROWS  # largest state that is broadcast rather than shuffled
    adj_self: DataFrame | None = None  # adj plus one (v, v) row per vertex, flagged is_self

    def with_self_loops(self) -> DataFrame:
        """Adjacency plus a self row per vertex.

        A round that joins this table with the state once gets both the
        neighbours' values and the vertex's own previous value, so the state
        is read once per round and several rounds chain into one job without
        the plan doubling.
        """
        if self.adj_self is None:
            selfs = _with_salt(self.vmap.select(F.col("vid").alias("src"), F.col("vid").alias("dst"),
                                                F.lit(True).alias("is_self")), self.hot)
            self.adj_self = (self.adj.select("src", "dst", "salt", F.lit(False).alias("is_self")).unionByName(selfs)
                             .repartition(self.partitions, "src", "salt").checkpoint(eager=True))
        return self.adj_self


def _with_salt(rows: DataFrame, hot: DataFrame) -> DataFrame:
    """Add ``salt``: 0, or for a hub source a hash of the target into one of its salts."""
    spread = F.pmod(F.xxhash64("dst"), F.size("salts")).cast("int")
    return (rows.join(F.broadcast(hot.withColumnRenamed("vid", "src")), "src", "left")
            .withColumn("salt", F.when(F.col("salts").isNull(), F.lit(0)).otherwise(spread)).drop("salts"))



def index_graph(vertices: DataFrame, edges: DataFrame, partitions: int | None = None,
                broadcast_rows: int = BROADCAST_STATE_ROWS) -> GraphIndex:
    """Number vertices by their 'type|id' label and turn edges into number pairs.

    A hub (one product may carry a third of all reviews) would put all of its
    edges into one task of every round. A vertex whose degree exceeds an even
    share of the adjacency over ``partitions`` tasks (default: the shuffle
    partitions) has its edges split over ceil(degree / share) salts, and its
    state is copied once per salt when it is sent. Fewer than ``partitions``
    vertices can exceed the share, so the hub table has a proven bound and
    is broadcast.
    """
    spark = vertices.sparkSession
    labelled = vertices.select("type", "id", F.concat_ws("|", "type", "id").alias("label"))
    # Index tables are written to the checkpoint folder: every round reads
    # them, a lost executor cannot take them along, and their plans are leaves,
    # so building a round does not re-analyse the whole preparation pipeline.
    vmap = with_dense_index(labelled, ["label"], "vid").select("type", "id", "vid").checkpoint(eager=True)
    n = vmap.count()
    users = vmap.where(F.col("type") == "user").select(F.col("id").alias("user_id"), F.col("vid").alias("u"))
    prods = vmap.where(F.col("type") == "product").select(F.col("id").alias("product_id"), F.col("vid").alias("p"))
    pairs = (edges.select("user_id", "product_id").distinct().join(users, "user_id").join(prods, "product_id")
             .select("u", "p").checkpoint(eager=True))
    n_edges = pairs.count()
    parts = partitions or min(int(spark.conf.get("spark.sql.shuffle.partitions")),
                              max(1, math.ceil(2 * n_edges / ADJACENCY_ROWS_PER_TASK)))
    share = max(1, math.ceil(2 * n_edges / parts))
    directed = (pairs.select(F.col("u").alias("src"), F.col("p").alias("dst"))
                .unionByName(pairs.select(F.col("p").alias("src"), F.col("u").alias("dst"))))
    hot = (directed.groupBy(F.col("src").alias("vid")).agg(F.count(F.lit(1)).alias("d"))
           .where(F.col("d") > share)
           .select("vid", F.sequence(F.lit(0), F.least(F.ceil(F.col("d") / share), F.lit(parts)).cast("int") - 1)
                   .alias("salts"))
           .checkpoint(eager=True))
    adj = _with_salt(directed, hot).repartition(parts, "src", "salt").checkpoint(eager=True)
    return GraphIndex(vmap, adj, n, pairs, n_edges, hot, parts, broadcast_rows)


def _iterative(fn):
    """Run an iteration over a graph index with statically planned rounds."""
    @functools.wraps(fn)
    def run(g: GraphIndex, *args, **kwargs):
        with static_plans(g.vmap.sparkSession, g.partitions):
            return fn(g, *args, **kwargs)
    return run


def _labelled(g: GraphIndex, df: DataFrame, *cols: str) -> DataFrame:
    return g.vmap.join(df, "vid").select("type", "id", *cols)


def _send(g: GraphIndex, state: DataFrame, adj: DataFrame | None = None, rows_per_vertex: int = 1) -> DataFrame:
    """Adjacency rows (src, dst, ...) joined with the state of their source vertex.

    When the state has at most ``g.broadcast_rows`` rows (bounded by the
    vertex count times ``rows_per_vertex``, both known exactly), it is sent
    whole to every task and the round shuffles only its messages. Otherwise
    it is shuffled to the adjacency's partitioning, a hub's state row copied
    once per salt so its edges are met by as many tasks as it has salts.
    """
    adj = g.adj if adj is None else adj
    if g.n * rows_per_vertex <= g.broadcast_rows:
        return adj.join(F.broadcast(state.withColumnRenamed("vid", "src")), "src")
    salted = (state.join(F.broadcast(g.hot), "vid", "left")
              .select("*", F.explode(F.coalesce("salts", F.array(F.lit(0)))).alias("salt")).drop("salts"))
    return adj.join(salted.withColumnRenamed("vid", "src"), ["src", "salt"])


def _spread(g: GraphIndex, state: DataFrame, aggs) -> DataFrame:
    """Join the state to the adjacency with self rows and aggregate per target vertex."""
    return _send(g, state, g.with_self_loops()).groupBy(F.col("dst").alias("vid")).agg(*aggs)


# ----------------------------------------------------------------- components

@_iterative
def component_ids(g: GraphIndex, rounds_per_check: int = 4, max_rounds: int = 10_000) -> DataFrame:
    """(vid, comp): comp is the smallest vertex number of the component.

    Min-label propagation; after each block of rounds the written state also
    takes one pointer-jumping step (label <- label of label), which halves
    long paths. Converged when a whole block changes no label.
    """
    state = StateKeeper(g.vmap.select("vid", F.col("vid").alias("comp")))
    done = 0
    while done < max_rounds:
        cur = state.current.select("vid", "comp", F.col("comp").alias("_prev"))
        for _ in range(rounds_per_check):
            cur = _spread(g, cur, [F.min("comp").alias("comp"),
                                   F.max(F.when(F.col("is_self"), F.col("_prev"))).alias("_prev")])
        done += rounds_per_check
        cur = cur.checkpoint(eager=True)
        a, b = cur.alias("a"), cur.alias("b")
        jumped = (a.join(b, F.col("a.comp") == F.col("b.vid"), "left")
                  .select(F.col("a.vid").alias("vid"),
                          F.least(F.col("a.comp"), F.coalesce(F.col("b.comp"), F.col("a.comp"))).alias("comp"),
                          F.col("a._prev").alias("_prev")))
        nxt = state.advance(jumped.checkpoint(eager=True), written=True)
        changed = nxt.where(F.col("comp") != F.col("_prev")).count()
        state.release_previous()
        if changed == 0:
            return nxt.select("vid", "comp")
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def connected_components(g: GraphIndex, comp: DataFrame | None = None) -> DataFrame:
    """(type, id, component, size): component is the smallest 'type|id' label in it."""
    comp = comp if comp is not None else component_ids(g)
    labels = g.vmap.select(F.col("vid").alias("comp"), F.concat_ws("|", "type", "id").alias("component"))
    sizes = comp.groupBy("comp").agg(F.count(F.lit(1)).alias("size"))
    out = comp.join(labels, "comp").join(sizes, "comp")
    return _labelled(g, out, "component", F.col("size").cast("long").alias("size"))


def largest_component_size(g: GraphIndex) -> int:
    if g.n == 0:
        return 0
    comp = component_ids(g)
    row = comp.groupBy("comp").count().agg(F.max("count")).collect()[0][0]
    return int(row or 0)


# ------------------------------------------------------------------ pagerank

@_iterative
def pagerank(g: GraphIndex, alpha: float = 0.85, tol: float = 1e-6, max_iter: int = 100,
             rounds_per_check: int = 4, absolute_tol: bool = False, rounds: int | None = None) -> DataFrame:
    """(type, id, pagerank): fixed point of the damped random walk.

    In an undirected graph the only vertices without out-links are isolated
    ones; they all hold the same value, which follows a scalar recurrence, so
    the mass they spread is known on the driver for every round without an
    aggregation. Convergence (L1 change below N * tol) is checked after each
    block of rounds; not converging within ``max_iter`` rounds is an error.
    The N * tol rule loosens as N grows, so ``absolute_tol`` compares the L1
    change with ``tol`` itself, and ``rounds`` runs exactly that many rounds
    without a convergence test.
    """
    n = g.n
    if n == 0:
        return _labelled(g, g.vmap.select("vid", F.lit(0.0).alias("pagerank")), "pagerank")
    deg = g.adj.groupBy(F.col("src").alias("vid")).agg(F.count(F.lit(1)).alias("d"))
    n_users, n_products = g.user_product.agg(F.count_distinct("u"), F.count_distinct("p")).first()
    n_iso = n - n_users - n_products
    # The fixed point is unique. Start close to it: an isolated vertex at its final value, the others at their
    # degree's share of their side. Every edge joins a user and a product, so mass on the wrong side would
    # swing to and fro and fade only by alpha a round; what both sides hold in the end follows from their sizes.
    x_iso = (1 - alpha) / (n - alpha * n_iso)
    per_edge = x_iso / (1 - alpha * alpha) / max(g.n_edges, 1)
    user_x, product_x = (n_users + alpha * n_products) * per_edge, (n_products + alpha * n_users) * per_edge
    init = (g.vmap.join(deg, "vid", "left")
            .select("vid", F.when(F.col("d").isNull(), x_iso)
                    .otherwise(F.col("d") * F.when(F.col("type") == "user", user_x).otherwise(product_x)).alias("x"),
                    F.when(F.col("d").isNull(), 0.0).otherwise(1.0 / F.col("d")).alias("inv")))
    state = StateKeeper(init)
    done = 0
    limit = rounds if rounds is not None else max_iter
    bound = tol if absolute_tol else n * tol
    while done < limit:
        cur = state.current.select("vid", "x", "inv")
        steps = min(rounds_per_check, limit - done)
        for _ in range(steps):
            spread = alpha * n_iso * x_iso / n
            cur = _spread(g, cur, [
                F.sum(F.when(~F.col("is_self"), F.col("x") * F.col("inv")).otherwise(0.0)).alias("c"),
                F.max(F.when(F.col("is_self"), F.col("x"))).alias("_old"),
                F.max(F.when(F.col("is_self"), F.col("inv"))).alias("inv"),
            ]).select("vid", (alpha * F.col("c") + spread + (1 - alpha) / n).alias("x"), "inv", "_old")
            x_iso = spread + (1 - alpha) / n
        done += steps
        nxt = state.advance(cur.checkpoint(eager=True), written=True)
        err, total = nxt.agg(F.sum(F.abs(F.col("x") - F.col("_old"))), F.sum("x")).collect()[0]
        state.release_previous()
        if (rounds is None and err < bound) or (rounds is not None and done >= rounds):
            out = nxt.select("vid", (F.col("x") / F.lit(total)).alias("pagerank"))
            return _labelled(g, out, "pagerank")
    raise RuntimeError(f"pagerank did not converge in {max_iter} rounds")


# --------------------------------------------------------------- eigenvector

@_iterative
def eigenvector_centrality(g: GraphIndex, tol: float = 1e-6, max_iter: int = 5000,
                           rounds_per_check: int = 4, comp: DataFrame | None = None) -> DataFrame:
    """(type, id, eig): the limit of (A + I)-power iteration from the all-equal vector, at unit length.

    That limit is a non-negative leading eigenvector of A: for each component
    of largest spectral radius its Perron vector, weighted by its overlap with
    the start vector; every other vertex gets 0. The graph is bipartite, so the
    Perron vector is found faster on the user side alone: u <- B B^T u (one
    user -> product -> user double step) shrinks the error by (l2 / l1)^2 per
    step, where (A + I) only manages (1 + l2) / (1 + l1). Products then follow
    as B^T u. Stops when the L1 change of the unit user vector over a double
    step is below N * tol.
    """
    n = g.n
    if n == 0:
        return _labelled(g, g.vmap.select("vid", F.lit(0.0).alias("eig")), "eig")
    if g.n_edges == 0:
        return _labelled(g, g.vmap.select("vid", F.lit(1.0 / math.sqrt(n)).alias("eig")), "eig")

    def to_products(users: DataFrame) -> DataFrame:
        return _send(g, users).groupBy(F.col("dst").alias("vid")).agg(F.sum("x").alias("x"))

    to_users = to_products

    state = StateKeeper(g.user_product.select(F.col("u").alias("vid")).distinct().select("vid", F.lit(1.0).alias("x")))
    done = 0
    while True:
        if done >= max_iter:
            raise RuntimeError(f"eigenvector centrality did not converge in {max_iter} rounds")
        prev = state.current.select("vid", "x")
        steps = max(1, min(rounds_per_check, (max_iter - done) // 2))
        cur = prev
        for i in range(steps):
            if i == steps - 1:
                prev = cur
            cur = to_users(to_products(cur))
        done += 2 * steps
        pair = written(cur.join(prev.withColumnRenamed("x", "_old"), "vid"))
        n1, n0 = pair.agg(F.sqrt(F.sum(F.col("x") * F.col("x"))),
                          F.sqrt(F.sum(F.col("_old") * F.col("_old")))).collect()[0]
        n1, n0 = n1 or 1.0, n0 or 1.0
        err = pair.agg(F.sum(F.abs(F.col("x") / n1 - F.col("_old") / n0))).collect()[0][0]
        state.advance(pair.select("vid", (F.col("x") / n1).alias("x")), written=True)
        state.release_previous()
        if err < n * tol:
            break
    users = state.current
    values = (users.select("vid", "x", F.lit(True).alias("is_user"))
              .unionByName(to_products(users).select("vid", "x", F.lit(False).alias("is_user"))))
    comp = comp if comp is not None else component_ids(g)
    user_x = F.when(F.col("is_user"), F.col("x"))
    prod_x = F.when(~F.col("is_user"), F.col("x"))
    per_comp = (values.join(comp, "vid").groupBy("comp")
                .agg(F.sum(user_x * user_x).alias("uu"), F.sum(prod_x * prod_x).alias("pp"),
                     F.sum(user_x).alias("su"), F.sum(prod_x).alias("sp"))
                .where((F.col("uu") > 0) & (F.col("pp") > 0))
                .select("comp", F.sqrt(F.col("pp") / F.col("uu")).alias("radius"),
                        (F.sqrt(F.lit(2.0)) * F.sqrt("uu")).alias("nu"),
                        (F.sqrt(F.lit(2.0)) * F.sqrt("pp")).alias("np"), "su", "sp")
                .checkpoint(eager=True))
    top = per_comp.agg(F.max("radius")).collect()[0][0]
    # overlap of each leading component's unit Perron vector with the all-equal start vector
    lead = (per_comp.where(F.col("radius") >= top * (1 - 1e-7))
            .select("comp", "nu", "np", ((F.col("su") / F.col("nu") + F.col("sp") / F.col("np"))
                                         / math.sqrt(n)).alias("w")))
    scale = math.sqrt(lead.agg(F.sum(F.col("w") * F.col("w"))).collect()[0][0] or 1.0)
    weighted = values.join(comp, "vid").join(lead, "comp").select(
        "vid", (F.col("w") / scale * F.col("x") / F.when(F.col("is_user"), F.col("nu")).otherwise(F.col("np")))
        .alias("eig"))
    out = g.vmap.select("vid").join(weighted, "vid", "left").select("vid", F.coalesce("eig", F.lit(0.0)).alias("eig"))
    return _labelled(g, out, "eig")


# ----------------------------------------------------------------- closeness

def closeness_centrality(g: GraphIndex, words_per_batch: int | None = None) -> DataFrame:
    """(type, id, closeness) = ((r - 1) / S) * ((r - 1) / (N - 1)); 0 when S = 0.

    Exact breadth-first search from all vertices; see :mod:`linkwise.operators.distances`.
    ``words_per_batch`` limits the sources searched from at once to 64 times as many, or one tile's if that is more.
    """
    n = g.n
    if n == 0:
        return _labelled(g, g.vmap.select("vid", F.lit(0.0).alias("closeness")), "closeness")
    partitions = int(g.vmap.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    batch_bits = BATCH_BITS if words_per_batch is None else 64 * words_per_batch * n
    scale = 1.0 / (n - 1) if n > 1 else 0.0
    out = (g.vmap.select("vid").join(reach(g.vmap.select("vid"), g.adj, n, partitions, batch_bits), "vid", "left")
           .select("vid", F.when(F.coalesce("S", F.lit(0)) > 0,
                                 (F.col("r") / F.col("S")) * (F.col("r") * F.lit(scale))).otherwise(0.0).alias("closeness")))
    return _labelled(g, out, "closeness")


# --------------------------------------------------------------------- cores

@_iterative
def core_numbers(g: GraphIndex, rounds_per_check: int = 4) -> DataFrame:
    """(type, id, degree, core): the largest k for which a vertex lies in a subgraph of minimum degree k.

    Core numbers are the fixed point of a local rule: starting from its degree,
    a vertex takes the h-index of its neighbours' values, the largest h such
    that at least h neighbours have h or more. Values only fall, so their sum
    tells when they have settled. Neighbours are counted per value before they
    meet, and a graph has few different degrees (at most about twice the root of its
    edge count), so a hub's neighbours are never gathered. Isolated vertices have core 0.
    """
    degree = g.adj.groupBy(F.col("dst").alias("vid")).agg(F.count(F.lit(1)).alias("degree"))
    degree = g.vmap.select("vid").join(degree, "vid", "left").select("vid", F.coalesce("degree", F.lit(0)).alias("degree"))
    state = StateKeeper(degree.withColumnRenamed("degree", "core"))
    total = None
    at_least = Window.partitionBy("vid").orderBy(F.desc("core")).rowsBetween(Window.unboundedPreceding, 0)
    while True:
        cur = state.current
        for _ in range(rounds_per_check):
            values = _send(g, cur).groupBy(F.col("dst").alias("vid"), "core").agg(F.count(F.lit(1)).alias("n"))
            cur = (values.withColumn("n", F.sum("n").over(at_least)).groupBy("vid")
                   .agg(F.max(F.least("n", "core")).alias("core")))
        nxt = state.advance(cur.checkpoint(eager=True), written=True)
        before, total = total, nxt.agg(F.sum("core")).first()[0]
        state.release_previous()
        if total == before:
            return _labelled(g, degree.join(nxt, "vid", "left"), "degree", F.coalesce("core", F.lit(0)).alias("core"))
