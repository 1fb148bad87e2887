"""Documents linked by the Jaccard similarity of their word n-grams.

Each document is a set of hashed n-grams. Hashing the n-grams into a fixed
number of groups makes the set a point of group counts, and the sum of
coordinate minima of two points bounds their overlap. An R-tree over the points
discards partners by that bound, for whole boxes first, and only the rest are
compared n-gram by n-gram.

The trees are built per block, so that no pair is missed and none is looked for
among all documents: similar sets differ in at most ``d`` n-grams, so of more
than ``d`` hash ranges at least one holds exactly the same n-grams in both. Sets
that share the content of a range share a block. There are more ranges than
that, so similar sets share several, and each set can leave out the few that it
shares with most others: passages found in many documents then join no blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkwise.llm.components import components
from linkwise.llm.store import written
from linkwise.llm.words import hash_words, mix, split_words

GROUPS = 32
LEAF = 16
# Sets in one tree; larger blocks are parted by size, then cut into tiles, and every pair of tiles gets a tree.
TILE = 4096


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a shorter text is one n-gram, one without words has none."""
    w = split_words(texts)
    h = hash_words(w)
    odd = [np.uint64(0x9E3779B97F4A7C15 + 2 * k * 0x51ED270B) | np.uint64(1) for k in range(n)]
    grams = np.zeros(max(len(h) - n + 1, 0), np.uint64)
    for k in range(n):
        grams += h[k:k + len(grams)] * odd[k]
    grams = mix(grams)
    out = []
    for a, b in zip(w.first[:-1].tolist(), w.first[1:].tolist()):
        if b - a >= n:
            out.append(np.unique(grams[a:b - n + 1]))
        elif b > a:
            # Another multiplier than for full n-grams: a short text equals no part of a longer one.
            out.append(mix(np.array([(h[a:b] * np.arange(3, 2 * (b - a) + 3, 2, dtype=np.uint64)).sum(dtype=np.uint64)])))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


class SizeClasses:
    """Ranges of set sizes such that similar sets lie in the same or in neighbouring ranges."""

    def __init__(self, percent: int):
        self.percent, self.tops = percent, [0, 1]

    def of(self, size: int) -> int:
        while self.tops[-1] < size:
            self.tops.append(max(100 * self.tops[-1] // self.percent, self.tops[-1] + 1))
        return int(np.searchsorted(self.tops, size))

    def ranges(self, c: int) -> tuple[int, int]:
        """Hash ranges for sets up to class ``c``, and how many of them similar sets have in common at least.

        The more they have in common, the more frequent ones each of them can leave out.
        """
        while len(self.tops) <= c:
            self.of(self.tops[-1] + 1)
        differ = 2 * self.tops[c] * (100 - self.percent) // (100 + self.percent)
        spare = 2 + differ // 4 if differ else 1
        return differ + spare, spare


def signatures(grams: np.ndarray, classes: SizeClasses) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the content of each hash range, for the set's own size class and the next one.

    The second array holds twice the number of marks of that class which the
    set can leave out, plus 1 for the next class. Empty ranges count only in a
    set that has so many of them that they may be all it shares with another.
    """
    c = classes.of(len(grams))
    sums = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(mix(grams ^ np.uint64(0xA5A5A5A5A5A5A5A5)), out=sums[1:])
    out, slack = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
    for k in (c, c + 1):
        n, common = classes.ranges(k)
        if n > 1:
            part = ((grams >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)
            filled = np.bincount(part, minlength=n)
            ends = np.cumsum(filled)
            total = sums[ends]
            total[1:] -= sums[ends[:-1]]
            marks = mix(total + mix(np.arange(n, dtype=np.uint64) + np.uint64(k << 32)))
            empty = int((filled == 0).sum())
            out.append(marks if empty >= common else marks[filled > 0])
            slack.append(np.full(len(out[-1]), 2 * max(common - empty - 1, 0) + k - c, np.int32))
    return np.concatenate(out), np.concatenate(slack)


def set_id(grams: np.ndarray) -> int | None:
    """Identifier of a set's content; None for the empty set."""
    return int(mix(np.array([mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))]))[0].astype(np.int64)) if len(grams) else None


def _describe(docs: DataFrame, n: int) -> DataFrame:
    """(doc_id, n_shingles, set_id) per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                sets = ngram_sets(part.column(1), n)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([set_id(s) for s in sets], pa.int64())], names=["doc_id", "n_shingles", "set_id"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_id long")


def _marks(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """(set_id, mark, slack) for ``texts(set_id, text)``; see :func:`signatures`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = SizeClasses(percent)
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                # Where rows repeat an identifier, only the row with the wanted set counts.
                found = [(key, *signatures(s, classes)) for key, s in zip(part.column(0).to_pylist(), ngram_sets(part.column(1), n))
                         if set_id(s) == key]
                if found:
                    keys, marks, slack = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(np.array(keys, np.int64), [len(m) for m in marks])),
                         pa.array(np.concatenate(marks).view(np.int64)), pa.array(np.concatenate(slack))],
                        names=["set_id", "mark", "slack"])

    return texts.select("set_id", "text").mapInArrow(run, "set_id long, mark long, slack int")


def _candidate_links(marks: DataFrame) -> DataFrame:
    """Links (a, b) that connect all sets with a mark in common, each set's most frequent marks left out.

    Similar sets share at least one mark more than either leaves out, and both
    rank marks alike, so the rarest mark that they share is left out by neither.
    """
    same = Window.partitionBy("mark")
    shared = (marks.select("*", F.count(F.lit(1)).over(same).alias("n"), F.min("set_id").over(same).alias("low"),
                           F.max("set_id").over(same).alias("high"))
              .where("low < high").select("mark", "set_id", "slack", "n").distinct())
    rank = F.row_number().over(Window.partitionBy("set_id", "slack").orderBy(F.desc("n"), "mark"))
    kept = shared.select("mark", "set_id", (rank > F.shiftright("slack", 1)).alias("kept")).where("kept")
    return (kept.select(F.col("set_id").alias("a"), F.min("set_id").over(same).alias("b")).where("a > b").distinct())


class CountTree:
    """R-tree over points of group counts, packed by size; boxes keep their upper corner and smallest size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort([points[:, 0], sizes])
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > LEAF:
            corner, least = self.levels[-1]
            at = np.arange(0, len(least), LEAF)
            self.levels.append((np.maximum.reduceat(corner, at), np.minimum.reduceat(least, at)))

    def partners(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Points whose overlap with ``point`` may suffice."""
        at = np.arange(len(self.levels[-1][1]))
        for depth in reversed(range(len(self.levels))):
            corner, least = self.levels[depth]
            bound = np.minimum(corner[at], point).sum(1)
            at = at[(100 + percent) * bound >= percent * (size + least[at])]
            if depth:
                at = (at[:, None] * LEAF + np.arange(LEAF)).ravel()
                at = at[at < len(self.levels[depth - 1][1])]
        return self.order[at]


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set of its component among ``sets``, linked pairs having the similarity or more.

    Pairs already connected through others aren't compared again.
    """
    sizes = np.array([len(s) for s in sets])
    points = np.stack([np.bincount((s >> np.uint64(59)).astype(np.int64), minlength=GROUPS) for s in sets])
    tree, root = CountTree(points, sizes), np.arange(len(sets))
    todo = list(range(len(sets)))
    while todo:
        i = todo.pop()
        near = tree.partners(points[i], int(sizes[i]), percent)
        for j in near[root[near] != root[i]].tolist():
            if root[i] == root[j]:
                continue
            both = np.concatenate([sets[i], sets[j]])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            if 100 * common >= percent * (len(both) - common):
                low, high = sorted((root[i], root[j]))
                root[root == high] = low
    return root


def _place(blocks: DataFrame, chosen: DataFrame, percent: int) -> DataFrame:
    """(doc_id, set_id, block, part, tile): where each set is compared.

    Blocks of more than ``TILE`` sets are parted by size: a set meets those of
    its own size range and of the next one. A part that is still larger is cut
    into tiles, and every pair of tiles is compared.
    """
    # A little wider than the ratio of similar sizes, so that rounding never puts them two ranges apart.
    width = math.log(100 / percent) + 1e-3
    size = F.floor(F.log("n_shingles") / width).cast("int")
    large = blocks.groupBy("root").agg((F.count(F.lit(1)) > TILE).alias("large"))
    parted = (blocks.join(large, "root").join(chosen, F.col("node") == F.col("set_id"))
              .select("doc_id", "set_id", F.col("root").alias("block"),
                      F.explode(F.when(F.col("large"), F.array(size, size + 1)).otherwise(F.array(F.lit(-1)))).alias("part")))
    parted = written(parted, "shingle-parts")
    tiles = parted.groupBy("block", "part").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    own, other = F.pmod(F.xxhash64("set_id"), F.col("tiles")).cast("int"), F.col("other")
    return (parted.join(tiles, ["block", "part"])
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .select("doc_id", "set_id", "block", "part",
                    (F.least(own, other) * F.col("tiles") + F.greatest(own, other)).alias("tile")))


def _link_blocks(members: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) inside the tiles of ``members(block, part, tile, set_id, text)``, enough to connect every component."""
    place = ["block", "part", "tile"]

    def linked(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        root = link_sets(sets, percent)
        ids = np.array(ids, np.int64)
        at = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(ids[root[at]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, ids, sets = None, [], []
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                for *at, key, grams in zip(*[part.column(k).to_pylist() for k in range(4)], ngram_sets(part.column(4), n)):
                    if at != here:
                        if len(ids) > 1:
                            yield linked(ids, sets)
                        here, ids, sets = at, [], []
                    if set_id(grams) == key and (not ids or ids[-1] != key):
                        ids.append(key)
                        sets.append(grams)
        if len(ids) > 1:
            yield linked(ids, sets)

    return (members.repartition(*place).sortWithinPartitions(*place, "set_id")
            .select(*place, "set_id", "text").mapInArrow(run, "a long, b long"))


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) per row; linked rows share the smallest ``doc_id`` of their component.

    Two documents link when their sets of ``n``-word shingles have a Jaccard
    similarity of at least ``percent`` %. Words are runs of characters other
    than ASCII white space, A-Z taken as a-z. A null text, or one without words,
    has no shingles and links with nothing. Sets and shingles are compared by
    64-bit hashes. Copies of a set take part once, however many there are.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sets = written(_describe(docs, n), "shingle-sets")
    chosen = written(sets.where("set_id is not null").groupBy("set_id")
                     .agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles")), "distinct-sets")
    # Both joins with the texts are merged at any size: a small side that is broadcast would outgrow that later.
    marks = _marks(docs.join(chosen.select("doc_id", "set_id").hint("merge"), "doc_id"), n, percent)
    blocks = written(components(_candidate_links(marks)), "shingle-blocks")
    places = written(_place(blocks, chosen, percent), "shingle-places")
    found = components(_link_blocks(docs.join(places.hint("merge"), "doc_id"), n, percent))
    key = F.coalesce("root", "set_id")
    rows = sets.select("doc_id", "n_shingles", "set_id").join(found, F.col("set_id") == F.col("node"), "left")
    rows = rows.select("doc_id", "n_shingles", key.alias("component"))
    least = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
