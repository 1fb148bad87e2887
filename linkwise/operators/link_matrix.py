"""Who shares a neighbour with whom on one side of a graph, as a bit matrix in blocks.

With a few very popular products nearly every two users are linked, so a
table with one row per linked pair grows with the square of the users, and the
join that finds the pairs meets each of them once per common product. Here a
pair takes one bit, and the bits of a block of ids against another block come
from one product of two small matrices.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from linkwise.operators.indexing import with_dense_index

# Ids in a block, a multiple of 8: a tile of the matrix takes SIDE * SIDE / 8 bytes.
SIDE = 1024
# Time to multiply one cell of the matrices over the time to join one pair of rows.
CELL_COST = 1e-4


def pays_off(n: int, members: DataFrame, least: float = 0) -> bool:
    """Whether the matrix of ``n`` ids takes less work than joining the distinct (id, shared) rows with themselves.

    Joins of fewer than ``least`` pairs of rows are never worth a matrix.
    """
    met = members.groupBy("shared").agg(F.count(F.lit(1)).cast("double").alias("d"))
    keys, pairs = met.agg(F.count(F.lit(1)), F.sum(F.col("d") * F.col("d"))).collect()[0]
    return keys > 0 and max(least, CELL_COST * n * n * keys) <= pairs


def _bits(tile: bytes) -> np.ndarray:
    return np.frombuffer(tile, np.uint8).reshape(SIDE, SIDE // 8)


def _row(values, fill) -> np.ndarray:
    out = np.full(SIDE, fill)
    out[:len(values)] = values
    return out


def _blocks(state: DataFrame, name: str, *cols: str) -> DataFrame:
    """One row per block of ids ``a``, each of ``cols`` as an array in the order of the ids."""
    rows = state.groupBy(F.floor(F.col("a") / SIDE).alias(name)).agg(F.sort_array(F.collect_list(F.struct("a", *cols))).alias("v"))
    return rows.select(name, *[F.col(f"v.{c}").alias(f"{name}_{c}") for c in cols])


@F.pandas_udf(BinaryType())
def _linked(left: pd.Series, right: pd.Series) -> pd.Series:
    def dense(cells):
        out = np.zeros(SIDE * SIDE, np.float32)
        out[cells] = 1
        return out.reshape(SIDE, SIDE)
    return pd.Series([np.packbits(dense(x) @ dense(y).T > 0, axis=1).tobytes() for x, y in zip(left, right)])


@F.pandas_udf(BinaryType())
def _either(tiles: pd.Series) -> pd.Series:
    return pd.Series([np.bitwise_or.reduce([np.frombuffer(t, np.uint8) for t in ts]).tobytes() for ts in tiles])


@F.pandas_udf(BinaryType())
def _without_diagonal(tiles: pd.Series) -> pd.Series:
    mask = np.packbits(~np.eye(SIDE, dtype=bool), axis=1)
    return pd.Series([(_bits(t) & mask).tobytes() for t in tiles])


@F.pandas_udf(LongType())
def _same(tiles: pd.Series, left: pd.Series, right: pd.Series) -> pd.Series:
    same = lambda t, x, y: np.packbits(_row(x, -1)[:, None] == _row(y, -1)[None, :], axis=1) & _bits(t)
    return pd.Series([int(np.bitwise_count(same(*r)).sum()) for r in zip(tiles, left, right)], dtype="int64")


@dataclass
class LinkMatrix:
    """Links between ids numbered by ``index`` (id, vid), in both directions.

    ``tiles`` (i, j, bits) holds the links of the i-th block of ids to the j-th,
    parted by i. Tiles without a link may be missing.
    """

    index: DataFrame
    tiles: DataFrame

    @classmethod
    def build(cls, index: DataFrame, members: DataFrame, partitions: int) -> "LinkMatrix":
        """Link every two ids of ``index`` that have a ``shared`` value in common in ``members`` (id, shared)."""
        keys = with_dense_index(members.select("shared").distinct(), ["shared"], "key")
        cell = (F.col("vid") % SIDE * SIDE + F.col("key") % SIDE).cast("int")
        pieces = (members.distinct().join(index, "id").join(keys, "shared")
                  .groupBy(F.floor(F.col("vid") / SIDE).alias("i"), F.floor(F.col("key") / SIDE).alias("s"))
                  .agg(F.collect_list(cell).alias("x")).checkpoint(eager=True))
        both = pieces.join(pieces.select(F.col("i").alias("j"), "s", F.col("x").alias("y")), "s")
        tiles = (both.select("i", "j", _linked("x", "y").alias("bits")).groupBy("i", "j").agg(F.collect_list("bits").alias("bits"))
                 .select("i", "j", _either("bits").alias("bits")))
        tiles = tiles.select("i", "j", F.when(F.col("i") == F.col("j"), _without_diagonal("bits")).otherwise(F.col("bits")).alias("bits"))
        return cls(index, tiles.repartition(partitions, "i").checkpoint(eager=True))

    def pairs(self) -> DataFrame:
        """(src, dst) of every link once, ``src`` having the smaller number."""
        def ends(batches):
            for pdf in batches:
                for i, j, tile in zip(pdf["i"], pdf["j"], pdf["bits"]):
                    a, b = np.nonzero(np.unpackbits(_bits(tile), axis=1))
                    a, b = a + i * SIDE, b + j * SIDE
                    yield pd.DataFrame({"a": a[a < b], "b": b[a < b]})
        found = self.tiles.where("i <= j").select("i", "j", "bits").mapInPandas(ends, "a long, b long")
        for end, name in (("a", "src"), ("b", "dst")):
            found = found.join(F.broadcast(self.index.select(F.col("vid").alias(end), F.col("id").alias(name))), end)
        return found.select("src", "dst")

    def degrees(self) -> DataFrame:
        """(a, k) of every id with a link."""
        def count(batches):
            for pdf in batches:
                for i, tile in zip(pdf["i"], pdf["bits"]):
                    yield pd.DataFrame({"a": i * SIDE + np.arange(SIDE), "k": np.bitwise_count(_bits(tile)).sum(1, dtype=float)})
        found = self.tiles.select("i", "bits").mapInPandas(count, "a long, k double").where("k > 0")
        return found.groupBy("a").agg(F.sum("k").alias("k"))

    def inside(self, state: DataFrame) -> DataFrame:
        """One row ``x``: links between ids of the same group ``c`` of ``state`` (a, c), each counted in both directions."""
        rows = self.tiles.join(F.broadcast(_blocks(state, "i", "c")), "i").join(F.broadcast(_blocks(state, "j", "c")), "j")
        return rows.select(_same("bits", "i_c", "j_c").alias("x")).agg(F.coalesce(F.sum("x"), F.lit(0)).cast("double").alias("x"))

    def _per_block(self, state: DataFrame, cols: list[str], schema: str, find) -> DataFrame:
        """``find`` for each block: its number, its links as rows of bits, and ``cols`` of all ids in their columns."""
        def run(key, pdf):
            i = int(key[0])
            links = np.concatenate([_bits(t) for t in pdf["bits"]], axis=1)
            values = [np.concatenate([_row(v, -1) for v in pdf[f"j_{c}"]]) for c in cols]
            first = int(np.flatnonzero(pdf["j"] == i)[0]) * SIDE
            used = len(pdf[f"j_{cols[0]}"].iloc[first // SIDE])
            return find(i * SIDE, slice(first, first + used), links, *values)
        return self.tiles.join(F.broadcast(_blocks(state, "j", *cols)), "j").groupBy("i").applyInPandas(run, schema)

    def best_groups(self, state: DataFrame, totals: DataFrame, m: float, resolution: float) -> DataFrame:
        """(a, c0, g, c1, stay): the group that gains most for each id, its gain, and that of staying in ``c0``."""
        def find(start, own, links, c, k, tot):
            names, place = np.unique(c, return_inverse=True)
            total = np.zeros(len(names))
            total[place] = tot
            out = []
            for row, at in enumerate(range(own.start, own.stop)):
                kin = np.bincount(place[np.unpackbits(links[row]).view(bool)], minlength=len(names)).astype(float)
                here, rest = place[at], total.copy()
                rest[here] -= k[at]
                gain = 2.0 * m * kin - resolution * k[at] * rest
                stay = gain[here]
                gain[kin == 0] = -np.inf
                gain[here] = stay
                best = int(np.argmax(gain))
                out.append((start + row, names[here], gain[best], names[best], stay))
            return pd.DataFrame(out, columns=["a", "c0", "g", "c1", "stay"])
        return self._per_block(state.join(totals, "c"), ["c", "k", "tot"], "a long, c0 long, g double, c1 long, stay double", find)

    def between(self, state: DataFrame) -> DataFrame:
        """(ca, cb, w): links from group to group of ``state`` (a, c)."""
        def find(start, own, links, c):
            names, place = np.unique(c, return_inverse=True)
            mine, out = place[own], []
            for g in np.unique(mine):
                w = np.zeros(len(names))
                for row in np.flatnonzero(mine == g):
                    w += np.bincount(place[np.unpackbits(links[row]).view(bool)], minlength=len(names))
                to = np.flatnonzero(w)
                out.append(pd.DataFrame({"ca": names[g], "cb": names[to], "w": w[to]}))
            return pd.concat(out)
        return self._per_block(state, ["c"], "ca long, cb long, w double", find).groupBy("ca", "cb").agg(F.sum("w").alias("w"))
