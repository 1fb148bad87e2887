"""How many vertices each vertex of a graph reaches and how far off they are in all.

Breadth-first search from all vertices at once. Each vertex has a row of bits,
one per source that has reached it, and in every level takes over those of its
neighbours. Rows are held in tiles of :data:`SIDE` vertices by ``width``
sources, and a tile is sent once to each block of vertices linked with it, not once per edge.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwise.operators.iterate import static_plans

# Vertices of a block.
SIDE = 1024
# Most sources of a tile, and bits of all tiles with the same sources, which one block may have to take over (32 MB).
WIDTH, GROUP_BITS = 4096, 2**28
# Bits of all vertices' rows held at once (2 GB); more sources are searched from in turn.
BATCH_BITS = 2**34

TILE = "s long, bits binary, near array<long>, far array<long>, total long"


def _start(width: int):
    """The tiles in which every vertex has reached itself."""
    def run(batches):
        for pdf in batches:
            for block in pdf["id"]:
                bits, rows = np.zeros((SIDE, width), bool), np.arange(SIDE)
                bits[rows, block * SIDE % width + rows] = True
                yield pd.DataFrame({"i": [block], "s": [block * SIDE // width], "bits": [np.packbits(bits, axis=1).tobytes()],
                                    "near": [np.ones(SIDE, np.int64)], "far": [np.zeros(SIDE, np.int64)], "total": [SIDE]})
    return run


def _level(level: int, width: int):
    """One tile after a level: ``near`` counts the sources of each row, ``far`` adds up their distances."""
    def run(key, pdf):
        block, sources = int(key[0]), int(key[1])
        out = np.zeros((SIDE, width // 64), np.uint64)
        near, far = np.zeros(SIDE, np.int64), np.zeros(SIDE, np.int64)
        for j, cells, tile, n, d in zip(pdf["j"], pdf["cells"], pdf["bits"], pdf["near"], pdf["far"]):
            rows = np.frombuffer(tile, np.uint64).reshape(SIDE, -1)
            to, start = np.divmod(np.asarray(cells), SIDE)
            ends = np.flatnonzero(np.diff(to, append=-1)) + 1
            for a, b in zip(np.append(0, ends[:-1]), ends):
                out[to[a]] |= np.bitwise_or.reduce(rows[start[a:b]])
            if j == block:
                near, far = np.asarray(n), np.asarray(d)
        now = np.bitwise_count(out).sum(1, dtype=np.int64)
        return pd.DataFrame({"i": [block], "s": [sources], "bits": [out.tobytes()], "near": [now],
                             "far": [far + level * (now - near)], "total": [now.sum()]})
    return run


def reach(vertices: DataFrame, adj: DataFrame, n: int, partitions: int, batch_bits: int = BATCH_BITS) -> DataFrame:
    """(vid, r, S): other vertices that each of the ``n`` ``vertices`` (vid) reaches, and the sum of their distances.

    ``adj``: (src, dst) in both directions; vertices are numbered from 0.
    """
    spark = vertices.sparkSession
    width = max(SIDE, min(WIDTH, 2 ** int(math.log2(GROUP_BITS / n))))
    batch = max(1, batch_bits // n // width) * width
    links = adj.select("src", "dst").unionByName(vertices.select(F.col("vid").alias("src"), F.col("vid").alias("dst")))
    cell = (F.col("dst") % SIDE * SIDE + F.col("src") % SIDE).cast("int")
    pieces = (links.groupBy(F.floor(F.col("dst") / SIDE).alias("i"), F.floor(F.col("src") / SIDE).alias("j"))
              .agg(F.sort_array(F.collect_list(cell)).alias("cells")).checkpoint(eager=True))
    found = None
    for lo in range(0, n, batch):
        hi = min(n, lo + batch)
        groups = (lo // width, (hi - 1) // width)
        parts = min(partitions, math.ceil(n / SIDE) * (groups[1] - groups[0] + 1))
        with static_plans(spark, parts):
            sent = (pieces.withColumn("s", F.explode(F.sequence(F.lit(groups[0]).cast("long"), F.lit(groups[1]).cast("long"))))
                    .repartition(parts, "j", "s").checkpoint(eager=True))
            tiles = spark.range(lo // SIDE, math.ceil(hi / SIDE)).mapInPandas(_start(width), f"i long, {TILE}")
            total, level = None, 0
            while True:
                level += 1
                tiles = (sent.join(tiles.withColumnRenamed("i", "j").drop("total"), ["j", "s"]).groupBy("i", "s")
                         .applyInPandas(_level(level, width), f"i long, {TILE}").checkpoint(eager=True))
                before, total = total, tiles.agg(F.sum("total")).first()[0]
                if total == before:
                    break
            rows = tiles.select("i", F.posexplode(F.arrays_zip("near", "far")).alias("at", "x"))
            part = (rows.groupBy((F.col("i") * SIDE + F.col("at")).alias("vid"))
                    .agg(F.sum("x.near").alias("r"), F.sum("x.far").alias("S")).checkpoint(eager=True))
        found = part if found is None else found.unionByName(part)
    return found.groupBy("vid").agg((F.sum("r") - 1).alias("r"), F.sum("S").alias("S"))
