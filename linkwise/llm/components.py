"""Connected components of an edge table by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwise.llm.store import written


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges(a, b)``; root is the smallest node of its component.

    A round links every node's larger neighbours to its smallest neighbour,
    then its smaller ones, so paths shrink to stars in a logarithmic number of
    rounds. Each round is written to the shared folder. Nodes are long integers.
    """
    e = written(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(),
                "stars")
    before = None
    while True:
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(low.where("m < u").select("u", F.col("m").alias("v"))).where("u > v").distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        e = written(large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
                    .unionByName(low.select("u", F.col("m").alias("v"))).distinct(), "stars")
        now = tuple(e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
        if now == before:
            break
        before = now
    return e.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        e.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
